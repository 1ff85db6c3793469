"""Text, token and embedding operators for preparing language-model training data.

Each module holds one operator as a function of DataFrames; ``jobs`` runs them
over exported tables.
"""
