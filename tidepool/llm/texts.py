"""Rows of texts, some at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def text_slices(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the (id, text) rows in slices of about ``chars`` characters; null is empty."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for key, text in zip(batch.column(0), batch.column(1)):
            ids.append(key.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= chars:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts
