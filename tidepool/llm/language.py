"""Language identification by word frequencies with a backoff to character n-grams.

A word of the learned vocabulary scores by how frequent it is in each language.
An unseen word scores by its longest character n-grams that are known, falling
back to shorter ones until some are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import text_slices

UNDETERMINED = "und"
LONGEST_GRAM = 4
_REMEMBERED_WORDS = 400_000


@dataclass
class LanguageModel:
    """Log frequency of words and of character n-grams in each language.

    ``words`` and ``grams`` name rows of ``frequencies``; its last row is for what is unknown.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    frequencies: np.ndarray

    def evidence(self, word: str) -> list[int]:
        """The row of the word or, if it is unseen, those of its longest known n-grams."""
        known = self.words.get(word)
        if known is not None:
            return [known]
        marked = f"^{word}$"
        for size in range(LONGEST_GRAM, 0, -1):
            found = [row for i in range(len(marked) - size + 1)
                     if (row := self.grams.get(marked[i:i + size])) is not None]
            if found:
                return found
        return [len(self.frequencies) - 1]


class SeenWords(dict):
    """Numbers words when they are first asked for; ``scores`` has a row for each once settled."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.scores = np.zeros((0, len(model.languages)), np.float32)
        self.new: list[list[int]] = []

    def __missing__(self, word: str) -> int:
        self.new.append(self.model.evidence(word))
        self[word] = number = len(self)
        return number

    def settle(self) -> None:
        """Score the new words by the mean of their evidence."""
        if self.new:
            sizes = np.array([len(rows) for rows in self.new])
            rows = np.fromiter(chain.from_iterable(self.new), np.int64, sizes.sum())
            sums = np.add.reduceat(self.model.frequencies[rows], np.cumsum(sizes) - sizes)
            self.scores = np.concatenate([self.scores, sums / sizes[:, None].astype(np.float32)])
            self.new = []


def _log_frequencies(counts: DataFrame) -> tuple[list[str], np.ndarray]:
    """All keys and their smoothed log frequency per language.

    ``counts`` has a key and then its count in each language.
    """
    table = counts.toArrow()
    found = np.array([column.to_numpy() for column in table.columns[1:]], dtype=float).T
    return table.column(0).to_pylist(), np.log(found + 0.5) - np.log(found.sum(axis=0) + 0.5 * len(found))


def fit_languages(labelled: DataFrame, max_documents: int = 5_000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the rows where neither is null.

    About ``max_documents`` rows are used, chosen by a hash of their ``doc_id``, so that
    copies of a text are chosen apart.  The model keeps all of their words and n-grams.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    total = labelled.count()
    if total > max_documents:
        share = int(max_documents / total * 2**31)
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < share)
    words = (labelled.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
             .where("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("n"))).persist()
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    if not languages:
        words.unpersist()
        return LanguageModel([], {}, {}, np.zeros((1, 0), np.float32))
    by_word = words.groupBy("word").agg(*[
        F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)])
    counts = by_word.columns[1:]
    marked = F.concat(F.lit("^"), F.col("word"), F.lit("$"))
    # Pieces that start near the end of a word come out shorter than asked for, and go.
    grams = (by_word.select(marked.alias("word"), *counts, F.explode(F.sequence(F.lit(1), F.length(marked))).alias("at"))
             .select(*counts, F.posexplode(F.array(*[F.substring("word", F.col("at"), F.lit(size))
                                                     for size in range(1, LONGEST_GRAM + 1)])).alias("longer", "gram"))
             .where(F.length("gram") == F.col("longer") + 1)
             .groupBy("gram").agg(*[F.sum(c).alias(c) for c in counts])).persist()
    known_words, of_words = _log_frequencies(by_word)
    known_grams, of_grams = _log_frequencies(grams)
    grams.unpersist()
    words.unpersist()
    unknown = np.zeros((1, len(languages)))
    return LanguageModel(languages, {word: row for row, word in enumerate(known_words)},
                         {gram: row for row, gram in enumerate(known_grams, len(known_words))},
                         np.concatenate([of_words, of_grams, unknown]).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text.

    ``score`` is the probability of the predicted language given the text's words;
    equal languages go to the alphabetically first.  A text that is null or has no
    letter, or any text under a model that learned nothing, is ``und`` with score
    0.  Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        find = re.compile(r"[^\W\d_]+").findall
        seen = SeenWords(learned)
        for doc_ids, texts in text_slices(batches, 1_000_000):
            if len(seen) > _REMEMBERED_WORDS:
                seen = SeenWords(learned)
            numbers = [np.fromiter(map(seen.__getitem__, find(text.lower())), np.int64) for text in texts]
            seen.settle()
            predicted, scores = [], []
            for text, words in zip(texts, numbers):
                if not learned.languages or not any(map(str.isalpha, text)):
                    predicted.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                sums = seen.scores[words].sum(axis=0, dtype=np.float64)
                best = int(sums.argmax())
                predicted.append(learned.languages[best])
                scores.append(float(1 / np.exp(sums - sums[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(predicted, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
