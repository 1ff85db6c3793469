"""Pack token sequences of many lengths into as few fixed-size sequences as possible.

Minimum bin slack: for each bin, subset-sum dynamic programming over the lengths
still available finds the fullest feasible combination, which is then removed.
What has to be planned is only how many pieces there are of each length, at most
``capacity`` numbers, so one plan covers any number of documents.  Every piece
then finds its place from its number among the pieces of its length.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm.bpe import byte_characters
from tidepool.llm.storage import stored
from tidepool.llm.texts import text_slices

# Words whose ids a worker remembers, and characters it encodes at a time.
_REMEMBERED_WORDS = 1_000_000
_ENCODED_CHARS = 1_000_000
# Letters up to U+024F, which have no other composed form, and letters with ASCII marks after them.
_LATIN_WORD = re.compile("[A-Za-z\u00AA\u00B5\u00BA\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+")
_MARKED_WORD = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]+)")

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The fullest set of available lengths that holds the longest one.

    ``counts`` maps each available length to how many pieces have it.  Bit s of
    ``reached`` says that some chosen lengths sum to s.
    """
    longest = max(counts)
    room = capacity - longest
    reached, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        copies = min(counts[length] - (length == longest), room // length)
        for _ in range(copies):
            new = (reached << length) & within & ~reached
            if not new:
                break
            steps.append((length, new))
            reached |= new
        if reached >> room:
            break
    total = reached.bit_length() - 1
    chosen = {longest: 1}
    for length, new in reversed(steps):
        if new >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go.

    A combination is used as often as its lengths allow, so each step uses up at
    least one length.  Returns runs: pieces ``first_rank`` and on of ``length`` go
    into bins ``first_bin`` and on, ``per_bin`` at a time, from ``offset``.
    """
    left = {length: count for length, count in counts.items() if count}
    used = dict.fromkeys(left, 0)
    runs, first_bin = [], 0
    while left:
        chosen = fullest_combination(left, capacity)
        times = min(left[length] // copies for length, copies in chosen.items())
        offset = 0
        for length, copies in chosen.items():
            runs.append((length, used[length], first_bin, copies, offset))
            offset += copies * length
            used[length] += copies * times
            left[length] -= copies * times
            if not left[length]:
                del left[length]
        first_bin += times
    return pd.DataFrame(runs, columns=["length", "first_rank", "first_bin", "per_bin", "offset"])


def pack_pieces(pieces: DataFrame, capacity: int, keys: list[str], spread: int = 256) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``keys`` identify a piece.  ``pieces`` must be a stored table, as it is read
    more than once.  Pieces of one length are numbered in ``spread`` parts, so a
    length that very many pieces share is no single task.
    """
    part = F.pmod(F.xxhash64(*keys), F.lit(spread)).cast("int")
    pieces = pieces.withColumn("_part", part)
    parts = pieces.groupBy("length", "_part").agg(F.count("*").alias("_count"))
    parts = stored(parts, "piece-counts")
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("_count").alias("n")).collect()}
    runs = plan_bins(counts, capacity).sort_values(["length", "first_rank"])
    # One running number over all pieces: by length, then by number within the length.
    lengths = np.array(sorted(counts), dtype=np.int64)
    bases = np.concatenate([[0], np.cumsum([counts[n] for n in lengths.tolist()])[:-1]]).astype(np.int64) \
        if counts else np.zeros(0, np.int64)
    starts = bases[np.searchsorted(lengths, runs["length"])] + runs["first_rank"].to_numpy(np.int64)
    first_bin, per_bin, offsets = (runs[c].to_numpy(np.int64) for c in ("first_bin", "per_bin", "offset"))

    before = F.sum("_count").over(Window.partitionBy("length").orderBy("_part")) - F.col("_count")
    earlier = parts.select("length", "_part", before.alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*keys))
    ranked = (pieces.join(earlier, ["length", "_part"])
              .withColumn("_rank", F.col("_before") + within - 1)
              .select(*keys, *[c for c in pieces.columns if c not in (*keys, "_part")], "_rank"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            length = frame["length"].to_numpy(np.int64)
            number = bases[np.searchsorted(lengths, length)] + frame.pop("_rank").to_numpy(np.int64)
            run = np.searchsorted(starts, number, side="right") - 1
            nth = number - starts[run]
            frame["sequence_id"] = first_bin[run] + nth // per_bin[run]
            frame["offset"] = offsets[run] + nth % per_bin[run] * length
            yield frame

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "_rank")
    return ranked.mapInPandas(place, f"{schema}, sequence_id long, offset long")


class WordIds(dict):
    """Token ids of words between blanks as unsigned 32-bit numbers, worked out when first asked for.

    The vocabulary must be one that drops white space, knows no capitals, and parts
    letters from marks and words from each other.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = self.tokenizer.model
        self.character = {byte: char for char, byte in byte_characters().items()}

    def __missing__(self, word: str) -> bytes:
        small, parts = word.lower(), _MARKED_WORD.fullmatch(word)
        if parts and parts[1].isalpha():
            ids = self[parts[1]] + self[parts[2]]
        elif not _LATIN_WORD.fullmatch(small):
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif small != word:
            ids = self[small]
        else:
            # Nothing to normalise or to part, so only merging is left.
            as_bytes = word if word.isascii() else word.encode().decode("latin-1").translate(self.character)
            ids = array("I", [token.id for token in self.merges.tokenize(as_bytes)]).tobytes()
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The words of a worker process, which keeps them from task to task."""
    return WordIds(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                 with_ids: bool = False) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity``.

    Each document gets ``end_id`` after its last token; a null text counts as
    empty, so every row gives at least one piece.  Only documents longer than
    ``capacity`` are cut.  Returns one row per piece: ``PIECE_SCHEMA`` and, on
    request, the ids themselves.  The vocabulary must be one that ``WordIds`` takes.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
              ("length", pa.int64()), ("ids_crc32", pa.int64())]
    if with_ids:
        fields.append(("ids", pa.list_(pa.int32())))
    schema = pa.schema(fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(vocabulary.value)
        end = array("I", [end_id]).tobytes()
        for doc_ids, texts in text_slices(batches, _ENCODED_CHARS):
            if len(known) > _REMEMBERED_WORDS:
                known.clear()
            rows = []
            for doc_id, text in zip(doc_ids, texts):
                ids = b"".join(map(known.__getitem__, text.replace("\n", " ").split(" "))) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, np.int32)) if with_ids else row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        encode, PIECE_SCHEMA + (", ids array<int>" if with_ids else ""))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise whole documents and pack them: ``token_pieces`` with their places.

    An empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, end_id, with_ids), "token-pieces")
    return pack_pieces(pieces, capacity, ["doc_id", "piece"])
