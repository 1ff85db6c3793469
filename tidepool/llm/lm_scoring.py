"""Score texts with a bigram model learned from the same corpus.

The model is a weighted automaton.  Each word is a state with an arc for every word
seen after it and a failure arc, taken at a price, to the state without context,
which has an arc for every word.  One pass from left to right carries the state and
adds up log probabilities.

The model grows with the corpus, so no machine holds all of it.  Texts are stored in
chunks of numbered words; each chunk asks for the counts of its own distinct words
and word pairs, which tasks add up by ranges of hashes, and scores its texts with the
part of the automaton that those make up.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import stored
from tidepool.llm.words import hashed_texts, mixed

CHUNK_WORDS = 1_500_000
RANGE_KEYS = 4_000_000
CLASSES = 65
END = mixed(np.array([1], np.uint64))[0]

CHUNK_SCHEMA = "chunk long, doc_ids array<bigint>, held_out array<boolean>, ends array<int>, words binary, tokens binary"
ASK_SCHEMA = "chunk long, part int, keys binary, counts binary, classes binary"
ANSWER_SCHEMA = "chunk long, pairs boolean, part int, totals binary, stats array<bigint>, contexts array<bigint>"


def packed(values: np.ndarray) -> bytes:
    """The numbers byte by byte, all lowest bytes first, as far as any has more than zeros.

    The first byte says how many bytes each number has.
    """
    used = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([used]) + values.view(np.uint8).reshape(len(values), values.itemsize)[:, :used].T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``packed`` wrote."""
    used = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((used.shape[1], np.dtype(kind).itemsize), np.uint8)
    values[:, :data[0]] = used.T
    return values.view(kind).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    """The sorted keys that ``packed_keys`` wrote."""
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def numbered_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Documents in chunks: distinct word hashes, and texts as numbers of them."""
    schema = pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                        ("ends", pa.list_(pa.int32())), ("words", pa.binary()), ("tokens", pa.binary())])

    def chunk(ids: list, tokens: list[np.ndarray], ends: list[np.ndarray]) -> pa.RecordBatch:
        starts = np.cumsum([0] + [len(t) for t in tokens[:-1]])
        words, numbers = np.unique(np.concatenate(tokens), return_inverse=True)
        row = (uuid.uuid4().int >> 65, [i >> 1 for i in ids], [bool(i & 1) for i in ids],
               np.concatenate([e + s for e, s in zip(ends, starts)]), packed_keys(words), packed(numbers.astype(np.uint32)))
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, tokens, ends, size = [], [], [], 0
        for some, hashes, stops in hashed_texts(batches):
            ids += some
            tokens.append(np.insert(hashes, stops, END))
            ends.append(stops + np.arange(1, len(stops) + 1))
            size += len(tokens[-1])
            if size >= CHUNK_WORDS:
                yield chunk(ids, tokens, ends)
                ids, tokens, ends, size = [], [], [], 0
        if ids:
            yield chunk(ids, tokens, ends)

    # The lowest bit of the id carries the fold through the hashing.
    key = F.shiftleft("doc_id", 1).bitwiseOR(F.coalesce(held_out, F.lit(False)).cast("long"))
    return docs.select(key.alias("doc_id"), "text").mapInArrow(number, CHUNK_SCHEMA)


class Chunk:
    """A chunk's words, tokens and word pairs."""

    def __init__(self, row: dict):
        self.doc_ids, self.held_out = np.array(row["doc_ids"], np.int64), np.array(row["held_out"], bool)
        self.ends = np.array(row["ends"], np.int64)
        self.words, self.tokens = unpacked_keys(row["words"]), unpacked(row["tokens"], np.uint32)
        self.learn = np.repeat(~self.held_out, np.diff(self.ends, prepend=0))

    def word_counts(self) -> np.ndarray:
        """How often each word occurs in texts to learn from."""
        return np.bincount(self.tokens[self.learn], minlength=len(self.words))

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens that follow another; distinct pairs, and the pair of each such token."""
        inside = np.ones(len(self.tokens), bool)
        inside[np.concatenate([[0], self.ends[:-1]])] = False
        second = np.flatnonzero(inside)
        words = self.words[self.tokens]
        keys = mixed(words[second - 1] * np.uint64(0x9E3779B97F4A7C15) + words[second])
        return second, *np.unique(keys, return_inverse=True)


def frequency_class(counts: np.ndarray) -> np.ndarray:
    """The number of binary digits of each count."""
    return np.frexp(counts.astype(float))[1].astype(np.uint8)


def joined_totals(answers: pa.Table) -> np.ndarray:
    """The corpus-wide counts of all of a chunk's keys, in their order."""
    rows = sorted(answers.select(["part", "totals"]).to_pylist(), key=lambda r: r["part"])
    return np.concatenate([unpacked(r["totals"], np.int64) for r in rows])


def _total_counts(chunks: DataFrame, parts: int, words: DataFrame | None = None) -> DataFrame:
    """For each chunk, the corpus-wide counts of its words or, given those as ``words``, its pairs.

    ``totals`` follow the order of the chunk's distinct keys.  One row of each part
    also has ``stats``: of words how many distinct ones occur, how many once and
    twice, and how many tokens there are; of pairs how many occur once by the class
    of their first word.  With words it has ``contexts`` too, the tokens of each class
    that another can follow.
    """
    pairs = words is not None
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    asks = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()),
                      ("classes", pa.binary())])
    answers = pa.schema([("chunk", pa.int64()), ("pairs", pa.bool_()), ("part", pa.int32()), ("totals", pa.binary()),
                         *((c, pa.list_(pa.int64())) for c in ("stats", "contexts"))])

    def by_part(chunk: int, keys: np.ndarray, counts: np.ndarray, classes: np.ndarray) -> list[pa.Array]:
        cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
        rows = [(chunk, part, packed_keys(keys[a:b]), packed(counts[a:b].astype(np.uint32)), classes[a:b].tobytes())
                for part, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        return [pa.array(c, f.type) for c, f in zip(zip(*rows), asks)]

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                chunk = Chunk(row)
                columns = by_part(row["chunk"], chunk.words, chunk.word_counts(), np.zeros(len(chunk.words), np.uint8))
                yield pa.RecordBatch.from_arrays(columns, schema=asks)

    def ask_pairs(numbered: pa.Table, totals: pa.Table) -> pa.Table:
        row = numbered.to_pylist()[0]
        chunk = Chunk(row)
        second, keys, number = chunk.pairs()
        counts = np.bincount(number[chunk.learn[second]], minlength=len(keys))
        classes = np.zeros(len(keys), np.uint8)
        classes[number] = frequency_class(joined_totals(totals))[chunk.tokens[second - 1]]
        return pa.Table.from_arrays(by_part(row["chunk"], keys, counts, classes), schema=asks)

    def add_up(table: pa.Table) -> pa.Table:
        asked = [unpacked_keys(k.as_py()) for k in table["keys"]]
        ends = np.cumsum([len(k) for k in asked])
        asked = np.concatenate(asked)
        keys, number = np.unique(asked, return_inverse=True)
        del asked
        totals = np.zeros(len(keys), np.int64)
        for counts, some in zip(table["counts"], np.split(number, ends[:-1])):
            # No chunk asks for a key twice.
            totals[some] += unpacked(counts.as_py(), np.uint32)
        contexts = np.zeros(CLASSES, np.int64)
        if pairs:
            classes = np.zeros(len(keys), np.uint8)
            classes[number] = np.frombuffer(b"".join(table["classes"].to_pylist()), np.uint8)
            stats = np.bincount(classes[totals == 1], minlength=CLASSES)
        else:
            stats = np.array([(totals > 0).sum(), (totals == 1).sum(), (totals == 2).sum(), totals.sum()])
            np.add.at(contexts, frequency_class(totals), totals * (keys != END))
        rows = len(ends)
        empty = [None] * (rows - 1)
        columns = [table["chunk"].to_pylist(), [pairs] * rows, table["part"].to_pylist(),
                   [packed(totals[some]) for some in np.split(number, ends[:-1])], [stats, *empty], [contexts, *empty]]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, answers)], schema=answers)

    if pairs:
        known = words.select("chunk", "part", "totals").groupBy("chunk")
        asked = chunks.groupBy("chunk").cogroup(known).applyInArrow(ask_pairs, ASK_SCHEMA)
    else:
        asked = chunks.mapInArrow(ask_words, ASK_SCHEMA)
    return stored(asked.groupBy("part").applyInArrow(add_up, ANSWER_SCHEMA), "n-gram-counts")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every whole text under a bigram model of those not held out.

    Tokens are the words of ``words`` and one end per text; a null text has only the
    end.  Returns doc_id, held_out, n_tokens, n_known (tokens that the model has
    learned), train_tokens, base_score and score.  ``base_score`` sums the tokens'
    add-one unigram probabilities.  Words never learned share one probability, in
    both.  With nothing to learn from, every text scores 0.  ``held_out`` counts as
    false where it is null; other columns of ``docs`` are ignored.
    """
    result = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
              "base_score double, score double")
    chunks = stored(numbered_texts(docs, held_out), "numbered-texts")
    tokens = chunks.agg(F.sum(F.element_at("ends", -1).cast("long"))).first()[0]
    if not tokens:
        return docs.sparkSession.createDataFrame([], result)
    parts = max(32, tokens // RANGE_KEYS)

    words = _total_counts(chunks, parts)
    found = words.where("stats IS NOT NULL").select("stats", "contexts").collect()
    distinct, once, twice, total = np.sum([r.stats for r in found], axis=0).tolist()
    context = np.sum([r.contexts for r in found], axis=0)
    pairs = _total_counts(chunks, parts, words)

    # A class's price of failing is the share of its pairs that occur only once:
    # so often does a pair turn up that wasn't seen before.
    single = np.sum([r[0] for r in pairs.where("stats IS NOT NULL").select("stats").collect()], axis=0)
    failing = np.minimum((single + 1) / (context + 2), 1)
    discount = once / (once + 2 * twice) if once and twice else 0.5

    def score(numbered: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(numbered.to_pylist()[0])
        of_pairs = answers["pairs"]
        count, pair_count = joined_totals(answers.filter(pc.invert(of_pairs))), joined_totals(answers.filter(of_pairs))
        if total:
            base = np.log10((count + 1) / (total + distinct + 1))
            alone = np.where(count > 0, count - discount, discount * distinct) / total
        else:
            base, alone = np.zeros(len(count)), np.ones(len(count))
        weight = np.log10(alone)[chunk.tokens]
        # The state that a token is read in is the word before it, if that was learned.
        second, _, pair = chunk.pairs()
        before = chunk.tokens[second - 1]
        second, pair, before = (x[count[before] > 0] for x in (second, pair, before))
        price = failing[frequency_class(count)][before]
        weight[second] = np.log10((1 - price) * pair_count[pair] / count[before] + price * alone[chunk.tokens[second]])

        starts = np.concatenate([[0], chunk.ends[:-1]])
        per_text = lambda values: np.add.reduceat(values, starts)
        return pa.table({
            "doc_id": chunk.doc_ids, "held_out": chunk.held_out, "n_tokens": chunk.ends - starts,
            "n_known": per_text((count > 0)[chunk.tokens].astype(np.int64)),
            "train_tokens": np.full(len(starts), total), "base_score": per_text(base[chunk.tokens]), "score": per_text(weight)})

    answers = words.union(pairs).select("chunk", "pairs", "part", "totals")
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, result)
