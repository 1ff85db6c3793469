"""Byte-level BPE encoding and decoding of whole texts.

The encoding of a word is found from its prefixes: a prefix ends in the one token
that fits the encoding of what stands before it.  Distinct words are walked as a
trie, depth first, so the last token of a shared prefix is worked out only once.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidepool.llm.texts import text_slices

# How byte-level vocabularies cut text into words, contractions first.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

_REMEMBERED_WORDS = 1_000_000
_ENCODED_CHARS = 1_000_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Bytes that print in Latin-1 stand for themselves, the others for the
    characters from code point 256 on.
    """
    printing = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of a byte-level BPE file."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        as_byte = byte_characters()
        to_bytes = lambda token: bytes(as_byte[c] for c in token)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        ids = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.text_of = {i: to_bytes(t) for t, i in ids.items() if t not in self.special}
        self.text_of |= {i: t.encode() for t, i in self.special.items()}
        self.merge_rank: dict[tuple[int, int], int] = {}
        # How each token is made: the rank of its merge and the two tokens merged.
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = ids[left], ids[right]
            self.merge_rank.setdefault(pair, rank)
            self.made.setdefault(ids[left + right], (rank, *pair))
        # Only single bytes and merged tokens can come out of merging.
        self.id_of = {self.text_of[i]: i for i in ids.values()
                      if i in self.made or len(self.text_of.get(i, b"")) == 1}
        self.longest = max(map(len, self.id_of))
        self._fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, list[int]] = {}

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined text is encoded.

        Undo their merges, latest first, and see whether the tokens that met at
        the border would have merged before either was used up.  Equal merges run
        from left to right, so the right token's one is undone first.
        """
        known = self._fits.get((left, right))
        if known is not None:
            return known
        a, b, a_used, b_used = left, right, float("inf"), float("inf")
        apart = True
        while True:
            rank = self.merge_rank.get((a, b))
            if rank is not None and rank < a_used and rank <= b_used:
                apart = False
                break
            a_made, b_made = self.made.get(a), self.made.get(b)
            if a_made is None and b_made is None:
                break
            if b_made is None or a_made is not None and a_made[0] > b_made[0]:
                a_used, a = a_made[0], a_made[2]
            else:
                b_used, b = b_made[0], b_made[1]
        self._fits[left, right] = apart
        return apart

    def learn(self, words: set[str]) -> dict[str, list[int]]:
        """Token ids by word for at least these words; they are remembered for later calls."""
        if len(self.known) > _REMEMBERED_WORDS:
            self.known.clear()
            self._fits.clear()
        if not self.known:
            self.known.update({s: [i] for s, i in self.special.items()})
        for word, ids in self.encode_words(w.encode() for w in words.difference(self.known)):
            self.known[word.decode()] = ids
        return self.known

    def last_token(self, word: bytes, end: int, last: list[int]) -> int:
        """The last token of ``word[:end]``, given those of all shorter prefixes."""
        for start in range(max(0, end - self.longest), end):
            token = self.id_of.get(word[start:end])
            if token is not None and (start == 0 or self.fits(last[start], token)):
                return token
        raise ValueError("the vocabulary lacks a single byte")

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each distinct word with its token ids.

        Sorted words are the leaves of their trie in depth-first order: ``last``
        holds the states on the path to the current word, and those of the prefix
        shared with the word before stay.
        """
        last, before = [0], b""
        for word in sorted(set(words)):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                last.append(self.last_token(word, end, last))
            ids, at = [], len(word)
            while at:
                ids.append(last[at])
                at -= len(self.text_of[last[at]])
            yield word, ids[::-1]
            before = word


@lru_cache(maxsize=1)
def shared_vocabulary(definition: str) -> Vocabulary:
    """The vocabulary of a worker process, which keeps it from task to task."""
    return Vocabulary(definition)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and the token ids of each whole text, ``ids``.

    A null text counts as empty and has no tokens.  Strings of special tokens in
    a text become those tokens.  Other columns of ``docs`` are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared_vocabulary(definition.value)
        find = regex.compile(WORD_PATTERN).findall
        cut = regex.compile("|".join(f"({regex.escape(s)})" for s in vocabulary.special)) if vocabulary.special else None

        def words_of(text: str) -> list[str]:
            if cut is None or not cut.search(text):
                return find(text)
            parts = [p for p in cut.split(text) if p]
            return list(chain.from_iterable([p] if p in vocabulary.special else find(p) for p in parts))

        for doc_ids, texts in text_slices(batches, _ENCODED_CHARS):
            split = [words_of(text) for text in texts]
            known = vocabulary.learn(set().union(*split))
            rows = [list(chain.from_iterable([known[w] for w in words])) for words in split]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(rows, schema.field(1).type)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` its ids stand for, special tokens included.

    Null ids count as empty.  Bytes that form no character decode to U+FFFD.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = encoded.sparkSession.sparkContext.broadcast(f.read())
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("text", pa.string())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = shared_vocabulary(definition.value).text_of
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [b"".join([text_of[i] for i in ids.values.to_numpy().tolist()]).decode("utf-8", "replace")
                         if ids.is_valid else "" for ids in batch.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(texts, pa.string())], schema=schema)

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
