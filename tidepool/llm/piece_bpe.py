"""SentencePiece BPE encoding and decoding of whole texts.

Each word is covered from left to right by the longest pieces that an Aho-Corasick
automaton finds.  Two neighbours may stand together only if merging their joined text
anew gives them back; otherwise a shorter piece is tried, and where none is left the
search steps back and marks the place as failed, so that it is left only once.
Neighbours that all fit are exactly what merging the whole word would give.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from math import inf

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tidepool.llm.texts import text_slices

SPACE = "▁"

_REMEMBERED = 250_000
_ENCODED_CHARS = 1_000_000
_DECODED_ROWS = 500

# Each byte of a broken character becomes a replacement character of its own.
codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class Pieces:
    """Pieces and scores of a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        read = SentencePieceProcessor(model_proto=model)
        if read.normalize(" ﬁ  A ") != f"{SPACE * 2}ﬁ{SPACE * 2}A{SPACE}":
            raise ValueError("only models that keep texts as they are, but for a leading space, can be used")
        numbers = range(read.get_piece_size())
        text = [read.id_to_piece(i) for i in numbers]
        apart = {i for i in numbers if read.is_control(i) or read.is_unknown(i)}
        self.bytes_of = {i: bytes([int(text[i][3:-1], 16)]) for i in numbers if read.is_byte(i)}
        self.byte_id = {value[0]: i for i, value in self.bytes_of.items()}
        self.id_of = {text[i]: i for i in numbers if i not in apart and i not in self.bytes_of}
        self.score = {piece: read.get_score(i) for piece, i in self.id_of.items()}
        self.unknown = read.unk_id()
        self.shown = {i: piece.replace(SPACE, " ") for piece, i in self.id_of.items()}
        self.shown |= {i: " ⁇ " if i == self.unknown else "" for i in apart}
        self.automaton = ahocorasick.Automaton()
        for piece in self.id_of:
            self.automaton.add_word(piece[::-1], piece)
        self.automaton.make_automaton()
        # Where no piece goes on with a space after other characters, nothing merges across such a place.
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in self.id_of)
        self.words = regex.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self._shorter: dict[str, str | None] = {}
        self._fits: dict[tuple[str, str], bool] = {}
        self._stages: dict[str, list[tuple[str, str, float]] | None] = {}
        self.known: dict[str, list[int]] = {}

    def stages(self, text: str) -> list[tuple[str, str, float]] | None:
        """First part, last part and score of the next merge, from characters to the whole of ``text``.

        Neighbours merge best score first and leftmost among equals.  None if that
        doesn't give the whole text.
        """
        if text not in self._stages:
            parts, found = list(text), []
            while True:
                pairs = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
                cost, at = min(pairs, default=(inf, 0))
                found.append((parts[0], parts[-1], -cost))
                if not pairs:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self._stages[text] = found if len(parts) == 1 else None
        return self._stages[text]

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two pieces gives them back; ``left`` may be empty."""
        found = self._fits.get((left, right))
        if found is None:
            found = self._fits[left, right] = self._stay_apart(left, right)
        return found

    def _stay_apart(self, left: str, right: str) -> bool:
        """Both sides merge by themselves until a merge across their border comes first."""
        ours, theirs = self.stages(left) if left else [], self.stages(right)
        if not left or ours is None or theirs is None:
            return ours is not None and theirs is not None
        i = j = 0
        while True:
            _, end, next_left = ours[i]
            start, _, next_right = theirs[j]
            across = self.score.get(end + start, -inf)
            if across > next_left and across >= next_right:
                return False
            if next_left == next_right == -inf:
                return True
            if next_left >= next_right:
                i += 1
            else:
                j += 1

    def shorter(self, piece: str) -> str | None:
        """The next shorter piece that ``piece`` begins with; at least its first character."""
        if piece not in self._shorter:
            starts = (piece[:end] for end in range(len(piece) - 1, 0, -1))
            self._shorter[piece] = next((s for s in starts if s in self.id_of or len(s) == 1), None)
        return self._shorter[piece]

    def split(self, word: str) -> list[str]:
        """The pieces that merging the whole word gives; unknown characters stand alone."""
        # The automaton reads backwards and tells the longest piece that begins at a place first.
        backwards = word[::-1]
        longest: list[str] = list(backwards)
        told = -1
        for end, piece in self.automaton.iter(backwards):
            if end != told:
                longest[end] = piece
                told = end
        longest.reverse()
        failed = bytearray(len(word) + 1)
        known_fits, known_shorter = self._fits.get, self._shorter.get
        found, at, last, piece = [], 0, "", longest[0]
        while True:
            end = at + len(piece)
            if not failed[end]:
                fits = known_fits((last, piece))
                if self.fits(last, piece) if fits is None else fits:
                    found.append(piece)
                    if end == len(word):
                        return found
                    at, last, piece = end, piece, longest[end]
                    continue
            piece = known_shorter(piece) or self.shorter(piece)
            while piece is None:
                failed[at] = 1
                at -= len(last)
                piece = self.shorter(found.pop())
                last = found[-1] if found else ""

    def learn(self, words: set[str]) -> dict[str, list[int]]:
        """Ids by word for at least these words; they are remembered for later calls."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        if len(self._fits) > _REMEMBERED:
            self._fits.clear()
        for word in words.difference(self.known):
            ids: list[int] = []
            for piece in self.split(word):
                if piece in self.id_of:
                    ids.append(self.id_of[piece])
                elif self.byte_id:
                    ids.extend(self.byte_id[b] for b in piece.encode())
                elif not ids or ids[-1] != self.unknown:
                    ids.append(self.unknown)
            self.known[word] = ids
        return self.known

    def decode(self, ids: list[int]) -> str:
        """The text of some ids without the space that encoding puts first."""
        parts = []
        for is_byte, run in groupby(ids, self.bytes_of.__contains__):
            if is_byte:
                parts.append(b"".join(self.bytes_of[i] for i in run).decode("utf-8", "each-byte"))
                continue
            parts.extend(map(self.shown.__getitem__, run))
        first = next((i for i, part in enumerate(parts) if part), None)
        if first is not None and ids and self.shown.get(ids[first], "").startswith(" ") and ids[first] != self.unknown:
            parts[first] = parts[first][1:]
        return "".join(parts)


@lru_cache(maxsize=1)
def shared_pieces(model: bytes) -> Pieces:
    """The pieces of a worker process, which keeps them from task to task."""
    return Pieces(model)


def _read(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and the piece ids of each whole text, ``ids``, without begin or end.

    A null or empty text has no ids.  Characters outside the vocabulary become their
    bytes.  Repeated rows are all encoded; other columns of ``docs`` are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(_read(model_file))
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared_pieces(model.value)
        for doc_ids, texts in text_slices(batches, _ENCODED_CHARS):
            split = [pieces.words(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
            known = pieces.learn(set().union(*split))
            rows = [list(chain.from_iterable([known[w] for w in words])) for words in split]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(rows, schema.field(1).type)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` its ids stand for; null ids count as empty."""
    model = encoded.sparkSession.sparkContext.broadcast(_read(model_file))
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("text", pa.string())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared_pieces(model.value)
        for whole in batches:
            for at in range(0, whole.num_rows, _DECODED_ROWS):
                batch = whole.slice(at, _DECODED_ROWS)
                texts = [pieces.decode(ids.values.to_numpy().tolist()) if ids.is_valid else "" for ids in batch.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(texts, pa.string())], schema=schema)

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
