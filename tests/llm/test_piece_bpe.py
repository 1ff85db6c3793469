"""SentencePiece encoding and decoding against the library that defines them."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tidepool.llm import piece_bpe

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def made_texts():
    """Made-up texts of letters that merge often, spaces, control strings and rare characters."""
    rng = random.Random(4)
    letters = "aeinrsthe  \t\n▁é漢🙂0 1.,'<s></s>\x00﻿�́ß"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 40))) for _ in range(3000)]
    return [None, "", " ", "   ", "<s>[INST] <unk><0x0A>", "a" * 50_000 + "é" * 5_000, "same", "same", *texts]


def test_texts_encode_and_decode_as_in_the_library(spark, library):
    texts = made_texts()
    table = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in piece_bpe.decode_ids(piece_bpe.encode_texts(table, MODEL), MODEL).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i].ids == library.encode(text or "")
        assert found[i].text == library.decode(found[i].ids) == (text or "").replace("▁", " ")
    assert piece_bpe.encode_texts(table.limit(0), MODEL).count() == 0


def test_any_ids_decode_as_in_the_library(spark, library):
    rng = random.Random(6)
    kinds = [0, 1, 2, 259, 28705]
    rows = [(i, [rng.choice([*kinds, rng.randint(3, 258), rng.randint(3, 258), rng.randint(259, 31_999)]) for _ in range(rng.randint(0, 7))])
            for i in range(3000)]
    found = piece_bpe.decode_ids(spark.createDataFrame([*rows, (-1, None)], "doc_id long, ids array<int>"), MODEL)
    text = {r.doc_id: r.text for r in found.collect()}
    assert text[-1] == "" and all(text[i] == library.decode(ids) for i, ids in rows)


def test_border_of_two_pieces_is_decided_from_their_own_merges():
    """Two pieces stay apart just when merging the joined text anew gives them back."""
    with open(MODEL, "rb") as f:
        pieces = piece_bpe.Pieces(f.read())

    def merged(text):
        parts = list(text)
        while pairs := [(-pieces.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in pieces.score]:
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    rng, known = random.Random(7), sorted(pieces.id_of)
    pairs = [(rng.choice(known), rng.choice(known)) for _ in range(3000)] + [(p[:i], p[i:]) for p in known[::200] for i in range(1, len(p))]
    assert {pair: pieces.fits(*pair) for pair in pairs} == {pair: merged("".join(pair)) == list(pair) for pair in pairs}
    # What a piece merges through is found once, not for each neighbour.
    assert len(pieces._stages) <= len({piece for pair in pairs for piece in pair})
