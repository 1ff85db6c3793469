"""Small tables with odd rows against brute force, round trips and held-out labels.

All texts, conversations and pages here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm import bpe, chat, components, language, line_dedup, lm_scoring, packing, similar_texts, warc
from tidepool.llm.jobs import tokenizer_file

DOCS = "doc_id long, text string, length string, word string"


def docs_of(spark, texts):
    """Documents with two columns whose names clash with those that operators use."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def invented_texts(seed=1, count=60):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéñß") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 150))) for _ in range(count)]
    for text in texts[:15]:
        changed = text.split(" ")
        changed[rng.randrange(len(changed))] = "other"
        texts.append(" ".join(changed))
    return [*texts, texts[0], texts[0].upper(), None, "", "  \n ", "one", "One", "two words", "é" * 30_000, "word " * 20_000]


def test_bpe_equals_library_and_decodes(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    texts = [*invented_texts(), "a\x1cb\x85 c　 \n\n d", "it's 12 o'clock <|endoftext|> now", "🎉🎉 中文 =====", "'s's  "]
    reference = Tokenizer.from_file(path)
    rows = bpe.decode_ids(bpe.encode_texts(docs_of(spark, texts), path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = reference.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.text == reference.decode(expected, skip_special_tokens=False)
    assert bpe.encode_texts(docs_of(spark, []), path).count() == 0


def first_fit(lengths, capacity):
    """Bins that first-fit decreasing needs."""
    room = []
    for length in sorted(lengths, reverse=True):
        fitting = next((i for i, left in enumerate(room) if left >= length), None)
        if fitting is None:
            room.append(capacity - length)
        else:
            room[fitting] -= length
    return len(room)


def test_packing_keeps_every_token_in_full_sequences(spark):
    path = tokenizer_file("word_bpe_49k.json")
    texts = [*invented_texts(), "It's DONE. a.b, <|endoftext|> É. É, ", "Σίσυφος. ΣΑΣ"]
    reference = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs_of(spark, texts), path, capacity=512, with_ids=True).collect()
    ids, sequences = {}, {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(ids.get(row.doc_id, [])) == 512 * row.piece
        assert row.length == len(row.ids) and row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        ids.setdefault(row.doc_id, []).extend(row.ids)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for i, text in enumerate(texts):
        assert ids[i] == reference.encode(text or "", add_special_tokens=False).ids + [1]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= first_fit([r.length for r in rows], 512)
    assert packing.pack_documents(docs_of(spark, []), path).count() == 0


def test_word_ids_equal_library():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    known, library = packing.WordIds(definition), Tokenizer.from_str(definition)
    # Made-up words with capitals, marks, contractions, control strings and characters that change when normalised.
    words = ("", "Naïve***", "ÉTÉ,", "don't", "it's.", "'S", "a<|endoftext|>", "İx", "ẞa", "\u212b", "\u212a", "x²", "a_b",
             "\u1100\u1161", "e\u0301a", "a\u0338", "=\u0338", "ΑΣ", "ŉa", "Ǆ", "12a", "१२", "a\tb", "Ⅷ.", "µm,", "ªº")
    for word in words:
        assert np.frombuffer(known[word], np.uint32).tolist() == library.encode(word, add_special_tokens=False).ids, word


def test_plan_uses_every_length_and_fills_bins():
    rng = random.Random(3)
    counts = {length: rng.randint(1, 40) for length in rng.sample(range(1, 101), 60)}
    plan = packing.plan_bins(counts, 100)
    assert plan.first_bin.max() + 1 <= first_fit([k for k, n in counts.items() for _ in range(n)], 100)
    assert packing.fullest_combination({60: 1, 30: 3, 25: 1, 15: 1}, 100) == {60: 1, 25: 1, 15: 1}


def test_languages_are_told_apart(spark):
    said = {"aa": "lo mi sa tu re", "bb": "krz wsz prt glk dmn"}
    rng = random.Random(5)
    labelled = [(" ".join(rng.choice(said[lang].split()) for _ in range(20)), lang) for lang in said for _ in range(20)]
    rows = [(i, *row) for i, row in enumerate([*labelled, (None, "aa"), ("lo", None)])]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["lo sa tu", "wsz krz glk", "wszkrz", "misalo", None, "", "12 ² !", "lo " * 50_000]
    found = {r.doc_id: r for r in language.identify_languages(docs_of(spark, texts), model).collect()}
    assert [found[i].lang_pred for i in range(8)] == ["aa", "bb", "bb", "aa", "und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language.fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert language.identify_languages(docs_of(spark, ["lo"]), nothing).first().lang_pred == "und"


def test_languages_are_learned_from_many_copies_of_few_texts(spark):
    rows = [(i, "lo mi sa" if i % 2 else "krz wsz prt", "aa" if i % 2 else "bb") for i in range(1000)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_documents=50)
    found = language.identify_languages(docs_of(spark, ["sa mi", "prt krz"]), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {0: "aa", 1: "bb"}


def test_similar_documents_equal_brute_force(spark):
    texts = invented_texts()
    sets, component = {}, {i: i for i in range(len(texts))}
    for i, text in enumerate(texts):
        words = words_of(text)
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    def find(x):
        return x if component[x] == x else find(component[x])
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                component[max(a, b)] = min(a, b)
    rows = similar_texts.similar_documents(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), find(i)) for i in sets}
    assert similar_texts.similar_documents(docs_of(spark, [])).count() == 0


def test_shared_passage_counts_once(spark, monkeypatch):
    """However long a passage is, its shingles meet in one row per document that has it."""
    passage = " ".join(f"shared{i}" for i in range(200))
    rows = [(d, " ".join(f"own{d}x{i}" for i in range(40)) + " " + passage) for d in range(4)]
    tables, store = {}, similar_texts.stored
    monkeypatch.setattr(similar_texts, "stored", lambda df, name: tables.setdefault(name, store(df, name)))
    found = similar_texts.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(d, d) for d in range(4)}
    assert tables["passage-groups"].count() == 4


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (300, 200), (200, 300)]
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {
        **{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(50)}, 200: 200, 300: 200}


def test_repeated_lines_go_but_for_the_first(spark):
    passage = "\n".join(" ".join(f"w{i}{k}" for k in range(20)) for i in range(5))
    texts = [f"own start\n{passage}\nown end", f"{passage}", f"a\n{passage}\nb\n{passage}", "own start\nown end", None, "",
             "\n".join(["again and again"] * 30), f"{passage[:100]}"]
    rows = {r.doc_id: r for r in line_dedup.delete_repeated_lines(docs_of(spark, texts)).collect()}
    assert [rows[i].text for i in range(8)] == [
        texts[0], "", "a\nb", texts[3], None, "", "again and again", texts[7]]
    assert [rows[i].deleted for i in range(8)] == [0, 5, 10, 0, 0, 0, 29, 0]
    assert rows[0].word == "y"
    assert line_dedup.delete_repeated_lines(docs_of(spark, [])).count() == 0


def test_passage_goes_though_an_earlier_document_has_part_of_it(spark):
    a, b, c, d, e, x = (" ".join(f"{name}{k}" for k in range(11)) for name in "abcdex")
    texts = ["\n".join(lines) for lines in ([a, b, c, d, x], [a, b, c, d, e], [a, b, c, d, e])]
    rows = {r.doc_id: r for r in line_dedup.delete_repeated_lines(docs_of(spark, texts)).collect()}
    assert [(rows[i].text, rows[i].deleted) for i in range(3)] == [(texts[0], 0), (texts[1], 0), ("", 5)]


def test_deleted_lines_equal_brute_force(spark):
    rng = random.Random(11)
    passages = [[" ".join(rng.choice("abc") for _ in range(rng.choice([0, 0, 1, 3, 8]))) for _ in range(12)] for _ in range(6)]
    texts = []
    for _ in range(60):
        lines = [line for _ in range(rng.randint(1, 3)) for line in rng.choice(passages)[rng.randint(0, 4):rng.randint(6, 12)]]
        lines[rng.randrange(len(lines))] = rng.choice(["", "a", "b c"])
        texts.append("\n".join(lines))
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if sum(len(line.split()) for line in run) >= 12:
                    if run in seen:
                        gone.update(range(start, end))
                    seen.add(run)
        expected[i] = ("\n".join(line for k, line in enumerate(lines) if k not in gone), len(gone))
    rows = line_dedup.delete_repeated_lines(docs_of(spark, texts), min_words=12).collect()
    assert {r.doc_id: (r.text, r.deleted) for r in rows} == expected
    assert 0 < sum(n for _, n in expected.values()) < sum(text.count("\n") + 1 for text in texts)


def test_scores_add_up(spark):
    texts = invented_texts()
    held = {i for i in range(len(texts)) if i % 5 == 0}
    rows = {r.doc_id: r for r in lm_scoring.score_texts(docs_of(spark, texts), F.col("doc_id") % 5 == 0).collect()}
    tokens = {i: [*words_of(t), None] for i, t in enumerate(texts)}
    counts = {}
    for i in tokens.keys() - held:
        for token in tokens[i]:
            counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    for i, row in rows.items():
        assert (row.n_tokens, row.train_tokens, row.held_out) == (len(tokens[i]), total, i in held)
        assert row.n_known == sum(t in counts for t in tokens[i])
        assert row.base_score == pytest.approx(sum(np.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in tokens[i]))
        assert np.isfinite(row.score) and row.score <= 0
    assert lm_scoring.score_texts(docs_of(spark, []), F.lit(True)).count() == 0
    assert lm_scoring.score_texts(docs_of(spark, ["a b"]), F.lit(True)).first().score == 0


@pytest.mark.parametrize("rare", [0, 110_000])
def test_pairs_are_weighed_by_class_of_context(spark, rare):
    # However many words there are, those that occur once are a class of their own.
    texts = ["a b a c a b", "b a", "c c a b", "b", " ".join(["d e f f", *(f"w{i} w{i // 2}" for i in range(rare))]),
             "a b", "a new b", "new", "e d a w109999 a", ""]
    rows = lm_scoring.score_texts(docs_of(spark, texts), F.col("doc_id") >= 5).collect()
    tokens = [[*text.split(), None] for text in texts]
    words = Counter(t for said in tokens[:5] for t in said)
    pairs = Counter(p for said in tokens[:5] for p in zip(said, said[1:]))
    total, sizes = sum(words.values()), Counter(words.values())
    discount = sizes[1] / (sizes[1] + 2 * sizes[2])
    kind = {w: n.bit_length() for w, n in words.items()}
    single, seen = Counter(kind[a] for (a, _), n in pairs.items() if n == 1), Counter()
    for word, n in words.items():
        seen[kind[word]] += n * (word is not None)

    def alone(word):
        return (words[word] - discount if word in words else discount * len(words)) / total

    def after(context, word):
        if context not in words:
            return alone(word)
        price = min(1, (single[kind[context]] + 1) / (seen[kind[context]] + 2))
        return (1 - price) * pairs[context, word] / words[context] + price * alone(word)

    assert sum(after("a", w) for w in [*words, "new"]) == pytest.approx(1)
    for row in rows:
        said = tokens[row.doc_id]
        expected = np.log10(alone(said[0])) + sum(np.log10(after(a, b)) for a, b in zip(said, said[1:]))
        assert row.score == pytest.approx(expected)


@pytest.mark.parametrize("budget", [40, 100, 2000])
def test_conversations_read_back(spark, budget):
    rng = random.Random(7)
    tricky = ["<|end|>", "<\\|x", "<|turn|>user<|text|>", "</s>[INST] ok [/INST]", "", None, "a<", "|b", "\\", "$1", "x" * 900, "é\n"]
    turns = [(c, t, "system" if t == 0 and c % 2 else ("user", "assistant")[t % 2], rng.choice(tricky) if t else "be kind")
             for c in range(6) for t in range(25)]
    turns += [(9, None, None, "no number"), (9, 1, "assistant", "same"), (9, 1, "assistant", "same"), (9, 600, "assistant", "far")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("size", F.lit("x"))
    windows = chat.read_windows(chat.format_conversations(table, budget=budget, history=budget // 5)).collect()
    for conversation in {t[0] for t in turns}:
        own = sorted((w for w in windows if w.conv_id == conversation), key=lambda w: w.tokens_before)
        said = sorted(((t[1] if t[1] is not None else -1, t[2] or "", t[3] or "") for t in turns if t[0] == conversation))
        assert [(t.role, t.text) for w in own for t in w.turns] == [t[1:] for t in said]
        assert [t for w in own for t in w.targets] == [t[2] for t in said if t[1] == "assistant"]
        if budget == 100 and conversation in (1, 3, 5):
            assert len(own) > 1 and all(w.text.startswith("<|turn|>system<|text|>be kind<|end|>") for w in own)
            assert any(w.repeated > 1 for w in own)
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_long_system_turn_is_in_every_window(spark):
    # Made-up turns.
    rule = "be kind " * 60
    turns = [(1, 0, "system", rule)] + [(1, t, ("assistant", "user")[t % 2], f"said {t}") for t in range(1, 40)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.read_windows(chat.format_conversations(table, budget=100, history=20)).orderBy("tokens_before").collect()
    assert 2 < len(windows) < 30
    assert all(w.text.startswith(f"<|turn|>system<|text|>{rule}<|end|>") for w in windows)
    assert [(t.role, t.text) for w in windows for t in w.turns] == [t[2:] for t in turns]
    assert [t for w in windows for t in w.targets] == [t[3] for t in turns if t[2] == "assistant"]


def test_archives_read_back(spark, scratch):
    pages = [(5, "http://a/é b", "<p>x</p>"), (3, None, "<p>x</p>"), (4, "u\r\nWARC-Type: fake", "\r\n\r\nWARC/1.1\r\n"),
             (8, "u", None), (9, "u", ""), (10, "u", "é" * 100_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("path", F.lit("x"))
    archives = warc.write_archives(table, f"{scratch}/written")
    index = warc.normalise_archives(archives, f"{scratch}/normalised")
    rows = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {5: 3, 3: None, 4: None, 8: None, 9: 8, 10: None}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(payload), warc.payload_digest(payload))
        assert rows[page_id].payload == (payload if rows[page_id].refers_to is None else None)
    for path in {r.path for r in index.collect()}:
        assert os.path.getsize(f"{path}.idx") > 0
    assert warc.read_records(warc.normalise_archives(warc.write_archives(table.limit(0), f"{scratch}/a"), f"{scratch}/b")).count() == 0
