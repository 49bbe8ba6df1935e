"""Operators that judge, count, label and pack documents one by one."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shroud.llm import chunking, languages, leaks, licenses, packing, quality, rules, tokens
from tests.llm.samples import documents, odd_texts, sentence

SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def tokenizer_json():
    return tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def measured_by_hand(text):
    text = text or ""
    words = SPACE_WORD.findall(text)
    seen = defaultdict(list)
    for i in range(len(words) - 7):
        seen[tuple(words[i : i + 8])].append(i)
    covered = {j for places in seen.values() if len(places) > 1 for i in places for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if SPACE_WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = odd_texts() + [sentence(rng, rng.randint(0, 60)) * rng.randint(1, 3) for _ in range(60)]
    rows = rules.measure(documents(spark, texts)).select("doc_id", "measured.*").collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:6] == measured_by_hand(texts[row.doc_id]), texts[row.doc_id]


def test_binomial_tail_is_exact(spark):
    from pyspark.sql import functions as F

    cases = [(10, 0), (10, 3), (500, 2), (3000, 40), (1, 1)]
    df = spark.createDataFrame(cases, "n long, k long").select("n", "k", rules.binomial_tail(F.col("n"), F.col("k"), 0.02))
    for n, k, got in df.collect():
        assert got == pytest.approx(sum(math.comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1)), rel=1e-9)


def test_rules_reject_junk_only_where_labels_prove_them(spark):
    from pyspark.sql import functions as F

    numbered = lambda text, lang, n: spark.range(n).select(
        F.col("id").alias("doc_id"), F.format_string(text, "id").alias("text"), F.lit(lang).alias("lang"))
    # Made-up texts: clean ones, and ones with a symbol behind many words.
    unique, junk = "w%d a b c d e f g h i j k l m n o p q r s t", "w%d a# b# c# d# e# f# g# h i j k l m n o p q r s t"
    good = numbered(unique, "en", 3000).unionByName(numbered(unique, "de", 50))
    cutoffs = rules.choose_cutoffs(rules.measure(good))
    chosen = {r.stratum: r for r in cutoffs.collect()}
    assert chosen["en"].symbols_per_word == 0.02 and chosen["de"].symbols_per_word is None
    docs = numbered(unique, "en", 2).union(numbered(junk, "en", 2)).union(
        numbered(junk, "de", 2)).union(numbered("short %d", None, 1))
    kept = [r[0] for r in rules.judge(rules.measure(docs), cutoffs).select("verdict.kept").collect()]
    assert kept == [True, True, False, False, True, True, False]
    assert rules.choose_cutoffs(rules.measure(good.limit(0))).count() == 0


def test_token_counts_match_the_tokenizer(spark, tokenizer_json):
    rng = random.Random(2)
    texts = odd_texts() + ["long " + sentence(rng, 9000), "y" * 40_000, "<|endoftext|>" * 3]
    plain = Tokenizer.from_str(tokenizer_json)
    for row in tokens.count_tokens(documents(spark, texts), tokenizer_json).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(plain.encode(text, add_special_tokens=False).ids))


def test_spliced_chunks_equal_one_encoding(tokenizer_json):
    rng = random.Random(3)
    encoder = tokens.Encoder(tokenizer_json)
    for _ in range(400):
        text = "".join(rng.choice(["a", " ", "  ", "\n", "é", "漢", " the", "'s", "1", "<|endoftext|>", "\x1c", "."])
                       for _ in range(rng.randint(4, 80)))
        whole = encoder.ids(text)
        assert encoder.encode(text) == whole
        assert encoder.encode_long(text, rng.choice([5, 16, 40]), rng.choice([1, 4])) == whole


def test_many_lines_without_spaces(tokenizer_json):
    encoder = tokens.Encoder(tokenizer_json)
    lines = "\n".join(f"{i}é" for i in range(5000))
    for text in (lines, "first " + lines, lines + "\n\n" + lines, "\n" + lines + "\n"):
        assert encoder.encode(text) == encoder.ids(text)


def test_words_met_once_take_no_memory(tokenizer_json):
    encoder = tokens.Encoder(tokenizer_json)
    text = " ".join(f"{i:x}" for i in range(50_000, 110_000))
    tracemalloc.start()
    try:
        for at in range(0, len(text), 10_000):
            encoder.encode(text[at : at + 10_000])
        assert tracemalloc.get_traced_memory()[0] < 2_000_000
    finally:
        tracemalloc.stop()


def test_forgotten_words_keep_their_tokens(tokenizer_json, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 20)
    rng = random.Random(3)
    encoder = tokens.Encoder(tokenizer_json)
    for _ in range(30):
        text = " ".join(rng.choice(["word", "ärger.", "x\ny", "7,"]) + str(rng.randint(0, 40)) for _ in range(60))
        assert encoder.encode(text) == encoder.ids(text)
        assert all(len(words) + len(words.older) <= 40 for words in (encoder.spaced, encoder.bare))


def test_packing_keeps_every_token_once(spark, tokenizer_json):
    rng = random.Random(4)
    texts = odd_texts() + [sentence(rng, rng.randint(0, 400)) for _ in range(150)]
    plain = Tokenizer.from_str(tokenizer_json)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack(documents(spark, texts), tokenizer_json, capacity=256).collect():
        assert len(r.ids) == 4 * r.length > 0
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert b"".join(r.ids for r in pieces) == np.array(ids, "<u4").tobytes()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        total = 0
        for r in pieces:
            assert r.offset == total
            total += r.length
        assert total <= 256 and total & (total - 1) == 0


def test_closest_subset_matches_all_subsets():
    rng = random.Random(5)
    for _ in range(200):
        counts = Counter(rng.randint(1, 30) for _ in range(rng.randint(0, 9)))
        room = rng.randint(0, 60)
        sums = {0}
        for length, n in counts.items():
            sums |= {s + length * k for s in sums for k in range(n + 1)}
        taken = packing.closest_subset(dict(counts), room)
        assert all(taken[length] <= counts[length] for length in taken)
        assert sum(length * n for length, n in taken.items()) == max(s for s in sums if s <= room)


def test_licenses_match_all_runs_and_places(spark):
    notices = ["Released under the MIT License.", "mit license mit license", "Under the MIT\nLicense",
               "Licensed under the Apache License, Version 2.0.", "the GNU General Public License version 3 under",
               "This work is licensed under GNU General Public License version 3", "rights reserved: all", "commit licenses",
               "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0. Pictures: CC BY-SA 4.0", "Released under the BSD License",
               "Redistribution and use in source and binary forms, with or without\nmodification, are permitted", "All rights\nreserved"]
    rng = random.Random(6)
    texts = odd_texts() + notices + [sentence(rng, 9) + "\n" + rng.choice(notices) + "\n" + sentence(rng, 5) for _ in range(40)]
    every = [(label, t.split()) for label, templates in licenses.TEMPLATES.items() for t in templates]
    rows = licenses.find_licenses(documents(spark, texts)).collect()
    labels = {texts[r.doc_id]: set(r.matches) for r in rows}
    assert [labels[t] for t in notices[-5:]] == [{"cc-by-nc"}, {"cc-by", "cc-by-sa"}, set(), {"bsd"}, {"all-rights-reserved"}]
    for row in rows:
        text = lower(texts[row.doc_id])
        words = WORD.findall(text)
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                  if words[i : i + len(phrase.split())] == phrase.split()]
        best = {}
        for label, wanted in every:
            others = {w for _, t in every if set(t) > set(wanted) for w in t} - set(wanted)
            for i in range(len(words)):
                held = set(words[i : i + licenses.ROOM * len(wanted)])
                if held & others:
                    run = words[i : i + licenses.ROOM * len(wanted)]
                    held = set(run[: min(run.index(w) for w in held & others)])
                share = len(held & set(wanted)) / len(set(wanted))
                if share >= licenses.THRESHOLD and licenses.NAMES & set(wanted) <= held:
                    best[label] = max(share, best.get(label, 0))
        assert row.n_words == len(words)
        assert row.places == sorted(i for i, _ in places)
        assert set(row.phrase_labels) == {label for _, label in places}
        assert row.matches == pytest.approx(best)


@pytest.mark.parametrize(("max_windows", "piece_words"), [(leaks.MAX_WINDOWS, leaks.PIECE_WORDS), (12, 3)])
def test_leaks_match_every_window(spark, monkeypatch, max_windows, piece_words):
    monkeypatch.setattr(leaks, "PIECE_WORDS", piece_words)
    rng = random.Random(7)
    passages = [" ".join(f"{w}{rng.randint(0, 99)}" for w in "abcdefghijklmnopqrst") for _ in range(5)]
    items = [(1, passages[0]), (1, passages[0]), (2, passages[1][:20]), (10, passages[2]), (None, passages[3]), (4, None), (5, "!?")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = odd_texts() + [f"{sentence(rng, 5)}{rng.choice(passages)[rng.randint(0, 30):].upper()}!{sentence(rng, 4)}" for _ in range(60)]
    index = leaks.window_index(benchmark, max_windows=max_windows)
    assert (index.parts > 1) == (max_windows == 12)
    docs = documents(spark, texts)
    cleaned = {r.doc_id: r.text for r in leaks.remove_leaks(docs, index, max_share=1.0).collect()}
    for row in leaks.find_leaks(docs, index).collect():
        words = WORD.findall(lower(texts[row.doc_id]))
        hit, found = set(), set()
        for item, text in items:
            wanted = WORD.findall(lower(text))
            size = min(10, len(wanted))
            windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= {str(item)} - {"None"}
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found))
        if not hit:
            assert cleaned[row.doc_id] == texts[row.doc_id]
        else:
            assert WORD.findall(lower(cleaned[row.doc_id])) == [w for i, w in enumerate(words) if i not in hit]
    assert leaks.remove_leaks(docs.limit(0), index).count() == 0


def test_repeated_chunks_leave_one_copy(spark):
    rng = random.Random(8)
    passage = "".join(rng.choice("abcdefgh \n") for _ in range(3000))
    text = lambda n: "".join(rng.choice("ijklmnop é") for _ in range(n))
    texts = odd_texts() + [text(500) + passage, text(731) + passage + text(99), text(2000), passage]
    rows = {r.doc_id: r for r in chunking.remove_repeats(documents(spark, texts)).collect()}
    first = len(odd_texts())
    assert rows[first].n_removed == rows[first + 2].n_removed == 0
    assert rows[first + 1].n_removed > 2000 and rows[first + 3].n_removed > 2000
    assert rows[first + 1].text.startswith(texts[first + 1][:700]) and rows[0].text is None
    assert rows[9].text == "" and rows[8].text == texts[8]
    for i, text in enumerate(texts):
        assert rows[i].n_bytes == len((text or "").encode())


def test_copies_of_any_length_become_empty(spark):
    rng = random.Random(10)
    texts = ["".join(rng.choice("abcdefgh \n") for _ in range(n)) + " The end." for n in range(0, 600, 3)]
    rows = {r.doc_id: r.text for r in chunking.remove_repeats(documents(spark, texts + texts)).collect()}
    assert [rows[i] for i in range(len(rows))] == texts + [""] * len(texts)


def test_gear_hash_is_the_rolling_one():
    data = np.frombuffer(random.Random(9).randbytes(300), np.uint8)
    h, want = 0, []
    for b in data.tolist():
        h = (2 * h + int(chunking._GEAR[b])) % 2**32
        want.append(h)
    assert chunking.gear_hashes(data).tolist() == want


def test_forward_backward_matches_all_paths():
    from itertools import product

    rng = np.random.default_rng(1)
    evidence, moves = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    posterior, pairs = languages.forward_backward(evidence, np.array([4, 0, 3]), moves)
    want, want_pairs = np.zeros((7, 3)), np.zeros((3, 3))
    for first, n in ((0, 4), (4, 3)):
        paths = list(product(range(3), repeat=n))
        weight = np.array([np.exp(sum(evidence[first + i, p[i]] for i in range(n)) + sum(moves[a, b] for a, b in zip(p, p[1:])))
                           for p in paths])
        for p, w in zip(paths, weight / weight.sum()):
            want[np.arange(first, first + n), p] += w
            for a, b in zip(p, p[1:]):
                want_pairs[a, b] += w
    np.testing.assert_allclose(posterior, want, atol=1e-9)
    np.testing.assert_allclose(pairs, want_pairs, atol=1e-9)


def test_languages_of_held_out_and_mixed_texts(spark, sf001, monkeypatch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = languages.fit(docs.filter("doc_id % 3 != 0"))
    found = languages.identify(docs.filter("doc_id % 3 = 0"), model).withColumnRenamed("lang", "found")
    assert found.join(docs, "doc_id").filter("found = lang").count() >= 0.97 * found.count()
    by_lang = {r.lang: r.text for r in docs.filter("n_chars > 2000").collect()}
    mixed = by_lang["en"][:600] + "\n" + by_lang["de"][:600]
    rows = languages.identify(documents(spark, [*odd_texts(), mixed]), model).collect()
    assert min(rows[-1].shares["en"], rows[-1].shares["de"]) > 0.3
    assert [r.lang for r in rows[:3]] == ["und"] * 3 and all(0 <= r.score <= 1 for r in rows)
    # Pieces of a long text add up to the whole of it.
    texts = [r.text.encode() for r in docs.limit(40).collect()]
    whole = model.shares(texts)
    monkeypatch.setattr(languages, "PIECE", 700)
    np.testing.assert_allclose(model.shares(texts), whole, atol=0.02)
    monkeypatch.undo()
    long = model.shares([by_lang["en"].encode() * (5_000_000 // len(by_lang["en"])), "漢".encode() * 100_000])
    assert long[0].argmax() == model.languages.index("en") and long[0].sum() == pytest.approx(1)
    empty = languages.fit(docs.limit(0))
    assert {r.lang for r in languages.identify(documents(spark, ["some text"]), empty).collect()} == {"und"}


def test_quality_scores_separate_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").selectExpr("doc_id", "quality label")
    described = quality.describe(spark.read.parquet(f"{sf001}/documents.parquet")).join(labels, "doc_id").cache()
    model = quality.fit(described.filter("doc_id % 3 != 0"))
    rows = quality.score(described.filter("doc_id % 3 = 0"), model).join(labels, "doc_id").collect()
    assert sum((r.score >= 0.5) == r.label for r in rows) >= 0.93 * len(rows)
    odd = quality.score(quality.describe(documents(spark, odd_texts())), model).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r.score <= 1 for r in odd)
    one_class = quality.fit(described.filter("label = 1"))
    assert all(r.score > 0.5 for r in quality.score(described, one_class).collect())


def test_checksum_matches_zlib(spark):
    from pyspark.sql import functions as F

    ids = np.array([1, 50_000, 7], "<u4").tobytes()
    assert spark.createDataFrame([(bytearray(ids),)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(ids)
