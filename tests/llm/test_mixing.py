"""Mixtures of sources: shares, bounds on copies, and sums near their targets."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shroud.llm import mixing
from tests.llm.samples import documents, odd_texts


def test_words_are_counted_as_a_plain_search_does(spark):
    texts = [*odd_texts(), " lead", "trail \n", "a b c\x1cd"]
    rows = documents(spark, texts).select("doc_id", mixing.count_words("text")).collect()
    assert [n for _, n in sorted(rows)] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_shares_stop_at_three_times_a_source():
    # "B" comes before "a", and null last: weights 5, 2, 1, 5.
    got = mixing.share_words({"a": 1000, "B": 100, "é": 3000, None: 400})
    assert sum(got.values()) == pytest.approx(4500) and got["B"] == 300 and got[None] == 1200
    assert got["a"] / got["é"] == pytest.approx(2)
    assert mixing.share_words({"x": 0, None: 0}) == {"x": 0, None: 0} and mixing.share_words({}) == {}


def mixture(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, source string, words long, copies string, place int")
    return mixing.mix(df, F.col("words"))


def test_sources_come_near_their_targets_and_runs_agree(spark):
    rng = random.Random(3)
    # Made-up sizes: most are short, some longer than all others of their source together.
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", "d", None]), int(rng.paretovariate(1.1) * 10), "x", 0) for i in range(8000)]
    taken, target = defaultdict(int), {}
    first = mixture(spark, rows).select("document.doc_id", "document.source", "size", "target", "copies").collect()
    for row in first:
        assert 0 <= row.copies <= 3
        taken[row.source] += row.copies * row.size
        target[row.source] = row.target
    assert len(first) == len(rows)
    for source, words in taken.items():
        assert words == pytest.approx(target[source], rel=0.02), source
    again = mixture(spark, rows[::-1]).select("document.doc_id", "copies").collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in first}


def test_repeated_rows_missing_words_and_empty_tables(spark):
    rows = [(1, "a", 10, "x", 0)] * 600 + [(None, None, None, None, None)] * 3 + [(2, "b", 0, "x", 0)]
    mixed = mixture(spark, rows)
    assert mixed.count() == 604 and mixing.repeat(mixed).columns == ["doc_id", "source", "words", "copies", "place"]
    copies = mixed.agg(F.sum("copies")).first()[0]
    assert mixing.repeat(mixed).count() == copies and 590 <= copies <= 610
    assert mixture(spark, []).count() == 0
