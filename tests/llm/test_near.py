"""Near-duplicates against all pairs."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np

from shroud.llm import graphs, near
from tests.llm.samples import documents, odd_texts


def word_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(texts):
    sets, group = [word_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def near_copies(rng):
    """Made-up texts: families of edited copies, a passage shared by unrelated texts, short ones."""
    texts = odd_texts() + ["one two", "ONE two", "one two three four five"]
    shared = [f"s{i}" for i in range(40)]
    for family in range(12):
        base = [f"{family}w{rng.randint(0, 999)}" for _ in range(rng.randint(20, 90))] + (shared if family % 2 else [])
        for _ in range(rng.randint(1, 14)):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = f"edit{rng.randint(0, 99999)}"
            texts.append(" ".join(words))
    for i in range(30):
        texts.append(" ".join([f"u{i}-{j}" for j in range(rng.randint(0, 60))] + shared))
    return texts


def test_components_match_all_pairs(spark):
    for seed in (1, 2):
        texts = near_copies(random.Random(seed))
        docs = documents(spark, texts).repartition(5)
        found = {r.id: r.component for r in near.near_duplicates(docs).collect()}
        assert [found.get(i, i) for i in range(len(texts))] == by_hand(texts)
        counts = {r.doc_id: r.n_shingles for r in near.count_shingles(docs).collect()}
        assert counts == {i: len(word_set(t)) for i, t in enumerate(texts)}


def test_components_match_when_groups_are_cut_small(spark, monkeypatch):
    monkeypatch.setattr(near, "PART_SETS", 2)
    texts = near_copies(random.Random(3))
    found = {r.id: r.component for r in near.near_duplicates(documents(spark, texts)).collect()}
    assert [found.get(i, i) for i in range(len(texts))] == by_hand(texts)


def around(spark, components):
    return spark.createDataFrame([(i, 0, c) for i, c in enumerate(components)], "id long, center long, component long")


def test_many_copies_and_few_others_are_dealt_out_about_once(spark):
    dealt = near.deal_parts(around(spark, [0] * 4000 + [1, 2, 3]))
    assert 4003 <= dealt.count() <= 4100
    assert dealt.groupBy("i", "j").count().agg({"count": "max"}).first()[0] < 300
    assert near.deal_parts(around(spark, [0] * 4000)).count() == 0


def test_all_sets_of_different_components_meet(spark, monkeypatch):
    monkeypatch.setattr(near, "PART_SETS", 2)
    components = [0] * 7 + [1] * 4 + [2, 3, 4]
    cells = {}
    for r in near.deal_parts(around(spark, components)).collect():
        cells.setdefault((r.i, r.j), []).append(r)
    met = {frozenset((a.id, b.id)) for (i, j), rows in cells.items() for a in rows for b in rows if i == j or a.part != b.part}
    assert all(frozenset((a, b)) in met for a in range(14) for b in range(a) if components[a] != components[b])


def test_no_documents_no_duplicates(spark):
    assert near.near_duplicates(documents(spark, [None, ""])).count() == 0
    assert near.near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_chains_and_stars_are_connected(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    found = dict(graphs.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_links_are_planned_once(spark, monkeypatch):
    plans, store = [], graphs.stored
    monkeypatch.setattr(graphs, "stored", lambda df, name: plans.append(df._jdf.queryExecution().analyzed().toString()) or store(df, name))
    found = graphs.components(spark.range(1, 40).selectExpr("id AS a", "id - 1 AS b"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(40)}
    assert sum(plan.count("Range (") for plan in plans) == 1


def test_shingles_of_many_texts_take_little_memory():
    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.integers(0, 1000, 2000))).encode() for _ in range(1000)] * 3
    near.shingles(texts[:1])
    tracemalloc.start()
    try:
        docs, found = near.shingles(texts)
        assert tracemalloc.get_traced_memory()[1] < 2.3 * (docs.nbytes + found.nbytes)
    finally:
        tracemalloc.stop()
    assert (np.lexsort((found, docs)) == np.arange(len(docs))).all()
