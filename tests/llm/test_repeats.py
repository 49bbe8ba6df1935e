"""Repeated byte strings against a plain search for every window."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shroud.llm import repeats
from tests.llm.samples import documents, odd_texts


def by_hand(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    for t in raw:
        covered = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                covered[i : i + length] = True
        yield bytes(np.frombuffer(t, np.uint8)[~covered]), int((np.diff(np.concatenate(([0], covered.astype(int)))) == 1).sum())


def repeated_texts(rng):
    """Made-up texts: passages set into others, copies, near copies, periods and a common line."""
    text = lambda n: "".join(rng.choice("abcdefg é\n") for _ in range(n))
    passages = [text(rng.randint(30, 400)) for _ in range(8)]
    texts = odd_texts() + ["ab" * 700, "ab" * 50, text(100) * 3, "=" * 900 + text(30), text(9) + "=" * 99, "abc" * 90 + "ab"]
    for _ in range(80):
        parts = [text(rng.randint(0, 120))]
        for _ in range(rng.randint(0, 3)):
            part = rng.choice(passages)
            cut = rng.randint(0, len(part))
            parts += [part[:cut] + rng.choice(["", "", "x"]) + part[cut:], text(rng.randint(0, 60))]
        texts.append("".join(parts))
    return texts + texts[40:44]


@pytest.mark.parametrize(("length", "crowded"), [(50, 1000), (40, 1), (10, 1000)])
def test_repeats_match_every_window(spark, monkeypatch, length, crowded):
    monkeypatch.setattr(repeats, "GROUP_BLOCKS", crowded)
    texts = repeated_texts(random.Random(length))
    rows = repeats.remove_repeats(documents(spark, texts).repartition(4), length=length).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts)
    for i, (kept, n_spans) in enumerate(by_hand(texts, length)):
        assert (found[i].removed.kept, len(found[i].removed.spans)) == (kept, n_spans), i
        assert found[i].text == texts[i] and found[i].source == "made up"


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["z" * 30 + "y" * 30, None])
    assert [r.removed.kept for r in repeats.remove_repeats(docs.union(docs), length=50).collect()] == [b""] * 4
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_common_short_footer_fills_no_shard(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_BLOCKS", 50)
    rng, held = random.Random(3), []
    text = lambda n: "".join(rng.choice("abcdefg é\n") for _ in range(n))
    footer, passage = "".join(rng.choice("hijk") for _ in range(350)), "".join(rng.choice("lmno") for _ in range(420))
    texts = [text(500) + (passage if i % 3 == 0 else footer) + text(i % 2 * 200) for i in range(600)]
    compare = repeats._sorted_repeats

    def watched(rows, length):
        held.append(rows.groupBy("group").agg({"text": "count"}).agg({"count(text)": "max"}).first()[0])
        return compare(rows, length)

    monkeypatch.setattr(repeats, "_sorted_repeats", watched)
    found = {r.doc_id: r.removed.kept for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert [found[i] for i in range(600)] == [kept for kept, _ in by_hand(texts, 400)]
    assert (held[0] or 0) <= 50


def test_long_texts_are_searched_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PIECE", 100)
    texts = repeated_texts(random.Random(9))
    found = {r.doc_id: r.removed.kept for r in repeats.remove_repeats(documents(spark, texts), length=50).collect()}
    assert [found[i] for i in range(len(texts))] == [kept for kept, _ in by_hand(texts, 50)]
