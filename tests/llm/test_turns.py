"""Repair of conversations, against a search through all edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from shroud.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, plan int"
SPACE = " \t\n\x0b\x0c\r"


def faults(rows):
    """Each turn's first fault, by definition."""
    seen, out = set(), []
    for role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def all_repairs(rows):
    """Every sound way to edit a few turns: (cost, initials, repaired turns)."""
    inserted = [seq for n in range(3) for seq in itertools.product(("user", "assistant"), repeat=n)]
    found = faults(rows)
    choices = []
    for (role, text), fault in zip(rows, found):
        one = [(2, "D", [])]
        if fault not in ("blank", "duplicate"):
            more = 5 * (fault == "truncated")
            one += [(more, "K", [(role, text)])] + [(more + 1, "R", [(new, text)]) for new in ("user", "assistant")]
        choices.append([(5 * len(seq) + c, "I" * len(seq) + e, [(r, "") for r in seq] + kept) for seq in inserted for c, e, kept in one])
    choices.append([(5 * len(seq), "I" * len(seq), [(r, "") for r in seq]) for seq in inserted])
    for way in itertools.product(*choices):
        kept = [turn for _, _, part in way for turn in part]
        if all(r for r, _ in kept) and re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in kept)):
            yield sum(c for c, _, _ in way), "".join(e for _, e, _ in way), kept


def best_edits(kinds):
    """The least (cost, edits) by carrying whole strings along."""
    best = {turns.START: (0, "")}
    for kind in kinds:
        after = {}
        for a, b, cost, edits in turns._STEPS[kind]:
            if a in best:
                way = (best[a][0] + cost, best[a][1] + edits)
                after[b] = min(after.get(b, way), way)
        best = after
    return min((cost + 5 * len(turns._TAIL[s]), edits + turns._TAIL[s]) for s, (cost, edits) in best.items())[1]


def test_splitting_finds_the_first_of_the_cheapest_edits():
    rng = random.Random(5)
    for n in [0, 1, 2, 3, 5, 8, 13, 40, 200] * 12:
        kinds = bytes(rng.randrange(len(turns.KINDS)) for _ in range(n))
        assert turns.cheapest_edits(kinds) == best_edits(kinds)


def test_reports_match_a_search_through_all_edits(spark):
    rng = random.Random(6)
    # Made-up conversations of few turns: blank, cut off, doubled, and with roles out of order.
    texts, roles = ["Yes.", "No!", "cut off", " \n", "", "Why? ", "é。"], ["user", "user", "assistant", "assistant", "system", "tool", "", "unknown"]
    conversations = {c: [(rng.choice(roles), rng.choice(texts)) for _ in range(c % 4)] for c in range(160)}
    rows = [(c, 2 * i, *turn, 1) for c, said in conversations.items() for i, turn in enumerate(said)]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in turns.report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {c for c in conversations if c % 4}
    for c, row in got.items():
        said = conversations[c]
        cost, edits, kept = min(all_repairs(said))
        assert (row.cost, row.audit) == (cost, edits), said
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        found = faults(said)
        assert [row.blank, row.duplicate, row.truncated] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(said))
        assert row.gaps == len(said) - 1 and row.n_turns == len(said)


def test_long_conversations_and_empty_tables(spark):
    # One made-up conversation of 20,000 turns, a third of them the same sentence.
    rows = [(7, i, ("user", "assistant")[i % 2], "Same again." if i % 3 == 0 else f"Line {i}.", None) for i in range(20_000)]
    row = turns.report(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.duplicate == 6667 - 2 and row.n_turns == 20_000 and row.audit.count("D") >= 6665
    assert turns.report(spark.createDataFrame([], SCHEMA)).count() == 0 == turns.repair(spark.createDataFrame([], SCHEMA)).count()
