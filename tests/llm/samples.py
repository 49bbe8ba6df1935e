"""Small document tables made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, items string, measured int"
_WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "su") for b in ("na", "re", "vo", "del", "x")]


def sentence(rng: random.Random, n: int) -> str:
    words = [rng.choice(_WORDS) for _ in range(n)]
    return "".join(w + rng.choice([" ", " ", " ", "  ", "\n", ", ", ".\n"]) for w in words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """One document per text, with further columns that operators must leave alone."""
    rows = [(i, t, None if i % 5 == 0 else "en", "made up", None, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    return [None, "", " \n\t ", "a", "é漢\x00\x85 \x1c", "#*$ <|endoftext|> !!", "same same " * 40, "x" * 5000,
            "Tied line\nTied line\n\nTied line", "Tied line\nTied line\n\nTied line"]
