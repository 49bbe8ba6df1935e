"""Synthetic transaction load, generated in parallel by Spark.

Load tests need many well-formed transactions. Each field of row ``i`` is derived from the
MD5 of ``seed``, the field name and ``i``, so the same ``n`` and ``seed`` give the same rows
whatever the number of partitions or executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _digest(seed: int, field: str) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), F.col("id").cast("string")))


def _uuid4(h: Column) -> Column:
    """A version-4 UUID laid out from 32 hex digits."""
    variant = F.lower(F.hex(F.conv(h.substr(17, 1), 16, 10).cast("int") % 4 + 8))
    return F.concat_ws(
        "-",
        h.substr(1, 8),
        h.substr(9, 4),
        F.concat(F.lit("4"), h.substr(14, 3)),
        F.concat(variant, h.substr(18, 3)),
        h.substr(21, 12),
    )


def _uniform(h: Column, modulus: int) -> Column:
    """An integer in [0, modulus) from the first 8 hex digits of a digest."""
    return F.conv(h.substr(1, 8), 16, 10).cast("bigint") % modulus


def generate_transactions(
    spark: SparkSession,
    n: int,
    seed: int = 42,
    start_seconds: float = 1_762_128_000.0,
    interval_seconds: float = 0.001,
    meta: str = "secure_transaction_v1",
    partitions: int | None = None,
) -> DataFrame:
    """``n`` transactions with the producer's value distributions.

    ``transaction_id`` and ``user_id`` are UUIDs; the clear-text ``email`` is
    ``user_<1..1000000>@example.com`` (encrypt it with
    :func:`shroud.operators.privacy.encrypt_columns` before publishing); ``amount`` is uniform
    from 10.00 to 5000.00 in whole cents; ``currency`` is ZAR; ``timestamp`` is epoch seconds,
    ``start_seconds`` plus ``interval_seconds`` per row.
    """
    ids = spark.range(0, n, 1, partitions or spark.sparkContext.defaultParallelism)
    return ids.select(
        _uuid4(_digest(seed, "transaction_id")).alias("transaction_id"),
        _uuid4(_digest(seed, "user_id")).alias("user_id"),
        F.concat(F.lit("user_"), (_uniform(_digest(seed, "email"), 1_000_000) + 1).cast("string"), F.lit("@example.com")).alias(
            "email"
        ),
        ((_uniform(_digest(seed, "amount"), 499_001) + 1_000) / 100.0).alias("amount"),
        F.lit("ZAR").alias("currency"),
        (F.lit(start_seconds) + F.col("id") * interval_seconds).alias("timestamp"),
        F.lit(meta).alias("meta"),
    )
