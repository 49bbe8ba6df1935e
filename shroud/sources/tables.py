"""Input tables stored as Parquet files in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def events_as_transactions(events: DataFrame, with_email: bool = True) -> DataFrame:
    """The shared ``events`` table in the seven-field transaction layout.

    ``transaction_id`` and ``user_id`` are the decimal text of the ids, the email is
    ``user_<user_id>@example.com``, ``amount`` is ``value``, the currency is ZAR, ``timestamp``
    is ``ts`` read as UTC in epoch seconds (microseconds / 1e6) and ``meta`` is the event type.
    The time is computed from the wall-clock value, so it does not depend on the session zone.
    """
    user = F.col("user_id").cast("string")
    cols = [
        F.col("event_id").cast("string").alias("transaction_id"),
        user.alias("user_id"),
    ]
    if with_email:
        cols.append(F.concat(F.lit("user_"), user, F.lit("@example.com")).alias("email"))
    cols += [
        F.col("value").alias("amount"),
        F.lit("ZAR").alias("currency"),
        (F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', CAST(ts AS TIMESTAMP_NTZ))") / 1e6).alias(
            "timestamp"
        ),
        F.col("event_type").alias("meta"),
    ]
    return events.select(*cols)
