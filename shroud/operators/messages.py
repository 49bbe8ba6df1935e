"""Rows to keyed JSON messages, ready for a Kafka or file sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_messages(rows: DataFrame, key: str | None, fields: list[str] | None = None) -> DataFrame:
    """One ``key, value`` message per row.

    ``value`` is the UTF-8 JSON text of an object with exactly ``fields`` (default: all
    columns), NULL written as ``null``. ``key`` is that column's text as UTF-8, NULL when the
    column is NULL; with ``key=None`` every key is NULL.
    """
    cols = fields or rows.columns
    value = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    key_col = F.col(key).cast("string").cast("binary") if key else F.lit(None).cast("binary")
    return rows.select(key_col.alias("key"), value.cast("binary").alias("value"))
