"""Ingestion: payloads from Kafka messages and landing-folder lines, parsed and triaged.

All of these are narrow, row-wise projections (no shuffle) except :func:`latest_versions`,
which groups by transaction id with a partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shroud.functions.payload import decode_utf8, is_blank, parse_transaction, strip_line
from shroud.functions.pseudonym import pseudonym
from shroud.schemas import DEFAULT_SALT, TRANSACTION_FIELDS

CORRUPT_REASONS = ("empty", "not_json", "bad_type")


def message_payloads(messages: DataFrame, with_key: bool = False, extra: list[str] | None = None) -> DataFrame:
    """Kafka rows to ``partition, offset, payload`` (with ``key`` and ``extra`` columns on
    request); the payload is ``value`` as UTF-8."""
    keep = ["partition", "offset"] + (["key"] if with_key else []) + list(extra or [])
    return messages.select(*keep, decode_utf8("value").alias("payload"))


def line_payloads(lines: DataFrame) -> DataFrame:
    """Landing lines to ``file_path, file_modified_at, line_no, payload``, blank lines dropped.

    The payload is the line without a leading byte-order mark and one trailing carriage return.
    """
    return (
        lines.select("file_path", "file_modified_at", "line_no", strip_line("value").alias("payload"))
        .where(~is_blank("payload"))
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add the transaction fields, ``reason`` and ``is_corrupt`` to a frame with ``payload``.

    ``is_corrupt`` marks payloads that are empty, not one JSON object, or hold a field of the
    wrong type. A missing transaction id is not corruption, but such rows are not accepted.
    """
    parsed = parse_transaction(payloads, "payload")
    return parsed.withColumn("is_corrupt", F.col("reason").isin(*CORRUPT_REASONS))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Every message as typed transaction fields, keyed by partition and offset."""
    parsed = parse_payloads(message_payloads(messages))
    return parsed.select("partition", "offset", *TRANSACTION_FIELDS, "is_corrupt")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank landing line as typed transaction fields, keyed by file and line."""
    parsed = parse_payloads(line_payloads(lines))
    return parsed.select("file_path", "line_no", *TRANSACTION_FIELDS, "is_corrupt")


def accepted(parsed: DataFrame) -> DataFrame:
    """Rows whose payload was accepted."""
    return parsed.where(F.col("reason") == "accepted")


def rejects(parsed: DataFrame, source: str, locator: F.Column, salt: str = DEFAULT_SALT) -> DataFrame:
    """Rejected payloads as ``source, locator, reason, record_hash``; raw text never leaves.

    ``record_hash`` is the salted SHA-256 of the payload text (NULL for a NULL payload), so a
    rejected record can be matched against its source by someone holding the salt.
    """
    return parsed.where(F.col("reason") != "accepted").select(
        F.lit(source).alias("source"),
        locator.alias("locator"),
        "reason",
        pseudonym("payload", salt, null_as=None).alias("record_hash"),
    )


def message_locator() -> F.Column:
    return F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string"))


def line_locator() -> F.Column:
    return F.concat_ws(":", F.col("file_path"), F.col("line_no").cast("string"))


def reason_counts(parsed_by_source: DataFrame) -> DataFrame:
    """Payloads per ``source`` and ``reason``, with each reason's share of its source.

    The aggregation has a handful of groups, so the share is computed over the tiny result.
    """
    counts = parsed_by_source.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("source"))
    return counts.select("source", "reason", "n", (F.col("n") / total).alias("share"))


def latest_versions(accepted_rows: DataFrame, order: list[str]) -> DataFrame:
    """One row per ``transaction_id``: the fields of its greatest version by ``order``.

    ``versions`` counts all accepted rows of the id, exact resends included. The winner is
    picked with ``max(struct(order..., fields...))``, which Spark aggregates partially on the
    map side, so a transaction resent many times never gathers its rows in one place. NULL
    order values sort lowest.
    """
    fields = [c for c in TRANSACTION_FIELDS if c != "transaction_id"]
    ranked = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)], *fields)
    best = accepted_rows.groupBy("transaction_id").agg(
        F.max(ranked).alias("__best"), F.count(F.lit(1)).alias("versions")
    )
    return best.select("transaction_id", *[F.col("__best").getField(c).alias(c) for c in fields], "versions")
