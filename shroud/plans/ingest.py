"""Ingestion jobs over a folder of input tables.

``txn_messages`` holds the transaction topic as the Kafka source delivers it and ``txn_lines``
the landing folder's lines; each job reads them whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.operators import ingest, messages
from shroud.schemas import DEFAULT_SALT
from shroud.session import run_dir
from shroud.sources.tables import events_as_transactions, read_table

# Version order of a message and of a landing line: the latest one wins.
MESSAGE_ORDER = ["create_time", "partition", "offset"]
LINE_ORDER = ["file_modified_at", "file_path", "line_no"]


def parsed_messages(spark: SparkSession, folder: str, with_key: bool = False) -> DataFrame:
    """``txn_messages`` with the broker's create time, payload, parsed fields and reason; on request also
    the message key."""
    messages = read_table(spark, folder, "txn_messages").withColumnRenamed("timestamp", "create_time")
    return ingest.parse_payloads(ingest.message_payloads(messages, with_key, ["create_time"]))


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank ``txn_lines`` with payload, parsed fields and reason."""
    return ingest.parse_payloads(ingest.line_payloads(read_table(spark, folder, "txn_lines")))


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message payload as typed transaction fields, corrupt ones flagged."""
    return ingest.parse_messages(read_table(spark, folder, "txn_messages"))


def parse_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank landing line as typed transaction fields, corrupt ones flagged."""
    return ingest.parse_lines(read_table(spark, folder, "txn_lines"))


def _both_sources(spark: SparkSession, folder: str) -> DataFrame:
    msgs = parsed_messages(spark, folder).select(
        F.lit("txn_messages").alias("source"), ingest.message_locator().alias("locator"), "payload", "reason"
    )
    lines = parsed_lines(spark, folder).select(
        F.lit("txn_lines").alias("source"), ingest.line_locator().alias("locator"), "payload", "reason"
    )
    return msgs.unionByName(lines)


def reject_quarantine(
    spark: SparkSession, folder: str, salt: str = DEFAULT_SALT, out: str | None = None
) -> DataFrame:
    """Every rejected payload of both sources with its location, reason and salted hash.

    The rejects are written to their own table (``out``, default a new folder below the
    checkpoint folder) and read back; no raw payload text is stored.
    """
    both = _both_sources(spark, folder)
    rejected = both.where(F.col("reason") != "accepted").select(
        "source", "locator", "reason", F.sha2(F.concat("payload", F.lit(salt)), 256).alias("record_hash")
    )
    target = out or run_dir(spark, "rejects")
    rejected.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads per source and reason (``accepted`` included) with their share of the source."""
    return ingest.reason_counts(_both_sources(spark, folder))


def latest_transaction_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest accepted version of each transaction id on the topic, with its version count.

    The broker's create time decides, then partition and offset; producers' clocks have no part in it.
    """
    accepted = ingest.accepted(parsed_messages(spark, folder))
    return ingest.latest_versions(accepted, MESSAGE_ORDER)


def transactions_from_events(spark: SparkSession, folder: str) -> DataFrame:
    """The shared events table in the seven-field transaction layout, email in clear text."""
    return events_as_transactions(read_table(spark, folder, "events"))


def to_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions from events as Kafka messages keyed by the raw user id."""
    tx = events_as_transactions(read_table(spark, folder, "events"))
    return messages.to_messages(tx, key="user_id")



def resend_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: accepted payloads, distinct transactions, exact resends and corrections.

    An exact resend repeats an earlier payload of the same transaction byte for byte (a
    producer retry); a correction is a further distinct payload of the same transaction (for
    example a changed amount). Counting first per (transaction, payload digest) is a partial
    aggregation, so a transaction resent very often still reaches its reducer pre-combined.
    """
    msgs = ingest.accepted(parsed_messages(spark, folder)).select(
        F.lit("txn_messages").alias("source"), "transaction_id", "payload"
    )
    lines = ingest.accepted(parsed_lines(spark, folder)).select(
        F.lit("txn_lines").alias("source"), "transaction_id", "payload"
    )
    both = msgs.unionByName(lines).withColumn("__digest", F.sha2("payload", 256))
    per_payload = both.groupBy("source", "transaction_id", "__digest").agg(F.count(F.lit(1)).alias("__n"))
    per_tx = per_payload.groupBy("source", "transaction_id").agg(
        F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__payloads")
    )
    return per_tx.groupBy("source").agg(
        F.sum("__rows").cast("bigint").alias("payloads"),
        F.count(F.lit(1)).alias("transactions"),
        (F.sum("__rows") - F.sum("__payloads")).cast("bigint").alias("exact_resends"),
        (F.sum("__payloads") - F.count(F.lit(1))).cast("bigint").alias("corrections"),
    )


def arrival_lag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: how far payload times lag the broker's create times.

    For accepted messages with a payload time, ``lag_s`` is create time minus payload time in
    seconds. Returns the messages measured, those lagging by more than an hour and by more
    than a day, those stamped more than five minutes ahead of their create time, and the
    largest lag: the figures to size an event-time watermark by. One aggregation, no ordering.
    """
    parsed = parsed_messages(spark, folder)
    accepted = ingest.accepted(parsed).where(F.col("timestamp").isNotNull())
    lag = F.unix_micros("create_time") / 1e6 - F.col("timestamp")
    measured = accepted.select("partition", lag.alias("lag_s"))
    return measured.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lag_s") > 3600).alias("late_1h"),
        F.count_if(F.col("lag_s") > 86400).alias("late_1d"),
        F.count_if(F.col("lag_s") < -300).alias("ahead_5m"),
        F.max("lag_s").alias("max_lag_s"),
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the tests.
TRANSACTIONS_FROM_EVENTS_SQL = """
SELECT CAST(event_id AS VARCHAR) AS transaction_id, CAST(user_id AS VARCHAR) AS user_id,
       'user_' || CAST(user_id AS VARCHAR) || '@example.com' AS email, value AS amount, 'ZAR' AS currency,
       epoch_us(ts) / 1e6 AS timestamp, event_type AS meta
FROM events
"""
