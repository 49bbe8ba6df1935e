"""Privacy jobs: secured rows, pseudonymized and encrypted publishing, decryption and audits."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.functions.fernet import decrypt_token, token_parts, token_time
from shroud.functions.payload import decode_utf8
from shroud.functions.pseudonym import pseudonym
from shroud.functions.sums import exact_sum
from shroud.operators import ingest, privacy
from shroud.operators.messages import to_messages
from shroud.plans.ingest import MESSAGE_ORDER, parsed_lines, parsed_messages
from shroud.schemas import DEFAULT_SALT, PIPELINE_AUDIT_TAG, TRANSACTION_FIELDS
from shroud.sources.jsonl import write_jsonl
from shroud.sources.tables import events_as_transactions, read_table
from shroud.session import run_dir
from shroud.settings import fernet_key

def accepted_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages of the topic with partition, offset and the seven fields."""
    return ingest.accepted(parsed_messages(spark, folder)).select("partition", "offset", *TRANSACTION_FIELDS)


def secured_rows_messages(spark: SparkSession, folder: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """The main job's secured rows over the topic: pseudonym, tag, raw user id dropped."""
    tx = accepted_transactions(spark, folder).select(*TRANSACTION_FIELDS)
    return privacy.secure_transactions(tx, salt, PIPELINE_AUDIT_TAG)


def secure_documents(spark: SparkSession, folder: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Each event as a de-identified transaction document, ready to embed."""
    tx = events_as_transactions(read_table(spark, folder, "events"), with_email=False)
    secured = privacy.with_document(privacy.secure_transactions(tx, salt, PIPELINE_AUDIT_TAG))
    return secured.select("transaction_id", "anonymized_id", "amount", "currency", "audit_tag", "document")


def _published(messages: DataFrame, send: Callable[[DataFrame], None] | None) -> DataFrame:
    """The messages, after ``send`` delivered them all; an error of ``send`` fails the job.

    What is sent is stored first, so that the rows returned, and those of a task that sends again,
    are the very messages sent: encrypting anew would give other tokens.
    """
    if send is None:
        return messages
    target = run_dir(messages.sparkSession, "published")
    messages.write.parquet(target)
    stored = messages.sparkSession.read.schema(messages.schema).parquet(target)
    send(stored)
    return stored


def publish_pseudonymized_messages(
    spark: SparkSession, folder: str, salt: str = DEFAULT_SALT, send: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Secured transactions from events as messages keyed by pseudonym; no raw id leaves.

    ``send`` publishes them, for example :func:`shroud.sources.kafka.write_kafka` with its options
    bound; without it the messages are only returned.
    """
    tx = events_as_transactions(read_table(spark, folder, "events"), with_email=False)
    secured = privacy.pseudonymize(tx, {"user_id": "anonymized_id"}, salt)
    fields = ["transaction_id", "anonymized_id", "amount", "currency", "timestamp", "meta"]
    return _published(to_messages(secured, key="anonymized_id", fields=fields), send)


def _encrypted_transactions(spark: SparkSession, folder: str, key: str | None) -> DataFrame:
    tx = events_as_transactions(read_table(spark, folder, "events"))
    return privacy.encrypt_columns(tx, {"email": "email_enc"}, fernet_key(spark, key))


def publish_encrypted_messages(
    spark: SparkSession, folder: str, key: str | None = None, send: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Transactions from events with the email encrypted, as messages keyed by raw user id.

    ``send`` publishes them, as in :func:`publish_pseudonymized_messages`.
    """
    return _published(to_messages(_encrypted_transactions(spark, folder, key), key="user_id"), send)


def publish_encrypted_lines(
    spark: SparkSession, folder: str, key: str | None = None, landing: str | None = None
) -> DataFrame:
    """Encrypt each event's email and add the transactions to ``landing`` as new JSONL files.

    Returns the lines this run added. With no ``landing`` folder a new one is made below the
    session's checkpoint folder.
    """
    target = (landing or run_dir(spark, "landing")).rstrip("/")
    # Each run writes its own new sub-folder, so files already in the folder are never opened
    # and the run's lines can be read back exactly.
    added = f"{target}/run-{uuid.uuid4().hex}"
    write_jsonl(_encrypted_transactions(spark, folder, key), added)
    return spark.read.text(added)


def pseudonymize_customers(spark: SparkSession, folder: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Customers with the key and name replaced by salted SHA-256 pseudonyms."""
    customers = read_table(spark, folder, "customer")
    out = privacy.pseudonymize(customers, {"c_custkey": "anon_custkey", "c_name": "anon_name"}, salt)
    return out.select("anon_custkey", "anon_name", "c_nationkey", "c_acctbal", "c_mktsegment")


def encrypt_customer_fields(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Customers with the name replaced by an authenticated, randomized Fernet token."""
    customers = read_table(spark, folder, "customer")
    return privacy.encrypt_columns(customers, {"c_name": "c_name_enc"}, fernet_key(spark, key))


def decrypt_emails(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Verify and decrypt every accepted message's email, marking tokens that fail."""
    tx = accepted_transactions(spark, folder).select("partition", "offset", "email_enc")
    out = privacy.decrypt_column(tx, "email_enc", fernet_key(spark, key), out="email", status="status")
    return out.select("partition", "offset", "email", "status")


def encryption_audit(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Per source, accepted transactions whose email is missing, plaintext, malformed or undecryptable."""
    k = fernet_key(spark, key)
    msgs = ingest.accepted(parsed_messages(spark, folder)).select(F.lit("txn_messages").alias("source"), "email_enc")
    lines = ingest.accepted(parsed_lines(spark, folder)).select(F.lit("txn_lines").alias("source"), "email_enc")
    classed = privacy.token_classes(msgs.unionByName(lines), "email_enc", k)
    c = F.col("token_class")
    return classed.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c == "null").alias("null_values"),
        F.count_if(c == "plaintext").alias("plaintext"),
        F.count_if(c == "not_token").alias("not_token"),
        F.count_if(c == "undecryptable").alias("undecryptable"),
    )


def privacy_self_check(spark: SparkSession, folder: str, key: str | None = None, salt: str = DEFAULT_SALT) -> DataFrame:
    """Whole-table self-check of the secured topic: encryption, pseudonym shape, determinism.

    One parse of the topic feeds all three checks. Rows are first reduced to distinct
    (user, pseudonym) pairs carrying their violation counts, a partial aggregation that turns
    a user holding a large share of rows into one row per map task; the per-user step then
    counts pseudonyms per user, and a global sum gives the three rows.
    """
    k = fernet_key(spark, key)
    tx = accepted_transactions(spark, folder).select("user_id", "email_enc")
    tx = tx.withColumn("anonymized_id", pseudonym("user_id", salt))
    checked = privacy.decrypt_column(tx, "email_enc", k, out="__email", status="__status")
    a = F.col("anonymized_id")
    u = F.col("user_id")
    shape_bad = ~a.rlike("^[0-9a-f]{64}\\z") | ((F.length(u) >= 8) & F.coalesce(F.instr(a, u) > 0, F.lit(False)))
    pairs = checked.groupBy("user_id", "anonymized_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("__status") != "ok").alias("enc_bad"),
        F.count_if(F.coalesce(shape_bad, F.lit(False))).alias("shape_bad"),
    )
    users = pairs.groupBy("user_id").agg(
        F.sum("n").alias("n"),
        F.sum("enc_bad").alias("enc_bad"),
        F.sum("shape_bad").alias("shape_bad"),
        F.count(F.lit(1)).alias("digests"),
    )
    totals = users.agg(
        F.sum("n").alias("rows"),
        F.sum("enc_bad").alias("enc_bad"),
        F.sum("shape_bad").alias("shape_bad"),
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("digests") > 1).alias("determinism_bad"),
    )
    checks = F.array(
        F.struct(F.lit("encryption").alias("check"), F.col("rows"), F.col("enc_bad").alias("violations")),
        F.struct(F.lit("pseudonym_shape").alias("check"), F.col("rows"), F.col("shape_bad").alias("violations")),
        F.struct(F.lit("determinism").alias("check"), F.col("users").alias("rows"), F.col("determinism_bad").alias("violations")),
    )
    out = totals.select(F.explode(checks).alias("c")).select("c.*")
    return out.select(
        "check",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
    )


def key_leak_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: messages, keyed messages, and accepted ones whose key is the raw user id."""
    parsed = parsed_messages(spark, folder, with_key=True)
    key_text = decode_utf8("key")
    leaks = (F.col("reason") == "accepted") & F.col("key").isNotNull() & (key_text == F.col("user_id"))
    return parsed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("key").alias("keyed"),
        F.count_if(F.coalesce(leaks, F.lit(False))).alias("key_is_user_id"),
    )


def pseudonym_totals(spark: SparkSession, folder: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Per pseudonym and currency: latest-version transactions and their total amount.

    Resends collapse first (grouped by transaction id, which is not skewed); the per-user
    totals then aggregate partially on the map side, so a pseudonym holding a tenth of all
    rows arrives at its reducer as one partial sum per map task.
    """
    latest = ingest.latest_versions(ingest.accepted(parsed_messages(spark, folder)), MESSAGE_ORDER)
    keyed = latest.withColumn("anonymized_id", pseudonym("user_id", salt))
    return keyed.groupBy("anonymized_id", "currency").agg(
        F.count(F.lit(1)).alias("n_transactions"), exact_sum("amount").alias("total_amount")
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the tests.
SECURE_DOCUMENTS_SQL = """
WITH s AS (
  SELECT CAST(event_id AS VARCHAR) AS transaction_id,
         sha256(coalesce(CAST(user_id AS VARCHAR), 'None') || 'default_salt') AS anonymized_id,
         value AS amount, 'ZAR' AS currency, 'secure_pipeline_v1' AS audit_tag
  FROM events)
SELECT *, 'User ' || anonymized_id || ' Transacted ' || coalesce(CAST(amount AS VARCHAR), 'None') || ' ' || currency
          AS document
FROM s
"""

PSEUDONYMIZE_CUSTOMERS_SQL = """
SELECT sha256(coalesce(CAST(c_custkey AS VARCHAR), 'None') || 'default_salt') AS anon_custkey,
       sha256(coalesce(c_name, 'None') || 'default_salt') AS anon_name,
       c_nationkey, c_acctbal, c_mktsegment
FROM customer
"""


def token_age_audit(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Per source, the encryption times of the protected emails, for key rotation.

    Counts accepted payloads carrying a well-formed token, those that verify under the current
    key and those that do not (sealed with another key, or altered), and gives the oldest and
    newest encryption time among the verified tokens: how far back data sealed under the
    current key reaches, and how much would need re-encrypting after a rotation.
    """
    k = fernet_key(spark, key)
    msgs = ingest.accepted(parsed_messages(spark, folder)).select(F.lit("txn_messages").alias("source"), "email_enc")
    lines = ingest.accepted(parsed_lines(spark, folder)).select(F.lit("txn_lines").alias("source"), "email_enc")
    parts = msgs.unionByName(lines).withColumn("__parts", token_parts("email_enc"))
    checked = parts.select(
        "source",
        F.col("__parts.well_formed").alias("__formed"),
        decrypt_token(F.col("__parts"), k).getField("authentic").alias("__ok"),
        token_time(F.col("__parts")).alias("__at"),
    )
    verified_at = F.when(F.col("__ok"), F.col("__at"))
    return checked.groupBy("source").agg(
        F.count_if(F.col("__formed")).alias("tokens"),
        F.count_if(F.col("__ok")).alias("verified"),
        F.count_if(F.col("__formed") & ~F.col("__ok")).alias("unverified"),
        F.min(verified_at).alias("oldest_at"),
        F.max(verified_at).alias("newest_at"),
    )
