"""Jobs that keep stored transactions and the vector collection right: recovery, erasure, new keys, repairs.

Every job writes new tables or new versions and never changes what it reads.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.functions.fernet import FernetKey, encrypt_token
from shroud.functions.payload import decode_utf8, is_blank, strip_line
from shroud.functions.pseudonym import pseudonym
from shroud.operators import collection, ingest, privacy
from shroud.operators.embed import Encoder, embed_text
from shroud.operators.recovery import recover_lines
from shroud.plans.ingest import MESSAGE_ORDER, parsed_lines, parsed_messages
from shroud.plans.vectors import current_collection
from shroud.schemas import DEFAULT_SALT, METADATA_SCHEMA, PIPELINE_AUDIT_TAG, TRANSACTION_FIELDS
from shroud.session import run_dir
from shroud.settings import configured_encoder, fernet_key
from shroud.sources.jsonl import write_jsonl
from shroud.sources.tables import read_table
from shroud.sources.versions import CheckFailed, VersionedTable


def _kept(df: DataFrame, path: str) -> DataFrame:
    """The rows, written once to ``path`` and read from there."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def recover_damaged_lines(spark: SparkSession, folder: str, landing: str | None = None) -> DataFrame:
    """Recover transactions from landing lines that hold several records, or half of one.

    They are added to ``landing`` (default: a new folder below the checkpoint folder) as new JSON-lines
    files, so that the next run of an ingestion job takes them up. Returns them with their places.
    """
    rejected = parsed_lines(spark, folder).where(F.col("reason") != "accepted").select("file_path", "line_no", "payload")
    damaged = _kept(rejected, run_dir(spark, "damaged_lines"))
    recovered = _kept(recover_lines(damaged, list(TRANSACTION_FIELDS)), run_dir(spark, "recovered_lines"))
    target = (landing or run_dir(spark, "landing")).rstrip("/")
    write_jsonl(recovered.select(*TRANSACTION_FIELDS), f"{target}/recovered-{uuid.uuid4().hex}")
    return recovered


def erase_users(
    spark: SparkSession, folder: str, users: DataFrame, out: str | None = None, salt: str = DEFAULT_SALT
) -> DataFrame:
    """Write the topic's messages, the landing lines and the vector records anew without given users.

    ``users`` has one column of raw ids, compared exactly. A message belongs to a user by its key or its
    payload, a line by its payload, a vector record by its pseudonym. Payloads that can't be read are
    left out too, as they may hold raw ids; blank lines stay. The three tables go to ``out`` (default: a
    new folder below the checkpoint folder). Returns per user, by pseudonym, how many rows were theirs.
    """
    target = (out or run_dir(spark, "erased")).rstrip("/")
    gone = _kept(users.toDF("user").where("user IS NOT NULL").distinct().withColumn("pseudonym", pseudonym("user", salt)),
                 run_dir(spark, "users_to_erase"))

    def counted(rows: DataFrame, ids: F.Column, column: str, name: str) -> DataFrame:
        # Counted first, a user with very many rows is one row per task when the users join.
        counts = rows.select(F.explode(F.array_distinct(F.array_compact(ids))).alias("id")).groupBy("id").count()
        return gone.join(counts, F.col(column) == F.col("id")).select("pseudonym", F.col("count").alias(name))

    def without(rows: DataFrame, **columns: str) -> DataFrame:
        for theirs, column in columns.items():
            rows = rows.join(gone.select(F.col(column).alias("_gone")), F.col(theirs) == F.col("_gone"), "left_anti")
        return rows.select("row.*")

    table = lambda name: read_table(spark, folder, name).select(F.struct("*").alias("row"))
    messages = ingest.parse_payloads(table("txn_messages").select(
        "row", decode_utf8("row.key").alias("key_id"), decode_utf8("row.value").alias("payload")))
    messages = messages.select("row", "reason", "key_id", F.when(F.col("reason") == "accepted", F.col("user_id")).alias("user_id"))
    lines = ingest.parse_payloads(table("txn_lines").select("row", strip_line("row.value").alias("payload")))
    lines = lines.select("row", "reason", is_blank("payload").alias("blank"), F.when(F.col("reason") == "accepted", F.col("user_id")).alias("user_id"))
    records = table("vector_records").withColumn("owner", F.col("row.metadata.anonymized_id"))

    without(messages.where("reason = 'accepted'"), key_id="user", user_id="user").write.parquet(f"{target}/txn_messages.parquet")
    without(lines.where("reason = 'accepted' OR blank"), user_id="user").write.parquet(f"{target}/txn_lines.parquet")
    without(records, owner="pseudonym").write.parquet(f"{target}/vector_records.parquet")

    found = [
        counted(messages, F.array("key_id", "user_id"), "user", "n_messages"),
        counted(lines, F.array("user_id"), "user", "n_lines"),
        counted(records, F.array("owner"), "pseudonym", "n_records"),
    ]
    report = reduce(lambda all_, some: all_.join(some, "pseudonym", "left"), found, gone.select("pseudonym"))
    counts = [F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_messages", "n_lines", "n_records")]
    return _kept(report.select(F.col("pseudonym").alias("anonymized_id"), *counts), f"{target}/report")


def rotate_email_keys(
    spark: SparkSession, folder: str, old: str | None = None, new: str | None = None, out: str | None = None
) -> DataFrame:
    """Encrypt every accepted payload's email under a new key.

    Tokens that open with the old key are encrypted anew (``rotated``) and so are emails in clear text
    (``plaintext``); payloads without an email are ``missing``; all others are ``unreadable`` and keep
    what they hold. Emails are clear only inside one projection, and no key is written. The result goes to
    ``<out>/tokens``, the places of unreadable tokens to ``<out>/unreadable``.
    """
    before, after = fernet_key(spark, old), fernet_key(spark, new, "new_key")
    target = (out or run_dir(spark, "rotated")).rstrip("/")
    columns = ["transaction_id", "email_enc"]
    messages = ingest.accepted(parsed_messages(spark, folder)).select(
        F.lit("txn_messages").alias("source"), ingest.message_locator().alias("locator"), *columns)
    lines = ingest.accepted(parsed_lines(spark, folder)).select(
        F.lit("txn_lines").alias("source"), ingest.line_locator().alias("locator"), *columns)
    opened = privacy.decrypt_column(messages.unionByName(lines), "email_enc", before, out="clear", status="state")
    status = (
        F.when(F.col("email_enc").isNull(), "missing")
        .when(F.col("email_enc").contains("@"), "plaintext")
        .when(F.col("state") == "ok", "rotated")
        .otherwise("unreadable")
    )
    email = F.when(status == "plaintext", F.col("email_enc")).when(status == "rotated", F.col("clear"))
    token = F.coalesce(encrypt_token(email, after), F.col("email_enc"))
    rotated = _kept(opened.select("source", "locator", "transaction_id", status.alias("status"), token.alias("email_enc")), f"{target}/tokens")
    rotated.where("status = 'unreadable'").select("source", "locator").write.parquet(f"{target}/unreadable")
    return rotated


def expected_records(accepted: DataFrame, salt: str = DEFAULT_SALT) -> DataFrame:
    """What the collection should hold for accepted messages: ``id, metadata, document``."""
    latest = ingest.latest_versions(accepted, MESSAGE_ORDER)
    secured = privacy.with_document(privacy.secure_transactions(latest, salt, PIPELINE_AUDIT_TAG))
    return secured.select(
        F.col("transaction_id").alias("id"),
        F.struct("anonymized_id", "amount", "currency", "audit_tag").cast(METADATA_SCHEMA).alias("metadata"), "document")


def _same_vectors(ids: DataFrame):
    """A check: no id of ``ids`` is lost, none occurs twice, and all vectors have one length."""

    def check(written: DataFrame) -> None:
        lost = ids.select("id").join(written.select("id"), "id", "left_anti").count()
        found = written.agg(F.count("*").alias("n"), F.count_distinct("id").alias("ids"),
                            F.count_distinct(F.when(F.col("embedding").isNotNull(), F.size("embedding"))).alias("lengths")).first()
        if lost or found.n != found.ids or found.lengths > 1:
            raise CheckFailed(f"{lost} ids lost, {found.n - found.ids} repeated, vectors of {found.lengths} lengths")

    return check


def reconcile_collection(spark: SparkSession, folder: str, table: VersionedTable, encoder: Encoder | None = None) -> DataFrame:
    """Compare the collection with the topic, and repair only what differs.

    Returns the transactions whose record is ``missing`` or ``outdated`` (other metadata), with the right
    record. Only these are embedded; they replace their old records in a new version of the collection. If
    nothing differs, no version is written.
    """
    stored = table.read()
    wanted = expected_records(ingest.accepted(parsed_messages(spark, folder)))
    held = stored.select(F.col("id").alias("held_id"), F.col("metadata").alias("held"))
    problem = F.when(F.col("held_id").isNull(), "missing").when(~F.col("metadata").eqNullSafe(F.col("held")), "outdated")
    compared = wanted.join(held, F.col("id") == F.col("held_id"), "left").select("id", problem.alias("problem"), "metadata", "document")
    wrong = _kept(compared.where("problem IS NOT NULL"), run_dir(spark, "reconciled"))
    if not wrong.isEmpty():
        new = wrong.select("id", embed_text("document", encoder or configured_encoder(spark)).alias("embedding"), "metadata", "document")
        columns = ["id", "embedding", "metadata", "document"]
        unchanged = stored.select(*columns).join(wrong.select("id"), "id", "left_anti")
        table.publish(unchanged.unionByName(new), _same_vectors(stored.select("id").union(wrong.select("id"))))
    return wrong


def reembed_collection(
    spark: SparkSession, folder: str, encoder: Encoder | None = None, table: VersionedTable | None = None
) -> DataFrame:
    """Embed every current document anew, for example with another encoder, as a new version of the collection.

    Old vectors aren't read, so missing and damaged ones are replaced too. Readers of ``table`` (default:
    a new one below the checkpoint folder) switch once no id is lost and all vectors have one length.
    """
    table = table or VersionedTable(spark, run_dir(spark, "collection"))
    current = current_collection(spark, folder).select("id", "metadata", "document")
    vector = embed_text("document", encoder or configured_encoder(spark)).alias("embedding")
    table.publish(current.select("id", vector, "metadata", "document"), _same_vectors(current))
    return table.read()
