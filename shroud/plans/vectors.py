"""Jobs over the vector collection's append log (``vector_records``) and the embedders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.operators import audits, collection
from shroud.operators.chunks import ParquetChunkWriter, write_chunks
from shroud.operators.embed import embed_text
from shroud.schemas import DEFAULT_CHUNK_SIZE, DEFAULT_SALT
from shroud.session import run_dir
from shroud.settings import configured_encoder
from shroud.sources.tables import events_as_transactions, read_table
from shroud.streaming.jobs import secure_documents

# Vector length of the sentence encoder the collection is built for (all-MiniLM-L6-v2).
ENCODER_DIMS = 384


def vector_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vector_records")


def current_collection(spark: SparkSession, folder: str) -> DataFrame:
    """The collection now: per non-NULL id, its latest row of the append log."""
    return collection.latest_per_id(vector_log(spark, folder))


def collection_latest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Reduce the append log to the current record per id and store it as a new compacted table.

    The compacted copy goes to ``out`` (default: a new folder below the checkpoint folder) and
    never over the log being read; the result is read back from it.
    """
    target = out or run_dir(spark, "collection_latest")
    current_collection(spark, folder).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def collection_as_of(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """The collection as it stood after write batch ``batch_id`` (default: the median batch).

    The default is a scalar subquery, so the job is one plan over the log.
    """
    log = vector_log(spark, folder)
    if batch_id is None:
        bound = log.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_id)")).scalar()
        return collection.latest_per_id(log.where(F.col("batch_id") <= bound))
    return collection.collection_as_of(log, batch_id)


def upsert_vectors(spark: SparkSession, folder: str, batch_id: int | None = None, out: str | None = None) -> DataFrame:
    """Upsert the log's batches from ``batch_id`` on into the collection as it stood before.

    ``batch_id`` defaults to the log's last batch. The merged collection is written as a new
    version (never over the log) and read back.
    """
    log = vector_log(spark, folder)
    bound = log.agg(F.max("batch_id")).scalar() if batch_id is None else F.lit(batch_id)
    base = collection.latest_per_id(log.where(F.col("batch_id") < bound))
    updates = log.where(F.col("batch_id") >= bound)
    merged = collection.upsert(base, updates)
    target = out or run_dir(spark, "upsert_vectors")
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def upsert_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per write batch: rows, NULL ids, inserted, updated and unchanged ids."""
    return collection.upsert_change_counts(vector_log(spark, folder))


def identical_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the current collection that store exactly the same embedding as another id."""
    return collection.identical_vectors(current_collection(spark, folder))


def batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct ids written per micro-batch."""
    return audits.batch_counts(vector_log(spark, folder))


def vector_quality_audit(spark: SparkSession, folder: str, dims: int = ENCODER_DIMS) -> DataFrame:
    """Per write batch: embeddings missing, of the wrong length, all zero, not unit, or ok."""
    return audits.vector_quality_audit(vector_log(spark, folder), dims)


def pseudonym_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pseudonyms that are missing, malformed, or raw identifiers."""
    return audits.pseudonym_audit(vector_log(spark, folder))


def document_leak_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per write batch: stored documents off the template or carrying emails or raw ids."""
    return audits.document_leak_audit(vector_log(spark, folder))


def chunk_receipts(
    spark: SparkSession, folder: str, chunk_size: int = DEFAULT_CHUNK_SIZE, store: str | None = None
) -> DataFrame:
    """Send the current collection to a store in chunks per partition; one receipt per chunk.

    The store is a folder of Parquet chunk files (default: a new folder below the checkpoint
    folder). The receipts are computed once and cached, so reading them does not resend.
    """
    writer = ParquetChunkWriter(store or run_dir(spark, "vector_store"))
    receipts = write_chunks(current_collection(spark, folder), writer, chunk_size)
    return _materialize(spark, receipts)


def _materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Run ``df`` once into a table in the checkpoint folder and read it back."""
    target = run_dir(spark, "receipts")
    df.write.parquet(target)
    return spark.read.parquet(target)


def embed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text embedded by the configured sentence encoder."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return docs.select("doc_id", embed_text("text", configured_encoder(spark, ENCODER_DIMS)).alias("embedding"))


def vectorize_events(events: DataFrame, encoder, salt: str = DEFAULT_SALT) -> DataFrame:
    """The vectorizing job's records for a bounded batch of events.

    Repeated event ids keep their row with the greatest ``ts``, then ``value``; the rest follows
    the streaming job: pseudonym, document, embedding and metadata.
    """
    newest = events.groupBy("event_id").agg(F.max(F.struct("ts", "value", "user_id", "event_type")).alias("__e"))
    flat = newest.select("event_id", "__e.*")
    tx = events_as_transactions(flat, with_email=False)
    docs = secure_documents(tx, salt)
    return docs.select(
        F.col("transaction_id").alias("id"),
        embed_text("document", encoder).alias("embedding"),
        F.struct("anonymized_id", "amount", "currency", "audit_tag").alias("metadata"),
        "document",
    )


def vectorize_events_batch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Vectorize the shared events once as a bounded batch into a new Parquet collection.

    Every row is derived deterministically from its event (repeated event ids keep one row),
    so running the job again over the same input writes an identical collection. ``out`` must
    not exist yet: the job never deletes an existing table.
    """
    target = out or run_dir(spark, "vectorize_events")
    records = vectorize_events(read_table(spark, folder, "events"), configured_encoder(spark, ENCODER_DIMS))
    records.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)



# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the tests.
_CURRENT = """
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, written_at DESC, document DESC) AS rn
    FROM vector_records WHERE id IS NOT NULL) WHERE rn = 1)"""

COLLECTION_LATEST_SQL = f"""
WITH {_CURRENT}
SELECT id, embedding, metadata, document, batch_id, written_at FROM current
"""

BATCH_COUNTS_SQL = """
SELECT batch_id, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM vector_records GROUP BY batch_id
"""

VECTOR_QUALITY_AUDIT_SQL = """
WITH classed AS (
  SELECT batch_id, CASE
    WHEN embedding IS NULL THEN 'null_embedding'
    WHEN len(embedding) <> 384 THEN 'wrong_length'
    WHEN coalesce(list_bool_and(list_transform(embedding, lambda x: x = 0)), true) THEN 'zero'
    WHEN NOT coalesce(sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) BETWEEN 0.999 AND 1.001, false)
      THEN 'not_unit'
    ELSE 'ok' END AS c
  FROM vector_records)
SELECT batch_id, count(*) AS rows,
  count(*) FILTER (WHERE c = 'null_embedding') AS null_embedding,
  count(*) FILTER (WHERE c = 'wrong_length') AS wrong_length,
  count(*) FILTER (WHERE c = 'zero') AS zero,
  count(*) FILTER (WHERE c = 'not_unit') AS not_unit,
  count(*) FILTER (WHERE c = 'ok') AS ok
FROM classed GROUP BY batch_id
"""

PSEUDONYM_AUDIT_SQL = """
SELECT count(*) AS rows,
  count(*) FILTER (WHERE metadata.anonymized_id IS NULL) AS null_digest,
  count(*) FILTER (WHERE NOT regexp_full_match(metadata.anonymized_id, '[0-9a-f]{64}')) AS bad_shape,
  count(*) FILTER (WHERE regexp_matches(metadata.anonymized_id,
    '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS raw_like
FROM vector_records
"""

DOCUMENT_LEAK_AUDIT_SQL = """
SELECT batch_id, count(*) AS rows,
  count(*) FILTER (WHERE NOT regexp_full_match(document, 'User [0-9a-f]{64} Transacted [^ ]+ [^ ]+', 's')) AS off_template,
  count(*) FILTER (WHERE contains(document, '@')) AS has_email,
  count(*) FILTER (WHERE regexp_matches(document,
    '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')) AS has_uuid
FROM vector_records GROUP BY batch_id
"""

IDENTICAL_VECTORS_SQL = f"""
WITH {_CURRENT},
keyed AS (SELECT id, list_transform(embedding, lambda x: x + 0.0) AS v FROM current WHERE embedding IS NOT NULL),
groups AS (SELECT v, min(id) AS group_id, count(*) AS group_size FROM keyed GROUP BY v HAVING count(*) > 1)
SELECT keyed.id, groups.group_id, groups.group_size FROM keyed JOIN groups ON keyed.v = groups.v
"""

UPSERT_CHANGE_COUNTS_SQL = """
WITH winners AS (
  SELECT id, batch_id, embedding, metadata, document FROM (
    SELECT *, row_number() OVER (PARTITION BY id, batch_id ORDER BY written_at DESC, document DESC) AS rn
    FROM vector_records WHERE id IS NOT NULL) WHERE rn = 1),
stepped AS (
  SELECT batch_id,
    lag(batch_id) OVER w AS prev_batch,
    lag(embedding) OVER w AS prev_embedding, lag(metadata) OVER w AS prev_metadata, lag(document) OVER w AS prev_document,
    embedding, metadata, document
  FROM winners WINDOW w AS (PARTITION BY id ORDER BY batch_id)),
changes AS (
  SELECT batch_id,
    count(*) FILTER (WHERE prev_batch IS NULL) AS inserted,
    count(*) FILTER (WHERE prev_batch IS NOT NULL AND (embedding IS DISTINCT FROM prev_embedding
      OR metadata IS DISTINCT FROM prev_metadata OR document IS DISTINCT FROM prev_document)) AS updated,
    count(*) FILTER (WHERE prev_batch IS NOT NULL AND embedding IS NOT DISTINCT FROM prev_embedding
      AND metadata IS NOT DISTINCT FROM prev_metadata AND document IS NOT DISTINCT FROM prev_document) AS unchanged
  FROM stepped GROUP BY batch_id),
rows AS (SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids FROM vector_records GROUP BY batch_id)
SELECT rows.batch_id, rows.rows, rows.null_ids, coalesce(inserted, 0) AS inserted, coalesce(updated, 0) AS updated,
  coalesce(unchanged, 0) AS unchanged
FROM rows LEFT JOIN changes USING (batch_id)
"""
