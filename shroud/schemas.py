"""Schemas and fixed values shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields of a transaction payload, in the order the producer writes them.
TRANSACTION_STRING_FIELDS = ("transaction_id", "user_id", "email_enc", "currency", "meta")
TRANSACTION_NUMBER_FIELDS = ("amount", "timestamp")
TRANSACTION_FIELDS = ("transaction_id", "user_id", "email_enc", "amount", "currency", "timestamp", "meta")

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name in TRANSACTION_NUMBER_FIELDS else T.StringType())
        for name in TRANSACTION_FIELDS
    ]
)

# Columns of the Kafka source, as Spark's Kafka reader delivers them.
KAFKA_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

METADATA_SCHEMA = T.StructType(
    [
        T.StructField("anonymized_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("audit_tag", T.StringType()),
    ]
)

# One record of the vector collection.
VECTOR_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("metadata", METADATA_SCHEMA),
        T.StructField("document", T.StringType()),
    ]
)

# The append log of the collection adds the writing batch and the write time.
COLLECTION_LOG_SCHEMA = T.StructType(
    VECTOR_RECORD_SCHEMA.fields
    + [T.StructField("batch_id", T.LongType()), T.StructField("written_at", T.TimestampType())]
)

BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("ended_at", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_scrubbed", T.LongType()),
        T.StructField("duration_s", T.DoubleType()),
    ]
)

# Salt the pipeline falls back to when none is configured.
DEFAULT_SALT = "default_salt"

# Audit tags: the vectorizing job marks rows with the first, the audit-trail job with the second.
PIPELINE_AUDIT_TAG = "secure_pipeline_v1"
STREAM_AUDIT_TAG = "secure_spark_v1"

# Default topic of the transaction stream.
DEFAULT_TOPIC = "secure-data-stream"

# Rows per request when records are sent to an external vector store.
DEFAULT_CHUNK_SIZE = 100

# Bucket bounds, in seconds, of the monitoring client's default latency histogram, as printed.
DEFAULT_LATENCY_BOUNDS = (
    "0.005", "0.01", "0.025", "0.05", "0.075", "0.1", "0.25", "0.5", "0.75", "1.0",
    "2.5", "5.0", "7.5", "10.0", "+Inf",
)

# Name of the processed-records counter and the dashboard's default look-back.
RECORDS_COUNTER = "pipeline_records_processed_total"
DASHBOARD_RANGE_SECONDS = 900

# Rejection reasons, in the order they are tested.
REJECT_REASONS = ("empty", "not_json", "bad_type", "no_transaction_id")
