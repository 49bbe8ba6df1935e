"""The main job against an external vector store: follow the topic and upsert what changes.

A streaming aggregation keeps the greatest version of every transaction in the stream's state and passes
on the transactions that a micro-batch touched. So the store ends up with the greatest version whatever
the order of arrival, although it only knows plain upserts: a late old message sends the newest version
again. State and offsets commit together, so a batch that failed, or was cut off by a restart, is sent
again as it was.

Rejected payloads go to their own table through a second query, so that they take up no state.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shroud.operators.chunks import ParquetChunkWriter, write_chunks
from shroud.operators.collection import latest_per_id
from shroud.operators.embed import Encoder
from shroud.schemas import DEFAULT_CHUNK_SIZE, DEFAULT_SALT, VECTOR_RECORD_SCHEMA
from shroud.session import ship_package
from shroud.streaming.jobs import JobPaths, newest_versions, parsed_message_stream, rejected_payloads, vector_records
from shroud.streaming.sinks import read_batches, start_stream, write_batch


class VectorStore(Protocol):
    """What the job needs of a store. Batches arrive in order, a failed one again."""

    def create(self) -> None:
        """Create the collection unless it exists."""

    def writer(self, batch_id: int):
        """An object whose ``open(partition_id, attempt)`` gives tasks a function to send a chunk."""


class ParquetVectorStore:
    """A store in a folder: each request adds a file, and readers see the last record of each id."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def create(self) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)

    def writer(self, batch_id: int) -> ParquetChunkWriter:
        return ParquetChunkWriter(f"{self.folder}/batch_id={batch_id}", VECTOR_RECORD_SCHEMA)

    def records(self) -> DataFrame:
        schema = T.StructType([*VECTOR_RECORD_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
        return latest_per_id(read_batches(self.spark, self.folder, schema), ["batch_id"]).select(*VECTOR_RECORD_SCHEMA.names)


def deliver_vectors(
    messages: DataFrame, store: VectorStore, paths: JobPaths, encoder: Encoder,
    salt: str = DEFAULT_SALT, interval: str | None = None, chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> None:
    """Send each transaction of a message stream to ``store``, in requests of at most ``chunk_size`` records.

    Ends when the input is drained or, with an ``interval``, when the queries are stopped. A request that
    fails after its task's retries fails the micro-batch and the job; a rerun starts with that batch.
    """
    store.create()
    # Shipped once, before both queries copy the session and its settings.
    ship_package(messages.sparkSession)
    parsed = parsed_message_stream(messages)

    def send(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.persist()
        try:
            receipts = write_chunks(vector_records(batch, encoder, salt).select(*VECTOR_RECORD_SCHEMA.names), store.writer(batch_id), chunk_size)
            sent, due = receipts.agg(F.sum("n_records")).first()[0], batch.count()
            if sent != due:
                raise RuntimeError(f"{sent} of {due} records of batch {batch_id} were sent")
        finally:
            batch.unpersist()

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            write_batch(batch, paths.rejects, batch_id)

    queries = [
        start_stream(newest_versions(parsed.where("reason = 'accepted'")), send, f"{paths.checkpoint}/records", interval=interval, mode="update"),
        start_stream(rejected_payloads(parsed, salt), set_aside, f"{paths.checkpoint}/rejects", interval=interval),
    ]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
