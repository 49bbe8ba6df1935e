"""Sending records to an external vector store in fixed-size chunks, one writer per partition.

:func:`write_chunks` runs as ``mapInPandas``: each task opens its writer lazily, only when its
partition has rows, sends chunks of ``chunk_size`` rows (the last one shorter) and yields one
receipt per chunk. A failing write raises, so the task fails and Spark retries it; the store's
upsert by id makes the retried chunks harmless. Nothing is dropped silently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shroud.schemas import DEFAULT_CHUNK_SIZE
from shroud.session import ship_package

RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("chunk_no", T.IntegerType()),
        T.StructField("n_records", T.IntegerType()),
    ]
)


class ParquetChunkWriter:
    """A store stand-in that writes every chunk as one Parquet file under ``folder``.

    File names carry partition, attempt and chunk numbers, so a retried task writes new files
    and readers dedupe by id, as with any upsert-by-id store. With ``schema``, a chunk's file has
    these types even where a column holds only NULL.
    """

    def __init__(self, folder: str, schema: T.StructType | None = None):
        self.folder = folder.rstrip("/")
        self.schema = to_arrow_schema(schema) if schema else None

    def open(self, partition_id: int, attempt: int) -> Callable[[int, pd.DataFrame], None]:
        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        fs, root = pafs.FileSystem.from_uri(self.folder)
        fs.create_dir(root, recursive=True)

        def send(chunk_no: int, chunk: pd.DataFrame) -> None:
            name = f"part-{partition_id:05d}-{attempt}-{chunk_no:06d}.parquet"
            # Readers skip names with a leading dot, so they never see half a file.
            pq.write_table(pa.Table.from_pandas(chunk, self.schema, preserve_index=False), f"{root}/.{name}", filesystem=fs)
            fs.move(f"{root}/.{name}", f"{root}/{name}")

        return send


class NullChunkWriter:
    """Accepts every chunk and stores nothing; for dry runs."""

    def open(self, partition_id: int, attempt: int) -> Callable[[int, pd.DataFrame], None]:
        return lambda chunk_no, chunk: None


def write_chunks(records: DataFrame, writer, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Send ``records`` partition by partition in chunks; one receipt row per chunk."""
    if chunk_size < 1:
        raise ValueError("chunk_size must be at least 1")
    ship_package(records.sparkSession)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        partition_id = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        sink = None
        pending: list[pd.DataFrame] = []
        held = 0
        chunk_no = 0
        receipts = []

        def flush(final: bool):
            nonlocal pending, held, chunk_no, sink
            buf = pd.concat(pending, ignore_index=True) if pending else None
            start = 0
            while buf is not None and (len(buf) - start >= chunk_size or (final and len(buf) > start)):
                chunk = buf.iloc[start : start + chunk_size]
                if sink is None:
                    sink = writer.open(partition_id, attempt)
                sink(chunk_no, chunk)
                receipts.append((partition_id, chunk_no, len(chunk)))
                chunk_no += 1
                start += len(chunk)
            pending = [buf.iloc[start:]] if buf is not None and start < len(buf) else []
            held = sum(len(p) for p in pending)

        for batch in batches:
            if batch.empty:
                continue
            pending.append(batch)
            held += len(batch)
            if held >= chunk_size:
                flush(final=False)
        flush(final=True)
        if receipts:
            yield pd.DataFrame(receipts, columns=["partition_id", "chunk_no", "n_records"])

    return records.mapInPandas(send, RECEIPT_SCHEMA)
