"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shroud.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once as Parquet below the checkpoint folder and read from there.

    What follows reads the table instead of computing it again, also after losing executors.
    """
    path = run_dir(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like :func:`stored` whose tables are deleted at the end of the block."""
    paths = []

    def hold(df: DataFrame, name: str) -> DataFrame:
        paths.append(run_dir(spark, f"llm-{name}"))
        df.write.parquet(paths[-1])
        return spark.read.schema(df.schema).parquet(paths[-1])

    try:
        yield hold
    finally:
        for path in paths:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
