"""Session helpers: the shared working folder and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Callers bring their own session; these are advice.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Keys and salts enter plans as hex text and binary literals; hide any run of 16 or more
    # hex digits in plan output.
    "spark.sql.redaction.string.regex": "(?i)(0x)?[0-9a-f]{16,}",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and compacted copies below it. It must be
    on storage every executor sees. When the session names no checkpoint folder, the catalog's
    warehouse folder (``spark.sql.warehouse.dir``, shared storage on a cluster) is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = f"{warehouse.rstrip('/')}/_shroud_work"
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/shroud/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per session.

    Operators that run Python on the workers (embedding, search scoring, chunked writes) call
    this. When the package is installed on the cluster, the shipped copy is simply unused. The
    archive is written below the checkpoint folder, which every executor can read.
    """
    if spark.conf.get("spark.shroud.shipped", "false") == "true":
        return
    import io
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{run_dir(spark, 'pyfiles')}/shroud.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    spark.sparkContext.addPyFile(target)
    spark.conf.set("spark.shroud.shipped", "true")
