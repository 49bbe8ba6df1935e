"""Stream metrics from the per-micro-batch log.

The vectorizing job appends one ``batch_log`` row per micro-batch: ``run_id, batch_id,
ended_at, n_rows, n_scrubbed, duration_s``. These operators turn it into the monitoring views:
totals, histograms, running totals and rates. A restart can log a batch twice; every operator
first keeps one row per ``(run_id, batch_id)``.

The log has one row per micro-batch, so it stays small however much data the stream moves.
Running totals are blocked prefix sums and trailing windows are computed per (run, day), so
even a run of millions of batches never lands in one window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shroud.functions.sums import exact_sum
from shroud.schemas import DEFAULT_LATENCY_BOUNDS


def dedupe_batches(log: DataFrame) -> DataFrame:
    """One row per ``(run_id, batch_id)``: the one with the greatest ``ended_at``, then duration."""
    best = F.max(F.struct("ended_at", "duration_s", "n_rows", "n_scrubbed"))
    return log.groupBy("run_id", "batch_id").agg(best.alias("__b")).select(
        "run_id", "batch_id", "__b.ended_at", "__b.n_rows", "__b.n_scrubbed", "__b.duration_s"
    )


# Batches per block of the blocked running total, and seconds per bucket of trailing windows.
BLOCK_BATCHES = 4096
BUCKET_SECONDS = 86_400


def with_running_total(batches: DataFrame) -> DataFrame:
    """Add ``records_total``: the run's n_rows summed over batch ids up to each batch.

    A blocked prefix sum, so a long run is never one window task: batch ids are cut into
    blocks of ``BLOCK_BATCHES``, each block's total is summed, the offsets of the blocks (one
    row per block, a small table) come from a window over the blocks, and each row adds its
    running sum within its block.
    """
    blocked = batches.withColumn("__blk", F.floor(F.col("batch_id") / BLOCK_BATCHES).cast("bigint"))
    sums = blocked.groupBy("run_id", "__blk").agg(F.sum("n_rows").alias("__s"))
    earlier = Window.partitionBy("run_id").orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("run_id", "__blk", F.coalesce(F.sum("__s").over(earlier), F.lit(0)).alias("__off"))
    within = Window.partitionBy("run_id", "__blk").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = blocked.join(offsets, ["run_id", "__blk"])
    total = (F.col("__off") + F.sum("n_rows").over(within)).cast("bigint")
    return joined.withColumn("records_total", total).drop("__blk", "__off")


def _trailing_frames(batches: DataFrame, seconds: int) -> tuple[DataFrame, Window]:
    """Rows arranged so a trailing ``seconds`` window is computed per (run, day bucket).

    Each row belongs to the bucket of its ``ended_at``; rows in the last ``seconds - 1``
    seconds of a bucket are also copied into the next bucket (``__own`` false) so windows at
    the start of a bucket still see them. No window spans more than one bucket's rows.
    """
    bucket = F.floor(F.col("ended_at") / BUCKET_SECONDS).cast("bigint")
    own = batches.withColumn("__bk", bucket).withColumn("__own", F.lit(True))
    near_end = F.col("ended_at") - bucket * BUCKET_SECONDS >= BUCKET_SECONDS - (seconds - 1)
    tail = batches.where(near_end).withColumn("__bk", bucket + 1).withColumn("__own", F.lit(False))
    w = Window.partitionBy("run_id", "__bk").orderBy("ended_at").rangeBetween(-(seconds - 1), Window.currentRow)
    return own.unionByName(tail), w


def records_running_total(log: DataFrame) -> DataFrame:
    """Cumulative records per run after each micro-batch."""
    return with_running_total(dedupe_batches(log)).select("run_id", "batch_id", "ended_at", "n_rows", "records_total")


def records_rate(log: DataFrame, seconds: int = 60) -> DataFrame:
    """Per-second growth of the running total over the trailing ``seconds`` of each batch.

    The window holds the run's batches with ``ended_at`` from ``t - seconds + 1`` to ``t``. The
    rate is (greatest total - least total) / (latest end - earliest end) in that window, NULL
    when the time span is 0; there is no extrapolation to the window edges.
    """
    frames, w = _trailing_frames(with_running_total(dedupe_batches(log)), seconds)
    span = F.max("ended_at").over(w) - F.min("ended_at").over(w)
    growth = F.max("records_total").over(w) - F.min("records_total").over(w)
    rate = F.when(span != 0, growth / span)
    return frames.select("run_id", "batch_id", "ended_at", rate.alias("rate"), "__own").where("__own").drop("__own")


def pii_scrubbed_total(log: DataFrame) -> DataFrame:
    """Per run: identifiers pseudonymized, records processed and batches run."""
    return dedupe_batches(log).groupBy("run_id").agg(
        F.sum("n_scrubbed").alias("pii_scrubbed"),
        F.sum("n_rows").alias("records"),
        F.count(F.lit(1)).alias("batches"),
    )


def throughput_by_run(log: DataFrame) -> DataFrame:
    """Per run: records, busy seconds and records per busy second (NULL for no busy time)."""
    totals = dedupe_batches(log).groupBy("run_id").agg(
        F.sum("n_rows").alias("records"), exact_sum("duration_s").alias("busy_seconds")
    )
    rate = F.when(F.col("busy_seconds") != 0, F.col("records") / F.col("busy_seconds"))
    return totals.withColumn("records_per_s", rate)


def latency_histogram(log: DataFrame, bounds: tuple[str, ...] = DEFAULT_LATENCY_BOUNDS) -> DataFrame:
    """Cumulative histogram of batch durations per run, one row per bound.

    One aggregation computes every bucket as a conditional count; the per-run row is then
    unpivoted into one row per bound. Bounds are inclusive and ``+Inf`` counts everything.
    """
    batches = dedupe_batches(log)
    d = F.col("duration_s")
    aggs = [F.count(F.lit(1)).alias("count"), exact_sum(d).alias("sum")]
    for i, b in enumerate(bounds):
        cond = F.lit(True) if b == "+Inf" else d <= float(b)
        aggs.append(F.count_if(cond).alias(f"__b{i}"))
    per_run = batches.groupBy("run_id").agg(*aggs)
    buckets = F.array(*[F.struct(F.lit(b).alias("le"), F.col(f"__b{i}").alias("bucket")) for i, b in enumerate(bounds)])
    return per_run.select("run_id", F.explode(buckets).alias("__x"), "count", "sum").select(
        "run_id", "__x.le", "__x.bucket", "count", "sum"
    )


def latest_metric(log: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Per run with a batch ending in ``[start, end]``: its greatest batch there and the running
    total at that batch (earlier batches count toward the total)."""
    batches = with_running_total(dedupe_batches(log))
    in_range = F.lit(True)
    if start is not None:
        in_range = in_range & (F.col("ended_at") >= start)
    if end is not None:
        in_range = in_range & (F.col("ended_at") <= end)
    last = batches.where(in_range).groupBy("run_id").agg(
        F.max(F.struct("batch_id", "ended_at", "records_total")).alias("__l")
    )
    return last.select("run_id", "__l.batch_id", "__l.ended_at", F.col("__l.records_total").alias("value"))


def dashboard_panels(log: DataFrame, range_seconds: int = 900, rate_seconds: int = 60) -> DataFrame:
    """The dashboard's two panels per run over the last ``range_seconds`` of the log.

    ``records_total`` is the running total at the run's last batch in the range and
    ``rate_1m`` the growth from the smallest total among the run's batches in the trailing
    ``rate_seconds`` before that batch, divided by the time between the two; NULL when only one
    batch falls in that span. The range end is the log's latest ``ended_at``, a scalar
    subquery rather than a join.
    """
    end = log.agg(F.max("ended_at")).scalar()
    frames, w = _trailing_frames(with_running_total(dedupe_batches(log)), rate_seconds)
    batches = frames.select(
        "run_id",
        "batch_id",
        "ended_at",
        "records_total",
        F.min(F.struct(F.col("records_total").alias("t"), F.col("ended_at").alias("e"))).over(w).alias("__f"),
        F.count(F.lit(1)).over(w).alias("__n"),
        "__own",
    ).where("__own")
    in_range = (F.col("ended_at") > end - range_seconds) & (F.col("ended_at") <= end)
    last = batches.where(in_range).groupBy("run_id").agg(
        F.max(F.struct("batch_id", "ended_at", "records_total", "__f", "__n")).alias("__l")
    )
    span = F.col("__l.ended_at") - F.col("__l.__f.e")
    growth = F.col("__l.records_total") - F.col("__l.__f.t")
    rate = F.when((F.col("__l.__n") > 1) & (span != 0), growth / span)
    return last.select("run_id", F.col("__l.records_total").alias("records_total"), rate.alias("rate_1m"))


def producer_throughput(runs: DataFrame) -> DataFrame:
    """Records per second for every producer worker and for each run as a whole.

    Identical repeated rows count once. A run's time is its latest end minus its earliest
    start, NULL if any worker never ended; the rate is NULL unless the time is above 0.
    """
    workers = runs.dropDuplicates()
    seconds = (F.unix_micros(F.col("ended_at")) - F.unix_micros(F.col("started_at"))) / 1e6
    per_worker = workers.select("run_id", "worker_id", "records", seconds.alias("seconds"))
    per_run = workers.groupBy("run_id").agg(
        F.sum("records").alias("records"),
        F.when(
            F.count_if(F.col("ended_at").isNull()) == 0,
            (F.unix_micros(F.max("ended_at")) - F.unix_micros(F.min("started_at"))) / 1e6,
        ).alias("seconds"),
    ).select("run_id", F.lit(None).cast("int").alias("worker_id"), "records", "seconds")
    both = per_worker.unionByName(per_run)
    rate = F.when(F.col("seconds") > 0, F.col("records") / F.col("seconds"))
    return both.withColumn("records_per_s", rate)
