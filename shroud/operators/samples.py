"""Scraped metric samples: latest values, counter resets, increases and rates.

A series is one ``(instance, metric, le)``. Counters are cumulative per process and restart
from zero when the process restarts; NaN marks a stale series. Samples repeated at the same
scrape time are identical and count once.

Per-series order is needed for resets, increases and rates; it is computed per series and
day, with the previous day's last sample carried over, so no window grows with a series' age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shroud.functions.sums import exact_sum

SERIES = ["instance", "metric", "le"]
COUNTER_SUFFIXES = ("_total", "_count", "_sum", "_bucket")


def clean_samples(samples: DataFrame) -> DataFrame:
    """Non-NaN samples, one per series and scrape time."""
    return samples.where(~F.isnan("value") & F.col("value").isNotNull()).dropDuplicates(SERIES + ["scraped_at"])


DAY_MICROS = 86_400 * 1_000_000


def counter_samples(samples: DataFrame) -> DataFrame:
    """Clean samples of counter series, each with its series' previous value.

    The previous value is found per (series, day): within a day by a window, and for a day's
    first sample from the last sample of the series' latest earlier day, which a small
    per-day summary carries over. A long-lived series is never one window task.
    """
    is_counter = F.lit(False)
    for suffix in COUNTER_SUFFIXES:
        is_counter = is_counter | F.col("metric").endswith(suffix)
    counters = clean_samples(samples.where(is_counter)).withColumn(
        "__day", F.floor(F.unix_micros("scraped_at") / DAY_MICROS).cast("bigint")
    )
    lasts = counters.groupBy(*SERIES, "__day").agg(F.max(F.struct("scraped_at", "value")).alias("__last"))
    by_day = Window.partitionBy(*SERIES).orderBy("__day")
    carry = lasts.select(*SERIES, "__day", F.lag("__last").over(by_day).getField("value").alias("__carry"))
    within = Window.partitionBy(*SERIES, "__day").orderBy("scraped_at")
    stepped = counters.withColumn("__prev_day", F.lag("value").over(within))
    joined = stepped.join(carry, SERIES + ["__day"])
    return joined.withColumn("__prev", F.coalesce("__prev_day", "__carry")).drop("__day", "__prev_day", "__carry")


def samples_latest_value(samples: DataFrame, end=None, minutes: int = 15) -> DataFrame:
    """Per series, the latest non-NaN sample in ``(end - minutes, end]``.

    ``end`` defaults to the latest scrape time in the table, as a scalar subquery.
    """
    t = samples.agg(F.max("scraped_at")).scalar() if end is None else F.lit(end).cast("timestamp")
    window = (F.col("scraped_at") > t - F.expr(f"INTERVAL {int(minutes)} MINUTES")) & (F.col("scraped_at") <= t)
    recent = samples.where(window & ~F.isnan("value"))
    latest = recent.groupBy(*SERIES).agg(F.max(F.struct("scraped_at", "value")).alias("__l"))
    return latest.select(*SERIES, "__l.scraped_at", "__l.value")


def counter_resets(samples: DataFrame) -> DataFrame:
    """Per counter series: samples, restarts (a value below the previous one), first and last time."""
    with_prev = counter_samples(samples)
    return with_prev.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("value") < F.col("__prev")).alias("resets"),
        F.min("scraped_at").alias("first_at"),
        F.max("scraped_at").alias("last_at"),
    )


def counter_increase(samples: DataFrame) -> DataFrame:
    """Per counter series, the total increase across restarts.

    Each step adds ``v - prev`` when the counter did not fall, else ``v`` (a restart from
    zero). There is no extrapolation.
    """
    with_prev = counter_samples(samples)
    step = F.when(F.col("__prev").isNull(), F.lit(0.0)).when(
        F.col("value") >= F.col("__prev"), F.col("value") - F.col("__prev")
    ).otherwise(F.col("value"))
    return with_prev.groupBy(*SERIES).agg(exact_sum(step).alias("increase"))


def counter_rate(samples: DataFrame, metric: str, window_seconds: int = 60, step_seconds: int = 15) -> DataFrame:
    """Per-second rate of one counter per series, evaluated every ``step_seconds`` over the
    trailing ``window_seconds``, the way the monitoring system's ``rate()`` does.

    For an evaluation time ``end`` the window is ``(end - window, end]``. With at least two
    samples in it, the reset-corrected increase between its first and last sample is
    extrapolated towards the window edges: fully when the gap to an edge is below 1.1 average
    sample intervals, else by half an interval, and at the start never past the point where
    the counter would have been zero. The result is divided by the window length. Evaluation
    times are multiples of ``step_seconds`` since the epoch.

    Each sample is copied to the ``window / step`` evaluations that see it, so the work is one
    windowed lag per series plus one aggregation, linear in the samples.
    """
    one = samples.where(F.col("metric") == metric)
    with_prev = counter_samples(one)
    step = F.when(F.col("__prev").isNull(), F.lit(0.0)).when(
        F.col("value") >= F.col("__prev"), F.col("value") - F.col("__prev")
    ).otherwise(F.col("value"))
    secs = F.unix_micros("scraped_at") / 1e6
    first_end = (F.ceil(secs / step_seconds) * step_seconds).cast("bigint")
    copies = -(-window_seconds // step_seconds)
    ends = F.sequence(first_end, first_end + (copies - 1) * step_seconds, F.lit(step_seconds).cast("bigint"))
    stepped = with_prev.select(
        *SERIES, secs.alias("__t"), "value", step.alias("__step"), F.explode(ends).alias("__end")
    ).where(F.col("__end") - window_seconds < F.col("__t"))
    per_window = stepped.groupBy(*SERIES, "__end").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min(F.struct("__t", "value", "__step")).alias("__first"),
        F.max(F.struct("__t", "value")).alias("__last"),
        F.sum("__step").alias("__steps"),
    )
    n = F.col("__n")
    first_t, first_v = F.col("__first.__t"), F.col("__first.value")
    last_t = F.col("__last.__t")
    # Steps inside the window: all steps except the one that led into its first sample.
    increase = F.col("__steps") - F.col("__first.__step")
    sampled = last_t - first_t
    avg = sampled / (n - 1)
    threshold = avg * 1.1
    to_start = first_t - (F.col("__end") - window_seconds)
    to_end = F.col("__end") - last_t
    to_zero = F.when((increase > 0) & (first_v >= 0), sampled * (first_v / increase))
    to_start = F.when(to_zero.isNotNull() & (to_zero < to_start), to_zero).otherwise(to_start)
    to_start = F.when(to_start < threshold, to_start).otherwise(avg / 2)
    to_end = F.when(to_end < threshold, to_end).otherwise(avg / 2)
    factor = (sampled + to_start + to_end) / sampled
    rate = F.when((n >= 2) & (sampled > 0), increase * factor / window_seconds)
    return per_window.select(
        "instance",
        F.timestamp_seconds("__end").alias("window_end"),
        n.alias("samples"),
        rate.alias("rate"),
    ).where(F.col("rate").isNotNull())
