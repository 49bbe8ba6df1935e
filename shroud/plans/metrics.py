"""Monitoring jobs over ``batch_log``, ``producer_runs`` and ``metric_samples``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shroud.operators import metrics, samples
from shroud.schemas import RECORDS_COUNTER
from shroud.sources.tables import read_table


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "batch_log")


def dashboard_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: records processed so far and the rate over the last minute, for the last 15 min."""
    return metrics.dashboard_panels(_log(spark, folder))


def pii_scrubbed_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: identifiers pseudonymized, records and batches."""
    return metrics.pii_scrubbed_total(_log(spark, folder))


def latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: cumulative histogram of batch time with the client's default bounds."""
    return metrics.latency_histogram(_log(spark, folder))


def throughput_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: records per second of busy time."""
    return metrics.throughput_by_run(_log(spark, folder))


def latest_metric(spark: SparkSession, folder: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """Per run: the records-processed total at its last batch ending within ``[start, end]``."""
    return metrics.latest_metric(_log(spark, folder), start, end)


def records_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative records per run after each micro-batch."""
    return metrics.records_running_total(_log(spark, folder))


def records_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second growth of the running total over the trailing minute of each batch."""
    return metrics.records_rate(_log(spark, folder))


def producer_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Records per second per producer worker and per load-test run."""
    return metrics.producer_throughput(read_table(spark, folder, "producer_runs"))


def samples_latest_value(spark: SparkSession, folder: str) -> DataFrame:
    """Latest non-NaN value of every scraped series over the last fifteen minutes."""
    return samples.samples_latest_value(read_table(spark, folder, "metric_samples"))


def counter_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Restarts from zero per scraped counter series."""
    return samples.counter_resets(read_table(spark, folder, "metric_samples"))


def counter_increase(spark: SparkSession, folder: str) -> DataFrame:
    """Total increase per scraped counter series across restarts."""
    return samples.counter_increase(read_table(spark, folder, "metric_samples"))


def samples_rate_1m(spark: SparkSession, folder: str, step_seconds: int = 15) -> DataFrame:
    """Per-second rate of the records-processed counter per process over the trailing minute,
    evaluated every ``step_seconds`` (the dashboard's default resolution)."""
    return samples.counter_rate(read_table(spark, folder, "metric_samples"), RECORDS_COUNTER, 60, step_seconds)


# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the tests.
# Sums of doubles are exact decimal sums of each value's shortest text, as the jobs compute them.
# Batches deduplicated as every batch_log job does: per (run_id, batch_id) the latest log row.
_BATCHES = """
batches AS (
  SELECT run_id, batch_id, ended_at, n_rows, n_scrubbed, duration_s FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, batch_id ORDER BY ended_at DESC, duration_s DESC) AS rn
    FROM batch_log) WHERE rn = 1),
totals AS (
  SELECT *, CAST(sum(n_rows) OVER (PARTITION BY run_id ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
  FROM batches)"""

PII_SCRUBBED_TOTAL_SQL = f"""
WITH {_BATCHES}
SELECT run_id, CAST(sum(n_scrubbed) AS BIGINT) AS pii_scrubbed, CAST(sum(n_rows) AS BIGINT) AS records,
       count(*) AS batches
FROM batches GROUP BY run_id
"""

THROUGHPUT_BY_RUN_SQL = f"""
WITH {_BATCHES}
SELECT run_id, records, busy_seconds, CASE WHEN busy_seconds <> 0 THEN records / busy_seconds END AS records_per_s
FROM (
  SELECT run_id, CAST(sum(n_rows) AS BIGINT) AS records,
         CAST(sum(CAST(CAST(duration_s AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) AS busy_seconds
  FROM batches GROUP BY run_id)
"""

LATENCY_HISTOGRAM_SQL = f"""
WITH {_BATCHES},
bounds(le, b) AS (VALUES ('0.005', 0.005), ('0.01', 0.01), ('0.025', 0.025), ('0.05', 0.05), ('0.075', 0.075),
  ('0.1', 0.1), ('0.25', 0.25), ('0.5', 0.5), ('0.75', 0.75), ('1.0', 1.0), ('2.5', 2.5), ('5.0', 5.0),
  ('7.5', 7.5), ('10.0', 10.0), ('+Inf', 'inf'::DOUBLE))
SELECT batches.run_id, bounds.le, count(*) FILTER (WHERE batches.duration_s <= bounds.b) AS bucket,
       count(*) AS count, CAST(sum(CAST(CAST(batches.duration_s AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) AS sum
FROM batches CROSS JOIN bounds GROUP BY batches.run_id, bounds.le
"""

RECORDS_RUNNING_TOTAL_SQL = f"""
WITH {_BATCHES}
SELECT run_id, batch_id, ended_at, n_rows, total AS records_total FROM totals
"""

RECORDS_RATE_SQL = f"""
WITH {_BATCHES}
SELECT run_id, batch_id, ended_at,
  CASE WHEN max(ended_at) OVER w - min(ended_at) OVER w <> 0
       THEN (max(total) OVER w - min(total) OVER w) / (max(ended_at) OVER w - min(ended_at) OVER w) END AS rate
FROM totals
WINDOW w AS (PARTITION BY run_id ORDER BY ended_at RANGE BETWEEN 59 PRECEDING AND CURRENT ROW)
"""

LATEST_METRIC_SQL = f"""
WITH {_BATCHES}
SELECT run_id, batch_id, ended_at, total AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY batch_id DESC) AS rn FROM totals) WHERE rn = 1
"""

DASHBOARD_PANELS_SQL = f"""
WITH {_BATCHES},
span AS (SELECT max(ended_at) AS t FROM batch_log),
last AS (
  SELECT * FROM (
    SELECT totals.*, row_number() OVER (PARTITION BY run_id ORDER BY batch_id DESC) AS rn
    FROM totals, span WHERE ended_at > span.t - 900 AND ended_at <= span.t) WHERE rn = 1),
win AS (
  SELECT l.run_id, l.total AS lt, l.ended_at AS le, w.total AS wt, w.ended_at AS we
  FROM last l JOIN totals w ON w.run_id = l.run_id AND w.ended_at BETWEEN l.ended_at - 59 AND l.ended_at),
agg AS (SELECT run_id, any_value(lt) AS lt, any_value(le) AS le, min(wt) AS mt, count(*) AS n FROM win GROUP BY run_id),
first_end AS (
  SELECT win.run_id, min(win.we) AS fe FROM win JOIN agg ON agg.run_id = win.run_id AND win.wt = agg.mt
  GROUP BY win.run_id)
SELECT agg.run_id, agg.lt AS records_total,
  CASE WHEN agg.n > 1 AND agg.le <> first_end.fe THEN (agg.lt - agg.mt) / (agg.le - first_end.fe) END AS rate_1m
FROM agg JOIN first_end USING (run_id)
"""

PRODUCER_THROUGHPUT_SQL = """
WITH w AS (SELECT DISTINCT * FROM producer_runs),
per_worker AS (
  SELECT run_id, worker_id, records, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds FROM w),
per_run AS (
  SELECT run_id, CAST(NULL AS INTEGER) AS worker_id, CAST(sum(records) AS BIGINT) AS records,
    CASE WHEN count(*) FILTER (WHERE ended_at IS NULL) = 0
         THEN (epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 1e6 END AS seconds
  FROM w GROUP BY run_id),
both_levels AS (SELECT * FROM per_worker UNION ALL SELECT * FROM per_run)
SELECT run_id, worker_id, records, seconds, CASE WHEN seconds > 0 THEN records / seconds END AS records_per_s
FROM both_levels
"""

_COUNTERS = """
counters AS (
  SELECT DISTINCT instance, metric, le, scraped_at, value FROM metric_samples
  WHERE CAST(value AS VARCHAR) <> 'nan' AND (metric LIKE '%\\_total' ESCAPE '\\' OR metric LIKE '%\\_count' ESCAPE '\\'
     OR metric LIKE '%\\_sum' ESCAPE '\\' OR metric LIKE '%\\_bucket' ESCAPE '\\')),
stepped AS (
  SELECT *, lag(value) OVER (PARTITION BY instance, metric, le ORDER BY scraped_at) AS prev FROM counters)"""

COUNTER_RESETS_SQL = f"""
WITH {_COUNTERS}
SELECT instance, metric, le, count(*) AS samples, count(*) FILTER (WHERE value < prev) AS resets,
       min(scraped_at) AS first_at, max(scraped_at) AS last_at
FROM stepped GROUP BY instance, metric, le
"""

COUNTER_INCREASE_SQL = f"""
WITH {_COUNTERS}
SELECT instance, metric, le,
  CAST(sum(CAST(CAST(CASE WHEN prev IS NULL THEN 0.0 WHEN value >= prev THEN value - prev ELSE value END
    AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) AS increase
FROM stepped GROUP BY instance, metric, le
"""

SAMPLES_LATEST_VALUE_SQL = """
WITH t AS (SELECT max(scraped_at) AS t FROM metric_samples),
recent AS (
  SELECT s.* FROM metric_samples s, t
  WHERE s.scraped_at > t.t - INTERVAL 15 MINUTE AND s.scraped_at <= t.t AND CAST(s.value AS VARCHAR) <> 'nan')
SELECT instance, metric, le, scraped_at, value FROM (
  SELECT *, row_number() OVER (PARTITION BY instance, metric, le ORDER BY scraped_at DESC) AS rn FROM recent)
WHERE rn = 1
"""
