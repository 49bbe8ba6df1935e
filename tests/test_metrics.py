"""Monitoring jobs against their reference SQL, and the fixed cases of a four-batch run."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row

from shroud.operators import metrics
from shroud.plans import metrics as jobs
from tests.conftest import assert_same

CASES = [
    ("pii_scrubbed_total", jobs.PII_SCRUBBED_TOTAL_SQL),
    ("throughput_by_run", jobs.THROUGHPUT_BY_RUN_SQL),
    ("latency_histogram", jobs.LATENCY_HISTOGRAM_SQL),
    ("records_running_total", jobs.RECORDS_RUNNING_TOTAL_SQL),
    ("records_rate", jobs.RECORDS_RATE_SQL),
    ("latest_metric", jobs.LATEST_METRIC_SQL),
    ("dashboard_panels", jobs.DASHBOARD_PANELS_SQL),
    ("producer_throughput", jobs.PRODUCER_THROUGHPUT_SQL),
    ("counter_resets", jobs.COUNTER_RESETS_SQL),
    ("counter_increase", jobs.COUNTER_INCREASE_SQL),
    ("samples_latest_value", jobs.SAMPLES_LATEST_VALUE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, folder), folder, sql)


def _log(spark):
    # One run of four batches, the fourth ending a minute after the first.
    rows = [
        Row(run_id="r", batch_id=0, ended_at=0, n_rows=100, n_scrubbed=90, duration_s=0.5),
        Row(run_id="r", batch_id=1, ended_at=5, n_rows=50, n_scrubbed=50, duration_s=0.25),
        Row(run_id="r", batch_id=2, ended_at=10, n_rows=0, n_scrubbed=0, duration_s=0.25),
        Row(run_id="r", batch_id=3, ended_at=60, n_rows=110, n_scrubbed=100, duration_s=12.0),
    ]
    return spark.createDataFrame(rows, "run_id string, batch_id bigint, ended_at bigint, n_rows bigint, n_scrubbed bigint, duration_s double")


def test_running_total_and_rate(spark):
    log = _log(spark)
    totals = {r.batch_id: r.records_total for r in metrics.records_running_total(log).collect()}
    assert totals == {0: 100, 1: 150, 2: 150, 3: 260}
    rates = {r.batch_id: r.rate for r in metrics.records_rate(log).collect()}
    assert rates == {0: None, 1: 10.0, 2: 5.0, 3: 2.0}


def test_histogram_throughput_latest(spark):
    log = _log(spark)
    hist = {r.le: (r.bucket, r["count"], r["sum"]) for r in metrics.latency_histogram(log).collect()}
    assert hist["0.1"][0] == 0 and hist["0.25"][0] == 2 and hist["0.5"][0] == 3 and hist["10.0"][0] == 3
    assert hist["+Inf"] == (4, 4, 13.0)
    assert metrics.throughput_by_run(log).first().records_per_s == 20.0
    assert metrics.latest_metric(log).first().value == 260
    panel = metrics.dashboard_panels(log).first()
    assert panel.records_total == 260 and panel.rate_1m == 2.0


def test_replayed_batch_counts_once(spark):
    log = _log(spark).unionByName(
        spark.createDataFrame([Row(run_id="r", batch_id=1, ended_at=7, n_rows=50, n_scrubbed=50, duration_s=0.3)], _log(spark).schema)
    )
    out = metrics.pii_scrubbed_total(log).first()
    assert (out.pii_scrubbed, out.records, out.batches) == (240, 260, 4)


def _brute_rate(points, end, window):
    """The monitoring system's extrapolated rate over (end - window, end], written out."""
    inside = [(t, v) for t, v in points if end - window < t <= end]
    if len(inside) < 2:
        return None
    increase = 0.0
    for (_, a), (_, b) in zip(inside, inside[1:]):
        increase += b - a if b >= a else b
    first_t, first_v = inside[0]
    last_t = inside[-1][0]
    sampled = last_t - first_t
    avg = sampled / (len(inside) - 1)
    to_start, to_end = first_t - (end - window), end - last_t
    if increase > 0 and first_v >= 0:
        to_start = min(to_start, sampled * first_v / increase)
    to_start = to_start if to_start < avg * 1.1 else avg / 2
    to_end = to_end if to_end < avg * 1.1 else avg / 2
    return increase * (sampled + to_start + to_end) / sampled / window


def test_counter_rate_matches_brute_force(spark):
    import datetime

    from shroud.operators.samples import counter_rate

    # Made-up scrapes of one counter every 5 s with a restart at t=1060.
    points = [(1000.0 + 5 * i + (0.2 if i % 3 == 0 else 0.0), float(v)) for i, v in enumerate(
        [0, 4, 9, 15, 20, 26, 30, 3, 8, 12, 20, 25, 31, 40, 41, 41, 50])]
    rows = [("m_total", "i", "", datetime.datetime.fromtimestamp(t, datetime.timezone.utc), v) for t, v in points]
    df = spark.createDataFrame(rows, "metric string, instance string, le string, scraped_at timestamp, value double")
    got = {int(r.window_end.replace(tzinfo=datetime.timezone.utc).timestamp()): r.rate
           for r in counter_rate(df, "m_total", 60, 15).collect()}
    for end in range(990, 1150, 15):
        want = _brute_rate(points, end, 60)
        if want is None:
            assert end not in got
        else:
            assert got[end] == pytest.approx(want)


def test_exact_sum_ignores_partitioning(spark):
    from shroud.functions.sums import exact_sum

    values = [0.1 * i + 1e-9 * (i % 7) for i in range(5000)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    sums = {df.repartition(n).agg(exact_sum("v")).first()[0] for n in (1, 3, 17)}
    assert len(sums) == 1
    with_nan = spark.createDataFrame([(1.0,), (float("nan"),)], "v double")
    assert math.isnan(with_nan.agg(exact_sum("v")).first()[0])


def test_blocks_and_buckets_change_nothing(spark, monkeypatch):
    import shroud.operators.metrics as m

    # A made-up run of 3,000 batches, 7 s apart, crossing several small blocks and buckets.
    rows = [("r", i, 1_000_000 + 7 * i, i % 5, i % 3, 0.1) for i in range(3000)]
    log = spark.createDataFrame(rows, "run_id string, batch_id bigint, ended_at bigint, n_rows bigint, n_scrubbed bigint, duration_s double")
    base = {
        "totals": sorted(tuple(r) for r in m.records_running_total(log).collect()),
        "rates": sorted(tuple(r) for r in m.records_rate(log).collect()),
        "panel": [tuple(r) for r in m.dashboard_panels(log).collect()],
    }
    monkeypatch.setattr(m, "BLOCK_BATCHES", 7)
    monkeypatch.setattr(m, "BUCKET_SECONDS", 300)
    assert sorted(tuple(r) for r in m.records_running_total(log).collect()) == base["totals"]
    assert sorted(tuple(r) for r in m.records_rate(log).collect()) == base["rates"]
    assert [tuple(r) for r in m.dashboard_panels(log).collect()] == base["panel"]
    running = 0
    for r in base["totals"]:
        running += r[3]
        assert r[4] == running


def test_counter_lag_across_days(spark):
    import datetime

    from shroud.operators.samples import counter_increase, counter_resets

    # Made-up scrapes of one counter across three days, with a restart right after midnight
    # and a day without samples.
    base = datetime.datetime(2025, 11, 3, 23, 59, 50, tzinfo=datetime.timezone.utc)
    stamps = [base, base + datetime.timedelta(seconds=5), base + datetime.timedelta(seconds=15),
              base + datetime.timedelta(days=2), base + datetime.timedelta(days=2, seconds=5)]
    values = [10.0, 12.0, 3.0, 9.0, 9.0]
    df = spark.createDataFrame(
        [("c_total", "i", "", t, v) for t, v in zip(stamps, values)],
        "metric string, instance string, le string, scraped_at timestamp, value double",
    )
    r = counter_resets(df).first()
    assert (r.samples, r.resets) == (5, 1)
    assert counter_increase(df).first().increase == 2.0 + 3.0 + 6.0 + 0.0
