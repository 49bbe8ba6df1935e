"""Payload parsing and triage against a brute-force Python parser, plus fixed cases."""

from __future__ import annotations

import hashlib
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shroud.operators import ingest
from shroud.plans import ingest as jobs

TEXT = ("transaction_id", "user_id", "email_enc", "currency", "meta")
NUMBERS = ("amount", "timestamp")


def _no_constants(name):
    raise ValueError(name)


class NumberText(str):
    """A JSON number as written."""


def brute_parse(payload):
    """The acceptance rules written out with Python's strict json module."""
    if payload is None or payload == "":
        return None, "empty"
    try:
        obj = json.loads(payload, parse_constant=_no_constants, parse_int=NumberText, parse_float=NumberText)
    except ValueError:
        return None, "not_json"
    if not isinstance(obj, dict):
        return None, "not_json"
    out, fits = {}, True
    for k in TEXT:
        v = obj.get(k)
        if v is None:
            out[k] = None
        elif isinstance(v, bool) or not isinstance(v, str):
            out[k], fits = None, False
        else:
            out[k] = str(v)
    for k in NUMBERS:
        v = obj.get(k)
        if v is None:
            out[k] = None
        elif isinstance(v, bool) or not isinstance(v, NumberText):
            out[k], fits = None, False
        else:
            out[k] = float(v)
    if not fits:
        return out, "bad_type"
    if not out["transaction_id"]:
        return out, "no_transaction_id"
    return out, "accepted"


def _check(rows):
    reasons = Counter()
    for r in rows:
        fields, reason = brute_parse(r.payload)
        reasons[reason] += 1
        assert r.reason == reason, (r.payload, r.reason, reason)
        if fields is not None:
            for k in TEXT + NUMBERS:
                assert getattr(r, k) == fields[k], (k, r.payload)
        else:
            assert all(getattr(r, k) is None for k in TEXT + NUMBERS)
    return reasons


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_messages_match_brute_force(spark, request, which):
    rows = jobs.parsed_messages(spark, request.getfixturevalue(which)).collect()
    reasons = _check(rows)
    assert reasons["accepted"] > 0 and sum(reasons.values()) == len(rows)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lines_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = jobs.parsed_lines(spark, folder).collect()
    _check(rows)
    raw = spark.read.parquet(f"{folder}/txn_lines.parquet").collect()
    kept = [r for r in raw if r.value.removeprefix("\ufeff").removesuffix("\r").strip() != ""]
    assert len(rows) == len(kept)


CASES = [
    ('{"transaction_id":"a","amount":10,"z":1}', "accepted", {"amount": 10.0, "transaction_id": "a"}),
    ('{"transaction_id":"a","user_id":42,"amount":"x"}', "bad_type", {"user_id": "42", "amount": None}),
    ('{"transaction_id":"a","amount":"12.5"}', "bad_type", {"amount": None, "transaction_id": "a"}),
    ('{"transaction_id": 1.10 ,"user_id":1E5,"meta":-0}', "accepted", {"transaction_id": "1.10", "user_id": "1E5", "meta": "-0"}),
    ('{"transaction_id":' + "1234567890" * 5 + "}", "accepted", {"transaction_id": "1234567890" * 5}),
    ('{"transaction_id":01}', "not_json", {"transaction_id": None}),
    ('{"transaction_id":"\\"user_id\\":1.10,"}', "accepted", {"transaction_id": '"user_id":1.10,', "user_id": None}),
    ("{bad", "not_json", {}),
    ("[1]", "not_json", {}),
    ("{}", "no_transaction_id", {}),
    ("", "empty", {}),
    ('{"transaction_id":"a"}{"transaction_id":"b"}', "not_json", {"transaction_id": None}),
    ('{"transaction_id":"a","user_id":true}', "bad_type", {"user_id": None}),
    ('{"transaction_id":""}', "no_transaction_id", {}),
    ('{\n  "transaction_id": "p",\n  "amount": 1e7\n}', "accepted", {"amount": 1e7}),
]


@pytest.mark.parametrize("payload,reason,fields", CASES)
def test_payload_cases(spark, payload, reason, fields):
    df = spark.createDataFrame([(payload,)], "payload string")
    row = ingest.parse_payloads(df).first()
    assert row.reason == reason
    assert row.is_corrupt == (reason in ("empty", "not_json", "bad_type"))
    for k, v in fields.items():
        assert getattr(row, k) == v


def test_invalid_utf8_becomes_replacement(spark):
    df = spark.createDataFrame([(1, 1, None, b'{"transaction_id":"a\xffb"}')], "partition int, offset bigint, key binary, value binary")
    row = ingest.parse_messages(df).first()
    assert row.transaction_id == "a�b"


def test_reasons_and_quarantine(spark, sf001):
    counts = {(r.source, r.reason): (r.n, r.share) for r in jobs.reject_reasons(spark, sf001).collect()}
    msgs = spark.read.parquet(f"{sf001}/txn_messages.parquet").collect()
    want = Counter()
    for m in msgs:
        text = None if m.value is None else bytes(m.value).decode("utf-8", "replace")
        want[("txn_messages", brute_parse(text)[1])] += 1
    for key, n in want.items():
        assert counts[key][0] == n
        assert counts[key][1] == pytest.approx(n / len(msgs))
    quarantine = jobs.reject_quarantine(spark, sf001).collect()
    assert len(quarantine) == sum(n for (src, reason), (n, _) in counts.items() if reason != "accepted")
    by_loc = {f"{m.partition}:{m.offset}": m for m in msgs}
    for q in quarantine:
        if q.source == "txn_messages":
            m = by_loc[q.locator]
            text = None if m.value is None else bytes(m.value).decode("utf-8", "replace")
            expected = None if text is None else hashlib.sha256((text + "default_salt").encode()).hexdigest()
            assert q.record_hash == expected


def test_latest_versions(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/txn_messages.parquet").collect()
    best, versions = {}, Counter()
    for m in msgs:
        text = None if m.value is None else bytes(m.value).decode("utf-8", "replace")
        fields, reason = brute_parse(text)
        if reason != "accepted":
            continue
        tid = fields["transaction_id"]
        versions[tid] += 1
        order = (m.timestamp, m.partition, m.offset)
        if tid not in best or order > best[tid][0]:
            best[tid] = (order, fields)
    got = {r.transaction_id: r for r in jobs.latest_transaction_versions(spark, sf001).collect()}
    assert set(got) == set(best)
    for tid, (_, fields) in best.items():
        assert got[tid].versions == versions[tid]
        for k in ("user_id", "email_enc", "amount", "currency", "timestamp", "meta"):
            assert getattr(got[tid], k) == fields[k]


def test_line_payload_cleanup(spark):
    df = spark.createDataFrame(
        [("f", None, 1, '\ufeff{"transaction_id":"a"}\r'), ("f", None, 2, "  \t"), ("f", None, 3, "")],
        "file_path string, file_modified_at timestamp, line_no bigint, value string",
    )
    rows = ingest.parse_lines(df).collect()
    assert [(r.line_no, r.transaction_id, r.is_corrupt) for r in rows] == [(1, "a", False)]


def test_parse_plan_stays_in_jvm(spark, sf001):
    plan = jobs.parse_messages(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_latest_versions_with_a_hot_transaction(spark):
    # Made-up resends: one transaction id holds a third of all rows, spread over partitions.
    rows = [(f"t{i % 50}" if i % 3 else "hot", float(i), i % 7, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "transaction_id string, timestamp double, partition int, offset long").repartition(16)
    for c in ("user_id", "email_enc", "currency", "meta"):
        df = df.withColumn(c, F.lit("x"))
    df = df.withColumn("amount", F.col("timestamp"))
    got = {r.transaction_id: (r.timestamp, r.versions) for r in ingest.latest_versions(df, ["timestamp", "partition", "offset"]).collect()}
    assert got["hot"] == (2997.0, 1000)
    assert sum(v for _, v in got.values()) == 3000


def test_resend_audit_matches_brute_force(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/txn_messages.parquet").collect()
    per_tx: dict = {}
    for m in rows:
        text = None if m.value is None else bytes(m.value).decode("utf-8", "replace")
        fields, reason = brute_parse(text)
        if reason == "accepted":
            per_tx.setdefault(fields["transaction_id"], []).append(text)
    got = {r.source: r for r in jobs.resend_audit(spark, sf001).collect()}["txn_messages"]
    payloads = sum(len(v) for v in per_tx.values())
    distinct = sum(len(set(v)) for v in per_tx.values())
    assert (got.payloads, got.transactions) == (payloads, len(per_tx))
    assert (got.exact_resends, got.corrections) == (payloads - distinct, distinct - len(per_tx))


def test_arrival_lag_audit_matches_brute_force(spark, sf001):
    from collections import defaultdict

    rows = spark.read.parquet(f"{sf001}/txn_messages.parquet").collect()
    want = defaultdict(lambda: [0, 0, 0, 0, None])
    for m in rows:
        text = None if m.value is None else bytes(m.value).decode("utf-8", "replace")
        fields, reason = brute_parse(text)
        if reason != "accepted" or fields["timestamp"] is None:
            continue
        lag = m.timestamp.timestamp() - fields["timestamp"]
        w = want[m.partition]
        w[0] += 1
        w[1] += lag > 3600
        w[2] += lag > 86400
        w[3] += lag < -300
        w[4] = lag if w[4] is None else max(w[4], lag)
    got = {r.partition: r for r in jobs.arrival_lag_audit(spark, sf001).collect()}
    assert set(got) == set(want)
    for p, w in want.items():
        r = got[p]
        assert [r.messages, r.late_1h, r.late_1d, r.ahead_5m] == w[:4]
        assert r.max_lag_s == pytest.approx(w[4], abs=1e-5)


def test_text_after_the_object_is_rejected(spark):
    from shroud.functions.payload import parse_transaction

    # Made-up payloads: the first two close the object early, the others are whole.
    payloads = ['{"transaction_id":"a"}] x {}', '{"transaction_id":"a","amount":1,"timestamp":2} ], {}',
                '{"transaction_id":"a"}', '{"transaction_id":"a","extra":[{"b":1}]}']
    rows = parse_transaction(spark.createDataFrame([(p,) for p in payloads], "payload string")).collect()
    assert [r.reason for r in rows] == ["not_json", "not_json", "accepted", "accepted"]
