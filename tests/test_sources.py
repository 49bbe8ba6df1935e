"""Sources and sinks: generator, Kafka options, JSON-lines folders."""

from __future__ import annotations

import re
from shroud.operators.ingest import parse_lines
from shroud.operators.messages import to_messages
from shroud.operators.privacy import decrypt_column, encrypt_columns
from shroud.sources.generator import generate_transactions
from shroud.sources.kafka import kafka_options

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_generator_is_partition_independent(spark):
    a = sorted(tuple(r) for r in generate_transactions(spark, 500, seed=7, partitions=1).collect())
    b = sorted(tuple(r) for r in generate_transactions(spark, 500, seed=7, partitions=9).collect())
    assert a == b
    assert a != sorted(tuple(r) for r in generate_transactions(spark, 500, seed=8).collect())


def test_generator_values(spark):
    rows = generate_transactions(spark, 2000).collect()
    for r in rows:
        assert UUID4.match(r.transaction_id) and UUID4.match(r.user_id)
        assert 10.0 <= r.amount <= 5000.0
        assert abs(r.amount * 100 - round(r.amount * 100)) < 1e-6
        n = int(r.email.removeprefix("user_").removesuffix("@example.com"))
        assert 1 <= n <= 1_000_000
        assert r.currency == "ZAR" and r.meta == "secure_transaction_v1"
    assert len({r.transaction_id for r in rows}) == len(rows)


def test_kafka_options_are_prefixed():
    opts = kafka_options("broker:9092", security_protocol="SASL_SSL", sasl_mechanism=None, **{"acks": "all"})
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "kafka.security.protocol": "SASL_SSL", "kafka.acks": "all"}
