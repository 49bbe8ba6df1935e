"""Kafka source and sink.

Spark's Kafka connector takes broker settings with a ``kafka.`` prefix; unprefixed names are
ignored by it. These helpers build the prefixed options, leave unset values out, and keep the
delivery guarantees of the connector: a message that cannot be delivered fails the write.
The connector package (``spark-sql-kafka-0-10``) must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shroud.schemas import DEFAULT_TOPIC


def kafka_options(
    bootstrap_servers: str,
    security_protocol: str | None = None,
    sasl_mechanism: str | None = None,
    sasl_jaas_config: str | None = None,
    **extra: str,
) -> dict[str, str]:
    """Broker options named as the Kafka source and sink expect them."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.security.protocol": security_protocol,
        "kafka.sasl.mechanism": sasl_mechanism,
        "kafka.sasl.jaas.config": sasl_jaas_config,
    }
    for name, value in extra.items():
        opts[name if name.startswith("kafka.") else f"kafka.{name}"] = value
    return {k: v for k, v in opts.items() if v is not None}


def read_kafka(
    spark: SparkSession,
    options: dict[str, str],
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` as a stream of ``key, value, topic, partition, offset, timestamp``."""
    reader = (
        spark.readStream.format("kafka")
        .options(**options)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def write_kafka(messages: DataFrame, options: dict[str, str], topic: str = DEFAULT_TOPIC) -> None:
    """Publish ``key, value`` rows to ``topic``.

    The sink waits for every send; one undelivered message fails the task and, after Spark's
    retries, the job. Retries may deliver a message twice, so consumers dedupe by key and id.
    """
    messages.select("key", "value").write.format("kafka").options(**options).option("topic", topic).save()
