"""Readers and writers: Parquet tables, Kafka, JSON-lines landing folders."""
