"""shroud: de-identify transaction streams and turn them into searchable vectors, on Spark.

The library is a set of DataFrame operators. Each one takes and returns DataFrames, so the
same transform serves a batch job over Parquet and a Structured Streaming job over Kafka or a
landing folder. Subpackages:

- ``functions``: column expressions (pseudonyms, Fernet tokens, payload parsing, documents).
- ``sources``: readers and writers (tables, Kafka, JSON lines, the vector collection).
- ``operators``: table operators (parsing, upsert, search, audits, metrics).
- ``streaming``: micro-batch sinks and the long-running jobs.
- ``plans``: ready-made jobs over a folder of input tables, one function per job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
