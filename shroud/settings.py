"""Keys and encoders that jobs take from the session or the environment.

A job never falls back to a public key or a stand-in encoder by itself: what isn't configured is an error.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from shroud.functions.fernet import FernetKey
from shroud.operators.embed import Encoder, HashingEncoder, OnnxSentenceEncoder


def setting(spark: SparkSession, name: str) -> str | None:
    """``spark.shroud.<name>`` of the session, else the environment variable ``SHROUD_<NAME>``."""
    return spark.conf.get(f"spark.shroud.{name}", None) or os.environ.get("SHROUD_" + name.upper().replace(".", "_"))


def fernet_key(spark: SparkSession, key: str | None = None, name: str = "key") -> FernetKey:
    """The key passed in, else the setting ``fernet.<name>``."""
    chosen = key or setting(spark, f"fernet.{name}")
    if not chosen:
        raise ValueError(f"no Fernet key: pass one, or set spark.shroud.fernet.{name}")
    return FernetKey.from_text(chosen)


def configured_encoder(spark: SparkSession, dims: int = 384) -> Encoder:
    """The sentence encoder in the settings ``encoder.model`` (an ONNX file) and ``encoder.tokenizer``.

    With the model ``hashing``, vectors of ``dims`` values measure word overlap and need no files.
    """
    model, tokenizer = setting(spark, "encoder.model"), setting(spark, "encoder.tokenizer")
    if model == "hashing":
        return HashingEncoder(dims)
    if model and tokenizer:
        return OnnxSentenceEncoder(model, tokenizer)
    raise ValueError("no encoder: set spark.shroud.encoder.model and spark.shroud.encoder.tokenizer")
