"""Encoders: the hashing encoder's laws and the sentence-encoder pooling on a stand-in model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.util import PythonEvalType
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Whitespace

from shroud.operators.embed import HashingEncoder, OnnxSentenceEncoder, embed_text


def test_hashing_encoder_laws(spark):
    texts = ["User a Transacted 10.0 ZAR", "User a Transacted 10.0 ZAR", "", None, "Zoë ünïcödé text"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").repartition(3)
    rows = df.select("t", embed_text("t", HashingEncoder(384)).alias("e")).collect()
    by_text = {}
    for r in rows:
        if r.t in ("", None):
            assert r.e is None
        else:
            v = np.asarray(r.e, dtype=np.float64)
            assert len(v) == 384 and abs(np.sqrt(v @ v) - 1) < 1e-6
            by_text.setdefault(r.t, []).append(tuple(r.e))
    assert all(len(set(vs)) == 1 for vs in by_text.values())


class _TokenEcho:
    """Stands in for an exported model: each token's vector is a one-hot of its id."""

    def get_inputs(self):
        class _Input:
            def __init__(self, name):
                self.name = name

        return [_Input("input_ids"), _Input("attention_mask")]

    def run(self, _, feed):
        ids = feed["input_ids"]
        out = np.zeros(ids.shape + (8,), dtype=np.float32)
        for i in range(ids.shape[0]):
            for j in range(ids.shape[1]):
                out[i, j, ids[i, j]] = 1.0
        return [out]


@pytest.fixture()
def encoder():
    vocab = {"[PAD]": 0, "[UNK]": 1, "a": 2, "b": 3, "c": 4}
    tok = Tokenizer(WordLevel(vocab, unk_token="[UNK]"))
    tok.pre_tokenizer = Whitespace()
    enc = OnnxSentenceEncoder("model.onnx", "tokenizer.json", max_length=3, batch_size=2)
    tok.enable_truncation(3)
    tok.enable_padding(pad_id=0, pad_token="[PAD]")
    enc._tokenizer = tok
    enc._session = _TokenEcho()
    return enc


def test_sentence_pooling_masks_padding_and_truncates(encoder):
    out = encoder(["a b", "a", "", None, "a b c c c"])
    assert out[2] is None and out[3] is None
    np.testing.assert_allclose(out[0], np.array([0, 0, 1, 1, 0, 0, 0, 0]) / np.sqrt(2), rtol=1e-6)
    np.testing.assert_allclose(out[1], np.array([0, 0, 1, 0, 0, 0, 0, 0]), rtol=1e-6)
    # Cut at three tokens: a, b, c.
    np.testing.assert_allclose(out[4], np.array([0, 0, 1, 1, 1, 0, 0, 0]) / np.sqrt(3), rtol=1e-6)


def test_encoders_get_few_texts_at_once(spark):
    def lengths(texts):
        return [[float(len(texts)), float(len(t))] for t in texts]

    texts = spark.range(0, 3000, 1, 1).select(F.col("id").cast("string").alias("text"))
    rows = texts.select("text", embed_text("text", lengths).alias("v")).collect()
    assert len(rows) == 3000 and all(r.v[1] == len(r.text) for r in rows)
    assert max(r.v[0] for r in rows) <= 512


def test_vectors_reach_spark_as_arrow_lists(spark):
    # A Pandas UDF would turn every value of a vector into a Python object.
    plan = spark.range(1).select(embed_text(F.col("id").cast("string"), HashingEncoder(4)))._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and f", {PythonEvalType.SQL_SCALAR_ARROW_ITER_UDF}\n" in plan


def test_embedding_keeps_what_the_encoder_returns(spark):
    def odd(texts):
        # Lists, arrays of several types and lengths, and texts without a vector.
        made = {None: None, "": None, "list": [1, 2.5], "double": np.array([0.1]), "none": None, "empty": [], "nan": np.array([np.nan, np.inf])}
        return [made[t] for t in texts]

    texts = [None, "", "list", "list", "double", "none", "empty", "nan"]
    # More partitions than rows: some are empty.
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").repartition(20)
    vectors = [r.v for r in df.select("i", embed_text("t", odd).alias("v")).orderBy("i").collect()]
    assert vectors[:7] == [None, None, [1.0, 2.5], [1.0, 2.5], [float(np.float32(0.1))], None, []]
    assert np.isnan(vectors[7][0]) and vectors[7][1] == np.inf
