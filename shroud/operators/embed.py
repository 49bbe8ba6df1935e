"""Text embedding on the workers.

An encoder turns a list of texts into one dense vector per text. :func:`embed_text` runs it as
an iterator Arrow UDF: texts reach Python in Arrow batches, the encoder is built once per
Python worker and reused across batches and tasks, and NULL or empty texts give NULL.

Two encoders ship:

- :class:`OnnxSentenceEncoder` runs a sentence-transformer exported to ONNX (for example
  all-MiniLM-L6-v2, 384 dimensions) with its ``tokenizer.json``: token embeddings averaged
  over the attention mask and scaled to unit length, texts cut at the model's input window.
  The model files are deployment inputs; they are not part of this package.
- :class:`HashingEncoder` is signed feature hashing (Weinberger et al., 2009) of lower-cased
  whitespace tokens. It needs no model and measures word overlap, not meaning; use it for
  tests and as a fallback, never as a stand-in for semantic similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shroud.session import ship_package

Encoder = Callable[[list[str]], list]

#: Texts given to an encoder at once; an Arrow batch may hold many more.
SLICE_TEXTS = 512

_CACHE: dict[object, Encoder] = {}


class HashingEncoder:
    """Signed feature hashing of lower-cased whitespace tokens into ``dims`` buckets."""

    def __init__(self, dims: int = 384):
        self.dims = dims

    def __eq__(self, other):
        return isinstance(other, HashingEncoder) and other.dims == self.dims

    def __hash__(self):
        return hash(("hashing", self.dims))

    def __call__(self, texts: list[str]) -> list:
        bucket_sign = _bucket_sign_fn(self.dims)
        rows, buckets, signs = [], [], []
        for i, text in enumerate(texts):
            if text:
                for token in text.lower().split():
                    b, sgn = bucket_sign(token)
                    rows.append(i)
                    buckets.append(b)
                    signs.append(sgn)
        # One scatter-add for the whole batch, then one normalization.
        mat = np.zeros((len(texts), self.dims), dtype=np.float64)
        np.add.at(mat, (np.asarray(rows, dtype=np.int64), np.asarray(buckets, dtype=np.int64)), np.asarray(signs))
        norms = np.sqrt(np.einsum("ij,ij->i", mat, mat))
        unit = (mat / np.where(norms > 0, norms, 1.0)[:, None]).astype(np.float32)
        return [unit[i] if norms[i] > 0 else None for i in range(len(texts))]


@lru_cache(maxsize=8)
def _bucket_sign_fn(dims: int):
    @lru_cache(maxsize=1 << 15)
    def bucket_sign(token: str) -> tuple[int, float]:
        digest = hashlib.md5(token.encode("utf-8")).digest()
        return int.from_bytes(digest[:4], "big") % dims, 1.0 if digest[4] & 1 == 0 else -1.0

    return bucket_sign


class OnnxSentenceEncoder:
    """A sentence-transformer in ONNX form: mean pooling over tokens, then unit length."""

    def __init__(self, model_path: str, tokenizer_path: str, max_length: int = 256, batch_size: int = 64):
        self.model_path = model_path
        self.tokenizer_path = tokenizer_path
        self.max_length = max_length
        self.batch_size = batch_size
        self._session = None
        self._tokenizer = None

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("_session", "_tokenizer")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._session = None
        self._tokenizer = None

    def __eq__(self, other):
        return isinstance(other, OnnxSentenceEncoder) and other.model_path == self.model_path

    def __hash__(self):
        return hash(("onnx", self.model_path, self.tokenizer_path, self.max_length))

    def _load(self):
        if self._session is None:
            import onnxruntime
            from tokenizers import Tokenizer

            self._tokenizer = Tokenizer.from_file(self.tokenizer_path)
            self._tokenizer.enable_truncation(self.max_length)
            self._tokenizer.enable_padding()
            self._session = onnxruntime.InferenceSession(self.model_path, providers=["CPUExecutionProvider"])

    def __call__(self, texts: list[str]) -> list:
        self._load()
        out: list = [None] * len(texts)
        live = [i for i, t in enumerate(texts) if t]
        inputs = {i.name for i in self._session.get_inputs()}
        for start in range(0, len(live), self.batch_size):
            idx = live[start : start + self.batch_size]
            enc = self._tokenizer.encode_batch([texts[i] for i in idx])
            ids = np.array([e.ids for e in enc], dtype=np.int64)
            mask = np.array([e.attention_mask for e in enc], dtype=np.int64)
            feed = {"input_ids": ids, "attention_mask": mask}
            if "token_type_ids" in inputs:
                feed["token_type_ids"] = np.zeros_like(ids)
            tokens = self._session.run(None, feed)[0]
            weights = mask[:, :, None].astype(np.float32)
            pooled = (tokens * weights).sum(axis=1) / np.clip(weights.sum(axis=1), 1e-9, None)
            norms = np.linalg.norm(pooled, axis=1, keepdims=True)
            pooled = pooled / np.clip(norms, 1e-12, None)
            for j, i in enumerate(idx):
                out[i] = pooled[j].astype(np.float32)
        return out


def _encoder(factory: Encoder) -> Encoder:
    enc = _CACHE.get(factory)
    if enc is None:
        enc = factory
        _CACHE[factory] = enc
    return enc


def embed_text(text: Column | str, encoder: Encoder) -> Column:
    """One ``array<float>`` vector per text from ``encoder``; NULL or empty text gives NULL.

    ``encoder`` is pickled to the workers once and cached there, so model loading happens once
    per Python worker, not per batch or partition.
    """

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)

    # Vectors stay whole as Arrow lists; a Pandas UDF would turn each of their values into a Python object.
    @F.arrow_udf("array<float>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        enc = _encoder(encoder)
        for texts in batches:
            # An empty batch still needs its empty answer.
            for lo in range(0, max(1, len(texts)), SLICE_TEXTS):
                vectors = enc([None if t is None else str(t) for t in texts.slice(lo, SLICE_TEXTS).to_pylist()])
                yield pa.array([None if v is None else np.asarray(v, dtype=np.float32) for v in vectors], pa.list_(pa.float32()))

    return encode(F.col(text) if isinstance(text, str) else text)
