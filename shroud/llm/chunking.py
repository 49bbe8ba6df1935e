"""Repeated passages by content-defined chunks.

A gear hash rolls over the bytes of each text; a chunk ends where it falls below a threshold, so
the cuts depend on the last 32 bytes only and find each other again after insertions. Chunks are
compared by 128-bit digest over all documents. The first occurrence of each chunk (smallest id,
then smallest place) is kept, every later one is cut out.

Null texts have no chunks and stay null. The last chunk of a text may be short; one under
``MIN_SIZE`` bytes is compared together with the chunk before it, so that copies go as a whole and
common last words stay. Rows with the same id are taken for copies of one document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shroud.llm import hashing
from shroud.session import ship_package

MIN_SIZE, MEAN_SIZE, MAX_SIZE = 48, 96, 384
_GEAR = (hashing.mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: ``h = 2 * h + gear[byte]`` modulo 2**32."""
    h = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        h[width:] += h[:-width] << np.uint32(width)
    return h


def cut_points(data: bytes, bounds: list[int]) -> list[list[int]]:
    """For each document between ``bounds`` (each ends in a separator byte), where its chunks end."""
    limit = np.uint32((1 << 32) // (MEAN_SIZE - MIN_SIZE))
    ends = (np.flatnonzero(gear_hashes(np.frombuffer(data, np.uint8)) < limit) + 1).tolist()
    out, k = [], 0
    for first, last in zip(bounds, bounds[1:]):
        last -= 1
        cuts, at = [], first
        while k < len(ends) and ends[k] <= last:
            end = ends[k]
            while end - at > MAX_SIZE:
                at += MAX_SIZE
                cuts.append(at)
            if end - at >= MIN_SIZE:
                cuts.append(end)
                at = end
            k += 1
        while last - at > MAX_SIZE:
            at += MAX_SIZE
            cuts.append(at)
        if at < last:
            cuts.append(last)
        while k < len(ends) and ends[k] <= last + 1:
            k += 1
        out.append(cuts)
    return out


def chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per chunk: document, first byte, length and digest."""
    ship_package(docs.sparkSession)

    def cut(batches):
        for batch in batches:
            ids = batch.column(0)
            for first, _, data, bounds in hashing.blocks(hashing.utf8(batch.column(1))):
                rows, starts, sizes, digests = [], [], [], []
                bounds = bounds.tolist()
                for doc, cuts in enumerate(cut_points(data, bounds)):
                    before = at = bounds[doc]
                    for end in cuts:
                        compared = data[at if end - at >= MIN_SIZE else before : end]
                        rows.append(first + doc)
                        starts.append(at - bounds[doc])
                        sizes.append(end - at)
                        digests.append(hashlib.blake2b(compared, digest_size=16).digest())
                        before, at = at, end
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(sizes, pa.int32()),
                     pa.array(digests, pa.binary())], names=["doc", "start", "length", "digest"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(cut, f"doc {kind}, start long, length int, digest binary")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, the removed ``repeats`` and what is left as ``text``.

    ``repeats`` lists each removed chunk's first byte and length, and the document that keeps it.
    A character that a removal would cut in half is dropped.
    """
    found = chunks(docs, id_col, text_col)
    firsts = (found.groupBy("digest").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n"))
              .filter("n > 1").select("digest", "first"))
    repeats = (found.join(firsts, "digest").filter(F.struct("doc", "start") != F.col("first"))
               .groupBy("doc").agg(F.array_sort(F.collect_set(
                   F.struct("start", "length", F.col("first.doc").alias("kept_in")))).alias("repeats")))
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    joined = texts.join(repeats.withColumnRenamed("doc", "of"), F.col("doc").eqNullSafe(F.col("of")), "left").select(
        "doc", "text", "repeats")
    kind = docs.schema[id_col].dataType.simpleString()
    ids = docs.schema[id_col].name

    def cut(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            sizes, removed = [], []
            for i, (raw, spans) in enumerate(zip(hashing.utf8(batch.column(1)), batch.column(2).to_pylist())):
                sizes.append(len(raw))
                removed.append(sum(s["length"] for s in spans or ()))
                if spans:
                    edges = [0, *(e for s in spans for e in (s["start"], s["start"] + s["length"])), len(raw)]
                    texts[i] = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode(errors="ignore")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), batch.column(2),
                 pa.array(texts, pa.string())], names=[ids, "n_bytes", "n_removed", "repeats", "text"])

    return joined.mapInArrow(
        cut, f"`{ids}` {kind}, n_bytes long, n_removed long, "
             f"repeats array<struct<start:long,length:int,kept_in:{kind}>>, text string")
