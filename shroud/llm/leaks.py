"""Benchmark passages in training documents: found word for word, cut out or dropped.

Texts are compared as words: A-Z lower-cased, separated by every ASCII character that is no letter
or digit. A window is ``WINDOW`` consecutive words of a benchmark item; an item with fewer words is
one window. The benchmark's windows are broadcast and documents scanned in place, without a shuffle;
each hit is verified against the words. A benchmark of more than ``MAX_WINDOWS`` windows is broadcast
in parts, with one scan of the documents for each, and the hits of equal texts are put together.

Null texts have no words and no hits. Items without an id still mark words, but are not listed.
Repeated items count once. Repeated documents are each reported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shroud.llm import hashing
from shroud.session import ship_package

WINDOW = 10
#: Windows broadcast at once (about 200 bytes each), and words in a piece of a benchmark item.
MAX_WINDOWS, PIECE_WORDS = 1_000_000, 10_000
_BITS = 22
_FOLD = bytes(32 if b in hashing.NOT_ALPHANUMERIC else b + 32 if 65 <= b < 91 else b for b in range(256))


def _merged(runs) -> list[list[int]]:
    """Runs of words (first, after the last, first byte, after the last byte) without overlaps, in order."""
    out: list[list[int]] = []
    for run in sorted(runs):
        if not out or run[0] > out[-1][1]:
            out.append(list(run))
        elif run[1] > out[-1][1]:
            out[-1][1], out[-1][3] = run[1], run[3]
    return out


class WindowIndex:
    """The windows of benchmark items, by number of words; ``seen`` screens hashes."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.windows: dict[int, dict[bytes, frozenset[str]]] = defaultdict(dict)
        for item, text in items:
            words = (text or "").encode().translate(_FOLD).split()
            size = min(window, len(words))
            own = frozenset([item] if item is not None else [])
            for i in range(len(words) - size + 1 if words else 0):
                key = b" ".join(words[i : i + size])
                known = self.windows[size].get(key, own)
                self.windows[size][key] = own if known <= own else known | own
        self.seen = {}
        for size, found in self.windows.items():
            data = np.frombuffer(b"\n".join(found) + b"\n", np.uint8)
            hashes = hashing.words(data, hashing.NOT_ALPHANUMERIC)[2]
            seen = np.zeros(1 << _BITS, bool)
            seen[hashing.windows(hashes, size)[::size] >> np.uint64(64 - _BITS)] = True
            self.seen[size] = seen

    def __len__(self) -> int:
        return sum(map(len, self.windows.values()))

    def scan(self, texts: list[bytes]) -> Iterator[tuple[int, list[list[int]], set[str]]]:
        """Per text: words, the runs of words hit, and the items found."""
        for first, last, data, bounds in hashing.blocks(texts):
            starts, ends, hashes = hashing.words(np.frombuffer(data, np.uint8), hashing.NOT_ALPHANUMERIC)
            word_bounds = np.searchsorted(starts, bounds)
            hits = defaultdict(list)
            for size, found in self.windows.items():
                at = np.flatnonzero(self.seen[size][hashing.windows(hashes, size) >> np.uint64(64 - _BITS)])
                docs = np.searchsorted(bounds, starts[at], side="right") - 1
                inside = ends[at + size - 1] < bounds[docs + 1]
                for i, doc in zip(at[inside].tolist(), docs[inside].tolist()):
                    text = b" ".join(data[starts[i] : ends[i + size - 1]].translate(_FOLD).split())
                    if text in found:
                        hits[doc].append((i, i + size, found[text]))
            for doc in range(last - first):
                runs, items = [], set()
                for start, end, ids in hits.get(doc, ()):
                    items |= ids
                    runs.append((start - int(word_bounds[doc]), end - int(word_bounds[doc]),
                                 int(starts[start] - bounds[doc]), int(ends[end - 1] - bounds[doc])))
                yield int(word_bounds[doc + 1] - word_bounds[doc]), _merged(runs), items


class Windows:
    """A benchmark's windows in parts small enough to broadcast, each built when it is needed."""

    def __init__(self, pieces: DataFrame, parts: int, window: int):
        self.pieces, self.parts, self.window = pieces, parts, window

    def broadcast(self, part: int):
        mine = self.pieces.filter(F.pmod(F.xxhash64("item", "text"), F.lit(self.parts)) == part)
        index = WindowIndex([tuple(r) for r in mine.select("item", "text").distinct().collect()], self.window)
        return self.pieces.sparkSession.sparkContext.broadcast(index)


def window_index(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
                 window: int = WINDOW, max_windows: int = MAX_WINDOWS) -> Windows:
    """The benchmark's windows; long items are cut into pieces that overlap by a window less a word."""
    ship_package(benchmark.sparkSession)

    def cut(batches):
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), hashing.utf8(batch.column(1))):
                words = text.translate(_FOLD).split()
                for i in range(0, max(len(words) - window + 1, min(len(words), 1)), PIECE_WORDS):
                    piece = words[i : i + PIECE_WORDS + window - 1]
                    rows.append((item, b" ".join(piece).decode(), max(len(piece) - window + 1, 1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()),
                 pa.array([r[2] for r in rows], pa.int64())], names=["item", "text", "n"])

    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    pieces = items.mapInArrow(cut, "item string, text string, n long")
    total = pieces.distinct().agg(F.sum("n")).first()[0] or 0
    return Windows(pieces, max(1, -(-total // max_windows)), window)


def _scanned(docs: DataFrame, windows: Windows, text_col: str):
    """The documents, and a function that gives for a batch of them what ``WindowIndex.scan`` does.

    With several parts, the documents have the runs and items found as two more columns.
    """
    ship_package(docs.sparkSession)
    at = docs.columns.index(text_col)
    if windows.parts == 1:
        shared = windows.broadcast(0)
        return docs, lambda batch: shared.value.scan(hashing.utf8(batch.column(at)))
    key = F.md5(F.col(f"`{text_col}`").cast("binary"))
    kind = pa.list_(pa.list_(pa.int64()))

    def hits(part: int) -> DataFrame:
        shared = windows.broadcast(part)

        def scan(batches):
            for batch in batches:
                rows = [(i, runs, sorted(items)) for i, (_, runs, items) in enumerate(shared.value.scan(hashing.utf8(batch.column(1)))) if runs]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())), pa.array([r[1] for r in rows], kind),
                     pa.array([r[2] for r in rows], pa.list_(pa.string()))], names=["_key", "_runs", "_items"])

        texts = docs.select(key.alias("_key"), F.col(f"`{text_col}`"))
        return texts.mapInArrow(scan, "_key string, _runs array<array<long>>, _items array<string>").dropDuplicates(["_key"])

    found = reduce(DataFrame.union, map(hits, range(windows.parts))).groupBy("_key").agg(
        F.flatten(F.collect_list("_runs")).alias("_runs"), F.flatten(F.collect_list("_items")).alias("_items"))
    joined = docs.join(found, key == F.col("_key"), "left").drop("_key")

    def put_together(batch):
        texts, runs, items = hashing.utf8(batch.column(at)), *(c.to_pylist() for c in batch.columns[-2:])
        for text, r, i in zip(texts, runs, items):
            yield len(text.translate(_FOLD).split()), _merged(r or ()), set(i or ())

    return joined, put_together


def find_leaks(docs: DataFrame, windows: Windows, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` words, hit ``spans`` (bytes) and the ``items`` found."""
    scanned, scan = _scanned(docs.select(id_col, text_col), windows, text_col)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def report(batches):
        for batch in batches:
            rows = list(scan(batch))
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([r[0] for r in rows], pa.int64()),
                pa.array([sum(b - a for a, b, _, _ in r[1]) for r in rows], pa.int64()),
                pa.array([[{"start": a, "end": b} for _, _, a, b in r[1]] for r in rows], span),
                pa.array([sorted(r[2]) for r in rows], pa.list_(pa.string())),
            ], names=[id_col, "n_words", "n_hit", "spans", "items"])

    kind = docs.schema[id_col].dataType.simpleString()
    return scanned.mapInArrow(
        report, f"`{id_col}` {kind}, n_words long, n_hit long, spans array<struct<start:long,end:long>>, items array<string>")


def remove_leaks(docs: DataFrame, windows: Windows, text_col: str = "text", max_share: float = 0.5) -> DataFrame:
    """The documents with benchmark passages cut out of ``text_col``; other columns are kept.

    A document with more than ``max_share`` of its words in such passages is dropped.
    """
    scanned, scan = _scanned(docs, windows, text_col)
    at, names = docs.columns.index(text_col), docs.columns

    def clean(batches):
        for batch in batches:
            texts = batch.column(at).cast(pa.large_string()).to_pylist()
            raw = hashing.utf8(batch.column(at))
            keep = []
            for i, (n_words, runs, _) in enumerate(scan(batch)):
                keep.append(sum(b - a for a, b, _, _ in runs) <= max_share * n_words)
                if runs:
                    edges = [0, *(e for run in runs for e in run[2:]), len(raw[i])]
                    texts[i] = b"".join(raw[i][a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
            columns = [pa.array(texts, batch.schema.types[at]) if i == at else batch.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(keep, pa.bool_()))

    return scanned.mapInArrow(clean, docs.schema)
