"""Long byte strings that occur more than once in a corpus, found with suffix arrays.

Every start of a string of ``LENGTH`` bytes is tied to the smallest hash among the short grams inside
that string, at its first place. Neighbouring starts tied to the same gram form a block, cut in two: all
strings of one half also hold a certain longer stretch before the gram, those of the other half one
behind it. Equal strings are tied to the same gram at the same distance, so their blocks share that
stretch, whose hash is the group in which they meet. Then:

1. Blocks that are alone in their group hold no repeat; most end here, before any text is moved.
   Blocks that occur several times as a whole are repeats as they are; one copy of each stays to be
   compared with the others.
2. The remaining blocks, mostly the edges of repeated passages, are gathered by group into shards.
   Each shard gets a suffix array by induced sorting and permuted common prefixes; a start is a
   repeat if it shares ``LENGTH`` bytes with its neighbour in order.
3. Groups of very many different blocks, as around a footer that is common but too short to be a
   repeat, fit no shard. There each start is dealt out by a 128-bit hash of its ``LENGTH`` bytes
   and is a repeat if another start has the same; such rows are compared in passing, never held.

Matches never cross texts. All copies of a repeat are reported, the first included. Null texts are
empty. Repeated rows are texts of their own, so all of a long one repeats. Long texts are searched in
pieces that overlap, which changes no result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from shroud.llm import hashing
from shroud.llm.storage import passing, stored
from shroud.llm.suffixes import common_prefixes, suffix_array
from shroud.session import ship_package

LENGTH = 400
#: Bytes of a string besides its gram, which is a third of the string at least. With fewer there are more blocks,
#: and fewer that share a shorter passage only.
SPARE = 280
#: Bytes of text in a shard, and of a long text searched at once.
SHARD_BYTES, PIECE = 2_000_000, 1 << 20
#: Groups with more different blocks than this are compared start by start, without their texts.
GROUP_BLOCKS = 1000
#: Rows given on at once, about.
BATCH_ROWS = 50_000
_SEEDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def cut_blocks(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Each block's text number, first start, number of starts, group, and hash of its content.

    Equal blocks that follow each other, as in a long line of one character, are told as one: the last
    value is the number of starts up to the end of these.
    """
    gram = max(length // 3, length - SPARE)
    spare = length - gram
    values = hashing.mix(data.astype(np.uint64) + np.uint64(1))
    # Half of the bits order grams; their places break ties, so that the first of equal ones is taken.
    grams = hashing.windows(values, gram) >> np.uint64(32) << np.uint64(32) | np.arange(max(len(data) - gram + 1, 0), dtype=np.uint64)
    tied = (sliding_least(grams, spare + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(tied))
    doc = np.searchsorted(bounds, starts, side="right") - 1
    valid = starts + length < bounds[doc + 1] if len(tied) else np.zeros(0, bool)
    # Strings that begin at least this far before their gram share what lies before it, others what follows.
    before = (spare + 1) // 2
    early = tied - starts >= before
    new = np.ones(len(tied), bool)
    new[1:] = (tied[1:] != tied[:-1]) | (early[1:] != early[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new & valid)
    edges = np.flatnonzero(np.append(new | ~valid, True))
    after = edges[np.searchsorted(edges, first, side="right")]
    total = hashing.running(values)
    powers = hashing.powers(len(data) + 1)[1]
    hashed = lambda a, b, kind: hashing.mix((total[b] - total[a]) * powers[a] + kind.astype(np.uint64))
    side, place = early[first], tied[first]
    begin = np.where(side, place - before, place)
    group = hashed(begin, np.where(side, place + gram, place + gram + spare - before + 1), side)
    content = hashed(first, after + length - 1, after - first)
    alone = np.ones(len(first), bool)
    alone[1:] = (content[1:] != content[:-1]) | (group[1:] != group[:-1]) | (first[1:] != after[:-1])
    ends = after[np.append(np.flatnonzero(alone)[1:], len(first)) - 1] if len(first) else after
    first, after, group, content = first[alone], after[alone], group[alone], content[alone]
    return doc[first], first - bounds[doc[first]], after - first, group, content, ends - first


def _blocks(docs: DataFrame, length: int) -> DataFrame:
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            texts = hashing.utf8(batch.column(2))
            cuts = [(i, at) for i, text in enumerate(texts) for at in range(0, max(len(text) - length + 1, 0), PIECE)]
            pieces = [texts[i][at : at + PIECE + length - 1] for i, at in cuts]
            for first, last, data, bounds in hashing.blocks(pieces):
                piece, start, starts, group, content, run = cut_blocks(np.frombuffer(data, np.uint8), bounds, length)
                text, at = np.array(cuts[first:last])[piece].T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text)), pa.array(start + at), pa.array(starts, pa.int32()),
                     pa.array(group.view(np.int64)), pa.array(content.view(np.int64)), pa.array(run, pa.int32())],
                    names=["id", "row", "start", "starts", "group", "content", "run"])

    return docs.select("id", "row", "text").mapInArrow(
        run, f"id {kind}, row long, start long, starts int, group long, content long, run int")


def shard_repeats(blocks: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """Runs of repeated starts in a shard: block, first start and the start after the last."""
    data = b"\0".join(blocks) + b"\0"
    bounds = np.cumsum([0] + [len(b) + 1 for b in blocks])
    text = np.frombuffer(data, np.uint8).astype(np.uint16) + np.uint16(2)
    text[bounds[1:] - 1] = 1
    text[-1] = 0
    # Between blocks, the array's order and the bytes differ in the separators alone, which no
    # counted prefix reaches.
    previous, shared = common_prefixes(data, suffix_array(text))
    places = np.arange(len(text))
    left = bounds[np.searchsorted(bounds, places, side="right").clip(max=len(blocks))] - 1 - places
    hit = (shared >= length) & (left >= length) & (left[previous] >= length)
    repeated = np.zeros(len(text) + 1, bool)
    repeated[places[hit]] = repeated[previous[hit]] = True
    edges = np.flatnonzero(np.diff(np.concatenate(([False], repeated))))
    block = np.searchsorted(bounds, edges[::2], side="right") - 1
    return list(zip(block.tolist(), (edges[::2] - bounds[block]).tolist(), (edges[1::2] - bounds[block]).tolist()))


def window_marks(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of every string of ``length`` bytes."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    return tuple(hashing.windows(hashing.mix(data + np.uint64(seed)), length).view(np.int64) for seed in _SEEDS)


def _texts_of_blocks(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The text of each wanted block; for blocks of crowded groups a row per start, with its marks alone."""
    kind = docs.schema["id"].dataType.simpleString()
    by_doc = wanted.groupBy(F.col("id").alias("of"), F.col("row").alias("of_row")).agg(
        F.collect_list(F.struct("start", "starts", "group", "crowded")).alias("blocks"))
    joined = docs.join(by_doc, F.col("id").eqNullSafe(F.col("of")) & (F.col("row") == F.col("of_row")))

    def run(batches):
        for batch in batches:
            rows, starts, groups, marks, texts = held = [], [], [], [], []

            def taken():
                at = pa.array(rows, pa.int64())
                out = pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(starts, pa.int64()), pa.array(groups, pa.int64()),
                     pa.array(marks, pa.int64()), pa.array(texts, pa.binary())], names=["id", "row", "start", "group", "mark", "text"])
                for values in held:
                    values.clear()
                return out

            for i, (raw, blocks) in enumerate(zip(hashing.utf8(batch.column(2)), batch.column(3).to_pylist())):
                for b in blocks:
                    n, text = 1, raw[b["start"] : b["start"] + b["starts"] + length - 1]
                    if b["crowded"]:
                        n = b["starts"]
                        group, mark = window_marks(text, length)
                        groups += group.tolist()
                        marks += mark.tolist()
                        texts += [None] * n
                    else:
                        groups.append(b["group"])
                        marks.append(None)
                        texts.append(text)
                    rows += [i] * n
                    starts += range(b["start"], b["start"] + n)
                    if len(rows) >= BATCH_ROWS:
                        yield taken()
            yield taken()

    return joined.select("id", "row", "text", "blocks").mapInArrow(
        run, f"id {kind}, row long, start long, group long, mark long, text binary")


def _same_marks(rows: pa.RecordBatch) -> np.ndarray:
    """Which of the sorted rows have the marks of a neighbour."""
    group, mark = (rows.column(i).to_numpy() for i in (3, 4))
    same = np.zeros(len(group) + 1, bool)
    same[1:-1] = (group[1:] == group[:-1]) & (mark[1:] == mark[:-1])
    return same[1:] | same[:-1]


def _sorted_repeats(texts: DataFrame, length: int) -> DataFrame:
    """The repeated byte ranges of blocks, shard by shard, and of marked starts, in passing."""
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches):
        held, group, last = [], None, None

        def ranges(rows):
            found = shard_repeats([r[5] for r in rows], length)
            return pa.RecordBatch.from_arrays([
                pa.array([rows[b][0] for b, _, _ in found], id_type), pa.array([rows[b][1] for b, _, _ in found], pa.int64()),
                pa.array([rows[b][2] + first for b, first, _ in found], pa.int64()),
                pa.array([rows[b][2] + last - 1 + length for b, _, last in found], pa.int64())], names=["id", "row", "start", "end"])

        size, id_type = 0, None
        for batch in batches:
            id_type = batch.schema.types[0]
            marked = batch.filter(batch.column(4).is_valid())
            if marked.num_rows:
                # The last row comes again before the next ones; that it may be reported twice does no harm.
                marked = marked if last is None else pa.concat_batches([last, marked])
                last = marked.slice(marked.num_rows - 1)
                hit = marked.filter(pa.array(_same_marks(marked)))
                start = hit.column(2).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [hit.column(0), hit.column(1), hit.column(2), pa.array(start + length)], names=["id", "row", "start", "end"])
            for row in zip(*(c.to_pylist() for c in batch.filter(batch.column(4).is_null()).columns)):
                if size >= SHARD_BYTES and row[3] != group:
                    yield ranges(held)
                    held, size = [], 0
                group = row[3]
                held.append(row)
                size += len(row[5])
        if held:
            yield ranges(held)

    return texts.repartition("group").sortWithinPartitions("group", "mark").mapInArrow(
        run, f"id {kind}, row long, start long, end long")


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges (``start``, ``end``) of documents ``(id, row, text)`` that repeated strings cover."""
    ship_package(docs.sparkSession)
    group = Window.partitionBy("group")
    before, after = (F.coalesce(side("content").over(group.orderBy("content")) == F.col("content"), F.lit(False)) for side in (F.lag, F.lead))
    others = F.min("content").over(group) != F.max("content").over(group)
    met = _blocks(docs, length).select("*", before.alias("before"), after.alias("after"), others.alias("others")).filter("before OR after OR others OR run > starts")
    with passing(docs.sparkSession) as hold:
        met = hold(met.select("id", "row", "start", "starts", "group", "run", F.expr("before OR after OR run > starts").alias("copied"),
                              (F.col("others") & ~F.col("before")).alias("compared")), "blocks")
        compared = met.filter("compared")
        crowded = compared.groupBy("group").count().filter(F.col("count") > GROUP_BLOCKS).select("group", F.lit(True).alias("crowded"))
        wanted = compared.join(crowded, "group", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
        sorted_ranges = _sorted_repeats(_texts_of_blocks(docs, wanted, length), length)
        copied = met.filter("copied").select("id", "row", "start", (F.col("start") + F.col("run") + (length - 1)).alias("end"))
        return stored(copied.union(sorted_ranges), "repeats")


def _whole_characters(raw: bytes, start: int, end: int) -> tuple[int, int]:
    """The range widened to the characters that it cuts in half."""
    inside = lambda i: i < len(raw) and raw[i] & 0xC0 == 0x80
    while inside(start):
        start -= 1
    while inside(end):
        end += 1
    return start, end


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   whole_characters: bool = False, least: tuple[int, int] = (0, 0)) -> DataFrame:
    """The documents with ``removed`` added: the ranges that repeats cover, and the bytes left.

    ``removed`` is a struct of ``n_bytes`` of the whole text, ``spans`` (in order, none touching the
    next) and ``kept``, the remaining bytes. All other columns stay. Repeats are compared as bytes and
    may end inside a character; with ``whole_characters`` such a character goes too, so that ``kept``
    is valid text. Only ranges of at least so many bytes or so many words as ``least`` says are removed.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    found = find_repeats(keyed, length).groupBy(F.col("id").alias("_of"), F.col("row").alias("_of_row")).agg(
        F.collect_list(F.struct("start", "end")).alias("_ranges"))
    own = [c for c in docs.columns if c != "removed"]
    joined = docs.select(*[F.col(f"`{c}`") for c in own]).join(
        found, F.col(id_col).eqNullSafe(F.col("_of")) & (F.xxhash64(id_col, text_col) == F.col("_of_row")), "left").drop("_of", "_of_row")
    at = own.index(text_col)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches):
        for batch in batches:
            spans, kept, sizes = [], [], []
            for raw, ranges in zip(hashing.utf8(batch.column(at)), batch.column(len(own)).to_pylist()):
                merged: list[list[int]] = []
                covered = [(r["start"], r["end"]) for r in ranges or ()]
                if whole_characters:
                    covered = [_whole_characters(raw, *r) for r in covered]
                for r in sorted(covered):
                    if merged and r[0] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], r[1])
                    else:
                        merged.append(list(r))
                merged = [m for m in merged if m[1] - m[0] >= least[0] or len(raw[m[0] : m[1]].split()) >= least[1]]
                edges = [0, *(e for m in merged for e in m), len(raw)]
                spans.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                sizes.append(len(raw))
            removed = pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())], ["n_bytes", "spans", "kept"])
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(own)], removed], names=[*own, "removed"])

    added = StructType.fromDDL("removed struct<n_bytes:long,spans:array<struct<start:long,end:long>>,kept:binary>")
    schema = StructType([*docs.select(*[F.col(f"`{c}`") for c in own]).schema.fields, *added.fields])
    return joined.mapInArrow(cut, schema)
