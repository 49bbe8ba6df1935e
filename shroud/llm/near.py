"""Near-duplicate documents: an exact Jaccard join over word shingles.

A document's set holds its distinct shingles of ``SHINGLE`` words (white space separates words, A-Z
are lower-cased); a shorter text is one shingle. Two documents link when their sets' Jaccard
similarity reaches ``PERCENT``. The join loses no link:

1. Shingles that one document alone holds can't be shared. A document with too many of them to
   reach the threshold with any other has no partner and leaves. To find out, every shingle travels
   once, as four bytes.
2. Equal sets are merged. What remains is ordered by several global token orders, each from the
   rarest shingle to the most frequent with ties broken by another hash. Two similar sets share a
   token among the first few of each order, so pairs must meet in all of them.
3. Within each token's sets, all are compared with one first; sets that this links need no further
   comparison. Only pairs across the resulting components remain, less those whose distances to
   the common neighbour rule a link out by the triangle inequality.

Texts that are null or hold no word link with nothing. Rows with equal ids count as one document
if their texts are equal too, and may link otherwise. Null ids never link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shroud.llm import hashing
from shroud.llm.graphs import components
from shroud.llm.storage import passing
from shroud.session import ship_package

SHINGLE = 5
PERCENT = 80
ORDERS = 3
#: Characters of text whose shingles are compared in one group.
GROUP_CHARACTERS = 4_000_000
#: Sets in each of the parts that are compared two by two.
PART_SETS = 200


def shingles(texts: list[bytes], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of all distinct shingles, ordered by both."""
    docs, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, _, data, bounds in hashing.blocks(texts):
        starts, _, words = hashing.words(np.frombuffer(data, np.uint8), hashing.WHITE_SPACE)
        edges = np.searchsorted(starts, bounds)
        counts = np.diff(edges)
        doc = np.repeat(np.arange(len(counts)), counts)
        block_docs, block_tokens = [], []
        for width in range(1, size + 1):
            found = hashing.windows(words, width)
            at = np.arange(len(found))
            whole = doc[: len(found)] == doc[width - 1 :] if len(found) else np.zeros(0, bool)
            # Shorter runs only where they are the whole text.
            at = at[whole] if width == size else at[whole & (counts[doc[: len(found)]] == width)]
            order = np.lexsort((found[at], doc[at]))
            d, t = doc[at][order], found[at][order]
            new = np.ones(len(d), bool)
            new[1:] = (d[1:] != d[:-1]) | (t[1:] != t[:-1])
            block_docs.append(d[new] + first)
            block_tokens.append(t[new])
        # Ordered block by block, as all shingles of many texts at once take several times their memory.
        found = np.concatenate(block_docs)
        order = np.argsort(found, kind="stable")
        docs.append(found[order])
        tokens.append(np.concatenate(block_tokens)[order])
    return np.concatenate(docs), np.concatenate(tokens)


def least_shared(size: np.ndarray | int, percent: int = PERCENT) -> np.ndarray | int:
    """How many tokens a set of ``size`` shares with any similar one at least."""
    return -(-percent * size // 100)


def count_shingles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the size of its set as ``n_shingles``."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            counts = np.bincount(shingles(hashing.utf8(batch.column(1)))[0], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=[id_col, "n_shingles"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, n_shingles long")


def with_possible_partner(docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """The ids of documents that share enough shingles with all others together to have a partner."""
    kind = docs.schema[id_col].dataType.simpleString()
    characters = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    groups = max(16, characters // GROUP_CHARACTERS)

    def ask(batches: Iterator[pa.RecordBatch]):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            docs, tokens = shingles(hashing.utf8(batch.column(1)))
            sizes = np.bincount(docs, minlength=batch.num_rows).astype(np.int32)
            docs, low = docs.astype(np.uint32), tokens.astype(np.uint32)
            # In place, as a batch may hold millions of shingles.
            tokens >>= np.uint64(32)
            tokens *= np.uint64(groups)
            tokens >>= np.uint64(32)
            group = tokens.astype(np.uint32)
            del tokens
            order = np.argsort(group, kind="stable")
            low, docs, group = low[order], docs[order], group[order]
            del order
            edges = np.searchsorted(group, np.arange(groups + 1, dtype=np.uint32))
            full = np.flatnonzero(np.diff(edges)).tolist()
            # The block's ids and set sizes travel with its first group.
            ids = [batch.column(0).to_pylist()] + [None] * (len(full) - 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(full, pa.int64()), pa.array([block] * len(full), pa.int64()),
                pa.array([low[edges[g] : edges[g + 1]].tobytes() for g in full], pa.binary()),
                pa.array([docs[edges[g] : edges[g + 1]].tobytes() for g in full], pa.binary()),
                pa.array(ids[: len(full)], pa.list_(batch.schema.types[0])),
                pa.array([sizes.tobytes() if i == 0 else None for i in range(len(full))], pa.binary()),
            ], names=["group", "block", "tokens", "docs", "ids", "sizes"])
            block += 1

    def answer(table: pa.Table) -> pa.Table:
        tokens = [np.frombuffer(t, np.uint32) for t in table["tokens"].to_pylist()]
        joined = np.concatenate(tokens)
        order = np.argsort(joined, kind="stable")
        ranked = joined[order]
        alone = np.ones(len(ranked), bool)
        alone[1:] &= ranked[1:] != ranked[:-1]
        alone[:-1] &= ranked[1:] != ranked[:-1]
        single = np.empty(len(ranked), bool)
        single[order] = alone
        parts = np.split(single, np.cumsum([len(t) for t in tokens])[:-1])
        docs = [np.frombuffer(d, np.uint32)[s].tobytes() for d, s in zip(table["docs"].to_pylist(), parts)]
        return pa.table([table["block"], pa.array(docs, pa.binary()), table["ids"], table["sizes"]],
                        names=["block", "docs", "ids", "sizes"])

    def decide(table: pa.Table) -> pa.Table:
        head = next(i for i, s in enumerate(table["sizes"].to_pylist()) if s is not None)
        sizes = np.frombuffer(table["sizes"][head].as_py(), np.int32)
        alone = np.bincount(np.frombuffer(b"".join(table["docs"].to_pylist()), np.uint32), minlength=len(sizes))
        possible = (sizes > 0) & (sizes - alone >= least_shared(sizes, percent))
        return pa.table([table["ids"][head].values.filter(pa.array(possible))], names=["id"])

    return (docs.select(id_col, text_col)
            .mapInArrow(ask, f"group long, block long, tokens binary, docs binary, ids array<{kind}>, sizes binary")
            .groupBy("group").applyInArrow(answer, f"block long, docs binary, ids array<{kind}>, sizes binary")
            .groupBy("block").applyInArrow(decide, f"id {kind}"))


def _sets(docs: DataFrame) -> DataFrame:
    """Each document's sorted tokens, and a digest of them that only equal sets share."""

    def run(batches):
        import hashlib

        for batch in batches:
            found, tokens = shingles(hashing.utf8(batch.column(1)))
            edges = np.searchsorted(found, np.arange(batch.num_rows + 1))
            sets = [tokens[a:b].tobytes() for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(edges), pa.int64()), pa.array(sets, pa.binary()),
                 pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary())],
                names=["id", "n", "tokens", "digest"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(run, f"id {kind}, n long, tokens binary, digest binary")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """For each set, the tokens that others hold too among the first of each global order."""
    kind = sets.schema["id"].dataType.simpleString()

    def spread(batches):
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            tokens = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int64)
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.repeat(sizes, sizes)), pa.array(tokens)],
                                             names=["id", "n", "token"])

    held = sets.select("id", "n", "tokens").mapInArrow(spread, f"id {kind}, n long, token long")
    frequent = held.groupBy("token").agg(F.count("*").alias("df")).filter("df > 1")
    shared = held.join(frequent, "token").groupBy("id", "n").agg(F.collect_list(F.struct("df", "token")).alias("shared"))
    # Tokens of this set alone come first in every order and take their places in the prefix.
    alone = F.col("n") - F.size("shared")
    length = F.greatest(F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - alone, F.lit(0)).cast("int")
    order = lambda seed: F.transform(F.slice(F.array_sort(F.transform(
        "shared", lambda x: F.struct(x["df"].alias("df"), F.xxhash64(x["token"], F.lit(seed)).alias("h"), x["token"].alias("token")))),
        F.lit(1), length), lambda x: x["token"])
    return shared.select("id", "n", *[order(seed).alias(f"p{seed}") for seed in range(ORDERS)]).filter(F.size("p0") > 0)


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` with ``shared`` and ``total``: tokens in both sets and in either."""
    kind = sets.schema["id"].dataType.simpleString()
    side = lambda name: sets.select(F.col("id").alias(name), F.col("tokens").alias(f"tokens_{name}"))

    def run(batches):
        for batch in batches:
            shared, total = [], []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                place = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both = int((y[place] == x).sum())
                shared.append(both)
                total.append(len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(shared, pa.int64()), pa.array(total, pa.int64())],
                names=["a", "b", "shared", "total"])

    return (pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").select("a", "b", "tokens_a", "tokens_b")
            .mapInArrow(run, f"a {kind}, b {kind}, shared long, total long"))


def deal_parts(around: DataFrame) -> DataFrame:
    """Which sets ``(id, center, component)`` around a center must still be compared with which.

    At each center, sets of the component that is largest there meet all others, which also meet each
    other. Both kinds are dealt into parts, and ``i`` and ``j`` name two parts that are compared in one
    group, so that no group grows with the number of copies, and copies travel once for each part of
    others. Centers with one component need nothing more and are left out.
    """
    sizes = around.groupBy("center", "component").agg(F.count("*").alias("n"))
    centers = (sizes.groupBy("center").agg(F.sum("n").alias("members"), F.max(F.struct("n", "component")).alias("most"))
               .filter("members > most.n")
               .select("center", F.col("most.component").alias("main"),
                       F.ceil((F.col("members") - F.col("most.n")) / PART_SETS).alias("others"),
                       F.ceil(F.col("most.n") / PART_SETS).alias("mains")))
    # The others' parts are numbered first.
    main, spread = F.col("component") == F.col("main"), F.xxhash64("id")
    part = F.when(main, F.col("others") + F.pmod(spread, F.col("mains"))).otherwise(F.pmod(spread, F.col("others")))
    last = F.col("others") - 1 + F.when(main, 0).otherwise(F.col("mains"))
    return (around.join(centers, "center").withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other"))
            .drop("main", "others", "mains", "other"))


def _across(compared: DataFrame, known: DataFrame, prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets that met at one center but lie in different components so far.

    Only links that join components are returned.
    """
    kind = sets.schema["id"].dataType.simpleString()
    orders = [f"p{i}" for i in range(ORDERS)]
    around = (compared.select(F.col("a").alias("id"), F.col("b").alias("center"), (1 - F.col("shared") / F.col("total")).alias("far"))
              .join(known, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id")).drop("node"))
    dealt = (deal_parts(around).join(prefixes, "id").join(sets.select("id", "tokens"), "id")
             .select("center", "i", "j", "part", "id", "component", "far", "n", "tokens", *orders))

    def compare(table: pa.Table) -> pa.Table:
        rows = table.to_pydict()
        tokens = [np.frombuffer(t, np.uint64) for t in rows["tokens"]]
        firsts = [[frozenset(p) for p in rows[o]] for o in orders]
        size, far, part = (np.array(rows[c]) for c in ("n", "far", "part"))
        names = {c: i for i, c in enumerate(dict.fromkeys(rows["component"]))}
        group = np.array([names[c] for c in rows["component"]])
        across, a, b = rows["i"][0] != rows["j"][0], [], []
        for x in range(len(size)):
            y = slice(x + 1, None)
            open_ = ((group[y] != group[x]) & (100 * np.minimum(size[y], size[x]) >= percent * np.maximum(size[y], size[x]))
                     & (np.abs(far[y] - far[x]) <= 1 - percent / 100 + 1e-9))
            if across:
                open_ &= part[y] != part[x]
            for z in (np.flatnonzero(open_) + x + 1).tolist():
                if group[z] == group[x] or any(f[x].isdisjoint(f[z]) for f in firsts):
                    continue
                u, v = tokens[x], tokens[z]
                both = int((v[np.searchsorted(v, u).clip(max=len(v) - 1)] == u).sum())
                if 100 * both >= percent * (len(u) + len(v) - both):
                    a.append(rows["id"][x])
                    b.append(rows["id"][z])
                    group[group == group[z]] = group[x]
        id_type = table.schema.field("id").type
        return pa.table([pa.array(a, id_type), pa.array(b, id_type)], names=["a", "b"])

    return dealt.groupBy("center", "i", "j").applyInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """``id`` and ``component`` of every document that links with another: the smallest id it reaches."""
    ship_package(docs.sparkSession)
    possible = with_possible_partner(docs, id_col, text_col, percent).distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    with passing(docs.sparkSession) as hold:
        with passing(docs.sparkSession) as hold_briefly:
            every = hold_briefly(_sets(texts.join(possible, "id", "left_semi")), "sets")
            sets = hold(every.groupBy("digest").agg(F.min("id").alias("id"), F.any_value("n").alias("n"),
                                                    F.any_value("tokens").alias("tokens")), "distinct-sets")
            same = sets.select(F.col("id").alias("b"), "digest")
            copies = hold(every.select(F.col("id").alias("a"), "digest").join(same, "digest").select("a", "b").filter("a != b"), "copies")
        prefixes = hold(_prefixes(sets, percent), "prefixes")

        # Everything that shares a token of the first order is compared with the smallest id there.
        tokens = prefixes.select("id", F.explode("p0").alias("token"))
        centers = tokens.groupBy("token").agg(F.min("id").alias("center"), F.count("*").alias("n")).filter("n > 1")
        stars = tokens.join(centers, "token").filter("id != center").select(F.col("id").alias("a"), F.col("center").alias("b")).distinct()
        compared = hold(_compare(stars, sets, percent), "compared")
        links = compared.filter(f"100 * shared >= {percent} * total").select("a", "b")
        known = components(links)

        # The components are written before these tables go.
        found = components(links.union(_across(compared, known, prefixes, sets, percent)).union(copies))
    return found.select(F.col("node").alias("id"), "component")
