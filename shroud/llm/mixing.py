"""Mixtures of sources: documents repeated or left out until each source has its share of the words.

Sources in the order of their names, null last, get the weights in turn and share all words by them. No
source gets more than ``most`` times its words; what it can't use goes to the others by weight.

Within a source, every document expects the same number of copies. Documents stand in line by size, the
expectations are summed along the line from one random offset, and a document is taken once for each
whole number that its stretch crosses. So a document has ``most`` copies at most, and each stretch of the
line, short documents or long, is represented alike. Documents that make up over ``1 / LARGE`` of their
source would shift its total by themselves: their expectation is a whole number, chosen so that the
others can make up for the difference.

Null texts and texts without words have size 0. Repeated rows are documents of their own. A source
without words has the target 0. Runs over the same rows take the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shroud.llm.storage import stored

#: Documents over this fraction of their source get a whole number of expected copies.
LARGE = 200
#: Expected copies are counted in parts of this size, so that long sums stay exact.
_PARTS = 1 << 30
_SPACE = r"\x20\x09-\x0D"


def count_words(text: Column | str) -> Column:
    """The number of words between ASCII white space; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    marks = F.regexp_replace(text, f"[{_SPACE}]*+[^{_SPACE}]++", "x")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


def share_words(sizes: dict[str | None, int], weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> dict[str | None, float]:
    """The words that each source is to give, from the words that it has."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    free, left, target = set(names), float(sum(sizes.values())), {}
    while free:
        each = left / sum(weight[name] for name in free)
        full = {name for name in free if each * weight[name] > most * sizes[name]}
        if not full:
            return target | {name: each * weight[name] for name in free}
        target |= {name: float(most * sizes[name]) for name in full}
        left -= sum(most * sizes[name] for name in full)
        free -= full
    return target


def _whole_copies(most: int) -> Column:
    """Copies of a source's large documents, largest first, and what is left for the others."""

    def take(left, size):
        rest = left["size"] - size
        wanted = left["target"] / left["size"]

        def option(copies):
            words = left["target"] - copies * size
            missed = F.greatest(-words, words - most * rest, F.lit(0.0))
            return F.struct(missed.alias("missed"), F.abs(copies - wanted).alias("off"), copies.alias("copies"))

        copies = F.array_min(F.transform(F.sequence(F.lit(0), F.lit(most)), option))["copies"]
        return F.struct((left["target"] - copies * size).alias("target"), rest.alias("size"),
                        F.concat(left["copies"], F.array(copies)).alias("copies"))

    start = F.struct(F.col("target").alias("target"), F.col("source_size").alias("size"), F.array().cast("array<int>").alias("copies"))
    return F.aggregate(F.coalesce("large", F.array().cast("array<long>")), start, take)


def mix(docs: DataFrame, size: Column, source_col: str = "source", id_col: str = "doc_id",
        weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """Per row of ``docs``: the whole row as ``document``, ``size``, ``source_size``, ``target`` and ``copies``.

    Rows are sorted once by source and size over all tasks; only one row per source comes to the driver.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col(f"`{source_col}`").alias("source"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size"), F.monotonically_increasing_id().alias("row"))
    # Equal sizes stand in an order that the id decides at random; equal ids as they are read.
    line = [F.asc_nulls_last("source"), F.desc("size"), F.xxhash64(f"document.{id_col}"), F.col(f"document.{id_col}"), F.col("row")]
    # The place is the number of the part (in order) and of the row in it.
    placed = stored(rows.repartitionByRange(*line).sortWithinPartitions(*line).select(
        "document", "source", "size", F.monotonically_increasing_id().alias("place")), "mixing")
    part = F.shiftright("place", 33).alias("part")

    parts = stored(placed.groupBy("source", part).agg(
        F.count("*").alias("n"), F.sum("size").alias("size"), F.min("place").alias("first")), "mixing-parts")
    sizes = dict(parts.groupBy("source").agg(F.sum("size")).collect())
    targets = spark.createDataFrame(
        [(name, sizes[name], target) for name, target in share_words(sizes, weights, most).items()],
        "of string, source_size long, target double")
    same = F.col("source").eqNullSafe(F.col("of"))
    large = placed.select("source", "size").join(targets, same).filter(F.col("size") * LARGE > F.col("source_size")).groupBy(
        F.col("of").alias("in")).agg(F.sort_array(F.collect_list("size"), asc=False).alias("large"))
    rates = targets.join(large, F.col("of").eqNullSafe(F.col("in")), "left").select("of", "source_size", "target", _whole_copies(most).alias("left"))
    rate = F.when(F.col("left.size") > 0, F.least(F.greatest(F.col("left.target") / F.col("left.size"), F.lit(0.0)), F.lit(float(most))))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    lines = stored(parts.withColumn("before", F.coalesce(before, F.lit(0))).join(rates, same).select(
        F.col("source").alias("of"), F.col("part").alias("in_part"), (F.col("before") - F.col("first")).alias("shift"), "source_size", "target",
        F.col("left.copies").alias("whole"), F.coalesce(F.floor(rate * _PARTS), F.lit(0)).alias("rate"),
        F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(_PARTS)).alias("offset")), "mixing-lines")

    rank = F.col("place") + F.col("shift")
    behind = rank - F.size("whole")
    start = F.pmod(F.pmod(behind, F.lit(_PARTS)) * F.pmod("rate", F.lit(_PARTS)) + F.col("offset"), F.lit(_PARTS))
    crossed = F.floor((start + F.col("rate")) / _PARTS)
    copies = F.when(behind < 0, F.get("whole", rank.cast("int"))).otherwise(crossed).cast("int")
    return placed.join(lines, same & (part == F.col("in_part"))).select(
        "document", "size", "source_size", "target", copies.alias("copies"))


def repeat(mixed: DataFrame) -> DataFrame:
    """The documents of a mixture, each as often as it is taken."""
    taken = mixed.filter("copies > 0").select("document", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.select("document.*")
