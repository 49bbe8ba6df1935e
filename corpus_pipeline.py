"""From raw documents to packed training sequences, in stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables.
``run`` writes every stage's result as Parquet below the checkpoint folder and reads it back, so a
later stage never computes an earlier one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.llm import leaks, near, packing, repeats, rules
from shroud.llm.queries import tokenizer_json
from shroud.llm.storage import stored
from shroud.sources.tables import read_table

#: Repeated strings of this many bytes or words go. Words may be short: 51 take 101 bytes at least,
#: and 152 to 340 in most texts.
PASSAGE_BYTES, PASSAGE_WORDS = 256, 51


def _with_text(docs: DataFrame, text, changed) -> list:
    """The documents' columns with a new text, and its length where the text changed."""
    new = {"text": text, "n_chars": F.when(changed, F.length(text)).otherwise(F.col("n_chars")) if "n_chars" in docs.columns else None}
    return [new[c].alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns]


def _neutral(docs: DataFrame, *used: str) -> list[str]:
    """Names for the documents' columns under which none but the ``used`` ones can clash with an operator's."""
    return [c if c in used else f"_{i}" for i, c in enumerate(docs.columns)]


def _row():
    """A number that tells documents with the same id apart."""
    return F.xxhash64("doc_id", "text", "lang").alias("_row")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects.

    The documents are measured once; their measures are stored without the texts, and only they meet the
    labels. Null and empty texts have too few words and go.
    """
    measured = rules.measure(docs.select("doc_id", "text", "lang")).select("doc_id", _row(), "lang", "measured")
    measured = stored(measured, "measured")
    good = read_table(spark, folder, "labels").filter("quality = 1").select("doc_id").distinct()
    cutoffs = rules.choose_cutoffs(measured.select("doc_id", "lang", "measured").join(good, "doc_id", "left_semi"))
    bad = rules.judge(measured, cutoffs).filter("NOT verdict.kept").select(F.col("doc_id").alias("_id"), F.col("_row").alias("_bad"))
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col("_id")) & (_row() == F.col("_bad")), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one of repeated rows.

    Only rows whose id occurs more than once are shuffled with their texts. Texts without words, null ones
    among them, are near-duplicates of nothing.
    """
    others = near.near_duplicates(docs).filter("id != component").select(F.col("id").alias("doc_id"))
    kept = docs.join(others, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
    repeated = docs.groupBy(F.col("doc_id").alias("_repeated")).count().filter("count > 1")
    same = F.col("doc_id").eqNullSafe(F.col("_repeated"))
    once = kept.join(repeated, same, "left_anti")
    return once.union(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out long strings that occur more than once; drop documents that held nothing else.

    Every copy goes, the first included: such passages are notices, menus and other frames of pages, and
    copies of whole documents were dropped before. Null and empty texts stay as they are.
    """
    names = _neutral(docs, "doc_id", "text")
    removed = repeats.remove_repeats(
        docs.toDF(*names), length=2 * PASSAGE_WORDS - 1, whole_characters=True, least=(PASSAGE_BYTES, PASSAGE_WORDS))
    changed = F.size("removed.spans") > 0
    text = F.when(changed, F.col("removed.kept").cast("string")).otherwise(F.col("text"))
    kept = removed.filter(~changed | (F.length("removed.kept") > 0)).select(
        *[(text if name == "text" else F.col(name)).alias(name) for name in names], changed.alias("_changed"))
    columns = [F.col(name).alias(c) for name, c in zip(names, docs.columns)]
    if "n_chars" in docs.columns:
        at = docs.columns.index("n_chars")
        columns[at] = F.when(F.col("_changed"), F.length("text")).otherwise(F.col(names[at])).alias("n_chars")
    return kept.select(*columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of documents, and drop those that are mostly benchmark.

    Null and empty texts hold none and stay.
    """
    cleaned = leaks.remove_leaks(docs, leaks.window_index(read_table(spark, folder, "benchmark")))
    return cleaned.select(*_with_text(docs, F.col("text"), F.length("text") < F.col("n_chars")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences; null texts count as empty."""
    return packing.pack(docs, tokenizer_json())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark passages", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
