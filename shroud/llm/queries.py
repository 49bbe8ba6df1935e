"""Corpus jobs over a folder of tables: each takes the session and the folder.

The tables are ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality) and
``benchmark`` (item_id, text). Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.llm import chunking, languages, leaks, licenses, mixing, near, packing, quality, repeats, rules, tokens, whitening
from shroud.llm.storage import stored
from shroud.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def tokenizer_json(name: str = TOKENIZER, folder: str | None = None) -> str:
    return tokens.read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def _fold(key: str, folds: int) -> Column:
    """The fold of a document: a fixed split by its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the quality rules, with cutoffs proven on the labelled ones."""
    measured = stored(rules.measure(read_table(spark, folder, "documents")).select("doc_id", "lang", "measured"), "rules")
    good = read_table(spark, folder, "labels").filter("quality = 1").select("doc_id").distinct()
    cutoffs = rules.choose_cutoffs(measured.join(good, "doc_id", "left_semi"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rules.judge(measured, cutoffs).select(
        "doc_id", *[f"measured.{c}" for c in counts], "verdict.base_failed", "verdict.kept", "verdict.failed")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences; a row per piece, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label every document with the licenses it names or whose notice it holds."""
    found = licenses.find_licenses(read_table(spark, folder, "documents"))
    both = F.array_union("phrase_labels", F.map_keys("matches"))
    best = F.coalesce(F.array_max(F.map_values("matches")), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(both), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens and flag those over the context limit."""
    counted = tokens.count_tokens(read_table(spark, folder, "documents"), tokenizer_json())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds already out of every later one."""
    return chunking.remove_repeats(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of the labels is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold("doc_id", 4) == 2
    model = languages.fit(docs.filter(~held_out))
    found = languages.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; a third of the labels is held out from training."""
    described = stored(quality.describe(read_table(spark, folder, "documents")), "quality")
    held_out = _fold("doc_id", 3) == 1
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).distinct()
    model = quality.fit(described.filter(~held_out).join(labels, "doc_id"))
    found = quality.score(described, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report every document's words that stand in a benchmark passage, and the items they come from."""
    index = leaks.window_index(read_table(spark, folder, "benchmark"))
    found = leaks.find_leaks(read_table(spark, folder, "documents"), index)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Give every document the smallest id among the near-duplicates it reaches, itself included."""
    docs = read_table(spark, folder, "documents")
    found = near.near_duplicates(docs).withColumnRenamed("id", "doc_id")
    return near.count_shingles(docs).join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every long byte string that also stands elsewhere; sizes and a checksum of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    removed = repeats.remove_repeats(docs)
    length = F.aggregate("removed.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return removed.select("doc_id", "removed.n_bytes", length.alias("n_removed"),
                          F.size("removed.spans").cast("long").alias("n_spans"),
                          F.sha2("removed.kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings: a row per embedding and component, up to 8."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", whitening.fixed_point("embedding").alias("vector"))
    model = whitening.fit(rows)
    whitened = stored(whitening.whiten(rows, model), "whitened")
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("i")).alias("explained"), F.lit(whitening.identity_error(whitened, model)).alias("identity_error"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by source; per document how many of its words the mixture takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", mixing.count_words("text").alias("size"))
    return mixing.mix(docs, F.col("size")).select(
        "document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
