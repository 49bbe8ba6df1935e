"""Whole-table privacy and quality audits that return violation counts.

Every audit is one aggregation with conditional counts (``count_if``), so it reads its input
once, aggregates partially on the map side and returns a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shroud.functions.vectors import is_zero_vector, l2_norm

HEX64 = "^[0-9a-f]{64}\\z"
UUID = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
# The document template: 'User ', a 64-digit digest, ' Transacted ', amount, one space, currency.
DOCUMENT_TEMPLATE = "^User [0-9a-f]{64} Transacted [^ ]+ [^ ]+\\z"


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def pseudonym_audit(records: DataFrame) -> DataFrame:
    """Stored pseudonyms: missing, not 64 lower-case hex digits, or holding a raw UUID."""
    digest = F.col("metadata.anonymized_id")
    return records.agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(digest.isNull()).alias("null_digest"),
        _count_if(digest.isNotNull() & ~digest.rlike(HEX64)).alias("bad_shape"),
        _count_if(digest.rlike(UUID)).alias("raw_like"),
    )


def document_leak_audit(records: DataFrame, by: str = "batch_id") -> DataFrame:
    """Stored documents per ``by``: off the template, holding an email, or holding a UUID."""
    doc = F.col("document")
    return records.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(~doc.rlike(DOCUMENT_TEMPLATE) | doc.isNull()).alias("off_template"),
        _count_if(doc.contains("@")).alias("has_email"),
        _count_if(doc.rlike(UUID)).alias("has_uuid"),
    )


def vector_quality_audit(records: DataFrame, dims: int, by: str = "batch_id") -> DataFrame:
    """Embeddings per ``by`` in exactly one class: NULL, wrong length, all zero, not unit, ok.

    The norm is computed in double precision; unit means within 0.999 to 1.001.
    """
    e = F.col("embedding")
    norm = l2_norm(e)
    klass = (
        F.when(e.isNull(), F.lit("null_embedding"))
        .when(F.size(e) != dims, F.lit("wrong_length"))
        .when(is_zero_vector(e), F.lit("zero"))
        .when(~F.coalesce(norm.between(0.999, 1.001), F.lit(False)), F.lit("not_unit"))
        .otherwise(F.lit("ok"))
    )
    classes = ["null_embedding", "wrong_length", "zero", "not_unit", "ok"]
    with_class = records.select(by, klass.alias("__class"))
    return with_class.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("__class") == c).alias(c) for c in classes],
    )


def batch_counts(records: DataFrame) -> DataFrame:
    """Rows and distinct non-NULL ids written per batch."""
    return records.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_ids")
    )


def determinism_audit(pairs: DataFrame, raw: str = "user_id", digest: str = "digest") -> DataFrame:
    """Raw ids that map to more than one digest, with the digest and row counts.

    Distinct (raw, digest) pairs are found first with a partial aggregation, so a raw id that
    owns a third of all rows still reaches the second step as a few pre-aggregated rows.
    """
    pairs_counted = pairs.where(F.col(raw).isNotNull()).groupBy(raw, digest).agg(F.count(F.lit(1)).alias("__n"))
    per_raw = pairs_counted.groupBy(raw).agg(
        F.count(F.lit(1)).alias("n_digests"), F.sum("__n").alias("n_rows")
    )
    return per_raw.where(F.col("n_digests") > 1).select(
        F.col(raw).cast("string").alias(raw), "n_digests", F.col("n_rows").cast("bigint").alias("n_rows")
    )
