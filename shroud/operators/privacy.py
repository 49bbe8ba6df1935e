"""De-identification operators: pseudonyms, tags, identifier removal and field encryption.

All are row-wise projections built from Spark functions, so they run inside whole-stage code
generation, need no shuffle, and work unchanged on batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shroud.functions.fernet import FernetKey, decrypt_token, encrypt_token, token_parts
from shroud.functions.pseudonym import pseudonym
from shroud.functions.text import render_document
from shroud.schemas import DEFAULT_SALT, PIPELINE_AUDIT_TAG


def pseudonymize(
    df: DataFrame,
    columns: dict[str, str],
    salt: str = DEFAULT_SALT,
    null_as: str | None = "None",
    drop_source: bool = True,
) -> DataFrame:
    """Add a salted SHA-256 pseudonym per ``{source: target}`` column and drop the sources.

    The salt is a required secret of the deployment; resolve it once on the driver and pass it
    in. The same salt must be used everywhere a pseudonym is compared.
    """
    out = df
    for source, target in columns.items():
        out = out.withColumn(target, pseudonym(source, salt, null_as))
    return drop_identifiers(out, columns.keys()) if drop_source else out


def drop_identifiers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop raw identifier columns, failing on a name that is not there.

    ``DataFrame.drop`` silently ignores unknown names, which would let a misspelt identifier
    through to the output.
    """
    names = list(columns)
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing identifier columns: {missing}")
    return df.drop(*names)


def tag_audit(df: DataFrame, tag: str = PIPELINE_AUDIT_TAG) -> DataFrame:
    """Add the constant ``audit_tag`` column."""
    return df.withColumn("audit_tag", F.lit(tag))


def stamp_processed_at(df: DataFrame) -> DataFrame:
    """Add ``processed_at``, the time the query (or micro-batch) started."""
    return df.withColumn("processed_at", F.current_timestamp())


def secure_transactions(
    tx: DataFrame,
    salt: str = DEFAULT_SALT,
    tag: str = PIPELINE_AUDIT_TAG,
    with_processed_at: bool = False,
) -> DataFrame:
    """The main job's protection step over transaction rows.

    Adds ``anonymized_id`` (salted hash of ``user_id``, NULL hashing as ``None``), optionally
    ``processed_at``, then ``audit_tag``, and drops ``user_id``. ``email_enc`` is kept.
    """
    out = tx.withColumn("anonymized_id", pseudonym("user_id", salt))
    if with_processed_at:
        out = stamp_processed_at(out)
    return drop_identifiers(tag_audit(out, tag), ["user_id"])


def with_document(secured: DataFrame) -> DataFrame:
    """Add ``document``: ``User <anonymized_id> Transacted <amount> <currency>``."""
    return secured.withColumn("document", render_document("anonymized_id", "amount", "currency"))


def encrypt_columns(
    df: DataFrame,
    columns: dict[str, str],
    key: FernetKey,
    drop_source: bool = True,
    at_seconds: int | None = None,
) -> DataFrame:
    """Replace each ``{source: target}`` text column by its Fernet token, in place.

    The token takes the source column's position. NULL stays NULL. Every row gets its own
    random IV, so equal values give different tokens.
    """
    cols = []
    for c in df.columns:
        if c in columns:
            cols.append(encrypt_token(c, key, at_seconds).alias(columns[c]))
            if not drop_source:
                cols.append(F.col(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def decrypt_column(df: DataFrame, token_col: str, key: FernetKey, out: str = "plaintext", status: str = "status") -> DataFrame:
    """Verify and decrypt ``token_col``, marking failures instead of failing the job.

    ``status`` is ``ok`` (authentic, valid padding and UTF-8; ``out`` holds the text), ``null``
    (no token) or ``invalid`` (anything else; ``out`` is NULL).
    """
    parts = df.withColumn("__parts", token_parts(token_col))
    checked = parts.withColumn("__clear", decrypt_token(F.col("__parts"), key))
    text = F.col("__clear.plaintext")
    state = F.when(F.col(token_col).isNull(), F.lit("null")).when(text.isNotNull(), F.lit("ok")).otherwise(F.lit("invalid"))
    return checked.withColumn(out, text).withColumn(status, state).drop("__parts", "__clear")


def token_classes(df: DataFrame, token_col: str, key: FernetKey) -> DataFrame:
    """Add ``token_class``: ``null``, ``plaintext``, ``not_token``, ``undecryptable`` or ``ok``.

    Plaintext is a value holding ``@``; a malformed value is not URL-safe base64 of the token
    layout; an undecryptable token is well formed but fails the HMAC or the padding.
    """
    parts = df.withColumn("__parts", token_parts(token_col))
    checked = parts.withColumn("__clear", decrypt_token(F.col("__parts"), key))
    token = F.col(token_col)
    klass = (
        F.when(token.isNull(), F.lit("null"))
        .when(token.contains("@"), F.lit("plaintext"))
        .when(~F.col("__parts.well_formed"), F.lit("not_token"))
        .when(~F.col("__clear.authentic") | ~F.col("__clear.padding_ok"), F.lit("undecryptable"))
        .otherwise(F.lit("ok"))
    )
    return checked.withColumn("token_class", klass).drop("__parts", "__clear")
