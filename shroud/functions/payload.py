"""Decoding and strict parsing of transaction payloads.

A payload is accepted when it is exactly one JSON object whose present fields have the right
JSON type: strings or numbers for the text fields (a number keeps its text), numbers for
``amount`` and ``timestamp``. Everything else is rejected with the first reason that applies:

``empty``              NULL or zero-length payload
``not_json``           not exactly one JSON object (invalid JSON, an array, a scalar, two objects)
``bad_type``           a present field of the wrong JSON type, such as a quoted amount
``no_transaction_id``  NULL, missing or empty ``transaction_id``

Spark's ``from_json`` rewrites numbers that it reads as text (``1.10`` to ``1.1``), so the numbers of
text fields are put in quotes first. It also ignores text after the first value and converts
booleans and objects to text, so the payload is parsed as a one-element JSON array: the array makes the parser read to
the end. Payloads that parse cleanly into the typed schema are decided at once; the others are
parsed again with VARIANT fields, which keep each field's JSON type for the checks. Clean
payloads, nearly all of them, are parsed once; all parsing runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shroud.schemas import TRANSACTION_FIELDS, TRANSACTION_NUMBER_FIELDS, TRANSACTION_SCHEMA

# Strict JSON: no single quotes, comments, NaN literals or leading zeros.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

_TYPED_PAYLOAD = T.ArrayType(TRANSACTION_SCHEMA)

_VARIANT_PAYLOAD = T.ArrayType(
    T.StructType([T.StructField(name, T.VariantType()) for name in TRANSACTION_FIELDS])
)

# White space as JSON defines it.
JSON_SPACE = " \t\n\r"

# A number that is the value of a text field. The quote that ends a key can't stand inside a string
# without a backslash before it, so this never matches there.
_TEXT_NUMBER = (
    '("(?:' + "|".join(f for f in TRANSACTION_FIELDS if f not in TRANSACTION_NUMBER_FIELDS) + ')"[ \\t\\r\\n]*:[ \\t\\r\\n]*)'
    "(-?(?:0|[1-9][0-9]*)(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[ \\t\\r\\n]*[,}])"
)

# JSON numbers parse to one of these variant types.
_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def decode_utf8(col: Column | str) -> Column:
    """Binary to text as UTF-8; each invalid byte sequence becomes U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def strip_line(col: Column | str) -> Column:
    """A line without a leading byte-order mark and without one trailing carriage return."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.regexp_replace(c, "^\\x{FEFF}", ""), "\r\\z", "")


def is_blank(col: Column | str) -> Column:
    """True for an empty or white-space-only line."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike("(?U)^[\\s\\x1c-\\x1f]*\\z")


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def parse_transaction(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the seven transaction fields and ``reason`` parsed from the text column ``payload``.

    ``reason`` is ``accepted`` or one of the rejection reasons in the module notes. Fields of a
    valid object that fit their type are kept even when another field is rejected; anything
    that is not exactly one object gives all fields NULL.

    Two paths, each a single parse. The fast path parses the one-element array straight into
    the typed schema; it decides every payload that parses cleanly, has both numbers, and whose
    text fields cannot have come from a JSON boolean, object or array. Only the remaining payloads (rejects and
    the rare ambiguous text such as ``"true"``) take the exact path through VARIANT fields, whose
    JSON types are checked one by one. Each parse sits in its own projection, and the exact one
    runs only for the rows that need it.
    """
    p = F.col(payload)
    wrapped = F.concat(F.lit("["), F.regexp_replace(p, _TEXT_NUMBER, '$1"$2"'), F.lit("]"))
    shape_ok = F.btrim(p, F.lit(JSON_SPACE)).startswith("{") & F.btrim(p, F.lit(JSON_SPACE)).endswith("}")

    # Text after the object can close the array itself ("{...}] x {}"). It can't close an object
    # around the payload as well, so where a bracket follows a brace that decides.
    enclosed = F.from_json(F.concat(F.lit('{"p":'), p, F.lit("}")), "p variant", STRICT_JSON).getField("p").isNotNull()
    shape_ok = shape_ok & F.when(p.rlike("\\}[ \\t\\r\\n]*\\]"), enclosed).otherwise(True)

    fast = df.withColumn("__fast", F.from_json(wrapped, _TYPED_PAYLOAD, STRICT_JSON))
    fobj = F.get(F.col("__fast"), 0)
    clean = F.col("__fast").isNotNull() & (F.size("__fast") == 1) & fobj.isNotNull() & shape_ok
    for name in TRANSACTION_FIELDS:
        if name in TRANSACTION_NUMBER_FIELDS:
            # A number that failed to convert (a quoted amount) comes back NULL, as does JSON
            # null; either way the exact path decides.
            clean = clean & fobj.getField(name).isNotNull()
        else:
            text = fobj.getField(name)
            ambiguous = text.isin("true", "false") | text.startswith("{") | text.startswith("[")
            clean = clean & ~F.coalesce(ambiguous, F.lit(False))
    routed = fast.select(
        "*",
        F.coalesce(clean, F.lit(False)).alias("__clean"),
        F.when(~F.coalesce(clean, F.lit(False)), F.from_json(wrapped, _VARIANT_PAYLOAD, STRICT_JSON)).alias("__json"),
    )

    obj = F.get(F.col("__json"), 0)
    one_object = F.col("__json").isNotNull() & (F.size("__json") == 1) & obj.isNotNull() & shape_ok
    typed = routed.select(
        "*",
        one_object.alias("__one"),
        F.struct(*[F.schema_of_variant(obj.getField(n)).alias(n) for n in TRANSACTION_FIELDS]).alias("__types"),
    )

    fits = []
    values = {}
    for name in TRANSACTION_FIELDS:
        v = obj.getField(name)
        t = F.col("__types").getField(name)
        if name in TRANSACTION_NUMBER_FIELDS:
            ok = v.isNull() | (t == "VOID") | _is_number(t)
            value = F.when(_is_number(t), F.try_variant_get(v, "$", "double"))
        else:
            ok = v.isNull() | t.isin("VOID", "STRING") | _is_number(t)
            value = F.when((t == "STRING") | _is_number(t), F.try_variant_get(v, "$", "string"))
        fits.append(ok)
        exact = F.when(F.col("__one") & ok, value)
        values[name] = F.when(F.col("__clean"), fobj.getField(name)).otherwise(exact)

    all_fit = fits[0]
    for ok in fits[1:]:
        all_fit = all_fit & ok

    tid = values["transaction_id"]
    reason = (
        F.when(p.isNull() | (F.length(p) == 0), F.lit("empty"))
        .when(~F.col("__clean") & ~F.col("__one"), F.lit("not_json"))
        .when(~F.col("__clean") & ~all_fit, F.lit("bad_type"))
        .when(tid.isNull() | (tid == ""), F.lit("no_transaction_id"))
        .otherwise(F.lit("accepted"))
    )
    out = [c for c in df.columns if c not in TRANSACTION_FIELDS and c != "reason"]
    row = F.struct(*[F.col(c) for c in out], *[values[n].alias(n) for n in TRANSACTION_FIELDS], reason.alias("reason"))
    # Emitting the row through a one-element generator keeps later filters on the parsed
    # columns above it: the optimizer would otherwise push such a filter below the parse and
    # copy the JSON parse into every predicate term.
    return typed.select(F.inline(F.array(row)))
