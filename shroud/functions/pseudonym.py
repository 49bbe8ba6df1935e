"""Salted SHA-256 pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shroud.schemas import DEFAULT_SALT


def pseudonym(col: Column | str, salt: str = DEFAULT_SALT, null_as: str | None = "None") -> Column:
    """Lower-case hex SHA-256 of the value's text followed directly by ``salt``.

    Numbers hash their decimal text. With ``null_as`` set, NULL hashes as that text, so every
    missing id shares one pseudonym; with ``null_as=None`` NULL stays NULL.

    A salted hash is a pseudonym, not anonymity: equal inputs stay linkable, and anyone holding
    the salt can test guesses.
    """
    text = (F.col(col) if isinstance(col, str) else col).cast("string")
    if null_as is not None:
        text = F.coalesce(text, F.lit(null_as))
    # The salt enters the plan as hex text, which the redaction pattern in
    # shroud.session.RECOMMENDED_CONF hides from plan output.
    salt_bytes = F.unhex(F.lit(salt.encode("utf-8").hex()))
    return F.sha2(F.concat(F.encode(text, "UTF-8"), salt_bytes), 256)
