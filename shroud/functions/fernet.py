"""Fernet tokens from Spark built-ins.

A token is the URL-safe base64 text, with ``=`` padding, of::

    0x80 | 8-byte big-endian seconds | 16-byte IV | AES-128-CBC ciphertext (PKCS7) | HMAC-SHA256 tag

The 32-byte key is a 16-byte signing key followed by a 16-byte encryption key; the tag covers
every byte before it. Spark has AES and SHA-256 but no HMAC, so the HMAC is composed from two
``sha2`` calls (RFC 2104) with the padded keys prepared once on the driver.

Keys become literals in the plan. Set ``spark.sql.redaction.string.regex`` (see
``shroud.session.RECOMMENDED_CONF``) so they do not show in EXPLAIN output or logs.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_VERSION = "80"
_HEADER_BYTES = 1 + 8 + 16  # version, time, IV
_TAG_BYTES = 32
_MIN_TOKEN_BYTES = _HEADER_BYTES + 16 + _TAG_BYTES  # at least one cipher block


@dataclass(frozen=True)
class FernetKey:
    """The two halves of a 32-byte Fernet key."""

    signing: bytes
    encryption: bytes

    @classmethod
    def from_text(cls, key: str | bytes) -> FernetKey:
        """Parse the URL-safe base64 form of a key."""
        raw = base64.urlsafe_b64decode(key)
        if len(raw) != 32:
            raise ValueError("a Fernet key is 32 bytes of URL-safe base64")
        return cls(signing=raw[:16], encryption=raw[16:])

    def _pads(self) -> tuple[str, str]:
        block = self.signing.ljust(64, b"\0")
        inner = bytes(b ^ 0x36 for b in block)
        outer = bytes(b ^ 0x5C for b in block)
        return inner.hex(), outer.hex()


def hmac_sha256(message: Column, key: FernetKey) -> Column:
    """HMAC-SHA256 of a binary column under the signing half of ``key``, as binary."""
    inner_pad, outer_pad = key._pads()
    inner = F.unhex(F.sha2(F.concat(F.unhex(F.lit(inner_pad)), message), 256))
    return F.unhex(F.sha2(F.concat(F.unhex(F.lit(outer_pad)), inner), 256))


def _replaced(text: Column, *pairs: tuple[str, str]) -> Column:
    # Much faster on long texts than translate(), which looks up every character.
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def urlsafe_base64(binary: Column) -> Column:
    """URL-safe base64 text, with padding, of a binary column."""
    # base64() may break lines every 76 characters; drop the breaks while switching alphabets.
    return _replaced(F.base64(binary), ("+", "-"), ("/", "_"), ("\r\n", ""))


def standard_base64(text: Column) -> Column:
    """URL-safe base64 text in the standard alphabet."""
    return _replaced(text, ("-", "+"), ("_", "/"))


def encrypt_token(
    plaintext: Column | str,
    key: FernetKey,
    at_seconds: Column | int | None = None,
    iv_hex: str | None = None,
) -> Column:
    """Fernet token of the UTF-8 text of ``plaintext``; NULL stays NULL.

    Each row gets a fresh random IV from ``aes_encrypt``, so equal texts give different tokens.
    ``at_seconds`` fixes the time field (default: the query's current time) and ``iv_hex``
    fixes the IV; both are for reproducible tests only.
    """
    text = F.col(plaintext) if isinstance(plaintext, str) else plaintext
    if at_seconds is None:
        seconds = F.unix_seconds(F.current_timestamp())
    elif isinstance(at_seconds, int):
        seconds = F.lit(at_seconds).cast("bigint")
    else:
        seconds = at_seconds.cast("bigint")
    time_bytes = F.unhex(F.lpad(F.hex(seconds), 16, "0"))
    enc_key = F.unhex(F.lit(key.encryption.hex()))
    data = F.encode(text, "UTF-8")
    if iv_hex is None:
        iv_and_cipher = F.aes_encrypt(data, enc_key, F.lit("CBC"), F.lit("PKCS"))
    else:
        iv_and_cipher = F.aes_encrypt(data, enc_key, F.lit("CBC"), F.lit("PKCS"), F.unhex(F.lit(iv_hex)))
    # The random ciphertext is used twice (body and tag). Binding it through a lambda makes
    # both uses read one value, whatever the optimizer does with common subexpressions.
    signed = F.transform(
        F.array(iv_and_cipher),
        lambda c: F.concat(
            F.unhex(F.lit(_VERSION)),
            time_bytes,
            c,
            hmac_sha256(F.concat(F.unhex(F.lit(_VERSION)), time_bytes, c), key),
        ),
    ).getItem(0)
    return urlsafe_base64(signed)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` names it."""
    return F.transform(F.array(value), use).getItem(0)


def token_parts(token: Column | str) -> Column:
    """Decode a token's layout without a key.

    Returns ``struct<raw binary, well_formed boolean>``. ``well_formed`` is true when the text is
    URL-safe base64 with correct padding and decodes to 0x80, 8 time bytes, a 16-byte IV, one or
    more whole 16-byte cipher blocks and a 32-byte tag.
    """
    t = F.col(token) if isinstance(token, str) else token
    alphabet_ok = t.rlike("^[A-Za-z0-9_-]*={0,2}\\z") & (F.length(t) % 4 == 0) & (F.length(t) > 0)
    raw = F.when(alphabet_ok, F.try_to_binary(standard_base64(t), F.lit("base64")))

    def judged(raw: Column) -> Column:
        n = F.length(raw)
        well_formed = (
            raw.isNotNull()
            & (n >= _MIN_TOKEN_BYTES)
            & ((n - (_HEADER_BYTES + _TAG_BYTES)) % 16 == 0)
            & (F.hex(raw.substr(F.lit(1), F.lit(1))) == F.lit(_VERSION))
        )
        return F.struct(raw.alias("raw"), F.coalesce(well_formed, F.lit(False)).alias("well_formed"))

    return _bound(raw, judged)


def decrypt_token(parts: Column, key: FernetKey) -> Column:
    """Verify and decrypt a token already split by :func:`token_parts`.

    Returns ``struct<authentic boolean, padding_ok boolean, plaintext string>``: ``authentic``
    when the tag matches, ``padding_ok`` when the authentic ciphertext decrypts to valid PKCS7
    padding, and ``plaintext`` when that plaintext is also valid UTF-8. No age limit applies.
    """
    raw = parts.getField("raw")
    n = F.length(raw)
    body = raw.substr(F.lit(1), n - _TAG_BYTES)
    tag = raw.substr(n - (_TAG_BYTES - 1), F.lit(_TAG_BYTES))
    authentic = parts.getField("well_formed") & (hmac_sha256(body, key) == tag)
    iv_and_cipher = raw.substr(F.lit(1 + 8 + 1), n - (1 + 8 + _TAG_BYTES))

    def opened(authentic: Column) -> Column:
        clear = F.when(
            authentic,
            F.try_aes_decrypt(iv_and_cipher, F.unhex(F.lit(key.encryption.hex())), F.lit("CBC"), F.lit("PKCS")),
        )
        return _bound(clear, lambda clear: F.struct(
            authentic.alias("authentic"),
            clear.isNotNull().alias("padding_ok"),
            F.try_validate_utf8(clear.cast("string")).alias("plaintext"),
        ))

    return _bound(F.coalesce(authentic, F.lit(False)), opened)


def token_time(parts: Column) -> Column:
    """The encryption time stored in a well-formed token, as a timestamp (NULL otherwise)."""
    raw = parts.getField("raw")
    seconds = F.conv(F.hex(raw.substr(F.lit(2), F.lit(8))), 16, 10).cast("bigint")
    return F.when(parts.getField("well_formed"), F.timestamp_seconds(seconds))
