"""Column expressions. All are built from Spark's own functions and stay in the JVM."""

from shroud.functions.fernet import FernetKey, decrypt_token, encrypt_token, token_parts
from shroud.functions.payload import decode_utf8, parse_transaction, strip_line
from shroud.functions.pseudonym import pseudonym

__all__ = [
    "FernetKey",
    "decode_utf8",
    "decrypt_token",
    "encrypt_token",
    "parse_transaction",
    "pseudonym",
    "strip_line",
    "token_parts",
]
