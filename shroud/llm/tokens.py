"""Token counts of whole texts, however long, with a tokenizer file of the ``tokenizers`` library.

A text of up to ``CHUNK`` characters is encoded at once. A longer one is cut into chunks that
overlap; neighbouring encodings are spliced where both begin a token at a stable boundary: a space
after a character that is no white space. Byte-level pre-tokenizers always begin a piece there and
never look back past it, so the tokens from there on are those of the whole text. Where an overlap
holds no such boundary it is widened, up to encoding the rest of the text at once.

Null and empty texts have no tokens. Rows with the same id are each counted.
"""

from __future__ import annotations

import json
import re
import struct
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shroud.llm import hashing
from shroud.session import ship_package

CHUNK = 32_768
OVERLAP = 256
#: Words after which older ones are forgotten, and the longest word kept. A word takes about 220 bytes, and
#: Python workers keep theirs while they run other jobs.
CACHED_WORDS, CACHED_LENGTH = 400_000, 48
#: Places to note words met once, a byte each.
NOTED = 1 << 22
#: Byte-level vocabularies write bytes that are not printable as the characters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_STAND_INS = {b: 256 + i for i, b in enumerate(_HIDDEN)}
_MARKS = (".", ",", ";", ":", "!", "?")
_cut = re.compile(r"(?<=\S) ").split
_lines = re.compile(r"(?<=\S)\n(?=\S)").split


class _Words(dict):
    """The tokens of words by their text, found on demand; ``lead`` is what stands before a word.

    Words are kept from the second time on. Whenever ``CACHED_WORDS`` are kept, they become the older ones,
    and the older ones before them are forgotten. Pieces end between letters and punctuation and around a single line feed, so such words are put
    together from their parts.
    """

    def __init__(self, encoder: Encoder, lead: str):
        super().__init__()
        self.encoder, self.lead = encoder, lead
        self.older: dict[str, bytes] = {}
        self.met = bytearray(NOTED)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self.find(word)
        place = hash(word) % NOTED
        if not self.met[place]:
            self.met[place] = 1
        elif len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.older, self.met = dict(self), bytearray(NOTED)
                self.clear()
            self[word] = ids
        return ids

    def find(self, word: str) -> bytes:
        if "\n" in word:
            head, *lines = _lines(word)
            if lines:
                return self.encoder.line_feed.join([self[head], *map(self.encoder.bare.__getitem__, lines)])
        if word.isalpha():
            return self.encoder.piece(self.lead + word)
        if word[-1:] in _MARKS and word[:-1].isalpha():
            return self[word[:-1]] + self.encoder.bare[word[-1]]
        return self.encoder.ids(self.lead + word)


class Encoder:
    """Encodes texts word by word, remembering the tokens of words.

    Ids are unsigned little-endian 32-bit integers. Only for tokenizers whose tokens never cross
    the start of a space that follows a character other than white space.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        pre = spec.get("pre_tokenizer") or {}
        added = [t["content"] for t in spec.get("added_tokens", [])]
        if pre.get("type") != "ByteLevel" or not pre.get("use_regex", True) or pre.get("add_prefix_space") \
                or spec.get("normalizer") or any(re.search(r"\s", t) or not re.search(r"[^\w\s.,;:!?]", t) for t in added):
            raise ValueError("only byte-level tokenizers without normalizer or added leading space are supported")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.line_feed = self.ids("\n")
        self.spaced, self.bare = _Words(self, " "), _Words(self, "")

    def ids(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def piece(self, word: str) -> bytes:
        """The ids of letters with at most one leading space, which are always one piece."""
        ids = [t.id for t in self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(_STAND_INS))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        head, *rest = _cut(text)
        return self.bare[head] + b"".join(map(self.spaced.__getitem__, rest))

    def encode_long(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> bytes:
        """The ids of a long text from overlapping chunks, spliced at stable boundaries."""
        if not 0 < overlap < chunk:
            raise ValueError("the overlap must be shorter than a chunk")
        encode = self.tokenizer.encode
        parts, size = [], chunk
        # ``now`` encodes the text from ``start``; its first ``skip`` tokens lie before ``stable``.
        start = skip = stable = 0
        now = encode(text[:size], add_special_tokens=False)
        while start + size < len(text):
            wide, end = overlap, start + size
            splice = None
            while splice is None and end - wide > stable:
                after = end - wide
                following = encode(text[after : after + chunk], add_special_tokens=False)
                splice = self._splice(text, start, now, after, following)
                wide *= 2
            if splice is None:  # no stable boundary in reach: encode a longer piece from the last one
                size = 2 * (end - stable)
                start, skip = stable, 0
                now = encode(text[start : start + size], add_special_tokens=False)
                continue
            n, skipped, stable = splice
            parts.append(struct.pack(f"<{n - skip}I", *now.ids[skip:n]))
            start, skip, now, size = after, skipped, following, chunk
        parts.append(struct.pack(f"<{len(now.ids) - skip}I", *now.ids[skip:]))
        return b"".join(parts)

    @staticmethod
    def _splice(text: str, start: int, now, after: int, following) -> tuple[int, int, int] | None:
        """The first stable boundary where both encodings begin a token.

        Returns the number of tokens before it in each encoding, and its place in the text.
        """
        begins = {after + a: n for n, (a, _) in reversed(list(enumerate(following.offsets)))}
        for n, (a, _) in enumerate(now.offsets):
            at = start + a
            if at > after and at in begins and text[at] == " " and not text[at - 1].isspace():
                return n, begins[at], at
        return None


@cache
def encoder(tokenizer_json: str) -> Encoder:
    """One encoder per Python worker and tokenizer."""
    return Encoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_bytes`` of UTF-8 and ``n_tokens``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches):
        enc = encoder(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            n_tokens = [len(enc.encode(t) if len(t) <= CHUNK else enc.encode_long(t)) // 4 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, hashing.utf8(batch.column(1))), pa.int64()),
                 pa.array(n_tokens, pa.int64())], names=[id_col, "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {kind}, n_bytes long, n_tokens long")
