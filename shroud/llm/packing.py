"""Token sequences of one length from documents, by minimum bin slack.

Each document is encoded and closed with an end token. Whole windows of ``CAPACITY`` tokens leave
as they are. The remainders are pooled; a window takes the longest remainder and then the multiset
of others whose lengths come closest to what is left, found by a subset-sum program over a bitset
of reachable sums and traced back into counts per length. Only when no subset fills the window is
one more remainder cut. What is left over at the end of a partition becomes sequences whose
lengths are powers of two, so nothing is padded.

Documents are packed where they are read, without a shuffle, from pools of bounded size. A null
text counts as empty: one end token. Sequence ids are unique, and repeat if the input is read in
the same partitions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shroud.llm.tokens import encoder
from shroud.session import ship_package

CAPACITY = 2048
END_ID = 1
#: Tokens pooled before windows are filled.
POOL_TOKENS = 4_000_000

#: A run of a document's tokens: its row, where it starts there, and the ids (4 bytes each).
Piece = tuple[int, int, bytes]


def closest_subset(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``room`` from below."""
    reachable, mask, steps = 1, (1 << room + 1) - 1, []
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length], room // length)):
            wider = reachable | reachable << length & mask
            if wider == reachable:
                break
            steps.append((length, reachable))
            reachable = wider
        if reachable >> room:
            break
    total, taken = reachable.bit_length() - 1, defaultdict(int)
    for length, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += 1
            total -= length
    return dict(taken)


def fill_windows(pieces: list[Piece], capacity: int = CAPACITY, last: bool = True) -> Iterator[list[Piece]]:
    """Sequences of exactly ``capacity`` tokens; with ``last``, the rest in powers of two.

    Without ``last``, pieces that no longer fill a window stay in ``pieces``.
    """
    by_length: dict[int, list[Piece]] = defaultdict(list)
    total = 0
    for piece in pieces:
        by_length[len(piece[2]) // 4].append(piece)
        total += len(piece[2]) // 4
    counts = {length: len(found) for length, found in by_length.items()}

    def take(length: int) -> Piece:
        counts[length] -= 1
        if not counts[length]:
            del counts[length]
        return by_length[length].pop()

    def put(piece: Piece) -> None:
        length = len(piece[2]) // 4
        by_length[length].append(piece)
        counts[length] = counts.get(length, 0) + 1

    while total and (total >= capacity or last):
        size = capacity if total >= capacity else 1 << total.bit_length() - 1
        window, room = [], size
        longest = max(counts)
        if longest <= room:
            window.append(take(longest))
            room -= longest
        for length, n in closest_subset(counts, room).items():
            window += [take(length) for _ in range(n)]
            room -= n * length
        if room:
            row, start, ids = take(min(length for length in counts if length > room))
            window.append((row, start, ids[: 4 * room]))
            put((row, start + room, ids[4 * room :]))
        total -= size
        yield window
    pieces[:] = [piece for found in by_length.values() for piece in found]


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = END_ID,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts there, its ids, and its place in a sequence.

    ``ids`` are unsigned little-endian 32-bit integers; ``doc_tokens`` counts the end token.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        enc, end = encoder(shared.value), end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 40
        pool: list[Piece] = []
        held, keys, lengths = 0, {}, {}
        id_type = pa.int64()

        def rows(windows):
            nonlocal sequence
            out: list[tuple] = []
            for window in windows:
                offset = 0
                for row, start, ids in window:
                    out.append((keys[row], start, len(ids) // 4, ids, lengths[row], sequence, offset))
                    offset += len(ids) // 4
                sequence += 1
                if len(out) >= 4096:
                    yield batch_of(out)
                    out = []
            if out:
                yield batch_of(out)

        def batch_of(out):
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

        row = 0
        for batch in batches:
            id_type = batch.schema.types[0]
            full = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = text or ""
                ids = enc.encode(text) + end
                n = len(ids) // 4
                keys[row], lengths[row] = key, n
                whole = n - n % capacity
                full += [[(row, at, ids[4 * at : 4 * (at + capacity)])] for at in range(0, whole, capacity)]
                if whole < n:
                    pool.append((row, whole, ids[4 * whole :]))
                    held += n - whole
                row += 1
                if len(full) >= 2048:
                    yield from rows(full)
                    full = []
            yield from rows(full)
            if held >= POOL_TOKENS:
                yield from rows(fill_windows(pool, capacity, last=False))
                held = sum(len(p[2]) // 4 for p in pool)
                kept = {p[0] for p in pool}
                keys, lengths = {r: keys[r] for r in kept}, {r: lengths[r] for r in kept}
        yield from rows(fill_windows(pool, capacity))

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
