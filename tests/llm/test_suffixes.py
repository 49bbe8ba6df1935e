"""Suffix arrays and common prefixes against plain sorting."""

from __future__ import annotations

import random

import numpy as np

from shroud.llm import suffixes


def test_order_and_prefixes_match_plain_sorting():
    rng = random.Random(1)
    texts = [b"", b"a", b"aaaaaaaa", b"banana", b"abababab" * 9, b"mississippi" * 30, bytes(range(255, 0, -1))]
    for letters in (1, 2, 4, 26, 250):
        for size in (5, 40, 300, 3000):
            block = bytes(rng.randint(1, letters) for _ in range(size))
            texts += [block, block[: size // 2] + block + block[size // 3 :]]
    for text in texts:
        data = text + b"\0"
        array = suffixes.suffix_array(np.frombuffer(data, np.uint8).astype(np.int64))
        want = sorted(range(len(data)), key=lambda i: data[i:])
        assert array.tolist() == want
        previous, shared = suffixes.common_prefixes(data, array)
        for a, b in zip(want, want[1:]):
            n = 0
            while n < len(data) - max(a, b) and data[a + n] == data[b + n]:
                n += 1
            assert (previous[b], shared[b]) == (a, n)
