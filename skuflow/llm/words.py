"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of bytes other than ASCII white space (space and the control
characters 9 to 13). UTF-8 never uses those bytes inside a longer character,
so words can be found in the encoded text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Masks that keep the first bytes of a little-endian number.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
LONG_WORD = 256


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """BASE to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(max(n, 1), BASE)
    out[0] = 1
    return np.multiply.accumulate(out)


def encoded(texts: Sequence) -> list[bytes]:
    """UTF-8 of each text; a missing text counts as empty."""
    return [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]


def groups_by_size(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to about ``limit``, one item at least."""
    first, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(first, i)
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield slice(first, len(sizes))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in an array of bytes."""
    space = np.concatenate(([True], SPACE[data], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[0::2], edges[1::2]


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of one text or of texts joined by a space.

    Eight bytes of every word at a time are mixed into its hash. Words beyond
    ``LONG_WORD`` bytes are rare and hashed one by one.
    """
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_bounds(data)
    lengths = ends - starts
    hashes = mix(lengths.astype(np.uint64) + BASE)
    eight = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    left, at = np.flatnonzero(lengths <= LONG_WORD), 0
    while len(left):
        own = eight[starts[left] + at] & FIRST_BYTES[np.minimum(lengths[left] - at, 8)]
        hashes[left] = mix((hashes[left] ^ own) * BASE)
        at += 8
        left = left[lengths[left] > at]
    for i in np.flatnonzero(lengths > LONG_WORD):
        digest = blake2b(text[starts[i] : ends[i]], digest_size=8).digest()
        hashes[i] = np.frombuffer(digest, np.uint64)[0]
    return hashes, starts, ends
