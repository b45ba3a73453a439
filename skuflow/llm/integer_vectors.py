"""Vectors as integer matrices, and exact products of such matrices.

A float64 matrix product is fast, but exact only while every sum stays within
2**53. ``exact_products`` therefore splits the integers into limbs of few bits,
multiplies limb by limb in float64 and adds the products up in int64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and every component is a finite number."""
    found = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(found, F.lit(False))


def scaled_integers(vectors: pa.Array, scale: int, width: int) -> np.ndarray:
    """One row per vector, each component ``floor(scale * x)``; shorter vectors end in zeros.

    A component beyond 2**62 is an error, since no 64-bit sum could hold it.
    """
    lengths = np.asarray(vectors.value_lengths()).astype(np.int64)
    values = np.floor(np.asarray(vectors.flatten()).astype(np.float64) * scale)
    if len(values) and np.abs(values).max() >= 2.0**62:
        raise OverflowError("a vector component is too large for 64-bit integers")
    out = np.zeros((len(lengths), width), np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _magnitude(x: np.ndarray) -> int:
    return max(int(x.max(initial=0)), -int(x.min(initial=0)))


def _limbs(x: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Parts of ``bits`` bits, lowest first, as float64; the last one carries the sign."""
    while _magnitude(x) >= 1 << bits:
        yield (x & ((1 << bits) - 1)).astype(np.float64)
        x = x >> bits
    yield x.astype(np.float64)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner product of every row of ``a`` with every row of ``b``, as int64."""
    width = max(a.shape[1], 1)
    if width * _magnitude(a) * _magnitude(b) >= 1 << 63:
        raise OverflowError("an inner product may not fit into 64 bits")
    bits = (53 - width.bit_length()) // 2
    upper = [limb.T for limb in _limbs(b, bits)]
    out = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(upper):
            out += (x @ y).astype(np.int64) << (bits * (i + j))
    return out
