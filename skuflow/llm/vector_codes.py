"""Compression of vectors to short codes by product quantisation, in exact integers.

A vector is scaled to integers and cut into equal parts. Each part position has
a codebook of entries, fitted by k-means; a vector's code is the index of the
nearest entry for each part. Distances come from exact integer products, and
every average is rounded down, so any cluster size and any order of the rows
give the same codebooks bit for bit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuflow.llm.integer_vectors import exact_products, is_finite, scaled_integers
from skuflow.session import Workspace

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
TILE_ROWS = 4096


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]`` is an entry's integer components."""

    entries: np.ndarray
    scale: int = SCALE

    @property
    def width(self) -> int:
        """Components of a whole vector."""
        return self.entries.shape[0] * self.entries.shape[2]

    def parts(self, vectors: pa.Array) -> np.ndarray:
        """Integer components by vector and part."""
        return scaled_integers(vectors, self.scale, self.width).reshape(len(vectors), len(self.entries), -1)

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of, and squared distance to, the nearest entry for every vector and part.

        Of equally near entries the first one counts.
        """
        codes, errors = np.zeros((2, *parts.shape[:2]), np.int64)
        for p, entries in enumerate(self.entries):
            norms = (entries * entries).sum(1)
            for first in range(0, len(parts), TILE_ROWS):
                tile = slice(first, first + TILE_ROWS)
                x = parts[tile, p]
                distance = norms - 2 * exact_products(x, entries)
                codes[tile, p] = distance.argmin(1)
                errors[tile, p] = distance.min(1) + (x * x).sum(1)
        return codes, errors

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def encode(books: Codebooks, vector: Column) -> Column:
    """Struct of a vector's ``code`` (one index per part) and ``error`` (squared distance to what it stands for)."""

    def coded(vectors: pa.Array) -> pa.Array:
        codes, errors = books.assign(books.parts(vectors))
        ends = pa.array(np.arange(len(codes) + 1) * codes.shape[1], pa.int32())
        lists = pa.ListArray.from_arrays(ends, pa.array(codes.ravel().astype(np.int32)))
        return pa.StructArray.from_arrays([lists, pa.array(errors.sum(1))], ["code", "error"])

    return F.arrow_udf(coded, "code array<int>, error bigint")(vector)


def _refitted(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the averages, rounded down, of the parts nearest to them."""
    parts, entries, width = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((parts, entries), np.int64)
        total = np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            own = books.parts(batch.column("embedding"))
            codes, _ = books.assign(own)
            for p in range(parts):
                np.add.at(total[p], codes[:, p], own[:, p])
                count[p] += np.bincount(codes[:, p], minlength=entries)
        part, entry = np.nonzero(count)
        columns = [part, entry, count[part, entry], total[part, entry].tolist()]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "entry", "n", "total"])

    found = vectors.select("embedding").mapInArrow(sums, "part long, entry long, n long, total array<long>")
    added = [F.sum(F.col("total")[i]) for i in range(width)]
    merged = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*added).alias("total"))
    fresh = books.entries.copy()
    for r in merged.collect():
        fresh[r.part, r.entry] = [t // r.n for t in r.total]
    return Codebooks(fresh, books.scale)


def fit_codebooks(
    vectors: DataFrame, scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> Codebooks:
    """Fit codebooks to the finite vectors of a table with ``vec_id`` and ``embedding``.

    They start from the vectors with the least ids, fewer than ``entries`` if
    there are no more; entries that no part is nearest to stay as they are.
    Only codebooks and their sums reach Spark's driver, whose size does not
    depend on the table. Shorter vectors count as ending in zeros, up to the
    longest one and to a whole number of parts. Without any vector the
    codebooks are empty.
    """
    longest = vectors.agg(F.max(F.size("embedding")).alias("n")).first()["n"] or 0
    width = -(-max(longest, 1) // parts)
    first = vectors.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()
    start = first.column("embedding").combine_chunks()
    whole = scaled_integers(start, scale, width * parts).reshape(-1, parts, width)
    books = Codebooks(whole.transpose(1, 0, 2).copy(), scale)
    for _ in range(rounds if len(start) else 0):
        books = _refitted(vectors, books)
    return books


def compress_vectors(vectors: DataFrame, keep: tuple[str, ...] = (), **settings: int) -> tuple[DataFrame, Codebooks]:
    """Codes of all finite vectors, and the codebooks to read them with.

    Returns ``vec_id``, the columns in ``keep``, ``code`` and ``error``. Missing
    vectors and those with a missing or non-finite component take no part;
    repeated rows each get a row. ``settings`` are those of ``fit_codebooks``.
    """
    work = Workspace(vectors.sparkSession, "vector_codes")
    finite = vectors.where(is_finite(F.col("embedding"))).select("vec_id", "embedding", *keep)
    finite = work.table(finite, "finite_vectors")
    books = fit_codebooks(finite, **settings)
    coded = finite.select("vec_id", *keep, encode(books, F.col("embedding")).alias("coded"))
    return coded.select("vec_id", *keep, "coded.code", "coded.error"), books
