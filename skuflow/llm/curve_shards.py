"""Shards along a Hilbert curve through several metadata columns.

Each column is cut into ranges that hold about as many rows, the range numbers
are the coordinates of a point, and rows are sorted by the place of their point
on a Hilbert curve. Neighbours on the curve are neighbours in every column, so
a run of the order covers a small box: a reader that filters on any of the
columns can skip most files by their minima and maxima.

Everything here is a DataFrame or SQL expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skuflow.operators.ordering import number_rows

#: Each column is cut into 2**RANGE_BITS ranges.
RANGE_BITS = 6
PERCENTILE_ACCURACY = 10_000


def _text_limits(df: DataFrame, name: str, ranges: int) -> list[str]:
    """Texts that cut a column's different values, compared whole, into ``ranges`` equal parts; fewer if it has fewer."""
    values = df.select(F.col(name).alias("value")).dropna().distinct()
    numbered = number_rows(values, [F.col("value").asc()], name="place")
    total = numbered.count()
    part = [F.floor(place * ranges / F.lit(total)) for place in (F.col("place") - 1, F.col("place"))]
    return [r.value for r in numbered.where((part[0] < part[1]) & (F.col("place") < total)).collect()]


def range_numbers(df: DataFrame, columns: Sequence[str], bits: int = RANGE_BITS) -> list[Column]:
    """Per column, the number of the range that a row's value falls in.

    Limits are percentiles: for numbers over all rows, for texts over the
    different values. Nulls fall in the first range.
    """
    texts = [c for c in columns if isinstance(df.schema[c].dataType, StringType)]
    limits = {c: _text_limits(df, c, 2**bits) for c in texts}
    if numbers := [c for c in columns if c not in texts]:
        shares = [i / 2**bits for i in range(1, 2**bits)]
        cuts = [F.percentile_approx(F.col(c).cast("double"), shares, PERCENTILE_ACCURACY) for c in numbers]
        limits |= {c: sorted(set(found or [])) for c, found in zip(numbers, df.agg(*cuts).first())}
    return [_range_number(F.col(c), "string" if c in texts else "double", limits[c], bits) for c in columns]


def _range_number(value: Column, kind: str, cuts: Sequence[float | str], bits: int) -> Column:
    """Limits below the value, stretched to the whole side of the cube where a column has few values."""
    limits = F.array(*[F.lit(cut) for cut in cuts]).cast(f"array<{kind}>")
    below = F.size(F.filter(limits, lambda cut: cut < value.cast(kind))).cast("long")
    return F.floor(below * (1 << bits) / (len(cuts) + 1)).cast("long")


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a point with ``bits`` bits in each dimension.

    The coordinates are first turned back, bit by bit from the highest, through
    the reflections and swaps by which the curve is built from copies of itself;
    then a Gray code over the dimensions gives the place.
    """
    n = len(coordinates)
    turns = ", ".join(
        f"named_struct('q', {1 << b}L, 'i', {i})" for b in range(bits - 1, 0, -1) for i in range(n)
    )
    unturned = (
        f"aggregate(array({turns}), p, (x, s) -> transform(x, (v, k) -> v ^ CASE "
        "WHEN x[s.i] & s.q != 0 THEN IF(k = 0, s.q - 1, 0L) "
        "WHEN k = 0 OR k = s.i THEN (x[0] ^ x[s.i]) & (s.q - 1) ELSE 0L END))"
        if turns
        else "p"
    )
    gray = "transform(x, (v, k) -> aggregate(slice(x, 1, k + 1), 0L, (a, b) -> a ^ b))"
    tail = f"aggregate(sequence(1, {max(bits - 1, 1)}), 0L, (t, b) -> t ^ IF(x[{n - 1}] >> b & 1 = 1, (1L << b) - 1, 0L))"
    place = (
        f"aggregate(sequence(0, {bits * n - 1}), 0L, "
        f"(h, j) -> h << 1 | (x[j % {n}] >> ({bits - 1} - j div {n}) & 1L))"
    )
    # Each stage reads the one before it through a one-element array, so that
    # it is computed once.
    stages = [unturned, gray, f"transform(x, v -> v ^ {tail})", place]
    value = F.array(F.array(*[c.cast("long") for c in coordinates]))
    for stage in stages:
        name = "p" if stage is unturned else "x"
        value = F.call_function("transform", value, _lambda(name, stage))
    return value[0]


def _lambda(name: str, body: str) -> Column:
    return F.expr(f"{name} -> {body}")


def shard_along_curve(
    df: DataFrame, columns: Sequence[str], shards: int, tie_break: Sequence[str] = (), bits: int = RANGE_BITS
) -> DataFrame:
    """Put all rows into ``shards`` runs of the curve whose row counts differ by one at most.

    Adds ``curve_index``, ``shard`` (0 on) and ``slot`` (0 on within the shard),
    in place of any columns of these names; other columns stay. Rows with one
    curve index are ordered by ``tie_break``, then as they were read, so a large
    group of copies is spread over several tasks and, if need be, shards. An
    empty table stays empty; with fewer rows than shards, some have none.
    """
    df = df.drop("curve_index", "shard", "slot")
    placed = df.withColumn("curve_index", hilbert_index(range_numbers(df, columns, bits), bits))
    order = [F.col(c).asc_nulls_first() for c in ("curve_index", *tie_break)]
    numbered = number_rows(placed, order, name="_place", split_copies=True)
    rows = df.count()
    place = F.col("_place") - 1
    shard = F.floor(place * shards / F.lit(max(rows, 1)).cast("decimal(20,0)")).cast("int")
    first = F.ceil(F.col("shard").cast("decimal(20,0)") * rows / shards).cast("long")
    return (
        numbered.withColumn("shard", shard).withColumn("slot", place - first).drop("_place")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as files of its own, in curve order, for readers that prune by file statistics."""
    sharded.repartition(F.col("shard")).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
