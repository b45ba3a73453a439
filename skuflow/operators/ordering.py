"""Sort orders of the staging table and the audit worksheet, as positions.

Rows carry their place as a ``pos`` column, because a distributed result has
no inherent order. Positions come from one range-partitioned sort: every
partition holds a contiguous slice of the order, rows are numbered inside the
partition, and a small table of per-partition counts (one row per partition
and group) turns local numbers into positions. No step gathers the data, a
group, or the whole order into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skuflow.functions.text import key
from skuflow.session import materialize, shuffle_partitions


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    group_cols: Sequence[str] = (),
    name: str = "pos",
    num_partitions: int | None = None,
    split_copies: bool = False,
) -> DataFrame:
    """Number rows from 1 in ``order``, restarting in each group.

    ``order`` holds sort expressions (with direction and null placement).
    Rows that tie on every expression take consecutive positions in an
    unspecified order, so give a total order where the positions matter.

    The sorted rows, with their partition and local index, are written once
    to a table in the shared folder: both the per-partition counts and the
    final positions then read the same materialized rows, the upstream plan
    runs once (plus Spark's sampling pass for the range bounds), and a lost
    executor cannot make the two disagree.

    Without ``num_partitions`` the sort uses ``spark.sql.shuffle.partitions``
    ranges, the parallelism the session is sized for.

    Rows equal on every sort key cannot be split between range partitions,
    so a large group of copies would land on one task. ``split_copies``
    appends a row id taken where ``df`` is read as the last sort key, which
    spreads copies over the ranges; it is deterministic (and so safe on task
    retries) when ``df`` is a table scan or a projection of one, not the
    output of a shuffle.
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    order = list(order)
    if split_copies:
        df = df.withColumn("_copy", F.monotonically_increasing_id())
        order.append(F.col("_copy").asc())
    sort_keys = [F.col(g).asc_nulls_first() for g in group_cols] + order
    ranged = df.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys)
    ranged = materialize(
        ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
            "_idx", F.monotonically_increasing_id()
        ),
        "numbered_rows",
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    if group_cols:
        before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1
        )
    counts = (
        ranged.groupBy("_pid", *group_cols)
        .agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .select(
            F.col("_pid").alias("_cpid"),
            *[F.col(g).alias(f"_c_{g}") for g in group_cols],
            "_first",
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        )
    )
    cond = [ranged["_pid"] == counts["_cpid"]] + [
        ranged[g].eqNullSafe(counts[f"_c_{g}"]) for g in group_cols
    ]
    joined = ranged.join(counts, reduce(lambda a, b: a & b, cond), "inner")
    return joined.withColumn(
        name, (F.col("_idx") - F.col("_first") + F.col("_before") + 1).cast("long")
    ).drop("_pid", "_idx", "_cpid", "_first", "_before", "_copy", *[f"_c_{g}" for g in group_cols])


def _text_key(c: str) -> Column:
    return key(F.coalesce(F.col(c), F.lit("")))


def staging_sort_order(tie_break: Sequence[str] = ("primary_barcode", "upc")) -> list[Column]:
    """Staging order: brand, product, colour, size, width, headers first.

    Text compares by key() with null as '' (so size '12LB' sorts before
    '4LB'); row priority compares as a number, descending, with non-numeric
    values last. ``tie_break`` columns follow, as text.
    """
    order = [_text_key(c).asc() for c in ("brand", "product", "color", "size", "width")]
    order.append(F.expr("try_cast(row_priority AS double)").desc_nulls_last())
    order += [F.coalesce(F.col(c).cast("string"), F.lit("")).asc() for c in tie_break]
    return order


def order_staging(staging: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Position of each staging row within its file in staging sort order.

    Ties beyond the sort keys break by primary barcode, UPC, then record
    number.
    """
    order = staging_sort_order() + [F.col("rec_no").asc()]
    return number_rows(staging, order, group_cols=(file_col,), name="pos")


def audit_sort_order() -> list[Column]:
    """Audit order: brand, season, product code (by key, nulls first)."""
    return [key(c).asc_nulls_first() for c in ("brand", "of1", "style")]


def order_audit(stock: DataFrame) -> DataFrame:
    """Global position of each stock row in audit order; SKU and store break
    ties, and repeated copies of a row take consecutive positions (spread
    over several range partitions when there are many of them)."""
    order = audit_sort_order() + [F.col("sku_id").asc_nulls_first(), F.col("store_id").asc_nulls_first()]
    return number_rows(stock, order, name="pos", split_copies=True)


# Reference SQL (DuckDB, tables as views under their names) for the orders.
ORDER_AUDIT_SQL = """
SELECT row_number() OVER (
         ORDER BY lower(rtrim(brand)) NULLS FIRST, lower(rtrim(of1)) NULLS FIRST,
                  lower(rtrim(style)) NULLS FIRST, sku_id NULLS FIRST, store_id NULLS FIRST) AS pos,
       sku_id, store_id
FROM stock_report
"""

ORDER_STAGING_SQL = """
SELECT file_name, rec_no, row_number() OVER (
         PARTITION BY file_name
         ORDER BY lower(rtrim(coalesce(brand, ''))), lower(rtrim(coalesce(product, ''))),
                  lower(rtrim(coalesce(color, ''))), lower(rtrim(coalesce(size, ''))),
                  lower(rtrim(coalesce(width, ''))),
                  try_cast(row_priority AS DOUBLE) DESC NULLS LAST,
                  coalesce(primary_barcode, ''), coalesce(upc, ''), rec_no) AS pos
FROM staging_rows
"""
