"""Product runs of a staging file, and positions within a file.

A staging file is an ordered list of records: a product's header row, then its
variant rows. A run starts at a record whose product differs from the previous
record's (case-insensitive, spaces significant, null read as ''; before the
first record the previous product is ''). The first record of a run is its
header; later ones are variants. Records before the first run (leading rows
with an empty product) have no header. A product that reappears later starts
a new run.

Order lives in the ``rec_no`` column. A window over a whole file would put an
arbitrarily large file (a publish request can hold millions of rows) on one
task, so every order-dependent step here works on blocks of ``block_rows``
consecutive record numbers, partitioned by (file, block), and carries what
crosses a block boundary (the previous product, the latest header, included
row counts, the file's first orphan run) through a per-block summary table
with one row per block. Results do not depend on the block size; only the
parallelism does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skuflow.functions import sql
from skuflow.functions.text import is_blank

# Records per block of the order-dependent passes: a window task holds at
# most one block of one file.
RUN_BLOCK_ROWS = 1 << 16
BLOCK_COL = "run_block"


def _block(order_col: str, block_rows: int):
    return F.expr(f"`{order_col}` div {int(block_rows)}")


def _local_pass(
    rows: DataFrame,
    carry: Sequence[str],
    file_col: str,
    order_col: str,
    product_col: str,
    barcode_col: str | None,
    block_rows: int,
) -> DataFrame:
    """Per (file, block), in record order: what can be decided locally.

    ``_first``: the block's first record (its header status depends on the
    previous block). ``_local_header``: a later record whose product differs
    from the record before it. ``_local_run``: the latest such header at or
    before the record. ``_local_incl``: included records (headers and
    barcoded rows) among the block's later records, up to this one.
    """
    in_block = Window.partitionBy(file_col, BLOCK_COL).orderBy(order_col)
    upto_here = in_block.rowsBetween(Window.unboundedPreceding, 0)
    barcoded = ~is_blank(barcode_col) if barcode_col else F.lit(False)
    df = (
        rows.withColumn(BLOCK_COL, _block(order_col, block_rows))
        .withColumn("_pk", F.lower(F.coalesce(F.col(product_col), F.lit(""))))
        .withColumn("_barcoded", barcoded)
        .withColumn("_hdr", F.struct(F.col(order_col).alias("_rec"), *[F.col(c).alias(c) for c in carry]))
        .withColumn("_prev", F.lag("_pk").over(in_block))
    )
    df = df.withColumn("_first", F.col("_prev").isNull()).withColumn(
        "_local_header", ~F.col("_first") & (F.col("_pk") != F.col("_prev"))
    )
    return df.withColumn(
        "_local_run", F.max(F.when(F.col("_local_header"), F.col("_hdr"))).over(upto_here)
    ).withColumn(
        "_local_incl",
        F.sum(
            F.when(~F.col("_first") & (F.col("_local_header") | F.col("_barcoded")), 1).otherwise(0)
        ).over(upto_here),
    )


def _block_info(local: DataFrame, file_col: str, order_col: str) -> DataFrame:
    """One row per (file, block) with everything carried across blocks.

    A small table (rows / block_rows rows): the first record's header status,
    the latest header before the block, included records before the block,
    and the file's first orphan run (a header carrying a barcode), if any.
    """
    summary = local.groupBy(file_col, BLOCK_COL).agg(
        F.max_by("_pk", order_col).alias("_last_pk"),
        F.min_by("_pk", order_col).alias("_first_pk"),
        F.min_by("_hdr", order_col).alias("_first_hdr"),
        F.min_by("_barcoded", order_col).alias("_first_barcoded"),
        F.max(F.when(F.col("_local_header"), F.col("_hdr"))).alias("_last_local_hdr"),
        F.sum(
            F.when(~F.col("_first") & (F.col("_local_header") | F.col("_barcoded")), 1).otherwise(0)
        ).alias("_incl_rest"),
        F.min(F.when(F.col("_local_header") & F.col("_barcoded"), F.col(order_col))).alias("_bad_rest"),
    )
    blocks = Window.partitionBy(file_col).orderBy(BLOCK_COL)
    before = blocks.rowsBetween(Window.unboundedPreceding, -1)
    first_is_header = F.col("_first_pk") != F.coalesce(F.lag("_last_pk").over(blocks), F.lit(""))
    resolved = summary.withColumn("_first_is_header", first_is_header)
    resolved = resolved.withColumn(
        "_block_last_hdr",
        F.coalesce("_last_local_hdr", F.when(F.col("_first_is_header"), F.col("_first_hdr"))),
    ).withColumn(
        "_first_incl", F.col("_first_is_header") | F.col("_first_barcoded")
    ).withColumn(
        "_block_bad",
        F.least(
            "_bad_rest",
            F.when(F.col("_first_is_header") & F.col("_first_barcoded"), F.col("_first_hdr._rec")),
        ),
    )
    return resolved.select(
        file_col,
        BLOCK_COL,
        "_first_is_header",
        "_first_hdr",
        "_first_incl",
        F.max("_block_last_hdr").over(before).alias("_hdr_before"),
        F.coalesce(
            F.sum(F.col("_incl_rest") + F.col("_first_incl").cast("long")).over(before), F.lit(0)
        ).alias("_incl_before"),
        F.min("_block_bad").over(Window.partitionBy(file_col)).alias("first_bad_rec_no"),
    )


def segment_product_runs(
    rows: DataFrame,
    carry: Sequence[str] = (),
    file_col: str = "file_name",
    order_col: str = "rec_no",
    product_col: str = "product",
    barcode_col: str | None = "primary_barcode",
    block_rows: int = RUN_BLOCK_ROWS,
) -> DataFrame:
    """Mark run headers and attach each row's run header, in one pass.

    Adds:

    * ``is_header``: the row starts a run;
    * ``run_start``: record number of the row's run header (null for
      leading rows), and ``header_<c>`` for each ``c`` in ``carry``;
    * ``included``: a header, or a row with a primary barcode (the rows that
      become import rows);
    * ``pos``: for included rows, their number among the file's included
      rows in record order;
    * ``first_bad_rec_no``: the file's first run header that carries a
      barcode (null when the file is valid), on every row of the file;
    * ``run_block``: the block the row was processed in.

    The rows are read twice: once in full, and once narrowly for the per-block
    summary (one row per block), which is joined back.
    """
    local = _local_pass(rows, carry, file_col, order_col, product_col, barcode_col, block_rows)
    info = _block_info(local, file_col, order_col)
    joined = local.join(info, [file_col, BLOCK_COL], "left")
    is_header = F.when(F.col("_first"), F.col("_first_is_header")).otherwise(F.col("_local_header"))
    run = F.coalesce(
        "_local_run", F.when(F.col("_first_is_header"), F.col("_first_hdr")), "_hdr_before"
    )
    out = joined.withColumn("is_header", is_header).withColumn("_run", run)
    out = out.withColumn("run_start", F.col("_run._rec"))
    for c in carry:
        out = out.withColumn(f"header_{c}", F.col(f"_run.{c}"))
    out = out.withColumn("included", F.col("is_header") | F.col("_barcoded")).withColumn(
        "pos",
        F.when(
            F.col("included"),
            F.col("_incl_before") + F.col("_first_incl").cast("long") + F.col("_local_incl"),
        ).cast("long"),
    )
    return out.drop(
        "_pk", "_barcoded", "_hdr", "_prev", "_first", "_local_header", "_local_run", "_local_incl",
        "_first_is_header", "_first_hdr", "_first_incl", "_hdr_before", "_incl_before", "_run",
    )


def orphan_runs(
    rows: DataFrame,
    file_col: str = "file_name",
    order_col: str = "rec_no",
    product_col: str = "product",
    barcode_col: str = "primary_barcode",
    block_rows: int = RUN_BLOCK_ROWS,
) -> DataFrame:
    """Files the import must reject: a run whose header carries a barcode.

    Such a file has variant rows without their product row. One row per
    invalid file with the least offending record number. Computed from the
    per-block summary alone.
    """
    local = _local_pass(rows, (), file_col, order_col, product_col, barcode_col, block_rows)
    return (
        _block_info(local, file_col, order_col)
        .where(F.col("first_bad_rec_no").isNotNull())
        .select(file_col, "first_bad_rec_no")
        .distinct()
    )


def valid_file_rows(runs: DataFrame) -> DataFrame:
    """Rows of the files without an orphan run."""
    return runs.where(F.col("first_bad_rec_no").isNull())


def drop_unbarcoded_variants(runs: DataFrame) -> DataFrame:
    """Headers, and the variant or leading rows that have a primary barcode."""
    return runs.where(F.col("included"))


# Reference SQL (DuckDB, tables as views under their names) for the runs.
SEGMENT_PRODUCT_RUNS_SQL = f"""
WITH {sql.STAGING_RUNS}
SELECT file_name, rec_no, run_start, is_header FROM runs
"""

INHERIT_HEADER_VALUES_SQL = f"""
WITH {sql.STAGING_RUNS}
SELECT file_name, rec_no, header_price, header_item_type FROM runs
"""

DROP_UNBARCODED_VARIANTS_SQL = f"""
WITH {sql.STAGING_RUNS}
SELECT file_name, rec_no, is_header FROM runs
WHERE is_header OR NOT {sql.blank('primary_barcode')}
"""

VALIDATE_STAGING_FILES_SQL = f"""
WITH {sql.STAGING_RUNS}
SELECT file_name, first_bad_rec_no FROM bad_files
"""
