"""The point-of-sale relations and catalog tables, read by name from a snapshot.

A snapshot folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``
(a file or a folder of part files, optionally partitioned). Every reader
selects the documented columns with their documented types, so later
projections prune the scan to the columns a job needs and filters on bare
columns (``store_id``, ``typ``) reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, str] = {
    # style master: one row per style id; style is the business code
    "pos_styles": "style_id bigint, style string, description string, status_finish string",
    # one row per SKU per store, style attributes repeated
    "pos_tickets": (
        "style_id bigint, sku_id bigint, store_id int, style string, description string, "
        "price decimal(18,2), typ string, of1 string, of2 string, of6 string, brand string, "
        "lookup string, siz string, attr1 string, attr2 string"
    ),
    # alternate codes per SKU: typ 1 UPC, 2 internal code, 3 vendor item number
    "sku_lookups": "sku_id bigint, typ int, lookup string",
    # stock on hand per SKU per store, as the stock report view returns it
    "stock_report": (
        "sku_id bigint, store_id int, of2 string, dept string, typ string, subtyp_1 string, "
        "brand string, style string, description string, price decimal(18,2), of1 string, "
        "first_rcvd timestamp_ntz, qoh int"
    ),
    # product staging files, one row per CSV record
    "staging_rows": (
        "file_name string, rec_no bigint, product string, search_keywords string, name string, "
        "price string, item_type string, upc string, primary_barcode string, size string, "
        "width string, color string, brand string, pref_vendor string, row_priority string"
    ),
    # submitted key lists, one row per line
    "request_keys": "request_id bigint, line_no int, kind string, line_text string",
    # style codes already on the storefront
    "listed_styles": "listed_style string",
    # storefront shipping profile per item type
    "shipping_profiles": (
        "item_type string, label string, tax_class int, weight int, width int, height int, depth int"
    ),
}

# The four relations the store database provides.
POS_RELATIONS = ("pos_styles", "pos_tickets", "sku_lookups", "stock_report")

# How snapshots are laid out: tables read by store are partitioned by store,
# so a one-store job lists and reads only that store's files.
SNAPSHOT_PARTITIONS: dict[str, tuple[str, ...]] = {
    "pos_tickets": ("store_id",),
    "stock_report": ("store_id",),
    "sku_lookups": ("typ",),
    "pos_styles": (),
}

# Sort order inside snapshot files, so Parquet row-group statistics let joins
# and filters on these keys skip data.
SNAPSHOT_SORT: dict[str, tuple[str, ...]] = {
    "pos_tickets": ("sku_id",),
    "stock_report": ("sku_id",),
    "sku_lookups": ("sku_id",),
    "pos_styles": ("style_id",),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, ddl: str) -> DataFrame:
    cols = []
    for part in re.split(r",(?![^()]*\))", ddl):
        name, typ = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(typ).alias(name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a snapshot folder with its documented schema."""
    df = spark.read.parquet(table_path(folder, name))
    return _typed(df, SCHEMAS[name])


@dataclass(frozen=True)
class CatalogTables:
    """Lazy handles on every table of one snapshot folder."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def tables(spark: SparkSession, folder: str) -> CatalogTables:
    return CatalogTables(spark, folder)


def read_source_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read one relation from the store database over JDBC.

    With a numeric partition column and bounds, Spark opens ``num_partitions``
    parallel range queries instead of one connection reading everything.
    The caller supplies driver, credentials and TLS settings in ``properties``.
    """
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def write_snapshot(df: DataFrame, folder: str, name: str, files: int | None = None) -> str:
    """Write one relation as a partitioned, sorted Parquet snapshot.

    Rows are range-partitioned on (partition columns, sort key) into
    ``files`` ranges (default: the session's shuffle partitions) so that each
    store's data spreads over many files of similar size instead of one task
    per store, and each file covers a narrow key range.
    """
    part_cols = SNAPSHOT_PARTITIONS.get(name, ())
    sort_cols = SNAPSHOT_SORT.get(name, ())
    out = table_path(folder, name)
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    keyed = df.repartitionByRange(n, *part_cols, *sort_cols) if (part_cols or sort_cols) else df
    keyed = keyed.sortWithinPartitions(*part_cols, *sort_cols) if (part_cols or sort_cols) else keyed
    writer = keyed.write.mode("errorifexists")
    if part_cols:
        writer = writer.partitionBy(*part_cols)
    writer.parquet(out)
    return out


def load_pos_snapshot(
    spark: SparkSession,
    readers: dict[str, DataFrame],
    folder: str,
    files: int | None = None,
) -> DataFrame:
    """Snapshot the four point-of-sale relations for the other jobs.

    ``readers`` maps each relation name to a DataFrame reading it (JDBC via
    :func:`read_source_table`, or an existing export). Each is written with
    :func:`write_snapshot`; the result is the row count per table and
    partition value, read back from the written snapshot.
    """
    counts = []
    for name in POS_RELATIONS:
        df = _typed(readers[name], SCHEMAS[name])
        write_snapshot(df, folder, name, files)
        back = read_table(spark, folder, name)
        part = SNAPSHOT_PARTITIONS.get(name, ())
        part_value = F.col(part[0]).cast("string") if part else F.lit(None).cast("string")
        counts.append(
            back.groupBy(part_value.alias("partition_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "partition_value", "rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
