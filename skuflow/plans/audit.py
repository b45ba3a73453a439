"""Audit: what is in stock in any store but not yet listed online?

The result is a worksheet for the merchandising team: one row per group of
stock rows (same descriptive attributes, price and first receipt) with
positive total quantity, for active styles outside the listed set, skipping
excluded seasons and impulse departments. Four columns are left empty for
people to fill in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skuflow.functions.formats import escape_description, format_price, format_received_date
from skuflow.functions.text import is_blank, key, text_or_empty
from skuflow.operators.aggregates import (
    STOCK_GROUP_EXACT,
    STOCK_GROUP_TEXT,
    in_stock_groups_from_totals,
    raw_stock_totals,
)
from skuflow.operators.filters import department_condition, season_condition
from skuflow.operators.joins import exclude_listed, require_active_style
from skuflow.session import fresh_dir
from skuflow.sources.csv_files import EXACT_CSV_OPTIONS
from skuflow.sources.files import FileSystem, join_files
from skuflow.sources.staging_csv import csv_fields, unquoted

# Worksheet columns in order, with their labels.
WORKSHEET_LABELS = {
    "mkt_group": "MKT GROUP",
    "dept": "Dept.",
    "product_type": "Product Type",
    "subtype_1": "Subtype 1",
    "brand": "Brand",
    "product": "PRODUCT",
    "description": "Description",
    "retail_price": "Retail Price",
    "season": "SEASON",
    "first_rcvd": "First Rcvd",
    "added": "Added",
    "needs_description": "Needs Description",
    "needs_photo": "Needs Photo",
    "notes": "Notes",
}
WORKSHEET_COLUMNS = tuple(WORKSHEET_LABELS)


def audit_worksheet_rows(rows: DataFrame) -> DataFrame:
    """Relabel stock attributes into the 14 worksheet columns.

    Quotes in the description are doubled, the price becomes two-decimal
    text, the first receipt MM/dd/yyyy (or ########), and the four tracking
    columns are empty. Other values pass unchanged, nulls included.
    """
    return rows.select(
        F.col("of2").alias("mkt_group"),
        F.col("dept").alias("dept"),
        F.col("typ").alias("product_type"),
        F.col("subtyp_1").alias("subtype_1"),
        F.col("brand").alias("brand"),
        F.col("style").alias("product"),
        escape_description("description").alias("description"),
        format_price("price").alias("retail_price"),
        F.col("of1").alias("season"),
        format_received_date("first_rcvd").alias("first_rcvd"),
        F.lit("").alias("added"),
        F.lit("").alias("needs_description"),
        F.lit("").alias("needs_photo"),
        F.lit("").alias("notes"),
    )


def unlisted_stock_rows(report: DataFrame, styles: DataFrame, listed: DataFrame) -> DataFrame:
    """Stock rows (or per-attribute totals of them) that pass every audit
    filter: not listed, sellable season, not an impulse department, and an
    active style with the same code and description."""
    rows = report.where(season_condition() & department_condition())
    rows = exclude_listed(rows, listed)
    return require_active_style(rows, styles)


def find_unlisted_stock(
    report: DataFrame, styles: DataFrame, listed: DataFrame, ordered: bool = False
) -> DataFrame:
    """The unlisted-stock worksheet.

    Stock rows are first summed per distinct raw attribute combination (a
    map-side partial aggregation); the listed-set anti-join and the
    active-style semi-join then run on those totals, which is equivalent
    because every filter depends only on the grouped attributes, and far
    smaller where one style holds a large share of all rows.

    With ``ordered`` the rows are sorted by brand, season and product (a
    global sort); :func:`write_audit_worksheet` sorts when it writes, so
    callers that only aggregate or join further skip that shuffle.
    """
    sheet = worksheet_from_totals(raw_stock_totals(report), styles, listed)
    return order_worksheet(sheet) if ordered else sheet


def worksheet_from_totals(totals: DataFrame, styles: DataFrame, listed: DataFrame) -> DataFrame:
    """The worksheet of stock that is summed per raw attribute combination already."""
    return audit_worksheet_rows(in_stock_groups_from_totals(unlisted_stock_rows(totals, styles, listed)))


def worksheet_order() -> list[Column]:
    """Brand, season and product, by key and nulls first."""
    return [key(c).asc_nulls_first() for c in ("brand", "season", "product")]


def order_worksheet(sheet: DataFrame) -> DataFrame:
    """Worksheet rows sorted by brand, season and product (by key, nulls first)."""
    return sheet.orderBy(*worksheet_order())


# Reading and writing keep every value as it is, line breaks and outer spaces included.
_SHEET_OPTIONS = EXACT_CSV_OPTIONS | {"header": "false", "lineSep": "\n"}


def write_audit_worksheet(sheet: DataFrame, path: str) -> None:
    """Write the worksheet to the CSV file ``path``, its labels first, rows in audit order.

    Rows are sorted and written as parts by all tasks; the finished parts are then
    joined byte by byte into the one file that people open. An existing file is
    an error.
    """
    spark = sheet.sparkSession
    labels = spark.createDataFrame([tuple(WORKSHEET_LABELS.values())], ", ".join(f"{c} string" for c in WORKSHEET_COLUMNS))
    rows = labels.withColumn("_row", F.lit(0)).unionByName(sheet.select(*WORKSHEET_COLUMNS, F.lit(1).alias("_row")))
    parts = fresh_dir(spark, "worksheet_parts")
    ordered = rows.orderBy("_row", *worksheet_order()).select(*WORKSHEET_COLUMNS)
    ordered.write.options(**_SHEET_OPTIONS).option("quoteAll", "true").option("compression", "none").csv(parts)
    join_files(spark, FileSystem(spark, parts).list_files(parts, ".csv"), path)
    FileSystem(spark, parts).delete(parts, recursive=True)


def read_audit_worksheet(spark: SparkSession, path: str) -> DataFrame:
    """Records of a worksheet file: ``line_no`` (1 for the labels) and the 14 columns as text.

    All tasks read a share of the file. A line belongs to the record before it if
    the quotes up to there are odd in number, so only the counts of each share are
    needed to know where records start. Quotes within a value have to be doubled.
    """
    lines = (
        spark.read.option("lineSep", "\n").text(path)
        .select("value", F.monotonically_increasing_id().alias("_at"), F.col("_metadata.file_block_start").alias("_share"))
        .withColumn("_quotes", F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    )
    above = Window.partitionBy("_share").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("_odd", F.coalesce(F.sum("_quotes").over(above), F.lit(0)) % 2)
    # In a share that starts within a value, records start after an odd number of quotes.
    filled = F.col("value") != ""
    shares = lines.groupBy("_share").agg(
        F.sum("_quotes").alias("_all"),
        F.count_if(filled & (F.col("_odd") == 0)).alias("_even"),
        F.count_if(filled & (F.col("_odd") == 1)).alias("_uneven"),
    )
    before = Window.orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.withColumn("_in", F.coalesce(F.sum("_all").over(before), F.lit(0)) % 2)
    starts = F.when(F.col("_in") == 0, F.col("_even")).otherwise(F.col("_uneven"))
    shares = shares.select("_share", "_in", F.coalesce(F.sum(starts).over(before), F.lit(0)).alias("_records"))
    upto = Window.partitionBy("_share").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    numbered = lines.join(F.broadcast(shares), "_share").withColumn(
        "line_no", F.col("_records") + F.count_if(filled & (F.col("_odd") == F.col("_in"))).over(upto)
    )
    whole = (F.col("_odd") == F.col("_in")) & (F.col("_quotes") % 2 == 0)
    spanning = (
        numbered.where(~whole)
        .groupBy("line_no")
        .agg(F.sort_array(F.collect_list(F.struct("_at", "value"))).alias("_lines"))
        .select("line_no", F.array_join("_lines.value", "\n").alias("value"))
    )
    records = numbered.where(whole & filled).select("line_no", "value").unionByName(spanning)
    fields = records.withColumn("_fields", csv_fields(F.col("value")))
    return fields.select(
        "line_no", *[text_or_empty(unquoted(F.get("_fields", F.lit(i)))).alias(c) for i, c in enumerate(WORKSHEET_COLUMNS)]
    )


# Columns that people fill in.
TRACKING_COLUMNS = ("added", "needs_description", "needs_photo", "notes")


def carry_over_entries(sheet: DataFrame, last: DataFrame) -> DataFrame:
    """The worksheet ``sheet`` with what people entered for its products on the ``last`` one.

    Products match by key(), so a changed price, season or date loses no entry.
    Where the last worksheet has several rows of a product, the one with the most
    entries counts. Products that it lacks have empty entries; those that only it
    has give no row.
    """
    entries = [text_or_empty(c).alias(c) for c in TRACKING_COLUMNS]
    filled = sum((F.when(is_blank(c), 0).otherwise(1) for c in TRACKING_COLUMNS), F.lit(0))
    best = F.max(F.struct(filled.alias("filled"), *entries)).alias("_entered")
    known = last.where(F.col("product").isNotNull()).groupBy(key("product").alias("_k")).agg(best)
    joined = sheet.drop(*TRACKING_COLUMNS).withColumn("_k", key("product")).join(known, "_k", "left")
    kept = [c for c in WORKSHEET_COLUMNS if c not in TRACKING_COLUMNS]
    return joined.select(*kept, *[text_or_empty(f"_entered.{c}").alias(c) for c in TRACKING_COLUMNS])


# Reference SQL (DuckDB, tables as views under their names) for the audit.
_WORKSHEET_SELECT = """
SELECT of2 AS mkt_group, dept, typ AS product_type, subtyp_1 AS subtype_1, brand,
       style AS product, replace(description, '"', '""') AS description,
       CAST(CAST(price AS DECIMAL(18,2)) AS VARCHAR) AS retail_price, of1 AS season,
       coalesce(strftime(first_rcvd, '%m/%d/%Y'), '########') AS first_rcvd,
       '' AS added, '' AS needs_description, '' AS needs_photo, '' AS notes
FROM {source}
"""


def unlisted_stock_sql(listed_sql: str = "SELECT listed_style FROM listed_styles") -> str:
    """The worksheet with the listed set given by ``listed_sql``."""
    return f"""
WITH listed AS ({listed_sql}),
kept AS (
  SELECT s.* FROM stock_report s
  WHERE ((SELECT count(*) FROM listed) = 0
         OR ((SELECT count(*) FROM listed WHERE listed_style IS NULL) = 0
             AND s.style IS NOT NULL
             AND lower(rtrim(s.style)) NOT IN (SELECT lower(rtrim(listed_style)) FROM listed)))
    AND s.of1 IS NOT NULL AND lower(rtrim(s.of1)) NOT IN ('nstock', 'disco', 'so', '')
    AND s.dept IS NOT NULL AND lower(s.dept) NOT LIKE '%impulse%'
    AND EXISTS (SELECT 1 FROM pos_styles p
                WHERE lower(rtrim(p.status_finish)) = 'n'
                  AND lower(rtrim(p.style)) = lower(rtrim(s.style))
                  AND lower(rtrim(p.description)) = lower(rtrim(s.description)))
), g AS (
  SELECT min(of2) AS of2, min(dept) AS dept, min(typ) AS typ, min(subtyp_1) AS subtyp_1,
         min(brand) AS brand, min(style) AS style, min(description) AS description,
         price, min(of1) AS of1, first_rcvd
  FROM kept
  GROUP BY lower(rtrim(of2)), lower(rtrim(dept)), lower(rtrim(typ)), lower(rtrim(subtyp_1)),
           lower(rtrim(brand)), lower(rtrim(style)), lower(rtrim(description)),
           lower(rtrim(of1)), price, first_rcvd
  HAVING sum(qoh) > 0
)
{_WORKSHEET_SELECT.format(source="g")}"""


UNLISTED_STOCK_SQL = unlisted_stock_sql()

AUDIT_WORKSHEET_ROWS_SQL = _WORKSHEET_SELECT.format(source="stock_report")


def unlisted_stock_by_store(report: DataFrame, styles: DataFrame, listed: DataFrame) -> DataFrame:
    """Where the unlisted stock is: one row per worksheet group and store
    holding a positive quantity of it.

    Same filters and groups as :func:`find_unlisted_stock`; a group appears
    when its total over all stores is positive, and each store whose own sum
    is positive gets a row. Columns: store_id, brand, product, description,
    retail_price, season, first_rcvd (as on the worksheet, description not
    escaped), qoh.

    Rows are summed per raw attributes and store first (map-side), so the
    per-group window that adds up the stores sees at most one row per store.
    """
    totals = unlisted_stock_rows(
        report.groupBy(*STOCK_GROUP_TEXT, *STOCK_GROUP_EXACT, "store_id").agg(F.sum("qoh").alias("_q")),
        styles,
        listed,
    )
    keys = [key(c).alias(f"_k_{c}") for c in STOCK_GROUP_TEXT] + list(STOCK_GROUP_EXACT)
    per_store = totals.groupBy(*keys, "store_id").agg(
        *[F.min(c).alias(c) for c in ("brand", "style", "description", "of1")],
        F.sum("_q").alias("qoh"),
    )
    group = Window.partitionBy(*[f"_k_{c}" for c in STOCK_GROUP_TEXT], *STOCK_GROUP_EXACT)
    ranked = per_store.select(
        "store_id",
        *[F.min(c).over(group).alias(c) for c in ("brand", "style", "description", "of1")],
        "price",
        "first_rcvd",
        "qoh",
        F.sum("qoh").over(group).alias("_group_qoh"),
    )
    return ranked.where((F.col("_group_qoh") > 0) & (F.col("qoh") > 0)).select(
        "store_id",
        "brand",
        F.col("style").alias("product"),
        "description",
        format_price("price").alias("retail_price"),
        F.col("of1").alias("season"),
        format_received_date("first_rcvd").alias("first_rcvd"),
        F.col("qoh").cast("long").alias("qoh"),
    )


UNLISTED_STOCK_BY_STORE_SQL = """
WITH kept AS (
  SELECT s.* FROM stock_report s
  WHERE ((SELECT count(*) FROM listed_styles) = 0
         OR ((SELECT count(*) FROM listed_styles WHERE listed_style IS NULL) = 0
             AND s.style IS NOT NULL
             AND lower(rtrim(s.style)) NOT IN (SELECT lower(rtrim(listed_style)) FROM listed_styles)))
    AND s.of1 IS NOT NULL AND lower(rtrim(s.of1)) NOT IN ('nstock', 'disco', 'so', '')
    AND s.dept IS NOT NULL AND lower(s.dept) NOT LIKE '%impulse%'
    AND EXISTS (SELECT 1 FROM pos_styles p
                WHERE lower(rtrim(p.status_finish)) = 'n'
                  AND lower(rtrim(p.style)) = lower(rtrim(s.style))
                  AND lower(rtrim(p.description)) = lower(rtrim(s.description)))
), keyed AS (
  SELECT *, lower(rtrim(of2)) AS k1, lower(rtrim(dept)) AS k2, lower(rtrim(typ)) AS k3,
         lower(rtrim(subtyp_1)) AS k4, lower(rtrim(brand)) AS k5, lower(rtrim(style)) AS k6,
         lower(rtrim(description)) AS k7, lower(rtrim(of1)) AS k8
  FROM kept
), per_store AS (
  SELECT store_id, k1, k2, k3, k4, k5, k6, k7, k8, price, first_rcvd, sum(qoh) AS qoh,
         sum(sum(qoh)) OVER (PARTITION BY k1, k2, k3, k4, k5, k6, k7, k8, price, first_rcvd) AS group_qoh,
         min(min(brand)) OVER (PARTITION BY k1, k2, k3, k4, k5, k6, k7, k8, price, first_rcvd) AS brand,
         min(min(style)) OVER (PARTITION BY k1, k2, k3, k4, k5, k6, k7, k8, price, first_rcvd) AS style,
         min(min(description)) OVER (PARTITION BY k1, k2, k3, k4, k5, k6, k7, k8, price, first_rcvd) AS description,
         min(min(of1)) OVER (PARTITION BY k1, k2, k3, k4, k5, k6, k7, k8, price, first_rcvd) AS of1
  FROM keyed
  GROUP BY store_id, k1, k2, k3, k4, k5, k6, k7, k8, price, first_rcvd
)
SELECT store_id, brand, style AS product, description,
       CAST(CAST(price AS DECIMAL(18,2)) AS VARCHAR) AS retail_price, of1 AS season,
       coalesce(strftime(first_rcvd, '%m/%d/%Y'), '########') AS first_rcvd, CAST(qoh AS BIGINT) AS qoh
FROM per_store WHERE group_qoh > 0 AND qoh > 0
"""
