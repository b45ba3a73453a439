"""Import: staging files in, storefront import rows out.

Each staging file is a sequence of product runs (see
:mod:`skuflow.operators.runs`). A file with an orphan run (a run whose first
row carries a barcode, i.e. variants without their product row) is rejected
whole. Every other file yields, in record order, one ``Product`` row per run
(keywords, shipping profile) and one ``Variant`` row per variant that has a
primary barcode (options, price override, UPC). Variants without a barcode
and headers with an unknown item type are reported as diagnostics.

All of it is one lazy plan: one window pass over (file, block) partitions,
a per-block summary joined back (it also carries each file's validity and
the positions of the included rows), a broadcast join to the five-row
shipping-profile table and a single projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuflow.functions import sql
from skuflow.functions.text import (
    build_search_keywords,
    build_variant_options,
    clean_product_name,
    is_blank,
    parse_keywords,
    same_text,
    strip,
    text_or_empty,
    tokenize_name,
)
from skuflow.operators.joins import DEFAULT_PROFILE, assign_shipping_profile
from skuflow.operators.runs import (
    RUN_BLOCK_ROWS,
    drop_unbarcoded_variants,
    orphan_runs,
    segment_product_runs,
    valid_file_rows,
)
from skuflow.plans.extract import STAGING_COLUMNS

# Import columns in file order, with their CSV labels.
IMPORT_LABELS = {
    "item": "Item",
    "id": "ID",
    "name": "Name",
    "type": "Type",
    "sku": "SKU",
    "options": "Options",
    "inventory": "Inventory",
    "current_stock": "Current Stock",
    "price": "Price",
    "search_keywords": "Search Keywords",
    "upc_ean": "UPC/EAN",
    "free_shipping": "Free Shipping",
    "fixed_shipping_cost": "Fixed Shipping Cost",
    "weight": "Weight",
    "width": "Width",
    "height": "Height",
    "depth": "Depth",
    "is_visible": "Is Visible",
    "is_featured": "Is Featured",
    "tax_class": "Tax Class",
    "product_condition": "Product Condition",
    "show_product_condition": "Show Product Condition",
    "sort_order": "Sort Order",
}
IMPORT_COLUMNS = tuple(IMPORT_LABELS)

# Item types that have a shipping profile of their own.
KNOWN_ITEM_TYPES = ("1", "2", "3", "4", "5")

# Diagnostic codes.
NO_BARCODE = "no_barcode"
UNKNOWN_ITEM_TYPE = "unknown_item_type"


def fill_missing(staging: DataFrame) -> DataFrame:
    """Every staging column as text, a missing value or column read as ''."""
    present = set(staging.columns)
    cols = [
        text_or_empty(F.col(c).cast("string")).alias(c) if c in present else F.lit("").alias(c)
        for c in STAGING_COLUMNS
    ]
    return staging.select("file_name", "rec_no", *cols)


def staging_runs(staging: DataFrame, fill: bool = True, block_rows: int = RUN_BLOCK_ROWS) -> DataFrame:
    """Staging rows with run structure and the header's price and item type."""
    rows = fill_missing(staging) if fill else staging
    return segment_product_runs(rows, carry=("price", "item_type"), block_rows=block_rows)


def header_keywords() -> Column:
    """Search keywords of a header row (see build_search_keywords)."""
    tokens = tokenize_name(clean_product_name("name"))
    return build_search_keywords(parse_keywords("search_keywords"), F.col("product"), tokens)


def variant_options(runs_header_item_type: str = "header_item_type") -> Column:
    return build_variant_options("color", "size", "width", runs_header_item_type)


def variant_price() -> Column:
    """'' when the price equals the run header's as text (case-insensitive,
    spaces and scale significant), so the storefront inherits the product
    price; otherwise the row's own price. Leading rows keep their price."""
    inherits = F.col("run_start").isNotNull() & same_text("price", "header_price")
    return F.when(inherits, F.lit("")).otherwise(text_or_empty("price"))


def import_rows(runs: DataFrame, profiles: DataFrame | None) -> DataFrame:
    """Import rows of the valid files.

    Columns: file_name, pos, rec_no, then the 23 import columns.
    Without ``profiles`` every product gets the default shipping profile,
    which suits callers that keep only variant rows.
    """
    included = drop_unbarcoded_variants(valid_file_rows(runs))
    if profiles is None:
        profiled = included
        for c, default in DEFAULT_PROFILE.items():
            profiled = profiled.withColumn(f"box_{c}", F.lit(default))
    else:
        profiled = assign_shipping_profile(included, profiles, "item_type", prefix="box_")
    head = F.col("is_header")

    def pick(product: Column | str, variant: Column | str) -> Column:
        product = F.lit(product) if isinstance(product, str) else product
        variant = F.lit(variant) if isinstance(variant, str) else variant
        return F.when(head, product).otherwise(variant)

    values = {
        "item": pick("Product", "Variant"),
        "id": F.lit(""),
        "name": pick(strip("name"), ""),
        "type": pick("physical", ""),
        "sku": pick(F.col("product"), F.col("primary_barcode")),
        "options": pick("", variant_options()),
        "inventory": pick("variant", ""),
        "current_stock": pick("0", ""),
        "price": pick(F.col("price"), variant_price()),
        "search_keywords": pick(header_keywords(), ""),
        "upc_ean": pick("", F.col("upc")),
        "free_shipping": F.lit("False"),
        "fixed_shipping_cost": pick("0", ""),
        "weight": pick(F.col("box_weight").cast("string"), ""),
        "width": pick(F.col("box_width").cast("string"), ""),
        "height": pick(F.col("box_height").cast("string"), ""),
        "depth": pick(F.col("box_depth").cast("string"), ""),
        "is_visible": pick("False", ""),
        "is_featured": pick("False", ""),
        "tax_class": pick(F.col("box_tax_class").cast("string"), ""),
        "product_condition": pick("New", ""),
        "show_product_condition": pick("False", ""),
        "sort_order": pick("0", ""),
    }
    return profiled.select("file_name", "pos", "rec_no", *[values[c].alias(c) for c in IMPORT_COLUMNS])


def build_import(
    staging: DataFrame, profiles: DataFrame, block_rows: int = RUN_BLOCK_ROWS
) -> DataFrame:
    """Storefront import rows of every valid staging file, numbered by ``pos``.

    Columns: file_name, pos, rec_no, then the 23 import columns. ``pos``
    counts a file's rows from 1 in record order, so each product precedes its
    variants and a product that reappears is emitted again. ``block_rows``
    sets how many records one window task handles (see
    :mod:`skuflow.operators.runs`); results do not depend on it.
    """
    return import_rows(staging_runs(staging, block_rows=block_rows), profiles)


def interleave_import_rows(staging: DataFrame) -> DataFrame:
    """Positions and SKUs of the import rows: file_name, pos, rec_no, item, sku."""
    runs = staging_runs(staging)
    return drop_unbarcoded_variants(valid_file_rows(runs)).select(
        "file_name",
        "pos",
        "rec_no",
        F.when(F.col("is_header"), F.lit("Product")).otherwise(F.lit("Variant")).alias("item"),
        F.when(F.col("is_header"), F.col("product")).otherwise(F.col("primary_barcode")).alias("sku"),
    )


def warning_code() -> Column:
    """What the import warns of in a row of a valid file, or null."""
    return F.when(~F.col("included"), F.lit(NO_BARCODE)).when(
        F.col("is_header") & ~F.col("item_type").isin(*KNOWN_ITEM_TYPES), F.lit(UNKNOWN_ITEM_TYPE)
    )


def diagnostics(runs: DataFrame) -> DataFrame:
    """Warnings of the valid files among rows with their run structure."""
    found = valid_file_rows(runs).select("file_name", "rec_no", "product", warning_code().alias("code"))
    return found.where(F.col("code").isNotNull())


def import_diagnostics(staging: DataFrame) -> DataFrame:
    """Warnings for valid files: variants skipped for want of a barcode and
    headers whose item type is not exactly '1' to '5'.

    Columns: file_name, rec_no, product, code.
    """
    return diagnostics(staging_runs(staging))


def file_report(runs: DataFrame) -> DataFrame:
    """What the import makes of each staging file, from rows with their run structure.

    ``status`` is 'rejected' for a file with an orphan run (``first_bad_rec_no``
    names it), 'written' for one that yields ``data_rows`` import rows, else
    'empty'. ``skipped_variants`` and ``unknown_item_types`` count its warnings.
    """
    valid, code = F.col("first_bad_rec_no").isNull(), warning_code()
    counted = runs.groupBy("file_name").agg(
        F.count_if(valid & F.col("included")).alias("data_rows"),
        F.count_if(valid & (code == NO_BARCODE)).alias("skipped_variants"),
        F.count_if(valid & (code == UNKNOWN_ITEM_TYPE)).alias("unknown_item_types"),
        F.min("first_bad_rec_no").alias("first_bad_rec_no"),
    )
    status = F.when(F.col("first_bad_rec_no").isNotNull(), "rejected").when(F.col("data_rows") > 0, "written")
    return counted.select("file_name", status.otherwise("empty").alias("status"), *counted.columns[1:])


def validate_staging_files(staging: DataFrame) -> DataFrame:
    """Files the import must reject, with the first offending record:
    file_name, first_bad_rec_no."""
    return orphan_runs(fill_missing(staging))


def header_rows(staging: DataFrame) -> DataFrame:
    """Run headers of every file (valid or not), with the raw staging values."""
    return segment_product_runs(staging).where(F.col("is_header"))


def import_product_rows(staging: DataFrame, profiles: DataFrame) -> DataFrame:
    """Product rows of the valid files: file_name, rec_no, 23 import columns."""
    rows = import_rows(staging_runs(staging), profiles)
    return rows.where(F.col("item") == F.lit("Product")).select("file_name", "rec_no", *IMPORT_COLUMNS)


def import_variant_rows(staging: DataFrame) -> DataFrame:
    """Variant rows of the valid files: file_name, rec_no, 23 import columns."""
    rows = import_rows(staging_runs(staging), None)
    return rows.where(F.col("item") == F.lit("Variant")).select("file_name", "rec_no", *IMPORT_COLUMNS)


# Reference SQL (DuckDB, tables as views under their names) for the import.
def _fill_sql(source: str) -> str:
    cols = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '') AS {c}" for c in STAGING_COLUMNS)
    return f"SELECT file_name, rec_no, {cols} FROM {source}"


def _pick(product: str, variant: str) -> str:
    return f"CASE WHEN r.is_header THEN {product} ELSE {variant} END"


def import_rows_sql(source: str = "staging_rows") -> str:
    """CTEs ending in ``import_rows``: the unnumbered import rows of the valid
    files of the staging rows in ``source``."""
    override = (
        "CASE WHEN r.run_start IS NOT NULL AND lower(r.price) = lower(coalesce(r.header_price, '')) "
        "THEN '' ELSE r.price END"
    )
    values = {
        "item": _pick("'Product'", "'Variant'"),
        "id": "''",
        "name": _pick(sql.strip("r.name"), "''"),
        "type": _pick("'physical'", "''"),
        "sku": _pick("r.product", "r.primary_barcode"),
        "options": _pick("''", sql.options("r.color", "r.size", "r.width", "r.header_item_type")),
        "inventory": _pick("'variant'", "''"),
        "current_stock": _pick("'0'", "''"),
        "price": _pick("r.price", override),
        "search_keywords": _pick(sql.search_keywords("r.search_keywords", "r.product", "r.name"), "''"),
        "upc_ean": _pick("''", "r.upc"),
        "free_shipping": "'False'",
        "fixed_shipping_cost": _pick("'0'", "''"),
        "weight": _pick("CAST(coalesce(p.weight, 5) AS VARCHAR)", "''"),
        "width": _pick("CAST(coalesce(p.width, 10) AS VARCHAR)", "''"),
        "height": _pick("CAST(coalesce(p.height, 8) AS VARCHAR)", "''"),
        "depth": _pick("CAST(coalesce(p.depth, 6) AS VARCHAR)", "''"),
        "is_visible": _pick("'False'", "''"),
        "is_featured": _pick("'False'", "''"),
        "tax_class": _pick("CAST(coalesce(p.tax_class, 0) AS VARCHAR)", "''"),
        "product_condition": _pick("'New'", "''"),
        "show_product_condition": _pick("'False'", "''"),
        "sort_order": _pick("'0'", "''"),
    }
    select = ",\n         ".join(f"{v} AS {k}" for k, v in values.items())
    return f"""
  filled AS ({_fill_sql(source)}),
  {sql.staging_runs('filled')},
  included AS (
    SELECT * FROM runs
    WHERE file_name NOT IN (SELECT file_name FROM bad_files)
      AND (is_header OR NOT {sql.blank('primary_barcode')})
  ),
  import_rows AS (
    SELECT r.file_name, r.rec_no,
         {select}
    FROM included r LEFT JOIN shipping_profiles p ON lower(r.item_type) = lower(p.item_type)
  )"""


_IMPORT_LIST = ", ".join(IMPORT_COLUMNS)


def build_import_sql(source: str = "staging_rows") -> str:
    return f"""
WITH {import_rows_sql(source)}
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY rec_no) AS pos, rec_no, {_IMPORT_LIST}
FROM import_rows
"""


BUILD_IMPORT_SQL = build_import_sql()

IMPORT_PRODUCT_ROWS_SQL = f"""
WITH {import_rows_sql()}
SELECT file_name, rec_no, {_IMPORT_LIST} FROM import_rows WHERE item = 'Product'
"""

IMPORT_VARIANT_ROWS_SQL = f"""
WITH {import_rows_sql()}
SELECT file_name, rec_no, {_IMPORT_LIST} FROM import_rows WHERE item = 'Variant'
"""

INTERLEAVE_IMPORT_ROWS_SQL = f"""
WITH {import_rows_sql()}
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY rec_no) AS pos, rec_no, item, sku
FROM import_rows
"""

WRITE_IMPORT_FILES_SQL = f"""
WITH {import_rows_sql()}
SELECT file_name, count(*) AS data_rows FROM import_rows GROUP BY file_name
"""

IMPORT_DIAGNOSTICS_SQL = f"""
WITH {sql.STAGING_RUNS}
SELECT file_name, rec_no, coalesce(product, '') AS product,
       CASE WHEN NOT is_header AND {sql.blank('primary_barcode')} THEN 'no_barcode'
            ELSE 'unknown_item_type' END AS code
FROM runs
WHERE file_name NOT IN (SELECT file_name FROM bad_files)
  AND ((NOT is_header AND {sql.blank('primary_barcode')})
       OR (is_header AND coalesce(item_type, '') NOT IN ('1', '2', '3', '4', '5')))
"""

FILE_REPORT_SQL = f"""
WITH {sql.STAGING_RUNS},
  valid AS (SELECT * FROM runs WHERE file_name NOT IN (SELECT file_name FROM bad_files)),
  counted AS (
    SELECT file_name,
           count(*) FILTER (is_header OR NOT {sql.blank('primary_barcode')}) AS data_rows,
           count(*) FILTER (NOT is_header AND {sql.blank('primary_barcode')}) AS skipped_variants,
           count(*) FILTER (is_header AND coalesce(item_type, '') NOT IN ('1', '2', '3', '4', '5')) AS unknown_item_types
    FROM valid GROUP BY file_name)
SELECT f.file_name,
       CASE WHEN b.file_name IS NOT NULL THEN 'rejected' WHEN c.data_rows > 0 THEN 'written' ELSE 'empty' END AS status,
       coalesce(c.data_rows, 0) AS data_rows, coalesce(c.skipped_variants, 0) AS skipped_variants,
       coalesce(c.unknown_item_types, 0) AS unknown_item_types, b.first_bad_rec_no
FROM (SELECT DISTINCT file_name FROM staging_rows) f
LEFT JOIN counted c USING (file_name) LEFT JOIN bad_files b USING (file_name)
"""
