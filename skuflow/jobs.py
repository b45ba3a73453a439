"""Catalog jobs over a snapshot folder: each takes (spark, data_dir).

``data_dir`` holds the catalog tables as ``<table>.parquet`` (see
:mod:`skuflow.sources.tables`). Every job reads whole tables and returns a
DataFrame; no table is collected. The extract, publish, ordering and linkage
jobs run Spark jobs when called, others when read. Jobs that write files (staging or
import CSVs, the listed-styles set, snapshots) write below the shared folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuflow.functions import sql
from skuflow.functions.formats import (
    classify_item_type as item_type_of,
    escape_description as escape_quotes,
    format_price as price_text,
    format_received_date as date_text,
    normalize_barcode,
    normalize_color as color_of,
    normalize_size as size_of,
    quote_label,
)
from skuflow.functions.text import (
    build_search_keywords as search_keywords_of,
    build_variant_options as options_of,
    clean_product_name as clean_name_of,
    is_blank,
    parse_keywords as keywords_of,
    text_or_empty,
    tokenize_name as tokens_of,
)
from skuflow.operators import aggregates, filters, joins, ordering, quality, runs, sketches
from skuflow.operators.linkage import barcode_linked_styles as linked_styles
from skuflow.plans import audit, extract, importer, listing, publish, siblings, staging_review, storefront
from skuflow.session import fresh_dir, materialize
from skuflow.sources import import_csv
from skuflow.sources.keys import STYLE_KIND, read_key_list as key_lines, request_key_set
from skuflow.sources.staging_csv import write_staging_files
from skuflow.sources.tables import POS_RELATIONS, load_pos_snapshot as snapshot_relations, table_path, tables
from skuflow.streaming import stock_stream


def _t(spark: SparkSession, data_dir: str):
    return tables(spark, data_dir)


def _distinct_skus(df: DataFrame, *columns: str) -> DataFrame:
    """One row per (sku_id, store_id), with the given columns.

    Rows equal in both are copies, so the columns can be part of the grouping.
    That keeps Spark on a hash aggregate, where picking the first string of a
    group would sort the whole table.
    """
    return df.select("sku_id", "store_id", *columns).distinct()


# ---------------------------------------------------------------- sources


def read_key_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_lines(_t(spark, data_dir).request_keys)


def load_pos_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    readers = {name: getattr(t, name) for name in POS_RELATIONS}
    return snapshot_relations(spark, readers, fresh_dir(spark, "pos_snapshot"))


# ---------------------------------------------------------------- filters


def filter_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_store(_t(spark, data_dir).pos_tickets)


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_active(_t(spark, data_dir).pos_styles)


def exclude_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.exclude_seasons(_t(spark, data_dir).stock_report).select("sku_id", "store_id", "of1")


def exclude_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.exclude_departments(_t(spark, data_dir).stock_report).select("sku_id", "store_id", "dept")


# ---------------------------------------------------------------- joins


def join_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    tickets = _distinct_skus(t.pos_tickets, "style_id")
    return joins.join_styles(tickets, t.pos_styles).select(
        "sku_id", "store_id", "style_id", "master_style", "master_description", "status_finish"
    )


def attach_upcs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    tickets = _distinct_skus(t.pos_tickets)
    return joins.attach_upcs(tickets, t.sku_lookups).select("sku_id", "store_id", "upc")


def restrict_to_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    keys = request_key_set(t.request_keys, STYLE_KIND)
    tickets = _distinct_skus(t.pos_tickets, "style")
    return joins.restrict_to_keys(tickets, keys, "style").select("request_id", "sku_id", "store_id")


def exclude_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return joins.exclude_listed(t.stock_report, t.listed_styles).select("sku_id", "store_id", "style")


def require_active_style(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return joins.require_active_style(t.stock_report, t.pos_styles).select(
        "sku_id", "store_id", "style", "description"
    )


def assign_shipping_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    headers = runs.segment_product_runs(t.staging_rows).where(F.col("is_header"))
    keyed = headers.select("file_name", "rec_no", text_or_empty("item_type").alias("item_type"))
    return joins.assign_shipping_profile(keyed, t.shipping_profiles).select(
        "file_name", "rec_no", "item_type", "tax_class", "weight", "width", "height", "depth", "known"
    )


# ---------------------------------------------------------------- aggregates


def in_stock_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.in_stock_groups(_t(spark, data_dir).stock_report)


def distinct_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.distinct_styles(_t(spark, data_dir).pos_tickets)


def pick_style_representative(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.pick_style_representative(_t(spark, data_dir).pos_tickets)


# ---------------------------------------------------------------- staging runs


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir).staging_rows


def segment_product_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.segment_product_runs(_staging(spark, data_dir)).select(
        "file_name", "rec_no", "run_start", "is_header"
    )


def inherit_header_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.segment_product_runs(_staging(spark, data_dir), carry=("price", "item_type")).select(
        "file_name", "rec_no", "header_price", "header_item_type"
    )


def drop_unbarcoded_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.drop_unbarcoded_variants(runs.segment_product_runs(_staging(spark, data_dir))).select(
        "file_name", "rec_no", "is_header"
    )


def _headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.segment_product_runs(_staging(spark, data_dir)).where(F.col("is_header"))


def _barcoded_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = runs.segment_product_runs(_staging(spark, data_dir), carry=("price", "item_type"))
    return rows.where(~F.col("is_header") & ~is_blank("primary_barcode"))


def clean_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return _headers(spark, data_dir).select("file_name", "rec_no", clean_name_of("name").alias("clean_name"))


def tokenize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return _headers(spark, data_dir).select(
        "file_name", "rec_no", tokens_of(clean_name_of("name")).alias("tokens")
    )


def parse_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return _headers(spark, data_dir).select("file_name", "rec_no", keywords_of("search_keywords").alias("keywords"))


def build_search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return _headers(spark, data_dir).select(
        "file_name",
        "rec_no",
        search_keywords_of(
            keywords_of("search_keywords"), F.col("product"), tokens_of(clean_name_of("name"))
        ).alias("search_keywords"),
    )


def build_variant_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return _barcoded_variants(spark, data_dir).select(
        "file_name",
        "rec_no",
        options_of("color", "size", "width", "header_item_type").alias("options"),
    )


def override_variant_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _barcoded_variants(spark, data_dir).select(
        "file_name", "rec_no", importer.variant_price().alias("price")
    )


def validate_staging_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return importer.validate_staging_files(_staging(spark, data_dir))


def import_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return importer.import_diagnostics(_staging(spark, data_dir))


def import_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return importer.import_product_rows(t.staging_rows, t.shipping_profiles)


def import_variant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return importer.import_variant_rows(_staging(spark, data_dir))


def interleave_import_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return importer.interleave_import_rows(_staging(spark, data_dir))


def build_import(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return importer.build_import(t.staging_rows, t.shipping_profiles)


def write_import_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the import files of every valid staging file into a
    fresh folder; report each written file with its data row count."""
    rows = build_import(spark, data_dir)
    return import_csv.write_import_files(rows, fresh_dir(spark, "import_files"))


def import_files_with_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every staging file into a fresh folder; report per file what was
    written, skipped or rejected."""
    t = _t(spark, data_dir)
    return import_csv.import_staging_files(t.staging_rows, t.shipping_profiles, fresh_dir(spark, "import_files"))


# ---------------------------------------------------------------- ordering


def order_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = _staging(spark, data_dir).select(
        "file_name", "rec_no", "brand", "product", "color", "size", "width", "row_priority",
        "primary_barcode", "upc",
    )
    return ordering.order_staging(staging).select("file_name", "rec_no", "pos")


def order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    stock = _t(spark, data_dir).stock_report.select("sku_id", "store_id", "brand", "of1", "style")
    return ordering.order_audit(stock).select("pos", "sku_id", "store_id")


# ---------------------------------------------------------------- column operators


def _tickets(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return _distinct_skus(_t(spark, data_dir).pos_tickets, *columns)


def normalize_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tickets(spark, data_dir, "siz").select("sku_id", "store_id", "siz", size_of("siz").alias("size"))


def normalize_color(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tickets(spark, data_dir, "attr1").select("sku_id", "store_id", "attr1", color_of("attr1").alias("color"))


def normalize_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    tickets = _distinct_skus(t.pos_tickets, "lookup")
    return joins.attach_upcs(tickets, t.sku_lookups).select(
        "sku_id",
        "store_id",
        F.coalesce(normalize_barcode("upc"), F.lit("")).alias("upc"),
        normalize_barcode("lookup").alias("primary_barcode"),
    )


def quote_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tickets(spark, data_dir, "brand", "of6").select(
        "sku_id", "store_id", quote_label("brand").alias("brand_q"), quote_label("of6").alias("vendor_q")
    )


def classify_item_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tickets(spark, data_dir, "typ", "of2").select(
        "sku_id", "store_id", "typ", "of2", item_type_of("typ", "of2").alias("item_type")
    )


def _stock_skus(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return _distinct_skus(_t(spark, data_dir).stock_report, *columns)


def escape_description(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stock_skus(spark, data_dir, "description").select(
        "sku_id", "store_id", escape_quotes("description").alias("description_csv")
    )


def format_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stock_skus(spark, data_dir, "price").select("sku_id", "store_id", price_text("price").alias("retail_price"))


def format_received_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stock_skus(spark, data_dir, "first_rcvd").select(
        "sku_id", "store_id", date_text("first_rcvd").alias("first_rcvd_text")
    )


# ---------------------------------------------------------------- extract


def _eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return extract.eligible_tickets(t.pos_tickets, t.pos_styles)


def staging_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.staging_header_rows(_eligible(spark, data_dir))


def staging_variant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.staging_variant_rows(_eligible(spark, data_dir), _t(spark, data_dir).sku_lookups)


def union_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.union_staging(staging_header_rows(spark, data_dir), staging_variant_rows(spark, data_dir))


def extract_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return extract.extract_staging(t.pos_tickets, t.pos_styles, t.sku_lookups, t.request_keys)


def extract_staging_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every style request into a staging file of a fresh folder;
    report the product and variant rows of each file."""
    t = _t(spark, data_dir)
    folder = fresh_dir(spark, "staging_files")
    return extract.extract_to_files(t.pos_tickets, t.pos_styles, t.sku_lookups, t.request_keys, folder)


def find_unlisted_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return audit.find_unlisted_stock(t.stock_report, t.pos_styles, t.listed_styles)


def extract_unlisted_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the styles of the unlisted-stock worksheet into a staging file of
    a fresh folder, and return its rows."""
    t = _t(spark, data_dir)
    unlisted = audit.find_unlisted_stock(t.stock_report, t.pos_styles, t.listed_styles).select(
        F.col("product").alias("unlisted")
    )
    folder = fresh_dir(spark, "staging_files")
    return extract.extract_styles(
        t.pos_tickets, t.pos_styles, t.sku_lookups, unlisted, code_col="unlisted", folder=folder
    )


def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return publish.publish_catalog(
        t.pos_tickets, t.pos_styles, t.sku_lookups, t.request_keys, t.shipping_profiles
    )


# ---------------------------------------------------------------- listing and audit


def resolve_listed_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return listing.resolve_listed_styles(t.pos_tickets, t.pos_styles, t.request_keys)


def format_style_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.format_style_literals(resolve_listed_styles(spark, data_dir))


def register_listed_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = listing.listed_set(resolve_listed_styles(spark, data_dir))
    return listing.register_listed_styles(spark, resolved, fresh_dir(spark, "listed_styles"))


def audit_unlisted_from_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    listed = register_listed_styles(spark, data_dir)
    return audit.find_unlisted_stock(t.stock_report, t.pos_styles, listed)


def unlisted_stock_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return audit.unlisted_stock_by_store(t.stock_report, t.pos_styles, t.listed_styles)


def stale_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return listing.stale_listings(t.listed_styles, t.pos_styles, t.stock_report)


def audit_worksheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_worksheet_rows(_t(spark, data_dir).stock_report)


def audit_worksheet_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unlisted-stock worksheet as one CSV file of a fresh folder and
    return what the file holds."""
    path = f"{fresh_dir(spark, 'audit_worksheet')}/unlisted_stock.csv"
    audit.write_audit_worksheet(find_unlisted_stock(spark, data_dir), path)
    return audit.read_audit_worksheet(spark, path)


# ---------------------------------------------------------------- staging files and the storefront


def compare_staging_to_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging_review.compare_staging_to_extract(_staging(spark, data_dir), staging_variant_rows(spark, data_dir))


def complete_staging_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete every staging file, write the completed files to a fresh folder
    and return their rows."""
    completed = staging_review.complete_staging(
        _staging(spark, data_dir), staging_header_rows(spark, data_dir), staging_variant_rows(spark, data_dir)
    )
    completed = materialize(completed, "completed_staging")
    files = completed.withColumnRenamed("rec_no", "seq")
    write_staging_files(files, fresh_dir(spark, "completed_files"), group_col="file_name")
    return completed


def import_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging_review.import_conflicts(_staging(spark, data_dir))


def merge_sibling_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    return siblings.merge_sibling_styles(staging_header_rows(spark, data_dir), staging_variant_rows(spark, data_dir))


def storefront_stock_update(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return storefront.storefront_stock_update(import_variant_rows(spark, data_dir), t.pos_tickets, t.stock_report)


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return storefront.listing_coverage(t.stock_report, t.pos_styles, t.listed_styles)


# ---------------------------------------------------------------- data quality


def upc_fanout_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return quality.upc_fanout_skus(t.pos_tickets, t.sku_lookups)


def shared_upcs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.shared_upcs(_t(spark, data_dir).sku_lookups)


def style_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.style_code_collisions(_t(spark, data_dir).pos_styles)


def multi_price_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.multi_price_styles(_eligible(spark, data_dir))


def unbarcoded_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unbarcoded_skus(_eligible(spark, data_dir))


def style_request_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.style_request_misses(_t(spark, data_dir).request_keys, _eligible(spark, data_dir))


def barcode_request_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return quality.barcode_request_misses(t.request_keys, t.pos_tickets, t.pos_styles)


def approx_distinct_skus_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_skus_by_brand(_t(spark, data_dir).stock_report)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_price_quantiles(_t(spark, data_dir).stock_report)


def barcode_linked_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return linked_styles(t.pos_tickets, t.sku_lookups)


# ---------------------------------------------------------------- streaming


def stream_unlisted_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming audit over the stock report until every row has
    arrived, then return the current worksheet."""
    t = _t(spark, data_dir)
    folder = fresh_dir(spark, "unlisted_stock_stream")
    query = stock_stream.start_unlisted_stock_stream(
        spark,
        f"{table_path(data_dir, 'stock_report')}*",
        f"{folder}/totals",
        f"{folder}/checkpoint",
        available_now=True,
    )
    query.awaitTermination()
    return stock_stream.current_unlisted_stock(spark, f"{folder}/totals", t.pos_styles, t.listed_styles)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the tables registered as views under their names, stating
# what the jobs above return (where SQL can state it exactly).

CLEAN_PRODUCT_NAME_SQL = f"""
WITH {sql.STAGING_RUNS}
SELECT file_name, rec_no, {sql.clean_name('name')} AS clean_name FROM runs WHERE is_header
"""

TOKENIZE_NAME_SQL = f"""
WITH {sql.STAGING_RUNS}
SELECT file_name, rec_no, {sql.tokens(sql.clean_name('name'))} AS tokens FROM runs WHERE is_header
"""

PARSE_KEYWORDS_SQL = f"""
WITH {sql.STAGING_RUNS}
SELECT file_name, rec_no, {sql.keywords('search_keywords')} AS keywords FROM runs WHERE is_header
"""

BUILD_SEARCH_KEYWORDS_SQL = f"""
WITH {sql.STAGING_RUNS}
SELECT file_name, rec_no, {sql.search_keywords('search_keywords', 'product', 'name')} AS search_keywords
FROM runs WHERE is_header
"""

BUILD_VARIANT_OPTIONS_SQL = f"""
WITH {sql.STAGING_RUNS}
SELECT file_name, rec_no, {sql.options('color', 'size', 'width', 'header_item_type')} AS options
FROM runs WHERE NOT is_header AND NOT {sql.blank('primary_barcode')}
"""

OVERRIDE_VARIANT_PRICE_SQL = f"""
WITH {sql.STAGING_RUNS}
SELECT file_name, rec_no,
       CASE WHEN run_start IS NOT NULL AND lower(coalesce(price, '')) = lower(coalesce(header_price, ''))
            THEN '' ELSE coalesce(price, '') END AS price
FROM runs WHERE NOT is_header AND NOT {sql.blank('primary_barcode')}
"""

READ_KEY_LIST_SQL = f"""
SELECT request_id, line_no, kind, line_text FROM request_keys WHERE NOT {sql.blank('line_text')}
"""

EXTRACT_UNLISTED_STYLES_SQL = f"""
SELECT seq, {', '.join(extract.STAGING_COLUMNS)} FROM ({extract.extract_sql(
    "SELECT DISTINCT 0 AS request_id, lower(rtrim(product)) AS k FROM (" + audit.UNLISTED_STOCK_SQL
    + ") WHERE NOT " + sql.blank('product'))})
"""

AUDIT_UNLISTED_FROM_BARCODES_SQL = audit.unlisted_stock_sql(listing.REGISTER_LISTED_STYLES_SQL)

PUBLISH_CATALOG_SQL = f"""
WITH staged AS ({extract.EXTRACT_STAGING_SQL}),
staged_files AS (
  SELECT CAST(request_id AS VARCHAR) AS file_name, seq + 1 AS rec_no,
         {', '.join(f"coalesce(CAST({c} AS VARCHAR), '') AS {c}" for c in extract.STAGING_COLUMNS)}
  FROM staged),
imported AS ({importer.build_import_sql('staged_files')})
SELECT CAST(file_name AS BIGINT) AS request_id, pos, rec_no, {', '.join(importer.IMPORT_COLUMNS)}
FROM imported
"""
