"""Column expressions that normalize SKU attributes and format report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skuflow.functions.text import col_of, text_or_empty

# Longest barcode the staging layout carries.
BARCODE_WIDTH = 30

# Text written in place of an unknown first-received date.
UNKNOWN_DATE = "########"


def _squeeze_attribute(c: Column) -> Column:
    """Upper case with every '/' and '_' deleted: 'l/xl' -> 'LXL'."""
    return F.translate(F.upper(c), "/_", "")


def normalize_size(siz: Column | str) -> Column:
    """SKU size for the storefront; 'NA' or a missing size is 'One Size'.

    The empty string stays empty: only a null means "no size recorded".
    """
    siz = col_of(siz)
    squeezed = _squeeze_attribute(siz)
    return F.when(siz.isNull() | (F.rtrim(squeezed) == F.lit("NA")), F.lit("One Size")).otherwise(
        squeezed
    )


def normalize_color(attr1: Column | str) -> Column:
    """SKU colour for the storefront; 'NA' or a missing colour is ''."""
    attr1 = col_of(attr1)
    squeezed = _squeeze_attribute(attr1)
    return F.when(attr1.isNull() | (F.rtrim(squeezed) == F.lit("NA")), F.lit("")).otherwise(
        squeezed
    )


def normalize_barcode(code: Column | str) -> Column:
    """Barcode with trailing spaces removed, cut to 30 characters.

    Leading spaces stay; null stays null.
    """
    return F.substring(F.rtrim(col_of(code)), 1, BARCODE_WIDTH)


def quote_label(c: Column | str) -> Column:
    """Wrap a brand or vendor in literal double quotes; null gives '""'."""
    return F.concat(F.lit('"'), text_or_empty(c), F.lit('"'))


def classify_item_type(typ: Column | str, of2: Column | str) -> Column:
    """Storefront item type '1' to '5' from product type and market group.

    Rules, first match wins (letter case ignored, trailing spaces of the
    market group ignored):

    1. type contains SOCKS or INSOL -> '2' (socks and insoles, even in FOOT)
    2. market group FOOT -> '1' (shoes)
    3. type starts with BOTDEN or BOTND -> '5' (waist and length apparel)
    4. market group APPAR -> '3' (apparel)
    5. anything else, PET and nulls included -> '4'
    """
    t = F.upper(col_of(typ))
    g = F.upper(F.rtrim(col_of(of2)))
    return (
        F.when(t.contains("SOCKS") | t.contains("INSOL"), F.lit("2"))
        .when(g == F.lit("FOOT"), F.lit("1"))
        .when(t.startswith("BOTDEN") | t.startswith("BOTND"), F.lit("5"))
        .when(g == F.lit("APPAR"), F.lit("3"))
        .otherwise(F.lit("4"))
    )


def format_price(price: Column | str) -> Column:
    """Plain decimal text with two digits after the point; null stays null."""
    return col_of(price).cast("decimal(18,2)").cast("string")


def format_received_date(ts: Column | str) -> Column:
    """Calendar date as MM/dd/yyyy; an unknown date gives '########'."""
    return F.coalesce(F.date_format(col_of(ts), "MM/dd/yyyy"), F.lit(UNKNOWN_DATE))


def escape_description(description: Column | str) -> Column:
    """Double every double quote, as a CSV-ready worksheet cell needs."""
    return F.replace(col_of(description), F.lit('"'), F.lit('""'))


def style_literal(style: Column | str) -> Column:
    """A style code as a quoted list item: 00123 -> '00123',

    Quotes inside a code are not escaped; a null code reads as ''.
    """
    return F.concat(F.lit("'"), text_or_empty(style), F.lit("',"))


# Reference SQL (DuckDB, tables as views under their names): one row per
# distinct (sku_id, store_id); rows equal in those two are copies.
def _squeezed(x: str) -> str:
    return f"replace(replace(upper({x}), '/', ''), '_', '')"


NORMALIZE_SIZE_SQL = f"""
SELECT DISTINCT sku_id, store_id, siz,
       CASE WHEN siz IS NULL OR rtrim({_squeezed('siz')}) = 'NA' THEN 'One Size'
            ELSE {_squeezed('siz')} END AS size
FROM pos_tickets
"""

NORMALIZE_COLOR_SQL = f"""
SELECT DISTINCT sku_id, store_id, attr1,
       CASE WHEN attr1 IS NULL OR rtrim({_squeezed('attr1')}) = 'NA' THEN ''
            ELSE {_squeezed('attr1')} END AS color
FROM pos_tickets
"""

NORMALIZE_BARCODES_SQL = """
WITH t AS (SELECT DISTINCT sku_id, store_id, lookup FROM pos_tickets)
SELECT t.sku_id, t.store_id, coalesce(substr(rtrim(l.lookup), 1, 30), '') AS upc,
       substr(rtrim(t.lookup), 1, 30) AS primary_barcode
FROM t LEFT JOIN sku_lookups l ON l.sku_id = t.sku_id AND l.typ = 1
"""

QUOTE_LABELS_SQL = """
SELECT DISTINCT sku_id, store_id, '"' || coalesce(brand, '') || '"' AS brand_q,
       '"' || coalesce(of6, '') || '"' AS vendor_q
FROM pos_tickets
"""

ITEM_TYPE_CASE = """CASE
  WHEN upper(typ) LIKE '%SOCKS%' OR upper(typ) LIKE '%INSOL%' THEN '2'
  WHEN upper(rtrim(of2)) = 'FOOT' THEN '1'
  WHEN upper(typ) LIKE 'BOTDEN%' OR upper(typ) LIKE 'BOTND%' THEN '5'
  WHEN upper(rtrim(of2)) = 'APPAR' THEN '3'
  ELSE '4' END"""

CLASSIFY_ITEM_TYPE_SQL = f"""
SELECT DISTINCT sku_id, store_id, typ, of2, {ITEM_TYPE_CASE} AS item_type FROM pos_tickets
"""

ESCAPE_DESCRIPTION_SQL = """
SELECT DISTINCT sku_id, store_id, replace(description, '"', '""') AS description_csv FROM stock_report
"""

FORMAT_PRICE_SQL = """
SELECT DISTINCT sku_id, store_id, CAST(CAST(price AS DECIMAL(18,2)) AS VARCHAR) AS retail_price
FROM stock_report
"""

FORMAT_RECEIVED_DATE_SQL = """
SELECT DISTINCT sku_id, store_id, coalesce(strftime(first_rcvd, '%m/%d/%Y'), '########') AS first_rcvd_text
FROM stock_report
"""
