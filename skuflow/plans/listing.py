"""Listing: which active styles own the barcodes already on the storefront?

Barcode requests (lists of primary barcodes) resolve to style codes; the union
over all requests becomes the listed-styles set that the unlisted-stock audit
excludes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuflow.functions import sql
from skuflow.functions.formats import style_literal
from skuflow.functions.text import key
from skuflow.operators.filters import DEFAULT_STORE, active_condition, filter_active, filter_store
from skuflow.sources.keys import BARCODE_KIND, request_key_set

# Name under which the current listed-styles set is registered.
LISTED_STYLES_VIEW = "listed_styles"


def resolve_for_keys(
    tickets: DataFrame, styles: DataFrame, keys: DataFrame, store_id: int = DEFAULT_STORE
) -> DataFrame:
    """(request_id, style) for barcode keys (request_id, k): distinct active
    style codes of the store whose ticket barcode key equals a key.

    No season filter applies. The style code comes from the style master.
    """
    barcodes = filter_store(tickets, store_id).select("style_id", key("lookup").alias("k"))
    active = filter_active(styles).select("style_id", "style")
    matched = barcodes.join(keys, "k", "inner").join(active, "style_id", "inner")
    return (
        matched.groupBy("request_id", key("style").alias("_k"))
        .agg(F.min("style").alias("style"))
        .select("request_id", "style")
    )


def resolve_listed_styles(
    tickets: DataFrame,
    styles: DataFrame,
    request_keys: DataFrame,
    store_id: int = DEFAULT_STORE,
) -> DataFrame:
    """For each barcode request, the distinct active style codes of the store
    that own one of its barcodes. Columns: request_id, style."""
    keys = request_key_set(request_keys, BARCODE_KIND)
    return resolve_for_keys(tickets, styles, keys, store_id)


def format_style_literals(resolved: DataFrame) -> DataFrame:
    """Each resolved style as a quoted list item: request_id, literal."""
    return resolved.select("request_id", style_literal("style").alias("literal"))


def listed_set(resolved: DataFrame) -> DataFrame:
    """One listed style per code over all requests: the least raw code."""
    return (
        resolved.groupBy(key("style").alias("_k"))
        .agg(F.min("style").alias("listed_style"))
        .select("listed_style")
    )


def register_listed_styles(
    spark: SparkSession, listed: DataFrame, folder: str, name: str = LISTED_STYLES_VIEW
) -> DataFrame:
    """Replace the named listed-styles set as a whole.

    The new set is written to a fresh folder first; only after that write
    succeeds does the name switch to it, in one catalog operation, so
    readers see the old set or the new one and never a mix. Earlier versions
    stay on disk untouched.
    """
    path = f"{folder.rstrip('/')}/{name}"
    version = f"{path}/v-{uuid.uuid4().hex}"
    listed.select("listed_style").write.mode("errorifexists").parquet(version)
    spark.read.parquet(version).createOrReplaceTempView(name)
    return spark.table(name)


# SQL over views named after the tables (pos_tickets, pos_styles, request_keys)
# stating what resolve_listed_styles returns.
RESOLVE_LISTED_STYLES_SQL = f"""
WITH keys AS ({sql.request_keys_of('barcode')})
SELECT k.request_id, min(s.style) AS style
FROM pos_tickets t
JOIN pos_styles s ON s.style_id = t.style_id
JOIN keys k ON lower(rtrim(t.lookup)) = k.k
WHERE t.store_id = 1 AND lower(rtrim(s.status_finish)) = 'n'
GROUP BY k.request_id, lower(rtrim(s.style))
"""

FORMAT_STYLE_LITERALS_SQL = f"""
SELECT request_id, '''' || coalesce(style, '') || ''',' AS literal FROM ({RESOLVE_LISTED_STYLES_SQL})
"""

REGISTER_LISTED_STYLES_SQL = f"""
SELECT min(style) AS listed_style FROM ({RESOLVE_LISTED_STYLES_SQL}) GROUP BY lower(rtrim(style))
"""


# Why a listed style is stale.
UNKNOWN_STYLE = "unknown_style"
INACTIVE = "inactive"
NO_STOCK = "no_stock"


def stale_listings(listed: DataFrame, styles: DataFrame, stock: DataFrame) -> DataFrame:
    """Listed styles the storefront should probably take down.

    One row per listed code (by key, non-null; the least raw value) that no
    style master row carries (``unknown_style``), that only finished styles
    carry (``inactive``), or whose active style has no positive stock summed
    over every store (``no_stock``). Columns: listed_style, reason.

    Each input is reduced to one row per code (map-side partial
    aggregation) before the two left joins, so a code held by a third of all
    stock rows costs one row in the joins.
    """
    codes = (
        listed.where(F.col("listed_style").isNotNull())
        .groupBy(key("listed_style").alias("_k"))
        .agg(F.min("listed_style").alias("listed_style"))
    )
    masters = styles.where(F.col("style").isNotNull()).groupBy(key("style").alias("_k")).agg(
        F.max(F.coalesce(active_condition(), F.lit(False))).alias("_active")
    )
    on_hand = stock.where(F.col("style").isNotNull()).groupBy(key("style").alias("_k")).agg(
        F.sum("qoh").alias("_qoh")
    )
    joined = codes.join(masters, "_k", "left").join(on_hand, "_k", "left")
    reason = (
        F.when(F.col("_active").isNull(), F.lit(UNKNOWN_STYLE))
        .when(~F.col("_active"), F.lit(INACTIVE))
        .when(F.coalesce(F.col("_qoh"), F.lit(0)) <= 0, F.lit(NO_STOCK))
    )
    return joined.select("listed_style", reason.alias("reason")).where(F.col("reason").isNotNull())


STALE_LISTINGS_SQL = """
WITH codes AS (
  SELECT lower(rtrim(listed_style)) AS k, min(listed_style) AS listed_style
  FROM listed_styles WHERE listed_style IS NOT NULL GROUP BY 1
), masters AS (
  SELECT lower(rtrim(style)) AS k, bool_or(coalesce(lower(rtrim(status_finish)) = 'n', false)) AS active
  FROM pos_styles WHERE style IS NOT NULL GROUP BY 1
), on_hand AS (
  SELECT lower(rtrim(style)) AS k, sum(qoh) AS qoh FROM stock_report WHERE style IS NOT NULL GROUP BY 1
)
SELECT c.listed_style,
       CASE WHEN m.active IS NULL THEN 'unknown_style'
            WHEN NOT m.active THEN 'inactive'
            ELSE 'no_stock' END AS reason
FROM codes c LEFT JOIN masters m ON m.k = c.k LEFT JOIN on_hand o ON o.k = c.k
WHERE m.active IS NULL OR NOT m.active OR coalesce(o.qoh, 0) <= 0
"""
