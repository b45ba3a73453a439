"""Data-quality reports on the point-of-sale data and the submitted key lists.

Each report points at rows that would make an extract or import surprising:
UPCs that repeat variant rows or cannot tell SKUs apart, style codes shared by
several style ids, styles whose variants override the product price, SKUs the
import will skip, and requested keys nothing answers. All are grouped
aggregations with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuflow.functions import sql
from skuflow.functions.text import is_blank, key
from skuflow.operators.filters import DEFAULT_STORE, active_condition, filter_active, filter_store
from skuflow.operators.joins import UPC_LOOKUP_TYPE
from skuflow.sources.keys import BARCODE_KIND, STYLE_KIND, read_key_list


def upc_fanout_skus(tickets: DataFrame, sku_lookups: DataFrame) -> DataFrame:
    """SKUs with two or more distinct UPCs (by key): sku_id, upc_count.

    Only SKUs present in the tickets count; the extract repeats their variant
    rows once per UPC.
    """
    skus = tickets.select("sku_id").distinct()
    upcs = sku_lookups.where((F.col("typ") == F.lit(UPC_LOOKUP_TYPE)) & F.col("lookup").isNotNull())
    return (
        upcs.join(skus, "sku_id", "left_semi")
        .groupBy("sku_id")
        .agg(F.countDistinct(key("lookup")).alias("upc_count"))
        .where(F.col("upc_count") >= 2)
    )


def shared_upcs(sku_lookups: DataFrame) -> DataFrame:
    """UPC codes (by key) held by two or more SKUs: upc, sku_count."""
    upcs = sku_lookups.where((F.col("typ") == F.lit(UPC_LOOKUP_TYPE)) & ~is_blank("lookup"))
    return (
        upcs.groupBy(key("lookup").alias("_k"))
        .agg(F.min("lookup").alias("upc"), F.countDistinct("sku_id").alias("sku_count"))
        .where(F.col("sku_count") >= 2)
        .select("upc", "sku_count")
    )


def style_code_collisions(styles: DataFrame) -> DataFrame:
    """Style codes (by key) carried by two or more style ids:
    style, style_count, active_count."""
    return (
        styles.where(F.col("style").isNotNull())
        .groupBy(key("style").alias("_k"))
        .agg(
            F.min("style").alias("style"),
            F.countDistinct("style_id").alias("style_count"),
            F.countDistinct(F.when(active_condition(), F.col("style_id"))).alias("active_count"),
        )
        .where(F.col("style_count") >= 2)
        .select("style", "style_count", "active_count")
    )


def multi_price_styles(eligible: DataFrame) -> DataFrame:
    """Extractable styles whose SKUs carry two or more distinct prices:
    style, price_count, min_price, max_price."""
    return (
        eligible.where(F.col("style").isNotNull())
        .groupBy(key("style").alias("_k"))
        .agg(
            F.min("style").alias("style"),
            F.countDistinct("price").alias("price_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("price_count") >= 2)
        .select("style", "price_count", "min_price", "max_price")
    )


def unbarcoded_skus(eligible: DataFrame) -> DataFrame:
    """Extractable SKUs without a primary barcode: sku_id, style (the least
    style if a SKU carries two)."""
    return (
        eligible.where(is_blank("lookup"))
        .groupBy("sku_id")
        .agg(F.min("style").alias("style"))
    )


def _requested(request_keys: DataFrame, kind: str) -> DataFrame:
    """Distinct keys per request with the least raw line and its line count."""
    return (
        read_key_list(request_keys)
        .where(F.col("kind") == F.lit(kind))
        .groupBy("request_id", key("line_text").alias("_k"))
        .agg(F.min("line_text").alias("line_text"), F.count(F.lit(1)).alias("lines"))
    )


def style_request_misses(request_keys: DataFrame, eligible: DataFrame) -> DataFrame:
    """Style keys no extractable ticket row answers: request_id, line_text, lines."""
    served = eligible.select(key("style").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return (
        _requested(request_keys, STYLE_KIND)
        .join(served, "_k", "left_anti")
        .select("request_id", "line_text", "lines")
    )


def barcode_request_misses(
    request_keys: DataFrame, tickets: DataFrame, styles: DataFrame, store_id: int = DEFAULT_STORE
) -> DataFrame:
    """Barcode keys that resolve to no active style of the store:
    request_id, line_text, lines."""
    active_ids = filter_active(styles).select("style_id")
    served = (
        filter_store(tickets, store_id)
        .join(active_ids, "style_id", "left_semi")
        .select(key("lookup").alias("_k"))
        .where(F.col("_k").isNotNull())
        .distinct()
    )
    return (
        _requested(request_keys, BARCODE_KIND)
        .join(served, "_k", "left_anti")
        .select("request_id", "line_text", "lines")
    )


# Reference SQL (DuckDB, tables as views under their names) for the reports.
UPC_FANOUT_SKUS_SQL = """
SELECT sku_id, count(DISTINCT lower(rtrim(lookup))) AS upc_count
FROM sku_lookups
WHERE typ = 1 AND lookup IS NOT NULL AND sku_id IN (SELECT sku_id FROM pos_tickets)
GROUP BY sku_id HAVING count(DISTINCT lower(rtrim(lookup))) >= 2
"""

SHARED_UPCS_SQL = f"""
SELECT min(lookup) AS upc, count(DISTINCT sku_id) AS sku_count
FROM sku_lookups WHERE typ = 1 AND NOT {sql.blank('lookup')}
GROUP BY lower(rtrim(lookup)) HAVING count(DISTINCT sku_id) >= 2
"""

STYLE_CODE_COLLISIONS_SQL = """
SELECT min(style) AS style, count(DISTINCT style_id) AS style_count,
       count(DISTINCT CASE WHEN lower(rtrim(status_finish)) = 'n' THEN style_id END) AS active_count
FROM pos_styles WHERE style IS NOT NULL
GROUP BY lower(rtrim(style)) HAVING count(DISTINCT style_id) >= 2
"""

MULTI_PRICE_STYLES_SQL = f"""
WITH e AS ({sql.ELIGIBLE_TICKETS})
SELECT min(style) AS style, count(DISTINCT price) AS price_count,
       min(price) AS min_price, max(price) AS max_price
FROM e WHERE style IS NOT NULL
GROUP BY lower(rtrim(style)) HAVING count(DISTINCT price) >= 2
"""

UNBARCODED_SKUS_SQL = f"""
WITH e AS ({sql.ELIGIBLE_TICKETS})
SELECT sku_id, min(style) AS style FROM e WHERE {sql.blank('lookup')} GROUP BY sku_id
"""


def _requested_sql(kind: str) -> str:
    return f"""
  SELECT request_id, {sql.key('line_text')} AS k, min(line_text) AS line_text, count(*) AS lines
  FROM request_keys WHERE kind = '{kind}' AND NOT {sql.blank('line_text')}
  GROUP BY request_id, {sql.key('line_text')}"""


STYLE_REQUEST_MISSES_SQL = f"""
WITH e AS ({sql.ELIGIBLE_TICKETS}), r AS ({_requested_sql('style')})
SELECT request_id, line_text, lines FROM r
WHERE r.k NOT IN (SELECT {sql.key('style')} FROM e WHERE style IS NOT NULL)
"""

BARCODE_REQUEST_MISSES_SQL = f"""
WITH r AS ({_requested_sql('barcode')})
SELECT request_id, line_text, lines FROM r
WHERE NOT EXISTS (
  SELECT 1 FROM pos_tickets t JOIN pos_styles s ON s.style_id = t.style_id
  WHERE t.store_id = 1 AND {sql.active('s.status_finish')} AND {sql.key('t.lookup')} = r.k)
"""
