"""The storefront next to the stores: what is listed, and what the listed is worth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuflow.functions import sql
from skuflow.functions.text import key
from skuflow.operators.aggregates import in_stock_groups_from_totals, raw_stock_totals
from skuflow.operators.filters import DEFAULT_STORE, department_condition, filter_store, season_condition
from skuflow.operators.joins import require_active_style
from skuflow.plans.importer import import_rows_sql


def storefront_stock_update(imported: DataFrame, tickets: DataFrame, stock: DataFrame) -> DataFrame:
    """Current stock and price of every variant SKU in the import rows ``imported``.

    A SKU is a primary barcode; the tickets of all stores tell which stock belongs
    to it. Stock is summed over all stores, each SKU and store once; the price is
    the least one in store 1. SKUs without tickets stay, with no stock and no
    price. Columns: sku (least raw value per key()), current_stock, price.
    """
    skus = imported.groupBy(key("sku").alias("_k")).agg(F.min("sku").alias("sku"))
    owned = tickets.select(key("lookup").alias("_k"), "sku_id").distinct()
    by_store = stock.groupBy("sku_id", "store_id").agg(F.max("qoh").alias("qoh"))
    on_hand = owned.join(by_store.groupBy("sku_id").agg(F.sum("qoh").alias("qoh")), "sku_id")
    prices = filter_store(tickets, DEFAULT_STORE).groupBy(key("lookup").alias("_k")).agg(F.min("price").alias("price"))
    joined = skus.join(on_hand.groupBy("_k").agg(F.sum("qoh").alias("qoh")), "_k", "left").join(prices, "_k", "left")
    return joined.select("sku", F.coalesce("qoh", F.lit(0)).cast("long").alias("current_stock"), "price")


def listing_coverage(stock: DataFrame, styles: DataFrame, listed: DataFrame) -> DataFrame:
    """How much of the in-stock range is listed: in total, per market group and per department.

    Groups of stock are those of the unlisted-stock audit, listed styles included.
    Columns: level ('all', 'mkt_group', 'dept'), mkt_group, dept, styles,
    listed_styles, unlisted_units and unlisted_value. A style counts once per row.
    """
    kept = require_active_style(
        raw_stock_totals(stock.where(season_condition() & department_condition())), styles
    )
    groups = in_stock_groups_from_totals(kept, quantity="units")
    value = (F.coalesce("price", F.lit(0)) * F.col("units")).cast("decimal(38,2)")
    by_style = groups.groupBy(key("of2").alias("_g"), key("dept").alias("_d"), key("style").alias("_s")).agg(
        F.min("of2").alias("of2"), F.min("dept").alias("dept"), F.sum("units").alias("units"), F.sum(value).alias("value")
    )
    online = listed.select(key("listed_style").alias("_s")).where(F.col("_s").isNotNull()).distinct()
    marked = by_style.join(online.withColumn("_online", F.lit(True)), "_s", "left")
    unlisted = F.col("_online").isNull()
    covered = marked.rollup("_g", "_d").agg(
        F.grouping_id().alias("_level"),
        F.min("of2").alias("of2"),
        F.min("dept").alias("dept"),
        F.count_distinct("_s").alias("styles"),
        F.count_distinct(F.when(~unlisted, F.col("_s"))).alias("listed_styles"),
        F.sum(F.when(unlisted, F.col("units")).otherwise(0)).alias("unlisted_units"),
        F.sum(F.when(unlisted, F.col("value")).otherwise(0)).cast("decimal(38,2)").alias("unlisted_value"),
    )
    return covered.select(
        F.when(F.col("_level") == 0, "dept").when(F.col("_level") == 1, "mkt_group").otherwise("all").alias("level"),
        F.when(F.col("_level") < 2, F.col("of2")).alias("mkt_group"),
        F.when(F.col("_level") == 0, F.col("dept")).alias("dept"),
        "styles",
        "listed_styles",
        "unlisted_units",
        "unlisted_value",
    )


# Reference SQL (DuckDB, tables as views under their names).
STOREFRONT_STOCK_UPDATE_SQL = f"""
WITH {import_rows_sql()},
  v AS (SELECT {sql.key('sku')} AS k, min(sku) AS sku FROM import_rows WHERE item = 'Variant' GROUP BY 1),
  owned AS (SELECT DISTINCT {sql.key('lookup')} AS k, sku_id FROM pos_tickets),
  stock AS (SELECT DISTINCT sku_id, store_id, qoh FROM stock_report)
SELECT v.sku,
       CAST(coalesce((SELECT sum(s.qoh) FROM owned o JOIN stock s USING (sku_id) WHERE o.k = v.k), 0) AS BIGINT) AS current_stock,
       (SELECT min(t.price) FROM pos_tickets t WHERE t.store_id = 1 AND {sql.key('t.lookup')} = v.k) AS price
FROM v
"""

_KEYED = ", ".join(sql.key(c) for c in ("of2", "dept", "typ", "subtyp_1", "brand", "style", "description", "of1"))

LISTING_COVERAGE_SQL = f"""
WITH kept AS (
  SELECT * FROM stock_report s
  WHERE {sql.season_ok('of1')} AND dept IS NOT NULL AND lower(dept) NOT LIKE '%impulse%'
    AND EXISTS (SELECT 1 FROM pos_styles p WHERE {sql.active('p.status_finish')}
                AND {sql.key('p.style')} = {sql.key('s.style')} AND {sql.key('p.description')} = {sql.key('s.description')})
), g AS (
  SELECT min(of2) AS of2, min(dept) AS dept, {sql.key('min(style)')} AS s, sum(qoh) AS units,
         sum(qoh) * coalesce(price, 0) AS value
  FROM kept GROUP BY {_KEYED}, price, first_rcvd HAVING sum(qoh) > 0
), m AS (
  SELECT *, s IN (SELECT {sql.key('listed_style')} FROM listed_styles WHERE listed_style IS NOT NULL) AS online FROM g
), c AS (
  SELECT 'all' AS level, NULL AS mkt_group, NULL AS dept, * EXCLUDE (of2, dept) FROM m
  UNION ALL BY NAME
  SELECT 'mkt_group' AS level, min(of2) OVER (PARTITION BY {sql.key('of2')}) AS mkt_group, NULL AS dept,
         * EXCLUDE (of2, dept) FROM m
  UNION ALL BY NAME
  SELECT 'dept' AS level, min(of2) OVER w AS mkt_group, min(dept) OVER w AS dept, * EXCLUDE (of2, dept) FROM m
  WINDOW w AS (PARTITION BY {sql.key('of2')}, {sql.key('dept')})
)
SELECT level, mkt_group, dept, count(DISTINCT s) AS styles, count(DISTINCT s) FILTER (online) AS listed_styles,
       CAST(coalesce(sum(units) FILTER (NOT online), 0) AS BIGINT) AS unlisted_units,
       CAST(coalesce(sum(value) FILTER (NOT online), 0) AS DECIMAL(38,2)) AS unlisted_value
FROM c GROUP BY level, mkt_group, dept
"""
