"""Styles linked through shared barcodes, as connected components.

Two style ids are linked when SKUs of each share a code (a ticket's primary
barcode or a UPC). Links are never expanded into style pairs: every style that
carries a code is linked to the least style that does, which connects the same
styles with one edge per style and code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuflow.functions import sql
from skuflow.functions.text import is_blank, key
from skuflow.operators.components import connected_components
from skuflow.operators.joins import UPC_LOOKUP_TYPE

def sku_codes(tickets: DataFrame, sku_lookups: DataFrame) -> DataFrame:
    """Distinct (sku_id, code): ticket barcodes and UPCs by key, blanks ignored."""
    barcodes = tickets.where(~is_blank("lookup")).select("sku_id", key("lookup").alias("code"))
    upcs = sku_lookups.where(
        (F.col("typ") == F.lit(UPC_LOOKUP_TYPE)) & ~is_blank("lookup")
    ).select("sku_id", key("lookup").alias("code"))
    return barcodes.unionByName(upcs).distinct()


def style_code_edges(tickets: DataFrame, sku_lookups: DataFrame) -> DataFrame:
    """Distinct (code, style_id) for codes shared by two or more style ids.

    An SKU's style ids come from the tickets; SKUs absent there are ignored.
    """
    sku_style = tickets.select("sku_id", "style_id").distinct()
    edges = sku_codes(tickets, sku_lookups).join(sku_style, "sku_id").select("code", "style_id").distinct()
    shared = (
        edges.groupBy("code")
        .agg(F.countDistinct("style_id").alias("_n"))
        .where(F.col("_n") >= 2)
        .select("code")
    )
    return edges.join(shared, "code", "left_semi")


def barcode_linked_styles(tickets: DataFrame, sku_lookups: DataFrame) -> DataFrame:
    """Style ids in components of two or more, with the least style id of
    their component: style_id, component_id."""
    carried = style_code_edges(tickets, sku_lookups)
    least = carried.groupBy("code").agg(F.min("style_id").alias("dst"))
    edges = carried.join(least, "code").select(F.col("style_id").alias("src"), "dst")
    return connected_components(edges).select(
        F.col("node").alias("style_id"), F.col("component").alias("component_id")
    )


# Reference SQL (DuckDB, tables as views under their names): components by
# recursive reachability over shared codes; practical for test-sized data.
BARCODE_LINKED_STYLES_SQL = f"""
WITH RECURSIVE
codes AS (
  SELECT DISTINCT sku_id, {sql.key('lookup')} AS code FROM pos_tickets WHERE NOT {sql.blank('lookup')}
  UNION
  SELECT DISTINCT sku_id, {sql.key('lookup')} FROM sku_lookups WHERE typ = 1 AND NOT {sql.blank('lookup')}
),
pairs AS (
  SELECT DISTINCT c.code, t.style_id FROM codes c JOIN (SELECT DISTINCT sku_id, style_id FROM pos_tickets) t
    ON t.sku_id = c.sku_id
),
edges AS (
  SELECT * FROM pairs WHERE code IN (SELECT code FROM pairs GROUP BY code HAVING count(DISTINCT style_id) >= 2)
),
reach(style_id, other) AS (
  SELECT DISTINCT style_id, style_id FROM edges
  UNION
  SELECT e2.style_id, r.other
  FROM reach r JOIN edges e1 ON e1.style_id = r.style_id JOIN edges e2 ON e2.code = e1.code
)
SELECT style_id, min(other) AS component_id FROM reach GROUP BY style_id
"""
