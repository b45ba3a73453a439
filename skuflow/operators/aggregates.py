"""Grouping operators. All of them aggregate partially before the shuffle, so a
hot key (the catch-all style, a dominant brand) is reduced map-side instead of
landing whole on one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuflow.functions.text import key

# The descriptive attributes the stock audit groups by; strings compare by
# key() and the least raw value of each group is reported.
STOCK_GROUP_TEXT = ("of2", "dept", "typ", "subtyp_1", "brand", "style", "description", "of1")
STOCK_GROUP_EXACT = ("price", "first_rcvd")


def raw_stock_totals(report: DataFrame) -> DataFrame:
    """Summed quantity per distinct raw combination of the ten attributes.

    A hash aggregation with a fixed-width sum, partially aggregated before
    the shuffle: repeated rows (the catch-all style's many rows share few
    prices and receipt dates) fold map-side. Every audit filter depends only
    on these attributes, so filters and joins can run on the totals instead
    of on every stock row. Column ``_q`` is the sum (null when every
    quantity is null).
    """
    return report.groupBy(*STOCK_GROUP_TEXT, *STOCK_GROUP_EXACT).agg(F.sum("qoh").alias("_q"))


def in_stock_groups_from_totals(totals: DataFrame, quantity: str | None = None) -> DataFrame:
    """Stock groups with positive total, from :func:`raw_stock_totals` rows:
    grouped by key() of the strings plus price and first receipt, strings
    reported as the least raw value of the group. ``quantity`` names a column
    for the total, which is left out otherwise."""
    keys = [key(c).alias(f"_k_{c}") for c in STOCK_GROUP_TEXT] + list(STOCK_GROUP_EXACT)
    agg = totals.groupBy(*keys).agg(
        *[F.min(c).alias(c) for c in STOCK_GROUP_TEXT],
        F.sum("_q").alias("_qoh"),
    )
    return agg.where(F.col("_qoh") > 0).select(
        "of2", "dept", "typ", "subtyp_1", "brand", "style", "description", "price", "of1", "first_rcvd",
        *([F.col("_qoh").alias(quantity)] if quantity else []),
    )


def in_stock_groups(report: DataFrame) -> DataFrame:
    """Groups of stock rows with positive summed quantity on hand.

    Groups are the key() of eight descriptive strings plus price and first
    receipt as they are; null is a group value of its own. Negative
    quantities offset positive ones and null quantities are ignored; a group
    whose sum is not above zero (or has no quantity at all) drops. Columns:
    the ten attributes, strings as the least raw value of the group.

    Two aggregation levels: first by the raw values (a hash aggregation that
    folds repeated rows map-side), then by key() to pick the least raw
    strings over the much smaller result.
    """
    return in_stock_groups_from_totals(raw_stock_totals(report))


def distinct_styles(df: DataFrame, style_col: str = "style") -> DataFrame:
    """One row per style code (by key), the least raw code of each group.

    The least of a string needs a sort-based aggregate, so it runs over the
    distinct raw codes only.
    """
    return (
        df.where(F.col(style_col).isNotNull())
        .select(style_col)
        .distinct()
        .groupBy(key(style_col).alias("_k"))
        .agg(F.min(style_col).alias("style"))
        .select("style")
    )


def pick_style_representative(
    df: DataFrame,
    group_cols: tuple[str, ...] = (),
    carry: tuple[str, ...] = ("style", "sku_id", "store_id", "description", "price"),
) -> DataFrame:
    """The first row per style code: least key(description), then price, sku_id, store_id.

    Nulls sort first. Written as a min over a struct whose leading fields are
    the ordering keys, so it is an ordinary partial aggregation rather than a
    window: rows of one huge style are reduced map-side. ``carry`` names the
    columns returned (besides ``group_cols``).
    """
    order = F.struct(
        key("description").alias("o1"),
        F.col("price").alias("o2"),
        F.col("sku_id").alias("o3"),
        F.col("store_id").alias("o4"),
        *[F.col(c).alias(f"c_{c}") for c in carry],
    )
    best = (
        df.where(F.col("style").isNotNull())
        .groupBy(*group_cols, key("style").alias("_k"))
        .agg(F.min(order).alias("_best"))
    )
    return best.select(*group_cols, *[F.col(f"_best.c_{c}").alias(c) for c in carry])


# Reference SQL (DuckDB, tables as views under their names) for the aggregates.
IN_STOCK_GROUPS_SQL = """
SELECT min(of2) AS of2, min(dept) AS dept, min(typ) AS typ, min(subtyp_1) AS subtyp_1,
       min(brand) AS brand, min(style) AS style, min(description) AS description,
       price, min(of1) AS of1, first_rcvd
FROM stock_report
GROUP BY lower(rtrim(of2)), lower(rtrim(dept)), lower(rtrim(typ)), lower(rtrim(subtyp_1)),
         lower(rtrim(brand)), lower(rtrim(style)), lower(rtrim(description)), lower(rtrim(of1)),
         price, first_rcvd
HAVING sum(qoh) > 0
"""

DISTINCT_STYLES_SQL = """
SELECT min(style) AS style FROM pos_tickets WHERE style IS NOT NULL GROUP BY lower(rtrim(style))
"""

PICK_STYLE_REPRESENTATIVE_SQL = """
SELECT style, sku_id, store_id, description, price FROM (
  SELECT *, row_number() OVER (
           PARTITION BY lower(rtrim(style))
           ORDER BY lower(rtrim(description)) NULLS FIRST, price NULLS FIRST,
                    sku_id NULLS FIRST, store_id NULLS FIRST) AS rn
  FROM pos_tickets WHERE style IS NOT NULL)
WHERE rn = 1
"""
