"""Joins between tickets, styles, lookups, key lists and listed styles.

Join strategy is left to Spark: adaptive execution measures each side at run
time, broadcasts a side that turns out small and otherwise sort-merge joins,
splitting skewed partitions (the catch-all style holds about a tenth of all
ticket and stock rows). The one explicit broadcast is the shipping-profile
table, and only after its row count has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuflow.functions import sql
from skuflow.functions.text import key
from skuflow.operators.filters import filter_active

# Lookup type of a UPC in the SKU lookup table.
UPC_LOOKUP_TYPE = 1

# Profile used for an item type no profile matches: tax class, weight (lb),
# width, height, depth (inches).
DEFAULT_PROFILE = {"tax_class": 0, "weight": 5, "width": 10, "height": 8, "depth": 6}

# A shipping-profile table larger than this is joined without broadcasting.
PROFILE_BROADCAST_MAX_ROWS = 10_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Check a size bound before broadcasting; reads at most max_rows + 1 rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_styles(tickets: DataFrame, styles: DataFrame) -> DataFrame:
    """Inner join of tickets to the style master on style_id.

    Adds master_style, master_description and status_finish; tickets whose
    style id has no master row drop.
    """
    master = styles.select(
        "style_id",
        F.col("style").alias("master_style"),
        F.col("description").alias("master_description"),
        "status_finish",
    )
    return tickets.join(master, "style_id", "inner")


def attach_upcs(
    tickets: DataFrame, sku_lookups: DataFrame, lookup_type: int = UPC_LOOKUP_TYPE
) -> DataFrame:
    """Left join of the SKU's codes of one lookup type, as column ``upc``.

    The type test sits on the lookup side before the join, so SKUs without
    such a code keep one row with a null upc; several codes give several rows.
    """
    codes = sku_lookups.where(F.col("typ") == F.lit(lookup_type)).select(
        "sku_id", F.col("lookup").alias("upc")
    )
    return tickets.join(codes, "sku_id", "left")


def restrict_to_keys(df: DataFrame, keys: DataFrame, column: str = "style") -> DataFrame:
    """Rows whose code is in a request's key list, tagged with request_id.

    ``keys`` has one row per (request_id, k) with k a comparison key (see
    :func:`skuflow.sources.keys.request_key_set`), so a repeated key never
    multiplies rows. Codes compare by ``key``: case and trailing spaces do not
    matter, leading spaces do.
    """
    tagged = df.withColumn("_k", key(column))
    return tagged.join(keys.withColumnRenamed("k", "_k"), "_k", "inner").drop("_k")


def exclude_listed(
    report: DataFrame,
    listed: DataFrame,
    style_col: str = "style",
    listed_col: str = "listed_style",
) -> DataFrame:
    """Rows whose style is not listed, with SQL ``NOT IN`` semantics.

    An empty listed set keeps everything. Otherwise a row stays only if its
    style is not null, matches no listed value, and the listed set holds no
    null at all (one null listed value removes every row).

    The match is a hash or sort-merge anti-join, which scales with the listed
    set; the two facts about the set (its size and whether it holds a null)
    are scalar subqueries that Spark evaluates once.
    """
    listed_value = F.col(listed_col)
    n_listed = listed.select(F.count(F.lit(1))).scalar()
    n_null = listed.select(F.count_if(listed_value.isNull())).scalar()
    listed_keys = listed.where(listed_value.isNotNull()).select(key(listed_value).alias("_lk")).distinct()
    kept = (
        report.withColumn("_lk", key(style_col))
        .join(listed_keys, "_lk", "left_anti")
        .drop("_lk")
    )
    return kept.where((n_listed == F.lit(0)) | ((n_null == F.lit(0)) & F.col(style_col).isNotNull()))


def require_active_style(report: DataFrame, styles: DataFrame) -> DataFrame:
    """Rows for which an active style has the same code and description.

    A semi-join on both keys: several matching styles never multiply rows,
    and a null code or description never matches.
    """
    active = (
        filter_active(styles)
        .select(key("style").alias("_ks"), key("description").alias("_kd"))
        .where(F.col("_ks").isNotNull() & F.col("_kd").isNotNull())
        .distinct()
    )
    tagged = report.withColumn("_ks", key("style")).withColumn("_kd", key("description"))
    return tagged.join(active, ["_ks", "_kd"], "left_semi").drop("_ks", "_kd")


def assign_shipping_profile(
    rows: DataFrame, profiles: DataFrame, item_type_col: str = "item_type", prefix: str = ""
) -> DataFrame:
    """Tax class, weight and box dimensions for each row by item type.

    Item types match as text ignoring letter case, spaces significant, so
    '01' and ' 3' match nothing and get the default profile with known=false.
    Adds ``tax_class``, ``weight``, ``width``, ``height``, ``depth`` (ints)
    and ``known``, each name preceded by ``prefix``.
    """
    prof = profiles.select(
        F.lower("item_type").alias("_pt"),
        *[F.col(c).alias(f"_p_{c}") for c in DEFAULT_PROFILE],
    )
    if has_at_most(prof, PROFILE_BROADCAST_MAX_ROWS):
        prof = F.broadcast(prof)
    joined = rows.withColumn("_pt", F.lower(F.coalesce(F.col(item_type_col), F.lit("")))).join(
        prof, "_pt", "left"
    )
    out = joined.withColumn(f"{prefix}known", F.col("_p_tax_class").isNotNull())
    for c, default in DEFAULT_PROFILE.items():
        out = out.withColumn(f"{prefix}{c}", F.coalesce(F.col(f"_p_{c}"), F.lit(default)).cast("int"))
    return out.drop("_pt", *[f"_p_{c}" for c in DEFAULT_PROFILE])


# Reference SQL (DuckDB, tables as views under their names) for the joins.
JOIN_STYLES_SQL = """
WITH t AS (SELECT DISTINCT sku_id, store_id, style_id FROM pos_tickets)
SELECT t.sku_id, t.store_id, t.style_id, s.style AS master_style,
       s.description AS master_description, s.status_finish
FROM t JOIN pos_styles s ON s.style_id = t.style_id
"""

ATTACH_UPCS_SQL = """
WITH t AS (SELECT DISTINCT sku_id, store_id FROM pos_tickets)
SELECT t.sku_id, t.store_id, l.lookup AS upc
FROM t LEFT JOIN sku_lookups l ON l.sku_id = t.sku_id AND l.typ = 1
"""

RESTRICT_TO_KEYS_SQL = f"""
WITH k AS ({sql.request_keys_of('style')}),
     t AS (SELECT DISTINCT sku_id, store_id, style FROM pos_tickets)
SELECT DISTINCT k.request_id, t.sku_id, t.store_id
FROM t JOIN k ON {sql.key('t.style')} = k.k
"""

EXCLUDE_LISTED_SQL = """
SELECT sku_id, store_id, style FROM stock_report s
WHERE (SELECT count(*) FROM listed_styles) = 0
   OR ((SELECT count(*) FROM listed_styles WHERE listed_style IS NULL) = 0
       AND s.style IS NOT NULL
       AND lower(rtrim(s.style)) NOT IN (SELECT lower(rtrim(listed_style)) FROM listed_styles))
"""

REQUIRE_ACTIVE_STYLE_SQL = """
SELECT sku_id, store_id, style, description FROM stock_report s
WHERE EXISTS (SELECT 1 FROM pos_styles p
              WHERE lower(rtrim(p.status_finish)) = 'n'
                AND lower(rtrim(p.style)) = lower(rtrim(s.style))
                AND lower(rtrim(p.description)) = lower(rtrim(s.description)))
"""

ASSIGN_SHIPPING_PROFILE_SQL = f"""
WITH {sql.STAGING_RUNS}
SELECT r.file_name, r.rec_no, coalesce(r.item_type, '') AS item_type,
       coalesce(p.tax_class, 0) AS tax_class, coalesce(p.weight, 5) AS weight,
       coalesce(p.width, 10) AS width, coalesce(p.height, 8) AS height,
       coalesce(p.depth, 6) AS depth, p.item_type IS NOT NULL AS known
FROM runs r LEFT JOIN shipping_profiles p ON lower(coalesce(r.item_type, '')) = lower(p.item_type)
WHERE r.is_header
"""
