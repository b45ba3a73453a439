"""Approximate stock statistics with bounded error and bounded memory.

Both are ordinary grouped aggregations whose per-group state is a fixed-size
sketch (HyperLogLog registers, a Greenwald-Khanna quantile summary), merged
map-side, so a brand or market group holding a third of all rows costs the
same memory per task as a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuflow.functions.text import key

# Binary logarithm of the distinct-count sketch's registers. 2**14 of them give
# a standard error below 1%, so estimates stay well inside a 5% error bound.
DISTINCT_LOG_REGISTERS = 14

# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_skus_by_brand(stock: DataFrame, log_registers: int = DISTINCT_LOG_REGISTERS) -> DataFrame:
    """Estimated number of distinct SKUs with positive stock per brand (by
    key, null its own group): brand, sku_estimate.

    Each spelling of a brand gets a sketch of its own; the few sketches are
    then merged per key, next to the least spelling.
    """
    by_spelling = (
        stock.where(F.col("qoh") > 0)
        .groupBy("brand")
        .agg(F.hll_sketch_agg("sku_id", log_registers).alias("_sketch"))
    )
    return (
        by_spelling.groupBy(key("brand").alias("_k"))
        .agg(
            F.min("brand").alias("brand"),
            F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias("sku_estimate"),
        )
        .select("brand", "sku_estimate")
    )


def approx_price_quantiles(stock: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th-percentile price per market group (by key, null its own
    group), every row counting: of2, n, p50, p90. The quantiles are prices
    that occur in the group."""
    priced = stock.where(F.col("price").isNotNull())
    return (
        priced.groupBy(key("of2").alias("_k"))
        .agg(
            F.min("of2").alias("of2"),
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "of2",
            "n",
            F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        )
    )
