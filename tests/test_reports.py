"""Sketches within their stated error, components against a brute-force
union-find, and positions against a plain Python sort."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skuflow.operators.linkage import barcode_linked_styles
from skuflow.operators.ordering import number_rows
from skuflow.operators.sketches import approx_distinct_skus_by_brand, approx_price_quantiles
from skuflow.sources.tables import read_table


def _key(x):
    return None if x is None else x.rstrip(" ").lower()


def test_distinct_sku_estimates_within_five_percent(spark, sf001):
    stock = read_table(spark, sf001, "stock_report")
    exact = defaultdict(set)
    for r in stock.where("qoh > 0").select("brand", "sku_id").collect():
        exact[_key(r.brand)].add(r.sku_id)
    got = {_key(r.brand): r.sku_estimate for r in approx_distinct_skus_by_brand(stock).collect()}
    assert set(got) == set(exact)
    for k, skus in exact.items():
        assert abs(got[k] - len(skus)) <= 0.05 * len(skus), k


def test_price_quantiles_within_rank_error(spark, sf001):
    stock = read_table(spark, sf001, "stock_report")
    prices = defaultdict(list)
    for r in stock.where("price IS NOT NULL").select("of2", "price").collect():
        prices[_key(r.of2)].append(r.price)
    got = {_key(r.of2): r for r in approx_price_quantiles(stock).collect()}
    assert set(got) == set(prices)
    for k, ps in prices.items():
        ps.sort()
        n = len(ps)
        assert got[k].n == n
        for q, value in ((0.5, got[k].p50), (0.9, got[k].p90)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, p in enumerate(ps) if p == value]
            assert ranks, (k, q, value)
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1, (k, q)


def brute_force_components(tickets, lookups):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    sku_styles = defaultdict(set)
    for sku, style in tickets:
        sku_styles[sku].add(style)
    code_styles = defaultdict(set)
    for sku, code in lookups:
        for style in sku_styles.get(sku, ()):
            code_styles[code].add(style)
    for styles in code_styles.values():
        styles = sorted(styles)
        for s in styles[1:]:
            parent[find(s)] = find(styles[0])
    members = defaultdict(list)
    for s in {s for styles in code_styles.values() for s in styles}:
        members[find(s)].append(s)
    return {s: min(group) for group in members.values() if len(group) > 1 for s in group}


def test_linked_styles_match_union_find(spark):
    rng = random.Random(7)
    tickets, codes = [], []
    for sku in range(400):
        style = rng.randrange(120)
        barcode = f"B{rng.randrange(300)}" if rng.random() < 0.9 else None
        tickets.append((style, sku, barcode))
        if barcode:
            codes.append((sku, barcode.lower()))
    lookups = []
    for _ in range(300):
        sku = rng.randrange(450)
        upc = f"u{rng.randrange(250)} "
        lookups.append((sku, 1, upc))
        if sku < 400:
            codes.append((sku, upc.rstrip().lower()))
    lookups.append((3, 2, "B1"))
    tdf = spark.createDataFrame(tickets, "style_id long, sku_id long, lookup string")
    ldf = spark.createDataFrame(lookups, "sku_id long, typ int, lookup string")
    got = {r.style_id: r.component_id for r in barcode_linked_styles(tdf, ldf).collect()}
    expected = brute_force_components([(sku, style) for style, sku, _ in tickets], codes)
    assert got == expected


@pytest.mark.parametrize("partitions", [None, 1, 3, 8])
def test_number_rows_matches_python_sort(spark, partitions):
    rng = random.Random(partitions or 0)
    rows = [(rng.randrange(4), rng.choice(["b", "A", "a ", None]), rng.randrange(50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, t string, v int, id int")
    order = [F.lower(F.rtrim("t")).asc_nulls_first(), F.col("v").asc(), F.col("id").asc()]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    # Many small range partitions, which adaptive execution merges.
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        numbered = number_rows(df, order, group_cols=("g",), num_partitions=partitions)
        got = {r.id: r.pos for r in numbered.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    expected = {}
    by_group = defaultdict(list)
    for g, t, v, i in rows:
        by_group[g].append(((t is not None, _key(t) or ""), v, i))
    for items in by_group.values():
        for pos, (_, _, i) in enumerate(sorted(items), start=1):
            expected[i] = pos
    assert got == expected


def test_copies_spread_over_ranges(spark):
    # One row repeated 3,000 times next to 1,000 distinct rows.
    rows = [(1, "hot")] * 3000 + [(i, f"r{i}") for i in range(2, 1002)]
    df = spark.createDataFrame(rows, "k int, v string")
    numbered = number_rows(df, [F.col("k").asc()], num_partitions=6, split_copies=True)
    got = numbered.collect()
    assert sorted(r.pos for r in got) == list(range(1, 4001))
    assert {r.pos for r in got if r.k == 1} == set(range(1, 3001))
    assert numbered.columns == ["k", "v", "pos"]
