"""Hand-traced cases for the catalog rules, on small rows the tests build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skuflow.functions import formats, text
from skuflow.operators import aggregates, filters, joins
from skuflow.plans.importer import build_import, import_diagnostics, validate_staging_files
from skuflow.plans.listing import stale_listings

STAGING_SCHEMA = (
    "file_name string, rec_no long, product string, search_keywords string, name string, "
    "price string, item_type string, upc string, primary_barcode string, size string, width string, "
    "color string"
)
PROFILES = [
    ("1", "shoe", 1, 5, 15, 10, 5),
    ("2", "sock or insole", 1, 1, 5, 3, 1),
    ("3", "apparel", 1, 2, 15, 13, 3),
    ("4", "other", 0, 5, 10, 8, 6),
    ("5", "waist and length apparel", 1, 2, 15, 13, 3),
]
PROFILE_SCHEMA = "item_type string, label string, tax_class int, weight int, width int, height int, depth int"


def column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_worked_import_example(spark):
    rows = [
        ("f.csv", 2, "J100", "denim, work,,denim", "Acme Work Jean - Blue/Black", "50.00", "5", "", "", "", "", ""),
        ("f.csv", 3, "J100", "", "", "50.00", "", "000111", "9001", "32", "30", "BLUE"),
        ("f.csv", 4, "j100", "", "", "50.0", "", "", "9002", "34", "", ""),
        ("f.csv", 5, "J100", "", "", "50.00", "", "000113", "", "36", "30", ""),
        ("f.csv", 6, "007", "", 'Salt & Pepper TSHIRT 8"', "9.99", "9", "", "", "", "", ""),
        ("f.csv", 7, "007", "", "", "9.99", "", "000114", "9003", "M", "WIDE", ""),
    ]
    staging = spark.createDataFrame(rows, STAGING_SCHEMA)
    profiles = spark.createDataFrame(PROFILES, PROFILE_SCHEMA)
    out = {r.rec_no: r for r in build_import(staging, profiles).collect()}
    assert sorted(out) == [2, 3, 4, 6, 7]
    assert [out[k].pos for k in (2, 3, 4, 6, 7)] == [1, 2, 3, 4, 5]
    p = out[2]
    assert (p.item, p.sku, p.price, p.upc_ean) == ("Product", "J100", "50.00", "")
    assert p.search_keywords == "denim, work, J100, Acme, Work, Jean, Blue, Black"
    assert (p.tax_class, p.weight, p.width, p.height, p.depth) == ("1", "2", "15", "13", "3")
    assert p.name == "Acme Work Jean - Blue/Black"
    v = out[3]
    assert (v.item, v.sku, v.price, v.upc_ean) == ("Variant", "9001", "", "000111")
    assert v.options == (
        "Type=Rectangle|Name=Color|Value=BLUE"
        "Type=Rectangle|Name=Waist|Value=32"
        "Type=Rectangle|Name=Length|Value=30"
    )
    assert (out[4].price, out[4].options) == ("50.0", "Type=Rectangle|Name=Waist|Value=34")
    q = out[6]
    assert q.search_keywords == '007, Salt, Pepper, T-Shirt, 8"'
    assert (q.tax_class, q.weight, q.width, q.height, q.depth) == ("0", "5", "10", "8", "6")
    assert out[7].options == "Type=Rectangle|Name=Size|Value=MType=Rectangle|Name=Width|Value=WIDE"
    assert out[7].price == ""
    diags = {(r.rec_no, r.code) for r in import_diagnostics(staging).collect()}
    assert diags == {(5, "no_barcode"), (6, "unknown_item_type")}


def test_orphan_file_gives_no_rows_and_is_reported(spark):
    rows = [
        ("good.csv", 2, "A", "", "A name", "1", "1", "", "", "", "", ""),
        ("bad.csv", 2, "B", "", "B name", "1", "1", "", "", "", "", ""),
        ("bad.csv", 3, "C", "", "", "1", "", "", "555", "", "", ""),
    ]
    staging = spark.createDataFrame(rows, STAGING_SCHEMA)
    profiles = spark.createDataFrame(PROFILES, PROFILE_SCHEMA)
    assert {r.file_name for r in build_import(staging, profiles).collect()} == {"good.csv"}
    assert [tuple(r) for r in validate_staging_files(staging).collect()] == [("bad.csv", 3)]


def test_keywords_example(spark):
    df = spark.createDataFrame([("X1", "T-Shirt A&B x1 X1", None)], "p string, n string, k string")
    got = df.select(
        text.build_search_keywords(
            text.parse_keywords("k"), F.col("p"), text.tokenize_name(text.clean_product_name("n"))
        ).alias("kw")
    ).first()
    assert got.kw == "X1, T, Shirt, AB, x1"


def test_parse_keywords_keeps_case_variants_and_order(spark):
    assert column(spark, ["Work, work,, Work , denim ", "  ", None], text.parse_keywords) == [
        ["Work", "work", "denim"],
        [],
        [],
    ]


def test_clean_name_strips_no_break_space(spark):
    name = "\u00a0 Cup/Lid: 8\" & more \u00a0"
    assert column(spark, [name, None], text.clean_product_name) == ['Cup Lid  8"  more', ""]


def test_normalize_size_and_color(spark):
    assert column(spark, ["n/a", None, "", "l/xl", "2_x", "1/2", "NA  "], formats.normalize_size) == [
        "One Size", "One Size", "", "LXL", "2X", "12", "One Size",
    ]
    assert column(spark, ["n/a", None, "red/blue", "GREY_HEATHER"], formats.normalize_color) == [
        "", "", "REDBLUE", "GREYHEATHER",
    ]


def test_normalize_barcode_keeps_leading_spaces(spark):
    long = "1" * 40 + "  "
    assert column(spark, ["  123  ", None, long], formats.normalize_barcode) == ["  123", None, "1" * 30]


def test_classify_item_type(spark):
    df = spark.createDataFrame(
        [("CREW SOCKS", "FOOT"), ("BOTDENIM", "FOOT"), ("BOTND", "APPAR"), ("TOP", "apPar "), (None, None), ("insole", "pet")],
        "typ string, of2 string",
    )
    got = [r.t for r in df.select(formats.classify_item_type("typ", "of2").alias("t")).collect()]
    assert got == ["2", "1", "5", "3", "4", "2"]


def test_formats(spark):
    assert column(spark, [Decimal("12.5"), Decimal("0"), Decimal("-3.1"), None], formats.format_price, "decimal(18,2)") == [
        "12.50", "0.00", "-3.10", None,
    ]
    stamps = [dt.datetime(2024, 3, 7, 10, 0), None]
    assert column(spark, stamps, formats.format_received_date, "timestamp_ntz") == ["03/07/2024", "########"]
    assert column(spark, ['Cup 8" "x"', None], formats.escape_description) == ['Cup 8"" ""x""', None]
    assert column(spark, ["00123", None], formats.style_literal) == ["'00123',", "'',"]
    assert column(spark, ["ACME", None, " X "], formats.quote_label) == ['"ACME"', '""', '" X "']


def test_exclude_seasons(spark):
    df = spark.createDataFrame([("FALL",), ("SO",), ("so ",), ("",), ("  ",), ("Disco",), (None,)], "of1 string")
    assert [r.of1 for r in filters.exclude_seasons(df).collect()] == ["FALL"]


def test_exclude_departments(spark):
    df = spark.createDataFrame([("FOOD IMPULSE",), ("drink impulse",), (None,), ("BOOTS",)], "dept string")
    assert [r.dept for r in filters.exclude_departments(df).collect()] == ["BOOTS"]


@pytest.mark.parametrize(
    "listed, expected",
    [([("a",)], ["b"]), ([("a",), (None,)], []), ([], ["a", "b", None])],
)
def test_exclude_listed_not_in(spark, listed, expected):
    report = spark.createDataFrame([("a ",), ("b",), (None,)], "style string")
    listed_df = spark.createDataFrame(listed, "listed_style string")
    got = [r.style for r in joins.exclude_listed(report, listed_df).collect()]
    assert sorted(got, key=lambda s: (s is None, s)) == [s if s != "a" else "a " for s in expected]


def test_require_active_style_needs_same_description(spark):
    report = spark.createDataFrame([("S1", "Boot"), ("S1", "Other"), (None, "Boot")], "style string, description string")
    styles = spark.createDataFrame(
        [(1, "s1 ", "BOOT", "N"), (2, "S1", "Boot", "n"), (3, "S1", "Other", "Y")],
        "style_id long, style string, description string, status_finish string",
    )
    got = [tuple(r) for r in joins.require_active_style(report, styles).collect()]
    assert got == [("S1", "Boot")]


def test_in_stock_groups_sums(spark):
    base = ("FOOT", "D", "T", "S", "B", None, "X", Decimal("1.00"), "FALL", None)
    rows = [
        base[:5] + ("s1",) + base[6:] + (3,),
        base[:5] + ("S1 ",) + base[6:] + (-3,),
        base[:5] + ("s2",) + base[6:] + (3,),
        base[:5] + ("s2",) + base[6:] + (-1,),
        base[:5] + ("s3",) + base[6:] + (None,),
    ]
    schema = (
        "of2 string, dept string, typ string, subtyp_1 string, brand string, style string, "
        "description string, price decimal(18,2), of1 string, first_rcvd timestamp_ntz, qoh int"
    )
    got = [r.style for r in aggregates.in_stock_groups(spark.createDataFrame(rows, schema)).collect()]
    assert got == ["s2"]


def test_attach_upcs_fan_out(spark):
    tickets = spark.createDataFrame([(1,), (2,), (3,)], "sku_id long")
    lookups = spark.createDataFrame(
        [(1, 1, "u1"), (1, 1, "u2"), (3, 2, "alt")], "sku_id long, typ int, lookup string"
    )
    got = sorted((r.sku_id, r.upc) for r in joins.attach_upcs(tickets, lookups).collect())
    assert got == [(1, "u1"), (1, "u2"), (2, None), (3, None)]


def test_stale_listing_reasons(spark):
    listed = spark.createDataFrame([("a",), ("b ",), ("c",), ("d",), ("e",), (None,)], "listed_style string")
    styles = spark.createDataFrame(
        [("A", "N"), ("b", "Y"), ("c", None), ("D", "n"), (None, "N")], "style string, status_finish string"
    )
    stock = spark.createDataFrame([("a", 2), ("a", -1), ("d", 0), ("c", 5)], "style string, qoh int")
    reasons = {r.listed_style: r.reason for r in stale_listings(listed, styles, stock).collect()}
    assert reasons == {"b ": "inactive", "c": "inactive", "d": "no_stock", "e": "unknown_style"}
