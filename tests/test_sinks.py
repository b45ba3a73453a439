"""Worksheet, publish and snapshot sinks, checked by reading back what they wrote."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skuflow.plans.audit import (
    WORKSHEET_LABELS,
    carry_over_entries,
    find_unlisted_stock,
    read_audit_worksheet,
    write_audit_worksheet,
)
from skuflow.sources.tables import POS_RELATIONS, load_pos_snapshot, read_table, tables
from tests.compare import rows_of


def test_audit_worksheet_file_is_one_ordered_csv(spark, sf0001):
    t = tables(spark, sf0001)
    sheet = find_unlisted_stock(t.stock_report, t.pos_styles, t.listed_styles)
    out = f"{tempfile.mkdtemp(prefix='sheet-')}/worksheet.csv"
    write_audit_worksheet(sheet, out)
    with open(out, encoding="utf-8", newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == list(WORKSHEET_LABELS.values())
    body = rows[1:]
    assert len(body) == sheet.count()

    def order_key(r):
        brand, season, product = r[4], r[8], r[5]
        return tuple(v.rstrip(" ").lower() for v in (brand, season, product))

    assert [order_key(r) for r in body] == sorted(order_key(r) for r in body)
    assert [tuple(r)[1:] for r in read_audit_worksheet(spark, out).orderBy("line_no").collect()] == [tuple(r) for r in rows]
    with pytest.raises(FileExistsError):
        write_audit_worksheet(sheet, out)


def _sheet(spark, rows):
    """Made-up worksheet rows: brand, product, description, price, notes."""
    named = spark.createDataFrame(rows, "brand string, product string, description string, retail_price string, notes string")
    return named.select(*[c if c in named.columns else F.lit("").alias(c) for c in WORKSHEET_LABELS])


def test_audit_worksheet_keeps_every_value(spark):
    values = [' outer ', 'say ""hi"", all', "two\nlines", "a\r\nb\rc", "日本, ünï", "#1", "\\", None, '"', ""]
    sheet = _sheet(spark, [(f"b{i}", "p", v, "1.00", None) for i, v in enumerate(values)])
    out = f"{tempfile.mkdtemp(prefix='sheet-')}/worksheet.csv"
    write_audit_worksheet(sheet.repartition(4), out)
    found = read_audit_worksheet(spark, out).orderBy("line_no").collect()
    assert [(r.line_no, r.description) for r in found[1:]] == [(i + 2, v or "") for i, v in enumerate(values)]


def test_worksheet_is_read_in_shares(spark):
    values = [f"{'x' * (i % 7)}\n\n{i}, \"\"\n" if i % 3 else f"line {i}" for i in range(200)]
    out = f"{tempfile.mkdtemp(prefix='sheet-')}/worksheet.csv"
    write_audit_worksheet(_sheet(spark, [(f"b{i:03}", "p", v, "1.00", "n\n") for i, v in enumerate(values)]), out)
    before = {c: spark.conf.get(c) for c in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for name in before:
        spark.conf.set(name, "512")
    try:
        sheet = read_audit_worksheet(spark, out)
        found = sheet.orderBy("line_no").collect()
        shares = spark.read.text(out).rdd.getNumPartitions()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert shares > 10
    assert [(r.line_no, r.description, r.notes) for r in found[1:]] == [(i + 2, v, "n\n") for i, v in enumerate(values)]
    assert "FileScan text" in sheet._jdf.queryExecution().toString()


def test_empty_worksheet_has_its_labels(spark):
    out = f"{tempfile.mkdtemp(prefix='sheet-')}/worksheet.csv"
    write_audit_worksheet(_sheet(spark, []), out)
    assert [tuple(r) for r in read_audit_worksheet(spark, out).collect()] == [(1, *WORKSHEET_LABELS.values())]


def test_entries_are_carried_over_by_product(spark):
    last = _sheet(spark, [("b", "A1 ", "d", "1.00", "seen"), ("b", "a1", "d", "2.00", ""), ("b", "gone", "d", "1", "x")])
    sheet = _sheet(spark, [("b", "a1", "d", "9.00", ""), ("c", "A1", "d", "9.50", ""), ("b", "new", "d", "1", None)])
    found = {(r.brand, r["product"], r.retail_price, r.notes) for r in carry_over_entries(sheet, last).collect()}
    assert found == {("b", "a1", "9.00", "seen"), ("c", "A1", "9.50", "seen"), ("b", "new", "1", "")}


def test_pos_snapshot_layout(spark, sf0001):
    src = tables(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="snapshot-")
    counts = load_pos_snapshot(spark, {n: getattr(src, n) for n in POS_RELATIONS}, folder, files=4)
    by_table = {}
    for r in counts.collect():
        by_table[r.table_name] = by_table.get(r.table_name, 0) + r.rows
    for name in POS_RELATIONS:
        assert by_table[name] == getattr(src, name).count()
        assert rows_of(read_table(spark, folder, name).collect()) == rows_of(getattr(src, name).collect())
    assert any(d.startswith("store_id=1") for d in os.listdir(f"{folder}/pos_tickets.parquet"))
    assert any(d.startswith("store_id=1") for d in os.listdir(f"{folder}/stock_report.parquet"))
    assert any(d.startswith("typ=1") for d in os.listdir(f"{folder}/sku_lookups.parquet"))
