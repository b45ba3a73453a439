"""Readers and writers: exact round trips through fresh temporary folders."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skuflow.plans.importer import build_import
from skuflow.sources.import_csv import (
    OrphanRunError,
    import_staging_files,
    read_import_files,
    write_import_files,
)
from skuflow.sources.staging_csv import STAGING_LABELS, read_latest_staging, read_staging_csv, write_staging_files

NEW_LAYOUT = list(STAGING_LABELS.values())
OLD_LAYOUT = [label for c, label in STAGING_LABELS.items() if c not in ("color", "brand", "pref_vendor")]


def write_csv(path, header, rows, bom=False, quote_all=True):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL, lineterminator="\n")
        w.writerow(header)
        w.writerows(rows)


@pytest.fixture()
def staging_root():
    root = tempfile.mkdtemp(prefix="staging-")
    new_rows = [
        ["P1", "a, b", 'Cup "8"', "9.99", "4", "", "", "", "", "", '"ACME"', '"V1"', "1"],
        ["P1", "", "", "9.99", "", "  ", "123", "M", "", "RED", '"ACME"', '"V1"', "0"],
        ["P1", "", "", "9.99", "", "                         ", "124", "L", "", "", '"ACME"', '"V1"', "0"],
    ]
    old_rows = [
        ["Q1", "", "Old layout", "5.00", "3", "", "", "", "", "1"],
        ["Q1", "", "", "5.00", "", "777", "888", "S", "W", "0"],
    ]
    write_csv(f"{root}/in/new.csv", NEW_LAYOUT, new_rows)
    write_csv(f"{root}/in/sub/old.csv", OLD_LAYOUT, old_rows, bom=True)
    # Columns in another order: read by name, never by position.
    shuffled = list(reversed(NEW_LAYOUT))
    write_csv(f"{root}/in/rev.csv", shuffled, [list(reversed(new_rows[1]))], quote_all=False)
    return root


def test_read_both_layouts_by_name(spark, staging_root):
    df = read_staging_csv(spark, f"{staging_root}/in")
    rows = {(r.file_name, r.rec_no): r for r in df.collect()}
    assert sorted(rows) == [("new.csv", 2), ("new.csv", 3), ("new.csv", 4), ("rev.csv", 2), ("sub/old.csv", 2), ("sub/old.csv", 3)]
    first = rows[("new.csv", 2)]
    assert (first.name, first.brand, first.search_keywords) == ('Cup "8"', '"ACME"', "a, b")
    assert rows[("new.csv", 3)].upc == "  "
    assert rows[("new.csv", 4)].upc == " " * 25
    old = rows[("sub/old.csv", 3)]
    assert (old.product, old.upc, old.primary_barcode, old.color, old.brand, old.row_priority) == (
        "Q1", "777", "888", "", "", "0",
    )
    rev = rows[("rev.csv", 2)]
    assert (rev.primary_barcode, rev.color, rev.row_priority) == ("123", "RED", "0")


def test_record_numbers_do_not_depend_on_splits(spark):
    root = tempfile.mkdtemp(prefix="split-")
    rows = [[f"P{i // 7}", "", f"name {i}", "1.00", "4", "", str(1000 + i), "", "", "", "", "", "0"] for i in range(3000)]
    write_csv(f"{root}/big.csv", NEW_LAYOUT, rows, bom=True)
    write_csv(f"{root}/small.csv", NEW_LAYOUT, rows[:5])
    expected = {("big.csv", 2 + i, f"name {i}") for i in range(3000)} | {
        ("small.csv", 2 + i, f"name {i}") for i in range(5)
    }
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in ("2048", "65536", "134217728"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            got = {(r.file_name, r.rec_no, r.name) for r in read_staging_csv(spark, root).collect()}
            assert got == expected, split
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_missing_path_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        read_staging_csv(spark, "/nonexistent/staging/folder")


def only_file(folder):
    """The one data file of a folder that Spark wrote."""
    (name,) = [n for n in os.listdir(folder) if n.endswith(".csv")]
    return name


def test_staging_files_replace_earlier_ones(spark):
    out = tempfile.mkdtemp(prefix="staged-")
    staged = spark.createDataFrame(
        [(7, 2, "A", "x"), (7, 1, "A", 'say "hi"'), (8, 1, "B", "")],
        "request_id long, seq long, product string, name string",
    )
    for c in STAGING_LABELS:
        if c not in staged.columns:
            staged = staged.withColumn(c, F.lit(""))
    first = f"{write_staging_files(staged, out)}/content=files"
    assert sorted(n for n in os.listdir(first) if "=" in n) == ["request_id=7", "request_id=8"]
    with open(f"{first}/request_id=7/{only_file(f'{first}/request_id=7')}", encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0].startswith('"Product","Search Keywords","Name"')
    assert lines[1].startswith('"A","","say ""hi"""')
    latest = {(r.file_name, r.rec_no, r["product"], r.name) for r in read_latest_staging(spark, out).collect()}
    assert latest == {("7", 2, "A", 'say "hi"'), ("7", 3, "A", "x"), ("8", 2, "B", "")}
    # Request 7 has no rows any more: its file holds the header only.
    second = f"{write_staging_files(staged.where('request_id = 8'), out, staged.select('request_id'))}/content=files"
    with open(f"{second}/request_id=7/{only_file(f'{second}/request_id=7')}", encoding="utf-8") as fh:
        assert fh.read().splitlines() == lines[:1]
    assert [(r.file_name, r["product"]) for r in read_latest_staging(spark, out).collect()] == [("8", "B")]


def _staging(spark):
    schema = (
        "file_name string, rec_no long, product string, search_keywords string, name string, price string, "
        "item_type string, upc string, primary_barcode string, size string, width string, color string"
    )
    rows = [
        ("a.csv", 2, "A", "", "Alpha, the one", "1.00", "4", "", "", "", "", ""),
        ("a.csv", 3, "A", "", "", "2.00", "", "u", "b1", "S", "", ""),
        ("empty.csv", 2, "", "", "", "", "", "", "", "", "", ""),
        ("bad.csv", 2, "B", "", "", "1", "1", "", "x", "", "", ""),
    ]
    return spark.createDataFrame(rows, schema)


def _profiles(spark):
    return spark.createDataFrame(
        [("4", "other", 0, 5, 10, 8, 6)],
        "item_type string, label string, tax_class int, weight int, width int, height int, depth int",
    )


def test_later_runs_write_corrected_prices(spark):
    """Two runs follow each other within a minute, the third comes a month later."""
    out = tempfile.mkdtemp(prefix="imports-")
    write_import_files(build_import(_staging(spark), _profiles(spark)), out)
    corrected = _staging(spark).replace({"1.00": "9.00"}, subset=["price"])
    write_import_files(build_import(corrected, _profiles(spark)), out)
    february = dt.datetime(2050, 2, 1)
    report = write_import_files(build_import(corrected, _profiles(spark)), out, february).collect()
    assert [(r.file_name, r.data_rows) for r in report] == [("a.csv", 2)]
    prices = read_import_files(spark, out).where("Item = 'Product'").orderBy("run").collect()
    assert [r.Price for r in prices] == ["1.00", "9.00", "9.00"]


@pytest.mark.parametrize("multi_line", [False, True])
def test_wide_files_and_values_with_many_commas(spark, multi_line):
    """Only the header tells the columns, whatever the values hold."""
    root = tempfile.mkdtemp(prefix="staging-")
    keywords = ", ".join(f"word {i}" for i in range(3000))
    write_csv(
        f"{root}/wide.csv",
        [f"Extra {i}" for i in range(40)] + ["Product", " search keywords ", "Name"],
        [["x,"] * 40 + ["A1", keywords, 'say "a,b"'], ["x"] * 40 + ["A1"]],
        bom=True,
        quote_all=False,
    )
    found = sorted(read_staging_csv(spark, root, multi_line=multi_line).collect(), key=lambda r: r.rec_no)
    assert [(r.rec_no, r["product"], r.search_keywords, r.name) for r in found] == [
        (2, "A1", keywords, 'say "a,b"'),
        (3, "A1", "", ""),
    ]


def test_values_that_span_lines(spark):
    root = tempfile.mkdtemp(prefix="staging-")
    write_csv(f"{root}/a.csv", ["Product", "Name"], [["A", 'two\nlines, "quoted"'], ["B", ""]])
    found = {(r.rec_no, r["product"], r.name) for r in read_staging_csv(spark, root, multi_line=True).collect()}
    assert found == {(2, "A", 'two\nlines, "quoted"'), (3, "B", "")}


def test_existing_run_fails_without_resume(spark):
    out = tempfile.mkdtemp(prefix="imports-")
    rows = build_import(_staging(spark), _profiles(spark))
    stamp = dt.datetime(2024, 1, 1, 0, 0)
    write_import_files(rows, out, stamp)
    with pytest.raises(FileExistsError):
        write_import_files(rows, out, stamp, resume=False)


def test_strict_import_aborts_before_writing(spark):
    out = tempfile.mkdtemp(prefix="imports-")
    with pytest.raises(OrphanRunError, match="bad.csv: record 2"):
        import_staging_files(_staging(spark), _profiles(spark), out, strict=True)
    assert os.listdir(out) == []
