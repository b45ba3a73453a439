"""Streams end where the batch jobs end, however the input is split."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest

from skuflow.plans.audit import find_unlisted_stock
from skuflow.sources.import_csv import (
    import_staging_files,
    read_import_files,
    read_import_report,
    written_file_report,
)
from skuflow.sources.staging_csv import STAGING_LABELS, read_staging_csv
from skuflow.sources.tables import read_table
from skuflow.streaming.import_stream import start_import_stream
from skuflow.streaming.stock_stream import StockTotals, current_unlisted_stock, start_unlisted_stock_stream
from tests.compare import rows_of


@pytest.fixture()
def stock(spark, odd):
    """The stock report, its style master, and listed styles without a null."""
    listed = read_table(spark, odd, "listed_styles")
    return read_table(spark, odd, "stock_report"), read_table(spark, odd, "pos_styles"), listed.dropna()


def test_stock_stream_equals_batch_audit(spark, stock):
    """Files arrive one per batch, in two starts, and sums are added up after every second batch."""
    report, styles, listed = stock
    root = tempfile.mkdtemp(prefix="stock-stream-")
    early, late = report.randomSplit([0.6, 0.4], seed=1)
    for part in (early, late):
        part.repartition(5).write.mode("append").parquet(f"{root}/landing")
        start_unlisted_stock_stream(
            spark,
            f"{root}/landing",
            f"{root}/totals",
            f"{root}/checkpoint",
            available_now=True,
            max_files_per_trigger=1,
            compact_every=4,
        ).awaitTermination()
    streamed = current_unlisted_stock(spark, f"{root}/totals", styles, listed)
    expected = rows_of(find_unlisted_stock(report, styles, listed).collect())
    assert rows_of(streamed.collect()) == expected and len(expected) > 10
    sums = StockTotals(spark, f"{root}/totals")
    assert len(sums._tables()) == 3 and len(sums.runs.names()) == 12
    # A batch that is replayed counts no row twice.
    name = sums.runs.names()[0].rsplit("-", 2)[0]
    sums.add(name, 9, report)
    assert rows_of(current_unlisted_stock(spark, f"{root}/totals", styles, listed).collect()) == expected


def test_sums_of_two_streams_are_not_mixed(spark, stock):
    root = tempfile.mkdtemp(prefix="stock-stream-")
    sums = StockTotals(spark, root)
    assert sums.read().count() == 0
    for stream in ("one", "two"):
        sums.add(stream, 0, stock[0])
    with pytest.raises(ValueError, match="several streams"):
        sums.read()


def test_null_listed_value_empties_the_worksheet(spark, odd, stock):
    report, styles, _ = stock
    listed = read_table(spark, odd, "listed_styles")
    sums = StockTotals(spark, tempfile.mkdtemp(prefix="stock-stream-"))
    sums.add("stream", 0, report)
    assert listed.where("listed_style IS NULL").count() > 0
    assert current_unlisted_stock(spark, sums.runs.folder, styles, listed).count() == 0
    assert find_unlisted_stock(report, styles, listed).count() == 0


def _land(root, name, rows):
    path = f"{root}/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_ALL, lineterminator="\n")
        w.writerow(list(STAGING_LABELS.values()))
        w.writerows(rows)


def test_import_stream_matches_batch_import_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="import-stream-")
    landing = f"{root}/landing"
    _land(
        landing,
        "a.csv",
        [
            ["A", "", "Alpha", "1.00", "4", "", "", "", "", "", "", "", "1"],
            ["A", "", "", "1.00", "", "u1", "b1", "M", "", "", "", "", "0"],
        ],
    )
    _land(landing, "b.csv", [["B", "", "Beta", "2.00", "1", "", "", "", "", "", "", "", "1"]])
    _land(landing, "bad.csv", [["C", "", "", "3.00", "", "", "b9", "", "", "", "", "", "0"]])
    profiles = spark.createDataFrame(
        [("1", "shoe", 1, 5, 15, 10, 5), ("4", "other", 0, 5, 10, 8, 6)],
        "item_type string, label string, tax_class int, weight int, width int, height int, depth int",
    )
    out = f"{root}/out"
    query = start_import_stream(
        spark, landing, profiles, out, f"{root}/checkpoint", available_now=True, max_files_per_trigger=1
    )
    query.awaitTermination()
    report = {r.file_name: r.data_rows for r in written_file_report(spark, out).collect()}
    assert report == {"a.csv": 2, "b.csv": 1}
    # A new file lands and the stream restarts from its checkpoint: only the
    # new file is imported, nothing is written twice.
    _land(landing, "c.csv", [["D", "", "Delta", "4.00", "4", "", "", "", "", "", "", "", "1"]])
    query = start_import_stream(spark, landing, profiles, out, f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    report = {r.file_name: r.data_rows for r in written_file_report(spark, out).collect()}
    assert report == {"a.csv": 2, "b.csv": 1, "c.csv": 1}
    assert read_import_files(spark, out).select("file_name", "run").distinct().count() == 3
    # The stream reports what one batch import of the same files reports.
    streamed = read_import_report(spark, out).drop("run")
    batch = import_staging_files(read_staging_csv(spark, landing), profiles, f"{root}/batch")
    assert rows_of(streamed.collect()) == rows_of(batch.collect())
    assert {(r.file_name, r.first_bad_rec_no) for r in streamed.collect() if r.status == "rejected"} == {("bad.csv", 2)}
