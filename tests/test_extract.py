"""The extract's rows are built once and dealt to the requests that name their style."""

from __future__ import annotations

import pytest

from skuflow import jobs
from skuflow.plans import extract
from skuflow.plans.importer import build_import
from skuflow.sources.tables import SCHEMAS
from tests.compare import assert_same


def test_requests_with_small_parts_and_slices(spark, sf0001, monkeypatch):
    monkeypatch.setattr(extract, "PART_ROWS", 3)
    monkeypatch.setattr(extract, "SLICE_ROWS", 5)
    assert_same(jobs.extract_staging(spark, sf0001), sf0001, extract.EXTRACT_STAGING_SQL)


@pytest.fixture
def shared_style(spark):
    """Made-up tables: 30 requests that all name a style of 20 SKUs."""

    def table(name, rows):
        return spark.createDataFrame(rows, ", ".join(c for c in SCHEMAS[name].replace("decimal(18,2)", "int").split(", ")))

    ticket = ("MISC", "thing", 5, "t", "of1", "of2", "of6", "brand", "code", "M", "red", "")
    return (
        table("pos_tickets", [(1, sku, 1, *ticket) for sku in range(20)]),
        table("pos_styles", [(1, "MISC", "thing", "N")]),
        table("sku_lookups", [(0, 1, "upc")]),
        table("request_keys", [(r, 1, "style", "misc ") for r in range(30)]),
    )


def test_a_style_is_sorted_once_for_all_requests(spark, shared_style, monkeypatch):
    number_rows, sorted_rows = extract.number_rows, []

    def counted(df, *args, **kwargs):
        sorted_rows.append(df.count())
        return number_rows(df, *args, **kwargs)

    monkeypatch.setattr(extract, "number_rows", counted)
    found = extract.extract_staging(*shared_style).collect()
    assert sorted_rows == [21]
    assert sorted((r.request_id, r.seq) for r in found) == [(r, seq) for r in range(30) for seq in range(1, 22)]


def test_files_get_the_text_of_a_style_as_a_whole(spark, shared_style, monkeypatch, tmp_path):
    write, given = extract.write_staging_lines, []

    def counted(lines, *args, **kwargs):
        given.append(lines.count())
        return write(lines, *args, **kwargs)

    monkeypatch.setattr(extract, "write_staging_lines", counted)
    report = extract.extract_to_files(*shared_style, str(tmp_path)).collect()
    assert given == [30]
    assert sorted(map(tuple, report)) == [(r, 1, 20) for r in range(30)]
    texts = {file.read_text() for file in tmp_path.glob("run=*/content=files/*/*.csv")}
    assert len(texts) == 1 and len(texts.pop().splitlines()) == 22
