"""Product runs: hand-traced cases and a sequential model on random files.

The block size only changes how work is split; every result must be the same
for blocks of 1, 2, 3, 5 and 64k records.
"""

from __future__ import annotations

import random

import pytest

from skuflow.operators.runs import orphan_runs, segment_product_runs
from skuflow.plans.importer import BUILD_IMPORT_SQL, build_import
from skuflow.sources.tables import read_table
from tests.compare import assert_same

SCHEMA = "file_name string, rec_no long, product string, price string, item_type string, primary_barcode string"


def sequential_model(rows):
    """Walk each file in record order, as a single-threaded reader would."""
    out = {}
    files = {}
    for r in rows:
        files.setdefault(r[0], []).append(r)
    for name, recs in files.items():
        recs.sort(key=lambda r: r[1])
        prev = ""
        header = None
        included = 0
        bad = None
        for fname, rec, product, price, item_type, barcode in recs:
            pk = (product or "").lower()
            is_header = pk != prev
            prev = pk
            if is_header:
                header = (rec, price, item_type)
            barcoded = barcode is not None and barcode.strip() != ""
            if is_header and barcoded and bad is None:
                bad = rec
            inc = is_header or barcoded
            if inc:
                included += 1
            out[(fname, rec)] = (
                is_header,
                header[0] if header else None,
                header[1] if header else None,
                header[2] if header else None,
                inc,
                included if inc else None,
            )
        for rec in recs:
            out[(rec[0], rec[1])] += (bad,)
    return out


def random_files(seed: int, files: int = 4, max_len: int = 40):
    rng = random.Random(seed)
    products = ["A", "a", "B", "b ", "", None, "C"]
    rows = []
    for f in range(files):
        for i in range(rng.randint(0, max_len)):
            rows.append(
                (
                    f"f{f}.csv",
                    2 + i,
                    rng.choice(products),
                    rng.choice(["1.00", "1.0", None]),
                    rng.choice(["1", "5", None]),
                    rng.choice([None, "", "  ", "900", "901"]),
                )
            )
    return rows


def spark_result(spark, rows, block_rows):
    df = spark.createDataFrame(rows, SCHEMA)
    runs = segment_product_runs(df, carry=("price", "item_type"), block_rows=block_rows)
    got = {}
    for r in runs.collect():
        got[(r.file_name, r.rec_no)] = (
            r.is_header,
            r.run_start,
            r.header_price,
            r.header_item_type,
            r.included,
            r.pos,
            r.first_bad_rec_no,
        )
    return got


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("block_rows", [1, 2, 3, 5, 1 << 16])
def test_matches_sequential_model(spark, seed, block_rows):
    rows = random_files(seed)
    assert spark_result(spark, rows, block_rows) == sequential_model(rows)


def test_reappearing_product_starts_new_run(spark):
    rows = [
        ("f", 2, "A", "1", "1", None),
        ("f", 3, "A", "1", None, "900"),
        ("f", 4, "B", "2", "1", None),
        ("f", 5, "A", "3", "1", None),
    ]
    got = spark_result(spark, rows, 2)
    assert [got[("f", r)][0] for r in (2, 3, 4, 5)] == [True, False, True, True]
    assert [got[("f", r)][1] for r in (2, 3, 4, 5)] == [2, 2, 4, 5]


def test_leading_empty_product_has_no_header(spark):
    rows = [("f", 2, "", "1", None, "900"), ("f", 3, None, "1", None, "901"), ("f", 4, "X", "2", "3", None)]
    got = spark_result(spark, rows, 1)
    assert got[("f", 2)][:2] == (False, None)
    assert got[("f", 3)][:2] == (False, None)
    assert got[("f", 4)][:2] == (True, 4)
    assert got[("f", 2)][-1] is None


def test_orphan_run_reports_first_record(spark):
    rows = [("f", 2, "A", "1", "1", None), ("f", 3, "B", "1", None, "77"), ("f", 4, "C", "1", None, "78")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in orphan_runs(df, block_rows=1).collect()] == [("f", 3)]


@pytest.mark.parametrize("block_rows", [1, 7])
def test_import_with_small_blocks_matches_reference_sql(spark, sf001, block_rows):
    staging = read_table(spark, sf001, "staging_rows")
    profiles = read_table(spark, sf001, "shipping_profiles")
    assert_same(build_import(staging, profiles, block_rows=block_rows), sf001, BUILD_IMPORT_SQL)
