"""Storefront import files: one ordered CSV per staging file (or request), by run.

A run is a folder with all that it gave:

* ``content=files/file_name=<staging file>/NewProducts<yyyy-MM-dd_HHmm>-*.csv``: the
  import file of every valid staging file that yields rows. Rows are in
  position order, so each product precedes its variants; values are written
  exactly (UTF-8, quoted only where CSV needs it).
* ``content=warnings``: CSV with file, record number, product and code of every skipped
  variant and every unknown item type.
* ``content=report``: what became of each staging file.

A run is published at once when all of it is complete (see
:mod:`skuflow.sources.runs`), so a failed run leaves no import file and a later
one writes new files beside the old. Whoever names a run by its time can start
it again after a stop: a complete run is not written twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuflow.plans.importer import IMPORT_LABELS, diagnostics, file_report, import_rows, staging_runs
from skuflow.session import Workspace
from skuflow.sources.csv_files import EXACT_CSV_OPTIONS, write_file_per_group
from skuflow.sources.runs import RUN_COL, Runs, run_name

FILE_PREFIX = "NewProducts"
# Folder key of the staging file an import file was built from.
GROUP_COL = "file_name"

WARNING_LABELS = {"file_name": "File", "rec_no": "Record", "product": "Product", "code": "Warning"}
REPORT_SCHEMA = (
    "file_name string, status string, data_rows bigint, skipped_variants bigint, "
    "unknown_item_types bigint, first_bad_rec_no bigint"
)


def _write_files(rows: DataFrame, path: str, started: datetime) -> None:
    prefix = FILE_PREFIX + started.strftime("%Y-%m-%d_%H%M")
    write_file_per_group(rows, GROUP_COL, ["pos"], IMPORT_LABELS, f"{path}/content=files", prefix)


def read_import_files(spark: SparkSession, folder: str, run: str = "*") -> DataFrame:
    """Import files of one run or of all: ``file_name``, ``run`` and the 23 labelled columns."""
    schema = ", ".join(f"`{label}` string" for label in IMPORT_LABELS.values()) + f", {GROUP_COL} string, {RUN_COL} string"
    if not Runs(spark, folder).names():
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("basePath", folder)
        .csv(f"{folder.rstrip('/')}/{RUN_COL}={run}/content=files")
        .drop("content")
    )


def written_file_report(spark: SparkSession, folder: str, run: str = "*") -> DataFrame:
    """Rows in the import files of each staging file, by one run or by all: file_name, data_rows."""
    return read_import_files(spark, folder, run).groupBy(GROUP_COL).agg(F.count(F.lit(1)).alias("data_rows"))


def read_import_report(spark: SparkSession, folder: str, run: str = "*") -> DataFrame:
    """What became of each staging file in one run or in all, with the ``run``."""
    schema = f"{REPORT_SCHEMA}, {RUN_COL} string"
    if not Runs(spark, folder).names():
        return spark.createDataFrame([], schema)
    reports = spark.read.schema(schema).option("basePath", folder)
    return reports.parquet(f"{folder.rstrip('/')}/{RUN_COL}={run}/content=report").drop("content")


def write_import_files(
    rows: DataFrame, folder: str, run_ts: datetime | None = None, group_col: str = GROUP_COL, resume: bool = True
) -> DataFrame:
    """Write one import CSV per staging file and report what is written.

    ``rows`` has ``group_col``, ``pos`` and the 23 import columns (as
    :func:`skuflow.plans.importer.build_import` returns). With ``run_ts``, a run
    of that time that is complete already is reported and not written again;
    without ``resume`` it is an error. Returns file_name and data_rows of this
    run's import files.
    """
    spark, runs, started = rows.sparkSession, Runs(rows.sparkSession, folder), run_ts or datetime.now()
    name = run_name(started)
    if not (run_ts and resume and runs.is_complete(name)):
        named = rows.withColumn(GROUP_COL, F.col(group_col).cast("string"))
        runs.publish(name, lambda path: _write_files(named, path, started))
    return written_file_report(spark, folder, name)


class OrphanRunError(ValueError):
    """A staging file has a run whose first row carries a primary barcode."""


def import_staging_files(
    staging: DataFrame,
    profiles: DataFrame,
    folder: str,
    run_ts: datetime | None = None,
    strict: bool = False,
    run: str | None = None,
) -> DataFrame:
    """Validate, build and write the import files of staging rows, with warnings and a report.

    The rows are validated, as one table, before anything is written. A file with
    an orphan run is rejected and the others are imported; with ``strict`` it
    aborts the whole run instead, and the error names the first such file and
    record. A complete run of the same ``run_ts`` (or name, given as ``run``) is
    reported and not written again.

    Returns one row per staging file: ``file_name``, ``status`` ('written',
    'rejected' or 'empty'), ``data_rows``, ``skipped_variants``,
    ``unknown_item_types`` and ``first_bad_rec_no``.
    """
    spark, runs, started = staging.sparkSession, Runs(staging.sparkSession, folder), run_ts or datetime.now()
    name = run or run_name(started)
    if not ((run or run_ts) and runs.is_complete(name)):
        work = Workspace(spark, "import")
        rows = work.table(staging_runs(staging), "staging_runs")
        if strict:
            _refuse_orphans(rows)

        def write(path: str) -> None:
            _write_files(import_rows(rows, profiles), path, started)
            warnings = diagnostics(rows).select(*[F.col(c).alias(label) for c, label in WARNING_LABELS.items()])
            warnings.write.options(**EXACT_CSV_OPTIONS).csv(f"{path}/content=warnings")
            file_report(rows).write.parquet(f"{path}/content=report")

        runs.publish(name, write)
        work.drop(rows)
    return read_import_report(spark, folder, name).drop(RUN_COL)


def _refuse_orphans(rows: DataFrame) -> None:
    first = F.min(F.struct("file_name", "first_bad_rec_no")).alias("first")
    found = rows.where(F.col("first_bad_rec_no").isNotNull()).agg(first).first()["first"]
    if found is not None:
        raise OrphanRunError(
            f"{found.file_name}: record {found.first_bad_rec_no} starts a product run with a "
            "primary barcode; no import file was written"
        )
