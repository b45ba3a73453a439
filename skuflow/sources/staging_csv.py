"""Staging CSV files: read them by column name, write them one per request.

Two layouts exist: 13 columns, and an older 10-column layout without Color,
Brand and PrefVendor. Files are read without a schema bound by position: a
record's fields are an array, the first record of each file is its header, and
each output column takes the field whose header names it. So files of both
layouts, of any width and with columns in any order read correctly in one scan,
and absent columns come out as ''. Commas within values never matter to the
number of columns.

Record numbers follow file order (the header is record 1, the first data
record 2) and do not depend on how Spark splits or packs files: each split
is numbered locally at the scan, and the record counts of a file's earlier
splits (a table with one row per split) are added.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from skuflow.functions.text import strip
from skuflow.sources.csv_files import EXACT_CSV_OPTIONS, write_lines_per_group
from skuflow.sources.files import FileSystem, require_paths
from skuflow.sources.runs import RUN_COL, Runs, run_name

# Staging columns in file order with their header labels (matched ignoring
# letter case and surrounding white space).
STAGING_LABELS = {
    "product": "Product",
    "search_keywords": "Search Keywords",
    "name": "Name",
    "price": "Price",
    "item_type": "Item Type",
    "upc": "UPC",
    "primary_barcode": "Primary Barcode",
    "size": "Size",
    "width": "width",
    "color": "Color",
    "brand": "Brand",
    "pref_vendor": "PrefVendor",
    "row_priority": "RowPriority",
}


# A field after its comma: quoted, with inner quotes doubled, or plain.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*)'


def csv_fields(record: Column) -> Column:
    """Fields of one CSV record, still quoted as they were."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1))


def unquoted(field: Column) -> Column:
    """Value of a field: outer quotes dropped, doubled ones undone."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"') & field.endswith('"') & (F.length(field) > 1), inner).otherwise(field)


def _files(spark: SparkSession, glob: str) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)


def _place() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_idx"),
    ]


def _records(spark: SparkSession, paths: str | list[str], glob: str) -> DataFrame:
    """One record per line that is not blank: its ``_fields`` and its place."""
    line = F.regexp_replace("value", "^\ufeff", "")
    lines = _files(spark, glob).text(paths).where(line.rlike(r"[^\x00-\x20]"))
    return lines.select(csv_fields(line).alias("_fields"), *_place())


def _records_of_lines(spark: SparkSession, paths: str | list[str], glob: str) -> DataFrame:
    """As ``_records``, for files whose quoted values may span lines; each file is read by one task.

    The widest header line tells how many fields the reader has to expect.
    """
    first = _records(spark, paths, glob).groupBy("_path").agg(F.min_by(F.size("_fields"), F.struct("_split", "_idx")).alias("n"))
    names = [f"_c{i}" for i in range(first.agg(F.max("n")).first()[0] or 1)]
    rows = (
        _files(spark, glob)
        .schema(", ".join(f"{name} string" for name in names))
        .option("header", "false")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(paths)
    )
    quoted = [F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"')) for c in names]
    return rows.select(F.array(*quoted).alias("_fields"), *_place())


def number_file_records(records: DataFrame) -> DataFrame:
    """Add ``_rec`` (1 + the number of records before it in the same file) and
    ``_header`` (the names in the file's first record, without case and outer space).

    ``records`` must carry ``_path``, ``_split`` (split start offset), ``_idx``
    (a per-partition increasing id taken at the scan) and ``_fields``. Both facts
    come from one summary row per split, so the files are read twice: once for
    the summary, once for the records.
    """
    by_split = Window.partitionBy("_path").orderBy("_split")
    header = F.transform("_top", lambda field: F.lower(strip(unquoted(field))))
    splits = (
        records.groupBy("_path", "_split")
        .agg(
            F.min("_idx").alias("_first"),
            F.count(F.lit(1)).alias("_n"),
            F.min_by("_fields", "_idx").alias("_top"),
        )
        .select(
            "_path",
            "_split",
            "_first",
            F.coalesce(F.sum("_n").over(by_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
                "_before"
            ),
            F.first(header).over(by_split.rowsBetween(Window.unboundedPreceding, 0)).alias("_header"),
        )
    )
    return (
        records.join(splits, ["_path", "_split"], "inner")
        .withColumn("_rec", F.col("_idx") - F.col("_first") + F.col("_before") + 1)
        .drop("_first", "_before")
    )


def relative_name(path_col: str, root: str, spark: SparkSession):
    """File path relative to ``root``, decoded from its URI form."""
    base = FileSystem(spark, root).qualify(root).rstrip("/") + "/"
    decoded = F.expr(f"url_decode(replace(`{path_col}`, '+', '%2B'))")
    return F.when(decoded.startswith(base), F.substring(decoded, len(base) + 1, 1 << 20)).otherwise(decoded)


def read_staging_csv(
    spark: SparkSession,
    root: str,
    glob: str = "*.csv",
    multi_line: bool = False,
    files: list[str] | None = None,
) -> DataFrame:
    """Read every staging CSV below ``root`` by header name.

    Columns: file_name (path relative to root), rec_no, and the 13 staging
    columns as strings, exactly as written (quotes undone, spaces kept);
    absent columns and empty fields are ''. A missing root is an error.
    ``multi_line`` allows quoted fields spanning lines, at the price of
    reading each file in one task. ``files`` restricts the read to those
    files below ``root``.
    """
    paths = require_paths(spark, files) if files else require_paths(spark, root)[0]
    data = number_file_records((_records_of_lines if multi_line else _records)(spark, paths, glob)).where("_rec >= 2")

    def value(label: str) -> Column:
        place = F.array_position("_header", label.lower()).cast("int")
        return F.coalesce(unquoted(F.get("_fields", place - 1)), F.lit(""))

    cols = [value(label).alias(name) for name, label in STAGING_LABELS.items()]
    return data.select(
        relative_name("_path", root, spark).alias("file_name"),
        F.col("_rec").cast("long").alias("rec_no"),
        *cols,
    )


def number_records(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Record numbers of every staging CSV below ``root``: file_name, rec_no, product."""
    return read_staging_csv(spark, root, glob).select("file_name", "rec_no", "product")


def staging_line() -> Column:
    """A staging row as a line of its file, every field quoted."""
    fields = F.struct(*[F.col(c).cast("string").alias(c) for c in STAGING_LABELS])
    return F.to_csv(fields, {**EXACT_CSV_OPTIONS, "quoteAll": "true"})


def write_staging_files(
    staged: DataFrame,
    folder: str,
    requests: DataFrame | None = None,
    group_col: str = "request_id",
    run_ts: datetime | None = None,
) -> str:
    """Write one staging CSV per request, header first, every field quoted, rows in ``seq`` order.

    ``requests`` names the requests in ``group_col``; one without rows gets a file
    with the header only. If left out, requests with rows get files. Returns the
    path of the run (see :func:`write_staging_lines`).
    """
    requests = staged if requests is None else requests
    return write_staging_lines(staged.select(group_col, "seq", staging_line().alias("text")), folder, requests, group_col, run_ts)


def write_staging_lines(
    lines: DataFrame,
    folder: str,
    requests: DataFrame,
    group_col: str = "request_id",
    run_ts: datetime | None = None,
    rows: int = 0,
) -> str:
    """Write one staging CSV per request from its finished lines.

    ``text`` holds one line or several consecutive ones, ``seq`` the place of the
    first. All files of a call are one run, published at once (see
    :mod:`skuflow.sources.runs`) as ``run=<time>/content=files/<group_col>=<request>/staging-*.csv``.
    They replace a request's earlier file for :func:`read_latest_staging`.
    ``rows``, if known, is the number of lines; more tasks share long files then.
    """
    requests = requests.select(F.col(group_col).cast("string").alias(group_col)).distinct()
    # The header is written as each file's first line, because a writer that is
    # given no line of a request makes no file for it.
    labels = ",".join(f'"{label}"' for label in STAGING_LABELS.values())
    headers = requests.select(group_col, F.lit(0).cast("long").alias("seq"), F.lit(labels).alias("text"))
    lines = lines.select(F.col(group_col).cast("string").alias(group_col), F.col("seq").cast("long").alias("seq"), "text")

    def write(path: str) -> None:
        write_lines_per_group(headers.unionByName(lines), group_col, "seq", f"{path}/content=files", "staging", rows)
        requests.select(F.col(group_col).alias("request")).write.parquet(f"{path}/content=requests")

    return Runs(lines.sparkSession, folder).publish(run_name(run_ts or datetime.now()), write)


def read_latest_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each request's newest staging file, as :func:`read_staging_csv` reads them.

    ``file_name`` is the request. A request whose newest file has no rows has none
    here, whatever its earlier files held.
    """
    runs = spark.read.option("basePath", folder).parquet(f"{folder.rstrip('/')}/{RUN_COL}=*/content=requests")
    newest = runs.groupBy("request").agg(F.max(F.col(RUN_COL).cast("string")).alias(RUN_COL))
    part = F.split("file_name", "/")
    rows = read_staging_csv(spark, folder).withColumns(
        {
            RUN_COL: F.regexp_extract(F.get(part, F.lit(0)), "^[^=]*=(.*)$", 1),
            "request": F.url_decode(F.regexp_extract(F.get(part, F.lit(2)), "^[^=]*=(.*)$", 1)),
        }
    )
    return rows.join(newest, ["request", RUN_COL], "left_semi").drop(RUN_COL, "file_name").withColumnRenamed("request", "file_name")
