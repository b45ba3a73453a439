"""The unlisted-stock audit, maintained as stock rows stream in.

Stock rows arrive as files (any order, any batch size). Every batch is summed by
the attributes that the audit groups by, and only these sums are kept: one small
table of changes per batch. Now and then all changes so far are added up to one
table of running totals, so that the worksheet reads one such table and the few
changes after it. Joins with the style master and the listed set run on the
totals when the worksheet is asked for, and so follow both as they are then.

Changes and totals are runs (see :mod:`skuflow.sources.runs`) named by stream and
batch. A batch that is replayed after a stop finds its own run and counts no row
twice. Tables that newer totals cover are no longer read; whoever owns the folder
may remove them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skuflow.operators.aggregates import STOCK_GROUP_EXACT, STOCK_GROUP_TEXT, raw_stock_totals
from skuflow.operators.filters import department_condition, season_condition
from skuflow.plans.audit import worksheet_from_totals
from skuflow.sources.runs import Runs
from skuflow.sources.tables import SCHEMAS
from skuflow.streaming.import_stream import stream_id

TOTALS_SCHEMA = ", ".join(
    [f"{c} string" for c in STOCK_GROUP_TEXT] + ["price decimal(18,2)", "first_rcvd timestamp_ntz", "_q bigint"]
)
#: Running totals are written after every so many batches.
COMPACT_EVERY = 50
CHANGES, TOTALS = "changes", "totals"


class StockTotals:
    """Sums of the stock rows of one stream, in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.runs = spark, Runs(spark, folder)

    def _tables(self, upto: int | None = None) -> list[str]:
        """The newest running totals, and the changes after them, of batches up to ``upto``."""
        parts = [(name, *name.rsplit("-", 2)) for name in self.runs.names()]
        if len({stream for _, stream, _, _ in parts}) > 1:
            raise ValueError(f"{self.runs.folder} holds sums of several streams, which would count rows twice")
        known = [(int(batch), kind, name) for name, _, batch, kind in parts if upto is None or int(batch) <= upto]
        newest = max((batch for batch, kind, _ in known if kind == TOTALS), default=-1)
        chosen = [n for batch, kind, n in known if batch > newest or (batch, kind) == (newest, TOTALS)]
        return [f"{self.runs.path(name)}/content=sums" for name in chosen]

    def read(self, upto: int | None = None) -> DataFrame:
        """Summed quantity ``_q`` per distinct combination of the grouped attributes."""
        paths = self._tables(upto)
        if not paths:
            return self.spark.createDataFrame([], TOTALS_SCHEMA)
        sums = self.spark.read.schema(TOTALS_SCHEMA).parquet(*paths)
        return sums.groupBy(*STOCK_GROUP_TEXT, *STOCK_GROUP_EXACT).agg(F.sum("_q").alias("_q"))

    def _publish(self, stream: str, batch_id: int, kind: str, sums: DataFrame) -> None:
        name = f"{stream}-{batch_id:09d}-{kind}"
        if not self.runs.is_complete(name):
            self.runs.publish(name, lambda path: sums.write.parquet(f"{path}/content=sums"))

    def add(self, stream: str, batch_id: int, stock: DataFrame, compact_every: int = COMPACT_EVERY) -> None:
        """Count the stock rows of a batch, once."""
        self._publish(stream, batch_id, CHANGES, raw_stock_totals(stock))
        if (batch_id + 1) % compact_every == 0:
            self._publish(stream, batch_id, TOTALS, self.read(upto=batch_id))


def start_unlisted_stock_stream(
    spark: SparkSession,
    stock_source: str,
    totals: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start counting the Parquet stock files at ``stock_source`` (a folder or glob)
    into the folder ``totals``. With ``available_now`` it processes what is there
    and stops."""
    reader = spark.readStream.schema(SCHEMAS["stock_report"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    kept = reader.parquet(stock_source).where(season_condition() & department_condition())
    kept = kept.select(*STOCK_GROUP_TEXT, *STOCK_GROUP_EXACT, "qoh")

    def count(batch: DataFrame, batch_id: int) -> None:
        StockTotals(spark, totals).add(stream_id(spark, checkpoint), batch_id, batch, compact_every)

    writer = kept.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_unlisted_stock(spark: SparkSession, totals: str, styles: DataFrame, listed: DataFrame) -> DataFrame:
    """The worksheet as of the latest completed batch."""
    return worksheet_from_totals(StockTotals(spark, totals).read(), styles, listed)
