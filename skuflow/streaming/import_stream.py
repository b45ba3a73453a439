"""Import files built continuously as staging files land in a folder.

Each new staging CSV is one row (its path) of one micro-batch, so a file always
arrives whole; its content is only read by the import itself. A batch is one run
of the batch import: validation, import files, warnings and report included. Its
run is named by the stream and the batch, so a batch that is replayed after a
stop finds its complete run and writes no file twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skuflow.sources.import_csv import import_staging_files
from skuflow.sources.staging_csv import read_staging_csv

# What Spark's binary file source returns; only the path is read.
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
MAX_FILES = 1000


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Id that Spark gave the stream of a checkpoint when it first started."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def start_import_stream(
    spark: SparkSession,
    landing: str,
    profiles: DataFrame,
    out_folder: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int = MAX_FILES,
    glob: str = "*.csv",
) -> StreamingQuery:
    """Start importing staging CSVs that land below ``landing``, at most so many at once.

    :func:`skuflow.sources.import_csv.read_import_report` tells what became of them.
    """
    landed = (
        spark.readStream.schema(FILE_SCHEMA)
        .format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing)
        .select("path")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.collect()]
        if paths:
            staging = read_staging_csv(spark, landing, files=paths)
            run = f"{stream_id(spark, checkpoint)}-{batch_id:09d}"
            import_staging_files(staging, profiles, out_folder, run=run)

    writer = landed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
