"""Spark session settings and the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
#: Has Spark remove the shuffle files of a query when it ends, not when its driver next collects garbage.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings the catalog jobs are tuned for. Adaptive execution re-plans joins
# from measured sizes (a runtime-checked broadcast with sort-merge beyond it),
# splits skewed partitions (one catch-all style holds about a tenth of all
# ticket and stock rows) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "skuflow", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Extra settings are passed as keyword arguments with dots replaced by
    double underscores, e.g. ``spark__sql__shuffle__partitions="64"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or publish intermediate tables write below it. When
    the setting is absent and Spark runs in local mode, a fresh folder is
    created and registered; on a cluster an absent setting is an error, since
    a machine-local folder would not be visible to every executor.
    """
    current = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not current:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder every executor can reach"
            )
        current = tempfile.mkdtemp(prefix="skuflow-shared-")
        spark.conf.set(CHECKPOINT_DIR_CONF, current)
    spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder, named for its purpose."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table below the shared folder and read it back.

    This cuts the lineage like a checkpoint, but in a single job: Spark's
    reliable checkpoint of an uncached plan computes it twice (once for the
    triggering action, once to write it). Later readers get a plain scan of
    the written files, which survives the loss of any executor.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class Workspace:
    """Intermediate tables of one run, in a folder of their own.

    ``table`` writes a DataFrame below the shared folder and reads it back;
    Spark removes the shuffle files behind it as soon as it is written.
    ``drop`` removes tables of this workspace that no later step reads, and
    ``result`` leaves nothing but the run's result.
    Nothing outside the workspace's own, freshly named folder is ever removed.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = fresh_dir(spark, purpose)
        self._tables = 0
        self._kept: dict[str, DataFrame] = {}

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the next table and return a scan of it."""
        self._tables += 1
        path = f"{self.root}/{self._tables:03d}-{name}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
        table = self.spark.read.schema(df.schema).parquet(path)
        table._workspace_path = path
        self._kept[path] = table
        return table

    def result(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the last table and remove all others of this workspace."""
        earlier = list(self._kept.values())
        table = self.table(df, "result")
        self.drop(*earlier)
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove the files of tables that this workspace wrote."""
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(table._workspace_path)
            if not table._workspace_path.startswith(f"{self.root}/"):
                raise ValueError(f"not a table of this workspace: {table._workspace_path}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._kept.pop(table._workspace_path, None)
