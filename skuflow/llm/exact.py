"""Exact de-duplication against a persistent index of text digests.

The index is a table with one row per distinct text, bucketed and sorted by
digest. A batch of new documents is first folded to one row per digest, then
joined against the index bucket by bucket, so the index itself is never
shuffled; digests that it lacks are appended to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skuflow.session import Workspace, shuffle_partitions

SPACES = " \t\n\x0b\x0c\r"
#: File among those of an index with its number of buckets; Spark's readers pass over names that begin so.
BUCKETS_FILE = "_buckets"


def normalised(text: Column) -> Column:
    """The text without white space; a missing text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


class DigestIndex:
    """An index of digests kept as Parquet below ``path``.

    A new index gets ``buckets`` buckets, or as many as the session has shuffle
    partitions. The number is stored with the index and holds for every later
    session that opens the same path, whatever its settings. An index without a
    stored number opens only under the number it was written with. ``path``
    must lie in storage that all executors share.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.buckets = self._stored_buckets(path, buckets or shuffle_partitions(spark))
        self.name = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.name} (digest BINARY, keep_id BIGINT, keep_length BIGINT, group_size BIGINT, batch STRING) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{path}'"
        )

    def _stored_buckets(self, path: str, default: int) -> int:
        """The number of buckets stored at ``path``; where there is none, ``default`` is stored."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        file = self.spark._jvm.org.apache.hadoop.fs.Path(folder, BUCKETS_FILE)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if files.exists(file):
            stored = files.open(file)
            try:
                return stored.readInt()
            finally:
                stored.close()
        if files.exists(folder):
            bucket = F.regexp_extract("_metadata.file_name", r"_(\d+)(?:\..*)?$", 1).try_cast("int")
            digests = self.spark.read.schema("digest BINARY").parquet(path)
            if digests.where(~bucket.eqNullSafe(F.pmod(F.hash("digest"), F.lit(default)))).limit(1).count():
                raise ValueError(f"the index at {path} was not written with {default} buckets; name its number of buckets")
        new = files.create(file, False)
        try:
            new.writeInt(default)
        finally:
            new.close()
        return default

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, groups: DataFrame, batch: str) -> None:
        """Add the digests that the index lacks, with the batch that brings them; those it has keep their entry."""
        fresh = groups.join(self.table(), "digest", "left_anti")
        (
            fresh.select("digest", "keep_id", "keep_length", "group_size", F.lit(batch).alias("batch"))
            .repartition(self.buckets, "digest")
            .write.mode("append")
            .format("parquet")
            .bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .saveAsTable(self.name)
        )


def _batch_groups(hashed: DataFrame) -> DataFrame:
    """One row per digest: the row with the longest text, then the least id, stays."""
    best = F.min(F.struct((-F.col("_length")).alias("l"), F.col("doc_id").alias("d")))
    return (
        hashed.groupBy(F.col("_digest").alias("digest"))
        .agg(best.alias("_best"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", F.col("_best.d").alias("keep_id"), (-F.col("_best.l")).alias("keep_length"), "group_size")
    )


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """Add new documents to the index and say of each whether it stays.

    Texts are equal when nothing but white space tells them apart; missing
    texts are equal to empty ones. Returns every row of ``docs`` with
    ``text_digest`` (SHA-256 of the text without white space), ``keep_id``,
    ``group_size`` and ``kept``; columns of these names are replaced. Of equal
    texts in the batch, the one with the most characters stays, then the one
    with the least ``doc_id``. A text that an earlier batch brought does not
    stay: ``keep_id`` then names the earlier document, and ``group_size`` is
    that of the batch that brought it. A row repeated with its id stays as
    often as it is given.

    ``batch`` names the batch. One that is given again, after a stop between its
    entry in the index and the use of the result, is decided as the first time.
    """
    batch = batch or uuid.uuid4().hex
    work = Workspace(docs.sparkSession, "exact_duplicates")
    own = docs.drop("text_digest", "keep_id", "group_size", "kept")
    hashed = own.withColumn("_digest", F.unhex(F.sha2(normalised(F.col("text")), 256)))
    groups = work.table(
        _batch_groups(hashed.select("doc_id", "_digest", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("_length"))),
        "groups",
    )
    known = index.table().where(~F.col("batch").eqNullSafe(F.lit(batch))).select("digest", F.col("keep_id").alias("_known"), F.col("group_size").alias("_known_size"))
    decided = work.table(
        groups.join(known, "digest", "left").select(
            F.col("digest").alias("_digest"),
            F.coalesce("_known", "keep_id").alias("keep_id"),
            F.coalesce("_known_size", "group_size").alias("group_size"),
            F.col("_known").isNull().alias("_new"),
        ),
        "decided",
    )
    index.append(groups, batch)
    return (
        hashed.join(decided, "_digest")
        .withColumn("kept", F.col("_new") & F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .withColumnRenamed("_digest", "text_digest")
        .drop("_new")
    )
