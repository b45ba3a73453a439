"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, data_dir): ``docs`` is what the stage
before it kept, ``data_dir`` the folder with the input tables. All stages but
the last return the columns of ``docs``. Every stage's result is written before
the next one starts, so a lost executor costs no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuflow.llm import lines, packing, quality, queries, simhash, substrings
from skuflow.session import Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier scores as good."""
    model = queries.learn_quality(spark, data_dir)
    return docs.where(quality.quality_score(model, F.col("text")) >= quality.GOOD_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with one line of each group of equal or similar lines."""
    return lines.deduplicate_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the least id."""
    groups = simhash.near_duplicate_groups(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return first.dropDuplicates(["doc_id", "fingerprint"]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the long passages that occur more than once."""
    return substrings.remove_repeated_passages(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every piece of every document in the packed sequences."""
    return packing.pack_sequences(docs, queries.tokenizer_file(queries.TOKENIZER))[1].drop("task", "among")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    work = Workspace(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.table(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
