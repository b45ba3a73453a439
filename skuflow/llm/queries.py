"""The operators applied to whole tables of a data folder: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuflow.llm import (
    curve_shards,
    exact,
    hard_negatives,
    licences,
    neighbours,
    packing,
    pieces,
    quality,
    simhash,
    substrings,
    vector_codes,
)
from skuflow.session import fresh_dir, materialize

SHARDS = 40
TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """A quarter of the documents, by id: their labels are never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_quality(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """A quality model from the documents marked good and the web text around them."""
    web = _read(spark, data_dir, "documents").where(~held_out()).select("doc_id", "text")
    good = _read(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct()
    return quality.train_quality_model(web.join(good, "doc_id", "left_semi"), web)


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with the decision at the threshold."""
    model = learn_quality(spark, data_dir)
    scored = _read(spark, data_dir, "documents").withColumn("score", quality.quality_score(model, F.col("text")))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.GOOD_SCORE).cast("int").alias("predicted"),
    )


def shard_documents_along_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in shards of equal row counts, neighbours in source, language and length together."""
    docs = _read(spark, data_dir, "documents")
    sharded = curve_shards.shard_along_curve(docs, ["source", "lang", "n_chars"], SHARDS, tie_break=["doc_id"])
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return sharded.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in the packed training sequences."""
    _, packed = packing.pack_sequences(_read(spark, data_dir, "documents"), tokenizer_file(TOKENIZER))
    return packed.drop("task", "among")


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents added to a new digest index: which of equal texts stays."""
    index = exact.DigestIndex(spark, fresh_dir(spark, "digest_index"))
    found = exact.deduplicate(_read(spark, data_dir, "documents"), index)
    return found.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("text_digest")).alias("text_sha256")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicate_groups(_read(spark, data_dir, "documents"))
    return found.select("doc_id", "fingerprint", "component_id")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    cut = substrings.remove_repeated_passages(_read(spark, data_dir, "documents"))
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all embeddings."""
    vectors = _read(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, chunk by chunk, with a checksum of the text they decode to."""
    model = tokenizer_file(PIECES)
    encoded = pieces.encode_pieces(_read(spark, data_dir, "documents"), model)
    return pieces.decode_pieces(encoded, model).select(
        "doc_id", "chunk", "ids", F.crc32(F.encode("text", "UTF-8")).alias("decoded_crc32")
    )


def find_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and licence texts in every document."""
    found = licences.scan_licences(_read(spark, data_dir, "documents"))
    phrases = F.filter("spans", lambda span: span["kind"] == licences.PHRASE)
    starts = F.transform(phrases, lambda span: span["first_word"])

    def labels(spans: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        "score",
    )


def mine_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with every seventh label moved on by one."""
    vectors = _read(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of its label and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(_read(spark, data_dir, "embeddings"), keep=("label",))
    coded = materialize(coded, "embedding_codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("code", lambda index: F.lower(F.lpad(F.hex(index), 2, "0")))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.array_join(digits, "").alias("code"),
        "error",
        "label_error",
        F.lit(books.digest()).alias("codebooks_sha256"),
    )
