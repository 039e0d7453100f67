"""From raw documents to token ids: the stages that turn a crawl into training data.

Each stage works on all that the one before kept. Its result is written to the
session's shared folder and read from there by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.contamination import judge_contamination
from tapline.llm.near_duplicates import near_duplicates
from tapline.llm.piece_trie import read_pieces, vocabulary_path
from tapline.llm.private_data import mask_private_data
from tapline.llm.subwords import VOCABULARY, encode_texts
from tapline.llm.text_arrays import store
from tapline.llm.toxicity import labelled_documents, train_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't find toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return without_toxic(docs, train_toxicity(labelled_documents(docs, labels)))


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; rows that repeat it are dropped too."""
    groups = near_duplicates(docs)
    rows = store(groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count(F.lit(1)).alias("times")
    ).where("NOT kept OR times > 1"), "dropped-copies")
    left = docs.join(rows.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = rows.where("kept").select("doc_id")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark passages to a notable part, whether or not they have an id of their own."""
    row = F.xxhash64("doc_id", "text")
    found = judge_contamination(docs.select(row.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    bad = found.where("contaminated").select(F.col("doc_id").alias("row")).distinct()
    return docs.join(bad, row == F.col("row"), "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    masked = mask_private_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode_subwords(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, read_pieces(vocabulary_path(VOCABULARY)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("subword encoding", encode_subwords),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
