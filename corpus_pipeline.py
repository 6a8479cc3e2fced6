"""Preparation of a document table for training: from raw documents to packed sequences.

Every stage takes all documents that the one before has kept and is written to
the shared folder before the next one reads it. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import near_duplicates, packing, queries, repeats, surrogates, toxicity
from tidewater.session import read_table, work_dir

REJECT_FROM = 0.7
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely toxic, as learned from the labelled ones."""
    model = toxicity.fit(queries.labelled_documents(spark, sf_dir, docs))
    return toxicity.score(docs, model, COLUMNS).where(F.col("score") < REJECT_FROM).select(*COLUMNS)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate class."""
    found = near_duplicates.near_duplicates(docs).where("is_first").select(F.col("doc_id").alias("kept_id"), "text_hash")
    kept = found.distinct()
    left = docs.select(*COLUMNS).withColumn("text_hash", F.xxhash64("text"))
    same = left["doc_id"].eqNullSafe(kept["kept_id"]) & (left["text_hash"] == kept["text_hash"])
    one = left.join(kept, same, "left_semi").select(*COLUMNS)
    unique = docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    return one if unique else one.dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; documents without any keep their text as it is."""
    found = repeats.remove_repeats(docs, keep=COLUMNS)
    cut = F.col("n_removed") > 0
    text = F.when(cut, F.col("kept_text")).otherwise(F.col("text"))
    size = F.when(cut, F.length("kept_text").cast("long")).otherwise(F.col("n_chars"))
    return found.select("doc_id", text.alias("text"), "lang", "source", size.alias("n_chars"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data and credentials."""
    found = surrogates.replace_entities(docs.select(*COLUMNS))
    size = F.when(F.col("n_replaced") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return found.select("doc_id", "text", "lang", "source", size.alias("n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json").read_text())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeats),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
