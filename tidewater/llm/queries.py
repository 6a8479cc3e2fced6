"""Jobs that apply the text operators to the tables of a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    balanced, centroids, domain, language, near_duplicates, nearest, negatives, packing, pieces, quality, repeats, surrogates, toxicity,
)
from tidewater.operators.lookups import is_small, small_side
from tidewater.session import read_table


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int, fold: int):
    """Whether a document belongs to one of several folds, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, root, "documents")
    held_out = in_fold(4, 2)
    found = language.predict(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as ids of a SentencePiece model, with a check that they restore its text."""
    return pieces.encode(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model").read_bytes())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Base counts of every document and whether the quality rules keep it."""
    return quality.judge(read_table(spark, root, "documents"))


def labelled_documents(spark: SparkSession, root: str, docs: DataFrame) -> DataFrame:
    """``doc_id, text, toxic`` of the documents with a toxicity label."""
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(small_side(labels), "doc_id")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from learning."""
    docs = read_table(spark, root, "documents")
    held_out = in_fold(3, 1)
    model = toxicity.fit(labelled_documents(spark, root, docs.where(~held_out)))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json").read_text())


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its 35-word passages that also occur elsewhere: counts and digest of what is left."""
    found = repeats.remove_repeats(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document and its number of links."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data and credentials replaced by surrogates."""
    return surrogates.replace_entities(read_table(spark, root, "documents"))


def target_likeness(spark: SparkSession, root: str) -> DataFrame:
    """How much every document reads like those labelled good, against the corpus at large.

    The target is made of all documents labelled good; the corpus model counts every document.
    """
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels")
    good = labels.where("quality = 1").select("doc_id").distinct().withColumn("is_good", F.lit(True))
    marked = docs.join(small_side(good, is_small(labels)), "doc_id", "left")
    return domain.score(docs, domain.fit(F.col("is_good"), marked))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, on vectors in steps of 1/256."""
    table = read_table(spark, root, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = table.where(finite).select("vec_id", steps.alias("vec"))
    return nearest.top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def in_steps(vectors, per_unit: int):
    """Components of an array of floats as whole steps, rounded down."""
    return F.transform(vectors, lambda x: F.floor(x.cast("double") * per_unit).cast("long"))


def is_finite(vectors):
    """Whether an array has no null, infinite or undefined component."""
    return F.forall(vectors, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def clustered_embeddings(spark: SparkSession, root: str, length: int = 64) -> DataFrame:
    """Every embedding of the usual length in one of eight clusters, on vectors in steps of 1/1024."""
    vector = F.col("embedding")
    table = read_table(spark, root, "embeddings").where((F.size(vector) == length) & is_finite(vector))
    start_order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found = centroids.k_means(table.select("vec_id", in_steps(vector, 1024).alias("vec")), start_order, k=8, rounds=10)
    return found.withColumn("centroid_sha256", centroids.centroid_digest(F.col("centroid"))).drop("centroid")


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, on vectors in steps of 1/256; every seventh row has a wrong label."""
    vector, label = F.col("embedding"), F.col("label")
    mislabelled = F.when(F.col("vec_id") % 7 == 0, (label + 1) % 10).otherwise(label)
    table = read_table(spark, root, "embeddings").where(is_finite(vector))
    rows = table.select("vec_id", mislabelled.alias("label"), in_steps(vector, 256).alias("vec"))
    return negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0)


def balanced_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document in training sequences of 1,024 tokens that cost about the same."""
    packed = balanced.pack_balanced(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json").read_text())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
