"""Documents that share most of their five-word shingles.

Candidates come from a MinHash forest: each of several trees holds every distinct
text under a label of hash values, and texts meet where their labels share a
prefix. Prefixes start at full length and are shortened until a pair at the
threshold meets in some tree with the target probability. Texts that meet are
brought together and compared exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.repeats import phrase_prints
from tidewater.llm.words import WordCache, map_texts
from tidewater.operators.components import components
from tidewater.session import work_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES, LABEL_LENGTH = 24, 8
RECALL = 0.9999
TOGETHER = 400  # texts of one candidate group compared in one task at a time
WORDS = re.compile(r"\w+")

_word_hashes = WordCache(lambda words: (xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for w in words))


def shingles(texts: list[str | None], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Distinct shingle hashes of each text, sorted; a text of fewer words is one shingle, one of none has none.

    Case and punctuation don't count.
    """
    split = [WORDS.findall(t.lower()) if t else [] for t in texts]
    table = _word_hashes.table(set().union(*split))
    out = []
    for words in split:
        hashes = np.fromiter(map(table.__getitem__, words), np.uint64, len(words))
        out.append(np.unique(phrase_prints(hashes, min(size, len(words)))) if words else np.zeros(0, np.uint64))
    return out


def prefix_length(similarity: float, recall: float, trees: int = TREES, longest: int = LABEL_LENGTH) -> int:
    """Shorten prefixes from ``longest`` until a pair this similar meets in a tree with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def tree_labels(own: np.ndarray, trees: int, length: int) -> np.ndarray:
    """Prefix of the label of a text in every tree, as one 64-bit key each."""
    seeds = np.random.default_rng(7).integers(1, 1 << 32, (2, trees * length), dtype=np.uint32) | np.uint32(1)
    least = np.full(trees * length, np.iinfo(np.uint32).max, np.uint32)
    small = (own >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(small), 8192):
        mixed = small[start : start + 8192, None] * seeds[0] + seeds[1]
        np.minimum(least, mixed.min(axis=0), out=least)
    keys = np.arange(trees, dtype=np.uint64) + np.uint64(1)
    for column in least.reshape(trees, length).T:
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def links_among(sets: list[np.ndarray], similarity: float, first: int | None = None) -> np.ndarray:
    """Which pairs of shingle sets are similar enough (symmetric, no self links), by exact Jaccard similarity.

    With ``first``, only pairs between the first so many sets and the others.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    number = np.cumsum(common) - 1
    owner, column = owner[common[column]], number[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), 8192):
        a, b = np.searchsorted(column, [start, start + 8192])
        part = np.zeros((len(sets), min(8192, int(common.sum()) - start)), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    union = sizes[:, None] + sizes[None, :] - shared
    linked = shared >= similarity * union - 1e-6
    np.fill_diagonal(linked, False)
    if first is not None:
        linked[:first, :first] = linked[first:, first:] = False
    return linked


def least_reached(linked: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Least key that each row reaches over links."""
    roots = keys.copy()
    while True:
        offers = np.where(linked, roots[None, :], np.iinfo(np.int64).max).min(axis=1)
        nearer = np.minimum(roots, offers)
        if (nearer == roots).all():
            return roots
        roots = nearer


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Class and number of links of every document.

    Returns ``doc_id, class_id, n_links, text_hash, is_first``: a link joins two rows whose shingle sets
    have a Jaccard similarity of at least ``similarity``; a class is what links
    connect, named by its least ``doc_id``. ``is_first`` marks the document that
    stands for its class; with ``text_hash`` (Spark's ``xxhash64`` of the text) it can
    be found again even where ids repeat or are null. Equal texts are compared once and
    counted in full. A text without a word has no links and is its own class.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    length = prefix_length(similarity, recall)

    def start_task():
        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            sets = shingles(batch.column(2).to_pylist())
            keys = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
            labels = [tree_labels(s, TREES, length) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(keys, pa.int64()), pa.array(labels, pa.list_(pa.int64()))],
                ["doc_id", "row_key", "text_key", "labels"],
            )

        return work

    rows = docs.select("doc_id", F.xxhash64("text").alias("row_key"), "text")
    schema = "doc_id long, row_key long, text_key long, labels array<long>"
    map_texts(rows, ["doc_id", "row_key", "text"], start_task, schema).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    # Texts that meet in a tree, each tied to the least text there.
    entries = sketches.where("text_key is not null").select("text_key", F.explode("labels").alias("label")).distinct()
    met = entries.groupBy("label").agg(F.min("text_key").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = components(entries.join(met, "label").where("text_key != hub").select(F.col("text_key").alias("a"), F.col("hub").alias("b")))
    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    texts = sketches.groupBy("text_key").agg(F.count("*").alias("copies"), F.min(F.struct("row_key", "doc_id")).alias("one"))
    chosen = texts.join(groups.join(sizes, "root"), F.col("text_key") == F.col("node"))
    chosen = chosen.select("text_key", "copies", "root", "size", F.col("one.row_key").alias("row_key"), F.col("one.doc_id").alias("one_id"))

    # Each text goes to the tasks of its group: one for a small group, one per pair of parts for a large one.
    tasks = groups.count() // TOGETHER + 1
    parts = F.ceil(F.col("size") / TOGETHER).cast("int")
    own = F.pmod(F.xxhash64("text_key"), F.col("parts")).cast("int")
    placed = (
        rows.join(chosen, "row_key")
        .where(F.col("doc_id").eqNullSafe(F.col("one_id")))
        .withColumn("parts", parts)
        .withColumn("part", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("task", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("root"), F.lit(tasks))).otherwise(F.col("root")))
        .select("task", "parts", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "root", "text_key", "copies", "text")
        .withColumn("parts", F.least("parts", F.lit(2)))
    )

    def verify(key: tuple, table: pa.Table) -> pa.Table:
        low, high = key[2].as_py(), key[3].as_py()
        keys, first = np.unique(table.column("text_key").to_numpy(), return_index=True)
        roots, part = table.column("root").to_numpy()[first], table.column("part").to_numpy()[first]
        copies = table.column("copies").to_numpy()[first]
        text = table.column("text")
        order = np.lexsort((part, roots))
        cuts = np.flatnonzero(np.diff(roots[order])) + 1
        out: list[tuple[np.ndarray, ...]] = []
        for members in np.split(order, cuts):
            sets = shingles([text[int(i)].as_py() for i in first[members]])
            linked = links_among(sets, similarity, None if low == high else int((part[members] == low).sum()))
            out.append((keys[members], linked @ copies[members], least_reached(linked, keys[members])))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)]
        return pa.table(dict(zip(("text_key", "links", "reached"), columns, strict=True)))

    compared = placed.groupBy("task", "parts", "low", "high").applyInArrow(verify, "text_key long, links long, reached long")
    compared.where("links > 0").write.parquet(f"{folder}/links")
    verified = spark.read.parquet(f"{folder}/links")
    joined = components(verified.select(F.col("text_key").alias("a"), F.col("reached").alias("b")))
    links = verified.groupBy("text_key").agg(F.sum("links").alias("links"))

    by_text = texts.select("text_key", "copies").join(links, "text_key", "left").join(joined, F.col("text_key") == F.col("node"), "left")
    by_text = by_text.select("text_key", F.coalesce("root", "text_key").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = sketches.select("doc_id", "row_key", "text_key").join(by_text.where("text_key is not null"), "text_key", "left")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    firsts = known.where("root is not null").groupBy("root").agg(F.min(place).alias("first"))
    return known.join(firsts, "root", "left").select(
        "doc_id",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.col("row_key").alias("text_hash"),
        F.coalesce(F.col("first") == place, F.lit(True)).alias("is_first"),
    )
