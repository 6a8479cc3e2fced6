"""Choice of documents that read like a target set, by cross-entropy difference.

Two word bigram models share one vocabulary, all words of the corpus: one of the
target texts, one of the whole corpus, its counts scaled to the size of the target
so that both are equally smooth. A document scores the mean difference of their
losses per word: the lower, the more it is like the target and unlike the corpus
at large.

Every pair of words that occurs twice has its true count in both models. Only
common pairs, whose number is bounded, are sent to every task; all others stay in
a table that grows with the corpus. Both its counts and the documents' pairs are
dealt over buckets by signature, so that a bucket meets its own pairs only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import map_texts
from tidewater.session import work_dir

WORD_SHARE = 5e-6  # of a set's words: from here on a word has a frequency of its own, others share their mean
PAIR_SHARE = 2e-6  # of a set's words: from here on a pair is sent to every task, others are looked up in their bucket
PRIOR = 50.0  # weight of a word's overall frequency against what follows the word before it
BUCKET_WORDS = 4_000_000  # words of the corpus for each bucket of pairs
PLACE_BITS = 19  # enough for all common words of two sets
MODELS = ("target", "corpus")
COUNTED = "bucket int, pairs array<long>, target array<int>, corpus array<int>"
# Documents are read in runs. A document's own row has its place in the run and its bits by common pairs; a bucket's
# row has the other pairs of a run with the places of their documents, and later the bits that they save.
OWN = "run long, place int, doc_id long, n_words long, target_bits double, corpus_bits double, places array<int>"
MEASURED = f"bucket int, {OWN}, pairs array<long>"
LOOKED_UP = f"{OWN}, target array<double>, corpus array<double>"
SCORES = "doc_id long, n_words long, target_loss double, corpus_loss double, difference double"


@dataclass
class CommonCounts:
    """What every task knows of both models. Words and pairs go by 64-bit signatures, in ascending order.

    The last column of ``single`` and ``totals`` stands for each rare word.
    """

    words: np.ndarray
    single: np.ndarray  # by model and word: probability
    totals: np.ndarray  # by model and word: occurrences
    scale: np.ndarray  # by model: weight of a count
    pairs: np.ndarray
    counts: np.ndarray  # by model and pair

    def pair_signatures(self, words: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Every word with the one before it: bits of both, the word's place, and whether the one before is rare."""
        own = words.view(np.uint64)
        before = np.concatenate([own[:1], own[:-1]])
        mixed = ((before << np.uint64(1) | before >> np.uint64(63)) ^ own) >> np.uint64(PLACE_BITS + 1) << np.uint64(PLACE_BITS + 1)
        after_rare = np.concatenate([place[:1], place[:-1]]) == len(self.words)
        return (mixed | (place.astype(np.uint64) << np.uint64(1)) | after_rare.astype(np.uint64)).view(np.int64)

    def bits(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Loss of every word under both models, by common pairs only; all pairs; and which of them aren't common.

        ``starts`` are positions without a word before.
        """
        place = places(self.words, words)
        pairs = self.pair_signatures(words, place)
        known = places(self.pairs, pairs)
        rare = known == len(self.pairs)
        rare[starts] = False
        seen = np.hstack([self.counts, np.zeros((2, 1))])[:, known]
        single = self.single[:, place]
        p = (seen + PRIOR * single) / (self.totals[:, np.concatenate([place[:1], place[:-1]])] + PRIOR)
        p[:, starts] = single[:, starts]
        return -np.log2(p), pairs, rare

    def saved_bits(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What the counts of pairs take off the loss without them, by model and pair."""
        seen = counts * self.scale[:, None]
        rare_total = self.totals[:, -1:]
        # How often a rare word occurs is known on average only, but never less often than the pair.
        spread = np.where(pairs & 1, np.log2((np.maximum(rare_total, seen) + PRIOR) / (rare_total + PRIOR)), 0)
        return np.log2(1 + seen / (PRIOR * self.single[:, pairs >> 1 & (1 << PLACE_BITS) - 1])) - spread


@dataclass
class MatchedModels:
    """Counts that every task knows, and a table of all other pairs (``bucket, pair, target, corpus``)."""

    common: CommonCounts
    rare_pairs: DataFrame
    buckets: int


def places(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions in a sorted array, or its length for what it lacks."""
    at = np.searchsorted(known, wanted)
    found = np.append(known, 0)[at] == wanted
    return np.where(found & (at < len(known)), at, len(known))


def word_signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all words of several texts, split at ASCII white space, and the number of words of each text."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, text = split.flatten(), pc.list_parent_indices(split).to_numpy()
    coded = words.dictionary_encode()
    known = [w.encode() for w in coded.dictionary.to_pylist()]
    signatures = np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known)).view(np.int64)
    some = pc.binary_length(words).to_numpy() > 0
    return signatures[coded.indices.to_numpy()[some]], np.bincount(text[some], minlength=len(texts)).astype(np.int64)


def _dealt(pairs: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of pairs by bucket, the buckets that have any, and where each begins and the last one ends."""
    bucket = ((pairs.view(np.uint64) >> np.uint64(33)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    own, starts = np.unique(bucket[order], return_index=True)
    return order, own, np.append(starts, len(pairs)).astype(np.int32)


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _batch(schema: str, columns: dict[str, pa.Array], as_table: bool = False) -> pa.RecordBatch | pa.Table:
    """The given columns, and nulls for all others of a schema."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64()}
    kinds |= {f"array<{name}>": pa.list_(kind) for name, kind in kinds.items()}
    rows = len(next(iter(columns.values())))
    names = dict(x.split() for x in schema.split(", "))
    values = [columns[name] if name in columns else pa.nulls(rows, kinds[kind]) for name, kind in names.items()]
    return (pa.Table if as_table else pa.RecordBatch).from_arrays(values, list(names))


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _written(table: DataFrame, name: str) -> DataFrame:
    path = work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _members(target: DataFrame | Column, corpus: DataFrame) -> DataFrame:
    """``target, corpus, text``: all texts, and which of the two sets each one belongs to."""
    if isinstance(target, Column):
        return corpus.select(F.coalesce(target, F.lit(False)).alias("target"), F.lit(True).alias("corpus"), "text")
    own = target.select(F.lit(True).alias("target"), F.lit(False).alias("corpus"), "text")
    return own.union(corpus.select(F.lit(False), F.lit(True), "text"))


def _tally(keys: np.ndarray, owner: np.ndarray, batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct keys, and by set how often each occurs in its texts; ``owner`` is the text of every key."""
    found, at = np.unique(keys, return_inverse=True)
    chosen = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(len(MODELS))]
    return found, [np.bincount(at[x[owner]], minlength=len(found)) for x in chosen]


def _count_words():
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words, counts = word_signatures(batch.column(2))
        word, n = _tally(words, np.repeat(np.arange(len(counts)), counts), batch)
        yield pa.RecordBatch.from_arrays([pa.array(word), *map(pa.array, n)], ["word", *MODELS])

    return work


def _word_counts(texts: DataFrame) -> DataFrame:
    found = map_texts(texts, [*MODELS, "text"], _count_words, "word long, target long, corpus long")
    return found.groupBy("word").agg(*[F.sum(m).alias(m) for m in MODELS])


def _pair_counts(texts: DataFrame, common: CommonCounts, buckets: int) -> DataFrame:
    """True counts of all pairs that occur twice in a set."""
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def start_task():
        common = shared.value

        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            words, counts = word_signatures(batch.column(2))
            inside = np.ones(len(words), bool)
            inside[(np.cumsum(counts) - counts)[counts > 0]] = False
            owner = np.repeat(np.arange(len(counts)), counts)[inside]
            pairs, n = _tally(common.pair_signatures(words, places(common.words, words))[inside], owner, batch)
            order, own, offsets = _dealt(pairs, buckets)
            columns = [pa.array(own), _lists(offsets, pairs[order]), *[_lists(offsets, x[order].astype(np.int32)) for x in n]]
            yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in COUNTED.split(", ")])

        return work

    def add_up(key: tuple, parts: pa.Table) -> pa.Table:
        pairs, at = np.unique(_flat(parts["pairs"]), return_inverse=True)
        sums = [np.bincount(at, _flat(parts[m]), len(pairs)).astype(np.int64) for m in MODELS]
        kept = np.maximum(*sums) > 1
        return pa.table({"bucket": np.full(kept.sum(), key[0].as_py(), np.int32), "pair": pairs[kept], **{m: x[kept] for m, x in zip(MODELS, sums, strict=True)}})

    found = map_texts(texts, [*MODELS, "text"], start_task, COUNTED)
    return found.groupBy("bucket").applyInArrow(add_up, "bucket int, pair long, target long, corpus long")


def _at_least(sizes: np.ndarray, share: float):
    """Whether a count reaches a share of its set, and two."""
    return F.greatest(*[(F.col(m) >= max(2.0, float(n) * share)).cast("int") for m, n in zip(MODELS, sizes, strict=True)]) == 1


def fit(target: DataFrame | Column, corpus: DataFrame) -> MatchedModels:
    """Count words and pairs of all texts of both sets.

    The target is a table of its own, or a condition on the rows of the corpus, whose texts
    are then read once for both sets.

    Pairs that occur once in each set at most say nothing and are left out. Null and
    blank texts count for nothing.
    """
    texts = _members(target, corpus)
    words = _written(_word_counts(texts), "words")
    sums = [F.coalesce(F.sum(m), F.lit(0)) for m in MODELS]
    sizes = np.array(words.agg(*sums).first(), np.float64)
    is_common = _at_least(sizes, WORD_SHARE)
    known = words.where(is_common).orderBy("word").toArrow()
    *rest, distinct = words.where(~is_common).agg(*sums, F.count("*")).first()
    scale = np.array([1.0, min(1.0, max(sizes[0], 1) / max(sizes[1], 1))])
    totals = np.stack([np.append(known[m].to_numpy(), n / max(distinct, 1)) for m, n in zip(MODELS, rest, strict=True)]) * scale[:, None]
    single = totals + 0.5 * scale[1]
    mass = single[:, :-1].sum(axis=1) + single[:, -1] * max(distinct, 1)
    common = CommonCounts(known["word"].to_numpy(), single / mass[:, None], totals, scale, np.zeros(0, np.int64), np.zeros((2, 0)))

    buckets = int(sizes.sum() // BUCKET_WORDS) + 1
    pairs = _written(_pair_counts(texts, common, buckets), "pairs")
    is_common = _at_least(sizes, PAIR_SHARE)
    known = pairs.where(is_common).select("pair", *MODELS).orderBy("pair").toArrow()
    common.pairs = known["pair"].to_numpy()
    common.counts = np.stack([known[m].to_numpy() for m in MODELS]) * scale[:, None]
    return MatchedModels(common, pairs.where(~is_common), buckets)


def score(docs: DataFrame, models: MatchedModels) -> DataFrame:
    """``doc_id, n_words, target_loss, corpus_loss, difference`` (bits per word) of every document.

    The losses of a text without words are null. Repeated and null ids keep a row each.
    """
    shared, buckets = docs.sparkSession.sparkContext.broadcast(models.common), models.buckets

    def start_task():
        common = shared.value
        run = TaskContext.get().partitionId() << 32

        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            nonlocal run
            words, counts = word_signatures(batch.column(1))
            some, n = counts > 0, len(counts)
            bits, pairs, text = np.zeros((2, n)), np.zeros(0, np.int64), np.zeros(0, np.int32)
            if len(words):
                losses, pairs, rare = common.bits(words, (np.cumsum(counts) - counts)[some])
                bits[:, some] = np.add.reduceat(losses, (np.cumsum(counts) - counts)[some], axis=1)
                pairs, text = pairs[rare], np.repeat(np.arange(n, dtype=np.int32), counts)[rare]
            place = np.arange(n, dtype=np.int32)
            own = {"bucket": pa.array(((run + np.arange(n)) % buckets).astype(np.int32)), "run": pa.array(np.full(n, run)), "place": pa.array(place)}
            yield _batch(MEASURED, own | {"doc_id": batch.column(0), "n_words": pa.array(counts), **{f"{m}_bits": pa.array(x) for m, x in zip(MODELS, bits, strict=True)}})
            order, bucket, offsets = _dealt(pairs, buckets)
            dealt = {"places": _lists(offsets, text[order]), "pairs": _lists(offsets, pairs[order])}
            yield _batch(MEASURED, {"bucket": pa.array(bucket), "run": pa.array(np.full(len(bucket), run)), **dealt})
            run += 1

        return work

    def look_up(found: pa.Table, known: pa.Table) -> pa.Table:
        """What the pairs of this bucket save; documents' own rows pass through."""
        order = np.argsort(known["pair"].to_numpy())
        pair, counts = known["pair"].to_numpy()[order], np.stack([known[m].to_numpy()[order] for m in MODELS])
        saved = np.hstack([shared.value.saved_bits(pair, counts), np.zeros((2, 1))])
        out = []
        for batch in found.to_batches():
            lists = batch["pairs"].fill_null([])
            at = places(pair, lists.flatten().to_numpy())
            hit = at < len(pair)
            offsets = np.append(0, np.cumsum(hit))[np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))]
            columns = {name: batch[name] for name in batch.schema.names if name not in ("bucket", "pairs", "places")}
            columns["places"] = _lists(offsets, batch["places"].fill_null([]).flatten().to_numpy()[hit])
            out.append(_batch(LOOKED_UP, columns | {m: _lists(offsets, saved[i, at[hit]]) for i, m in enumerate(MODELS)}))
        return pa.Table.from_batches(out, out[0].schema) if out else _batch(LOOKED_UP, {"run": pa.array([], pa.int64())}, as_table=True)

    def add_up(run: pa.Table) -> pa.Table:
        own = run.filter(pc.is_valid(run["place"])).sort_by("place")
        n, at = own["n_words"].to_numpy(), _flat(run["places"])
        bits = [own[f"{m}_bits"].to_numpy() - np.bincount(at, _flat(run[m]), len(own)) for m in MODELS]
        means = [x / np.maximum(n, 1) for x in bits]
        losses = [pa.array(x, mask=n == 0) for x in (*means, means[0] - means[1])]
        return pa.table([own["doc_id"], own["n_words"], *losses], [x.split()[0] for x in SCORES.split(", ")])

    measured = map_texts(docs, [F.col("doc_id").cast("long"), "text"], start_task, MEASURED)
    looked_up = measured.groupBy("bucket").cogroup(models.rare_pairs.groupBy("bucket")).applyInArrow(look_up, LOOKED_UP)
    return looked_up.groupBy("run").applyInArrow(add_up, SCORES)
