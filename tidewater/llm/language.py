"""Language identification with character language models.

Per language, an interpolated Kneser-Ney model over the characters of a word is
built from labelled documents. Models are kept as sorted arrays of n-gram hashes
with one column of log probabilities per language. A document goes to the
language with the lowest cross-entropy per character, and is flagged as rejected
when even that lies above what the language's own documents show.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import WordCache, map_texts

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
ORDER = 4
SAMPLE_DOCS = 1500  # labelled documents per language that the models are built from
DISCOUNT = 0.75
SCORES = "doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean"


def letter_words(text: str | None) -> list[str]:
    """Runs of letters, lower-cased; none for null or a text without letters.

    Signs like ² or ½ count as part of a run that holds a letter, but make none by themselves.
    """
    return [w for w in LETTERS.findall(text.lower()) if w[0].isalpha() or any(map(str.isalpha, w))] if text else []


def gram_hashes(words: list[str], order: int = ORDER) -> tuple[list[np.ndarray], np.ndarray]:
    """For each character and word end: hashes of the 1- to ``order``-grams that end there; and its word's index."""
    text = "".join(f"{chr(2) * (order - 1)}{w}{chr(3)}" for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    mixed = (codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    real = np.flatnonzero(codes != 2)
    grams, hashed = [], np.zeros_like(mixed)
    for n in range(order):
        hashed = hashed * np.uint64(0xD6E8FEB86659FD93) + np.roll(mixed, n)
        grams.append(hashed[real] | np.uint64(1))
    return grams, np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])


@dataclass
class LanguageModels:
    """Log probabilities (natural) by n-gram hash, all languages side by side."""

    languages: list[str]
    grams: list[np.ndarray]  # per order: sorted hashes
    logs: list[np.ndarray]  # per order: log probability of the last character, by language
    contexts: list[np.ndarray]  # per order above 1: sorted hashes of the contexts
    backoffs: list[np.ndarray]  # per order above 1: log weight of the shorter context, by language
    temperature: float = 1.0
    limits: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def word_losses(self, words: list[str]) -> np.ndarray:
        """Negative log probability of each word by language (word end included)."""
        grams, owner = gram_hashes(words, len(self.grams))
        before = _context_hashes(words, len(self.grams))
        at = _find(self.grams[0], grams[0])
        score = np.where((at >= 0)[:, None], self.logs[0][at], np.log(1e-6))
        for n in range(1, len(self.grams)):
            at = _find(self.grams[n], grams[n])
            back = _find(self.contexts[n - 1], before[n - 1])
            longer = np.where((back >= 0)[:, None], self.backoffs[n - 1][back], 0) + score
            score = np.where((at >= 0)[:, None], self.logs[n][at], longer)
        out = np.zeros((len(words), len(self.languages)), np.float32)
        starts = np.searchsorted(owner, np.arange(len(words)))
        return -np.add.reduceat(score, starts, axis=0).astype(np.float32) if len(words) else out


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Position of each key in a sorted array, -1 if absent."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def _context_hashes(words: list[str], order: int) -> list[np.ndarray]:
    """For each character and word end: hashes of the 1 to ``order - 1`` characters before it."""
    text = "".join(f"{chr(2) * (order - 1)}{w}{chr(3)}" for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    mixed = (codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    real = np.flatnonzero(codes != 2)
    out, hashed = [], np.zeros_like(mixed)
    for n in range(1, order):
        hashed = hashed * np.uint64(0xD6E8FEB86659FD93) + np.roll(mixed, n)
        out.append(hashed[real] | np.uint64(1))
    return out


def kneser_ney(counts: dict[str, Counter], order: int = ORDER, discount: float = DISCOUNT) -> LanguageModels:
    """Interpolated Kneser-Ney character models from word counts by language."""
    languages = sorted(counts)
    per_language = []
    for language in languages:
        words = list(counts[language])
        weight = np.array([counts[language][w] for w in words], np.float64)
        grams, owner = gram_hashes(words, order)
        before = _context_hashes(words, order)
        per_language.append((grams, before, weight[owner]))

    def merged(columns: list[np.ndarray]) -> np.ndarray:
        return np.unique(np.concatenate(columns))

    grams = [merged([g[n] for g, _, _ in per_language]) for n in range(order)]
    contexts = [merged([b[n] for _, b, _ in per_language]) for n in range(order - 1)]
    logs = [np.zeros((len(g), len(languages))) for g in grams]
    backoffs = [np.zeros((len(c), len(languages))) for c in contexts]
    shorter = [np.zeros(len(g), np.int64) for g in grams]  # row of the n-gram without its first character
    within = [np.zeros(len(g), np.int64) for g in grams]  # row of its context
    for g, b, _ in per_language:
        for n in range(1, order):
            rows = np.searchsorted(grams[n], g[n])
            shorter[n][rows] = np.searchsorted(grams[n - 1], g[n - 1])
            within[n][rows] = np.searchsorted(contexts[n - 1], b[n - 1])
    for k, (g, b, weight) in enumerate(per_language):
        counts_of: list[np.ndarray] = [np.zeros(0)] * order
        counts_of[order - 1] = np.bincount(np.searchsorted(grams[order - 1], g[order - 1]), weight, len(grams[order - 1]))
        for n in range(order - 1, 0, -1):  # below the top, an n-gram counts by how many characters precede it
            seen = np.bincount(np.searchsorted(grams[n], g[n]), minlength=len(grams[n])) > 0
            counts_of[n - 1] = np.bincount(shorter[n][seen], minlength=len(grams[n - 1])).astype(np.float64)
        uniform = 1 / (len(grams[0]) + 1)
        total = counts_of[0].sum()
        kinds = np.count_nonzero(counts_of[0])
        p = (np.maximum(counts_of[0] - discount, 0) + discount * kinds * uniform) / total
        logs[0][:, k] = np.log(p)
        for n in range(1, order):
            total = np.bincount(within[n], counts_of[n], len(contexts[n - 1]))
            kinds = np.bincount(within[n], counts_of[n] > 0, len(contexts[n - 1]))
            left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            own = np.where(total[within[n]] > 0, np.maximum(counts_of[n] - discount, 0) / np.maximum(total[within[n]], 1), 0)
            p = own + left[within[n]] * p[shorter[n]]
            logs[n][:, k] = np.log(p)
            backoffs[n - 1][:, k] = np.log(left)
    return LanguageModels(languages, grams, [x.astype(np.float32) for x in logs], contexts, [x.astype(np.float32) for x in backoffs])


def word_counts(docs: DataFrame) -> dict[str, Counter]:
    """Words and their counts by language of a bounded set of labelled documents."""

    def start_task():
        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            found: dict[str, Counter] = {}
            for language, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found.setdefault(language, Counter()).update(letter_words(text))
            rows = [(k, w, n) for k, c in found.items() for w, n in c.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["lang", "word", "n"])

        return work

    counts: dict[str, Counter] = {}
    for row in map_texts(docs, ["lang", "text"], start_task, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n")).toArrow().to_pylist():
        counts.setdefault(row["lang"], Counter())[row["word"]] = row["sum(n)"]
    return counts


def sample_per_language(docs: DataFrame, size: int, salt: int) -> DataFrame:
    """About ``size`` documents of each language (all, if fewer), chosen by a hash of the text."""
    totals = docs.groupBy("lang").agg(F.count("*").alias("n")).collect()
    share = F.lit(None).cast("double")
    for row in totals:
        share = F.when(F.col("lang") == row["lang"], F.lit(min(1.0, size / row["n"]))).otherwise(share)
    return docs.where(F.pmod(F.xxhash64("text", F.lit(salt)), F.lit(1_000_000)) < share * 1_000_000)


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, reject_quantile: float = 0.999) -> LanguageModels:
    """Build and calibrate the models from ``text`` and ``lang`` of labelled documents.

    At most about ``sample_docs`` documents per language are read for the models,
    and a fifth as many others for the confidence and the rejection limits. Rows
    without language or text are left out; with no row at all the models know no
    language and every document is ``und``.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    part = F.pmod(F.xxhash64("text"), F.lit(6))
    counts = {k: c for k, c in word_counts(sample_per_language(rows.where(part > 0), sample_docs, 1)).items() if c}
    if not counts:
        return LanguageModels([], [], [], [], [])
    models = kneser_ney(counts)
    held = sample_per_language(rows.where(part == 0), sample_docs // 5, 2).withColumn("doc_id", F.lit(0).cast("long"))
    losses: list[tuple[int, np.ndarray]] = []
    names = {k: i for i, k in enumerate(models.languages)}
    for row in _cross_entropies(held, models).select("lang", "entropies").toArrow().to_pylist():
        if row["entropies"] and row["lang"] in names:
            losses.append((names[row["lang"]], np.array(row["entropies"])))
    models.limits = np.full(len(names), np.inf)
    if losses:
        true, matrix = np.array([k for k, _ in losses]), np.stack([x for _, x in losses])
        grid = 2.0 ** np.arange(-2, 8)
        models.temperature = float(min(grid, key=lambda t: -np.log(_posterior(matrix, t)[np.arange(len(true)), true] + 1e-9).mean()))
        for k in range(len(names)):
            if (true == k).any():
                models.limits[k] = np.quantile(matrix[true == k, k], reject_quantile)
    return models


def _posterior(entropies: np.ndarray, temperature: float) -> np.ndarray:
    """Probabilities of the languages given cross-entropies per character (rows)."""
    x = np.exp(-temperature * (entropies - entropies.min(axis=1, keepdims=True)))
    return x / x.sum(axis=1, keepdims=True)


def _cross_entropies(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Per document its cross-entropy per character under each language; null without letters."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def start_task():
        cache = _losses(shared.value)

        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            split = [letter_words(t) for t in batch.column(2).to_pylist()]
            rows_of = cache.table(set().union(*split))
            out = []
            for words in split:
                if not words:
                    out.append(None)
                    continue
                total = np.frombuffer(b"".join(map(rows_of.__getitem__, words)), np.float32).reshape(len(words), -1).sum(axis=0, dtype=np.float64)
                out.append(total / (sum(map(len, words)) + len(words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(out, pa.list_(pa.float64()))], ["doc_id", "lang", "entropies"]
            )

        return work

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string").alias("lang")
    return map_texts(docs.select("doc_id", lang, "text"), ["doc_id", "lang", "text"], start_task, "doc_id long, lang string, entropies array<double>")


_CACHES: dict[int, tuple[LanguageModels, WordCache]] = {}


def _losses(models: LanguageModels) -> WordCache:
    """This worker's cache of word losses under the given models."""
    if id(models) not in _CACHES:
        _CACHES.clear()
        _CACHES[id(models)] = (models, WordCache(lambda words: (row.tobytes() for row in models.word_losses(words))))
    return _CACHES[id(models)][1]


def predict(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Language of every document from its whole text.

    Returns ``doc_id, lang_pred, score, cross_entropy, rejected``. ``lang_pred``
    is ``und`` with score 0 if the text is null or has no letter. ``rejected``
    tells that the text fits no known language well; the best one is still named.
    """
    names = F.array(*[F.lit(x) for x in models.languages]) if models.languages else F.array().cast("array<string>")
    if not models.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("cross_entropy"), F.lit(True).alias("rejected"))
    least = F.array_min("entropies")
    best = F.array_position("entropies", F.col("least")).cast("int")
    weight = F.aggregate("entropies", F.lit(0.0), lambda a, x: a + F.exp((F.col("least") - x) * models.temperature))
    limits = F.array(*[F.lit(float(x)) for x in models.limits])
    return (
        _cross_entropies(docs, models)
        .withColumn("least", least)
        .withColumn("best", best)
        .select(
            "doc_id",
            F.when(F.col("best").isNull(), UNKNOWN).otherwise(F.element_at(names, F.col("best"))).alias("lang_pred"),
            F.when(F.col("best").isNull(), 0.0).otherwise(1 / weight).alias("score"),
            F.col("least").alias("cross_entropy"),
            F.when(F.col("best").isNull(), True).otherwise(F.col("least") > F.element_at(limits, F.col("best"))).alias("rejected"),
        )
    )
