"""Quality rules: base counts and divergence from what a language usually looks like.

Running text of one language uses letters, punctuation and its commonest words in
steady shares. References for these shares are averaged over all documents of
each language; a document whose own shares lie far from every reference (by
Jensen-Shannon distance) is tables, symbol soup, shouting or word lists.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import map_texts, split_words

SYMBOLS = b"#*$%&|<>"
CLASSES = ("lower", "upper", "digit", "punctuation", "symbol", "other")
COMMON_WORDS = 40  # per language
MIN_CLASS_CHARS, MIN_COMMON_WORDS = 100, 60  # a shorter text isn't judged by the measure
MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE = 0.2, 0.45
CHECKS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "class_distance double, word_distance double"
)


def _byte_classes() -> np.ndarray:
    """Class of each byte; a character counts once, by its first byte, and above ASCII as a letter."""
    table = np.full(256, 5, np.uint8)
    table[[*range(ord("a"), ord("z") + 1)]] = 0
    table[[*range(ord("A"), ord("Z") + 1)]] = 1
    table[[*range(ord("0"), ord("9") + 1)]] = 2
    table[[*b".,;:!?'\"()-"]] = 3
    table[[*SYMBOLS]] = 4
    table[0xC0:] = 0
    table[0x80:0xC0] = 6
    table[[*b" \t\n\r\x0b\x0c"]] = 7
    return table


BYTE_CLASSES = _byte_classes()


def class_counts(text: str) -> np.ndarray:
    """Characters in words by class."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return np.bincount(BYTE_CLASSES[raw], minlength=8)[: len(CLASSES)]


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside windows that occur twice or more in the text, first occurrences included."""
    if len(words) <= window:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    code = ids
    for k in range(1, window):
        code = np.unique(code[:-1] * len(number) + ids[k:], return_inverse=True)[1]
    again = np.bincount(code)[code] > 1
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.encode("utf-8", "surrogatepass").split(b"\n") if x.split()] if "\n" in text else []
    return len(lines) - len(set(lines))


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of distributions along the last axis."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0).sum(axis=-1) for x in (p, q)]
    return np.sqrt(np.maximum(parts[0] + parts[1], 0) / 2)


@dataclass
class References:
    """Average shares by language: character classes, and the common words of all languages."""

    classes: np.ndarray
    words: dict[bytes, int]
    shares: np.ndarray  # by language: of each common word, and last of all others


def references(docs: DataFrame, common_words: int = COMMON_WORDS) -> References:
    """Average every document of each language; rows without language, text or word are left out.

    Every word counts. Each task then keeps only its own top words of a language, so
    that a common language is no hot group.
    """

    def start_task():
        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            shares: dict[tuple[str, bytes], float] = {}
            sizes: Counter = Counter()
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = split_words(text)
                if lang is None or not words:
                    continue
                sizes[lang] += 1
                for word, n in Counter(words).items():
                    shares[lang, word] = shares.get((lang, word), 0) + n / len(words)
                classes = class_counts(text)
                for name, n in zip(CLASSES, classes / classes.sum(), strict=True):
                    key = (lang, b" " + name.encode())
                    shares[key] = shares.get(key, 0) + float(n)
            rows = [(k, w, n) for (k, w), n in shares.items()]
            rows += [(k, b"", float(n)) for k, n in sizes.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["lang", "word", "share"])

        return work

    sums = map_texts(docs, ["lang", "text"], start_task, "lang string, word binary, share double")
    sums = sums.groupBy("lang", "word").agg(F.sum("share").alias("share"))
    # Words, character classes (they begin with a space) and the number of documents (the empty word) are ranked apart.
    place = F.expr("row_number() over (partition by lang, word = x'', substring(word, 1, 1) = x'20' order by share desc, word)")
    top = sums.withColumn("place", place).where(F.col("place") <= common_words)
    found: dict[str, dict[bytes, float]] = {}
    for row in top.collect():
        found.setdefault(row["lang"], {})[bytes(row["word"])] = row["share"]
    for shares_of in found.values():
        docs_of = shares_of.pop(b"")
        shares_of.update({w: share / docs_of for w, share in shares_of.items()})
    languages = sorted(found)
    words = {w: i for i, w in enumerate(sorted({w for k in languages for w in found[k] if w[:1] != b" "}))}
    classes = np.array([[found[k].get(b" " + c.encode(), 0) for c in CLASSES] for k in languages]).reshape(-1, len(CLASSES))
    shares = np.zeros((len(languages), len(words) + 1))
    for i, k in enumerate(languages):
        for w, share in found[k].items():
            if w in words:
                shares[i, words[w]] = share
        shares[i, -1] = max(0, 1 - shares[i].sum())
    return References(classes, words, shares)


def measure(docs: DataFrame, known: References) -> DataFrame:
    """Base counts of every document and its distance from the nearest language reference.

    A distance is null where the text is too short to judge or no reference exists.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def start_task():
        known = shared.value
        common = known.words.get

        def distances(words: list[bytes], classes: np.ndarray) -> tuple[float | None, float | None]:
            by_class = by_word = None
            if len(known.classes) and classes.sum() >= MIN_CLASS_CHARS:
                by_class = float(distance(classes / classes.sum(), known.classes).min())
            if len(known.shares) and len(words) >= MIN_COMMON_WORDS:
                counts = np.bincount([i for i in map(common, words) if i is not None] or [0], minlength=len(known.words) + 1).astype(float)
                counts[-1] = len(words) - counts[:-1].sum() if counts.sum() else len(words)
                by_word = float(distance(counts / counts.sum(), known.shares).min())
            return by_class, by_word

        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = split_words(text)
                if not words:
                    rows.append((doc_id, 0, 0, 0, 0, 0, None, None))
                    continue
                classes = class_counts(text)
                rows.append((doc_id, len(words), int(classes.sum()), int(classes[4]), repeated_lines(text), repeated_words(words), *distances(words, classes)))
            kinds = [pa.int64()] * 6 + [pa.float64()] * 2
            names = [x.split()[0] for x in CHECKS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        return work

    return map_texts(docs, ["doc_id", "text"], start_task, CHECKS)


def judge(docs: DataFrame, known: References | None = None) -> DataFrame:
    """Apply the rules to every document; references come from the same documents unless given.

    A document fails the base rules with fewer than 50 words or with more than
    half of them in repeated windows. The others are kept unless a distance is too
    large. Null and blank texts have no words and fail.
    """
    measured = measure(docs, known or references(docs))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    near = (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE) & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.select(*columns, failed.alias("base_failed"), (~failed & near).alias("kept"), "class_distance", "word_distance")
