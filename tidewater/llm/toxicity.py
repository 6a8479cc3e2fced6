"""Toxicity scores that see through disguised spelling.

Words may be written with look-alike signs ("1d10t"), drawn-out letters
("idiiiiot") or gaps ("i d i o t"). Such a word is a noisy copy of an ordinary
one: every sign becomes a set of letters it may stand for, and a Viterbi search
through that lattice under a character model finds the likeliest original. The
restored words are then scored with weights learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.language import letter_words
from tidewater.llm.words import WordCache, map_texts
from tidewater.session import work_dir

# Letters that a sign commonly stands for in disguised words.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
SEPARATORS = ".-_*~·'"
SWAP_COST, DROP_COST, KEEP_REPEAT_COST = 1.0, 0.5, 2.0
LONGEST_DISGUISE = 40
PREFIXES = (4, 5, 6)
GRAM_SHARE = 1e-7  # of all letters: character sequences below it count as unseen in the character model
MARK_CACHE = 100_000  # words whose marks a worker keeps
CODE_BITS = 21  # of a character


@dataclass
class CharacterModel:
    """Trigram character model of ordinary words, mixed with its bigrams and letters."""

    grams: dict[str, float]  # relative frequency of a last character after its context
    floor: float = 1e-5

    @classmethod
    def of(cls, grams: dict[str, int]) -> CharacterModel:
        """The model for counts of one to three characters in a row."""
        contexts: Counter = Counter()
        for gram, n in grams.items():
            contexts[gram[:-1]] += n
        return cls({g: n / contexts[g[:-1]] for g, n in grams.items()})

    def cost(self, before: str, letter: str) -> float:
        get = self.grams.get
        p = 0.7 * get(before + letter, 0) + 0.22 * get(before[1:] + letter, 0) + 0.07 * get(letter, 0)
        return -math.log(p + self.floor)


def disguised(word: str) -> bool:
    """Whether a lower-case word mixes letters with signs, or draws a letter out."""
    if len(word) > LONGEST_DISGUISE or not any(c.isalpha() for c in word):
        return False
    return not word.isalpha() or any(a == b == c for a, b, c in zip(word, word[1:], word[2:], strict=False))


def restore(word: str, model: CharacterModel) -> str:
    """The likeliest ordinary word behind a disguised one (Viterbi over its character lattice)."""
    paths = {"^^": (0.0, "")}
    for sign, run in groupby(word):
        length = len(list(run))
        letters = [(x, SWAP_COST) for x in LOOKALIKES.get(sign, "")]
        if sign.isalpha():
            letters = [(sign, 0.0)]
        options = [(x, c) for x, c in letters] + [(x + x, c + KEEP_REPEAT_COST * (length > 2)) for x, c in letters if length > 1]
        if sign in SEPARATORS or not letters:
            options.append(("", DROP_COST))
        step: dict[str, tuple[float, str]] = {}
        for before, (cost, text) in paths.items():
            for out, extra in options:
                state, total = before, cost + extra
                for letter in out:
                    total += model.cost(state, letter)
                    state = state[1] + letter
                if state not in step or total < step[state][0]:
                    step[state] = (total, text + out)
        paths = step
    return min((cost + model.cost(state, "$"), text) for state, (cost, text) in paths.items())[1]


def spaced_words(words: list[bytes]) -> list[bytes]:
    """Words written with gaps: three or more single letters in a row, joined, also without the first."""
    out, run = [], []
    for word in [*words, b"  "] if any(len(w) == 1 for w in words) else []:
        if len(word) == 1 or len(word) == 2 and word[0] >= 0xC3:
            run.append(word)
            continue
        if len(run) >= 3:
            out += [b"".join(run), b"".join(run[1:])]
        run = []
    return out


def marks(word: bytes, model: CharacterModel) -> list[str]:
    """What a word is judged by: its restored form and the form's beginnings."""
    text = word.decode("utf-8", "replace").lower()
    if not text.isalpha():
        text = re.sub(r"^[^\w@$!]+|[^\w@$]+$", "", text)
    if disguised(text):
        text = restore(text, model)
    if len(text) < 3:
        return []
    return [f"{text} ", *(text[:n] for n in PREFIXES if n < len(text))]


@dataclass
class ToxicityModel:
    """Probability that a document with a mark is toxic, and the share of toxic ones without any."""

    characters: CharacterModel
    weights: dict[str, float]
    base: float

    def word_score(self, word: bytes) -> float:
        return max((self.weights.get(m, self.base) for m in marks(word, self.characters)), default=self.base)


def words_by_text(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Words of several texts, those written with gaps also joined; and for every occurrence its text and its word."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    text = pc.list_parent_indices(split).to_numpy().astype(np.int64)
    coded = split.flatten().dictionary_encode()
    words, word = coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy().astype(np.int64)
    letter = np.array([len(w) == 1 or len(w) == 2 and w[0] >= 0xC3 for w in words], bool)[word]
    in_row = letter[:-2] & letter[1:-1] & letter[2:] & (text[:-2] == text[2:])
    joined: list[tuple[int, bytes]] = []
    for t in np.unique(text[:-2][in_row]):
        first, end = np.searchsorted(text, [t, t + 1])
        joined += [(t, w) for w in spaced_words([words[i] for i in word[first:end]])]
    if joined:
        text = np.append(text, [t for t, _ in joined])
        word = np.append(word, len(words) + np.arange(len(joined)))
        words += [w for _, w in joined]
    return words, text, word


def _count_grams():
    """Count every character and end of a word with the two characters before it, as packed codes."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        coded = pc.ascii_split_whitespace(pc.fill_null(batch.column(0), "")).flatten().dictionary_encode()
        words, counts = [], []
        for part, n in zip(coded.dictionary.to_pylist(), np.bincount(coded.indices.to_numpy()).tolist(), strict=True):
            lower = part.lower()
            own = [lower] if lower.isalpha() else letter_words(part)
            words += own
            counts += [n] * len(own)
        if not words:
            return
        codes = np.frombuffer(f"^^{'$^^'.join(words)}$".encode("utf-32-le"), "<u4").astype(np.int64)
        sizes = np.array([len(w) + 3 for w in words])
        counted = np.ones(len(codes), bool)
        starts = np.cumsum(sizes) - sizes
        counted[starts] = counted[starts + 1] = False
        grams = (codes[:-2] << 2 * CODE_BITS | codes[1:-1] << CODE_BITS | codes[2:])[counted[2:]]
        grams, place = np.unique(grams, return_inverse=True)
        weights = np.repeat(np.array(counts), sizes)[counted]
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(np.bincount(place, weights).astype(np.int64))], ["gram", "n"])

    return work


def learn_characters(texts: DataFrame) -> CharacterModel:
    """The character model of all words of a table's ``text``."""
    longest = map_texts(texts, ["text"], _count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    endings = [F.col("gram").bitwiseAND((1 << size * CODE_BITS) - 1) for size in (1, 2, 3)]
    counts = longest.select(F.explode(F.array(*endings)).alias("gram"), "n").groupBy("gram").agg(F.sum("n").alias("n"))
    path = work_dir(texts.sparkSession, "characters")
    counts.write.parquet(path)
    counts = texts.sparkSession.read.parquet(path)
    letters = counts.where(F.col("gram") < 1 << CODE_BITS).agg(F.sum("n")).first()[0] or 0
    known = counts.where(F.col("n") >= letters * GRAM_SHARE).toArrow()
    packed = zip(known["gram"].to_pylist(), known["n"].to_pylist(), strict=True)
    codes = (((g >> 2 * CODE_BITS, g >> CODE_BITS & (1 << CODE_BITS) - 1, g & (1 << CODE_BITS) - 1), n) for g, n in packed)
    return CharacterModel.of({"".join(chr(c) for c in gram if c): n for gram, n in codes})


def _marks_by_text(texts: pa.Array, cache: WordCache) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Marks of several texts; and the texts with their marks, each pair once and in order of texts."""
    words, text, word = words_by_text(texts)
    table = cache.table(set(words))
    lists = [table[w] for w in words]
    places: dict[str, int] = {}
    flat = np.array([places.setdefault(m, len(places)) for own in lists for m in own], np.int64)
    if not len(flat):
        return [], flat, flat
    sizes = np.array([len(own) for own in lists])
    text, word = np.divmod(np.unique(text * len(words) + word), len(words))
    n = sizes[word]
    at = np.repeat(np.cumsum(sizes)[word] - np.cumsum(n), n) + np.arange(n.sum())
    return list(places), *np.divmod(np.unique(np.repeat(text, n) * len(places) + flat[at]), len(places))


def _documents_by_mark(rows: DataFrame, characters: CharacterModel, chosen: dict[str, int] | None = None) -> DataFrame:
    """``mark, clean, toxic``: how many clean and toxic documents have a mark.

    With ``chosen`` (toxic documents by mark), a document counts only for its best-supported
    mark and others with at least half as much support.
    """
    shared = rows.sparkSession.sparkContext.broadcast((characters, chosen))

    def credited(own: list[str], chosen: dict[str, int]) -> set[str]:
        best = max(own, key=lambda m: (chosen[m], len(m), m))
        return {best, *(m for m in own if chosen[m] >= max(3, chosen[best] / 2) and m[:4] != best[:4])}

    def start_task():
        characters, chosen = shared.value
        cache = WordCache(lambda words: ([m for m in marks(w, characters) if chosen is None or m in chosen] for w in words), MARK_CACHE)

        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            names, text, mark = _marks_by_text(batch.column(1), cache)
            if not names:
                return
            if chosen is not None:
                places = {m: i for i, m in enumerate(names)}
                ends = np.flatnonzero(np.diff(text)) + 1
                kept = [[places[m] for m in credited([names[i] for i in own], chosen)] for own in np.split(mark, ends)]
                text, mark = np.repeat(text[np.append(0, ends)], [len(own) for own in kept]), np.concatenate(kept)
            toxic = batch.column(0).to_numpy()[text] == 1
            counts = [np.bincount(mark[x], minlength=len(names)) for x in (~toxic, toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(names), *map(pa.array, counts)], ["mark", "clean", "toxic"])

        return work

    counts = map_texts(rows, ["toxic", "text"], start_task, "mark string, clean long, toxic long")
    return counts.groupBy("mark").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _without_mere_beginnings(support: dict[str, int]) -> dict[str, int]:
    """Drop beginnings that owe most of their support to one longer mark: "wort" says no more than "worthless"."""
    longest: Counter = Counter()
    for mark, n in support.items():
        for size in PREFIXES:
            if len(mark) > size:
                longest[mark[:size]] = max(longest[mark[:size]], n)
    return {m: n for m, n in support.items() if longest[m] < 0.7 * n}


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1) of all labelled documents.

    Equal texts count once, as toxic if any of them is, and rows without text or
    label not at all. A first count finds marks that go with toxic documents; only
    these reach the driver. In a second, each toxic document counts only for its
    best-supported marks, so that words which merely stand beside an insult gain no
    weight. Without toxic examples every score is 0.
    """
    rows = labelled.where("text is not null and toxic in (0, 1)").groupBy("text").agg(F.max("toxic").cast("int").alias("toxic"))
    path = work_dir(labelled.sparkSession, "labelled")
    rows.write.option("compression", "zstd").parquet(path)
    rows = labelled.sparkSession.read.parquet(path)
    toxic = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not toxic.get(1):
        return ToxicityModel(CharacterModel({}), {}, 0.0)
    characters = learn_characters(rows)
    telling = _documents_by_mark(rows, characters).where("toxic >= 2 and toxic >= 9 * clean").toArrow().to_pylist()
    clean = {r["mark"]: r["clean"] for r in telling}
    support = _without_mere_beginnings({r["mark"]: r["toxic"] for r in telling})
    found = _documents_by_mark(rows.where("toxic = 1"), characters, support).where("toxic >= 2").toArrow().to_pylist()
    credited = {r["mark"]: (clean[r["mark"]], r["toxic"]) for r in found if r["toxic"] > clean[r["mark"]]}
    weights = {m: (t + 0.1) / (c + t + 0.6) for m, (c, t) in credited.items()}
    explained = max((t for _, t in credited.values()), default=0)
    rest = max(toxic[1] - explained, 0)
    base = min(0.1 * (rest + 0.1) / (rest + toxic.get(0, 0) + 1), 0.5)
    return ToxicityModel(characters, {m: w for m, w in weights.items() if w > base}, base)


_CACHES: dict[int, tuple[ToxicityModel, WordCache]] = {}


def _word_scores(model: ToxicityModel) -> WordCache:
    """This worker's cache of word scores under the given model."""
    if id(model) not in _CACHES:
        _CACHES.clear()
        _CACHES[id(model)] = (model, WordCache(lambda words: map(model.word_score, words)))
    return _CACHES[id(model)][1]


def score(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``score`` of every document: how likely it is toxic, judged by its strongest word.

    Null and empty texts get the score of a document without any telling word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start_task():
        cache = _word_scores(shared.value)
        base = shared.value.base

        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            words, text, word = words_by_text(batch.column(len(keep)))
            table = cache.table(set(words))
            scores = np.full(batch.num_rows, base)
            np.maximum.at(scores, text, np.array([table[w] for w in words], np.float64)[word])
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(scores, pa.float64())], [*keep, "score"])

        return work

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "score double"])
    return map_texts(docs, [*keep, F.col("text").alias("judged_text")], start_task, schema)
