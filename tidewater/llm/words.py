"""Small helpers shared by the text operators: words, Arrow batches and bounded caches."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

WORD_CACHE = 400_000
CACHED_WORD_BYTES = 64


def split_words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8, split at ASCII white space only; none for null."""
    return [] if text is None else text.encode("utf-8", "surrogatepass").split()


class WordCache(dict):
    """Values by word for one Python worker: filled in bulk, bounded in entries and word length.

    ``compute`` takes a list of distinct words and returns their values. Words
    recur all over a corpus, so per-word work is done about once per worker. Only
    the cache used last keeps its words, so operators that run in turn on the same
    worker don't add up their memory.
    """

    in_use: ClassVar = None

    def __init__(self, compute: Callable[[list], Iterable], limit: int = WORD_CACHE):
        super().__init__()
        self.compute, self.limit = compute, limit

    @staticmethod
    def use(cache) -> None:
        """Clear the cache used last, if it is another one."""
        if WordCache.in_use is not cache:
            if WordCache.in_use is not None:
                WordCache.in_use.clear()
            WordCache.in_use = cache

    def table(self, words: set) -> dict:
        """A mapping that holds every given word."""
        self.use(self)
        if len(self) > self.limit:
            self.clear()
        new = [w for w in words if w not in self]
        if not new:
            return self
        values = dict(zip(new, self.compute(new), strict=True))
        short = {w: v for w, v in values.items() if len(w) <= CACHED_WORD_BYTES}
        self.update(short)
        return self if len(short) == len(values) else {w: self[w] if w in self else values[w] for w in words}


def word_tokenizer(tokenizer_json: str):
    """A BPE tokenizer that keeps no cache of its own, for callers that cache words themselves."""
    from tokenizers import Tokenizer, models

    tokenizer, spec = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["merges"]]
    options = ("unk_token", "continuing_subword_prefix", "end_of_word_suffix", "fuse_unk", "byte_fallback", "ignore_merges")
    chosen = {name: spec[name] for name in options if spec.get(name) is not None}
    tokenizer.model = models.BPE(spec["vocab"], merges, cache_capacity=0, **chosen)
    return tokenizer


def chunks(column: pa.Array, limit: int = 8 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``limit`` bytes each (one long text stands alone)."""
    start, size = 0, 0
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    for i, n in enumerate(lengths):
        if size and size + n > limit:
            yield start, i
            start, size = i, 0
        size += int(n)
    if start < len(column):
        yield start, len(column)


def map_texts(docs: DataFrame, columns: list[str], per_chunk: Callable, schema: str) -> DataFrame:
    """Apply ``per_chunk(table) -> RecordBatch`` to bounded runs of rows of the chosen columns.

    The last of ``columns`` is the text column. ``per_chunk`` is made on the
    worker by calling ``per_chunk()`` once per task, so it can hold caches.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = per_chunk()
        for batch in batches:
            for a, b in chunks(batch.column(batch.num_columns - 1)):
                yield from work(batch.slice(a, b - a))

    return docs.select(*columns).mapInArrow(run, schema)


def flat_words(texts: list[str | None]) -> tuple[list[bytes], np.ndarray]:
    """All words of several texts in one list, and the number of words of each text."""
    words: list[bytes] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        own = split_words(text)
        counts[i] = len(own)
        words += own
    return words, counts
