"""Removal of long passages that occur more than once in a corpus.

The corpus is dealt into reference blocks, each indexed by the sorted fingerprints
of its phrases (runs of ``window`` words). Every document is parsed greedily
against all blocks, in the manner of relative Lempel-Ziv: a factor starts at the
first phrase that also occurs elsewhere and runs on while the next phrase does
too; behind it, the parse looks again from the first phrase not yet covered, so
that a copy which begins inside a factor is found at its boundary. Factors are at
least one phrase long and are the duplicate spans.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import WordCache, flat_words

WINDOW = 35
BLOCK_CHARS = 8_000_000
RANGE_PRINTS = 4_000_000

_word_hashes = WordCache(lambda words: map(xxhash.xxh3_64_intdigest, words))


def phrase_prints(hashes: np.ndarray, window: int) -> np.ndarray:
    """64-bit fingerprint of the ``window`` words from each position on, built by doubling."""
    if len(hashes) < window:
        return np.zeros(0, np.uint64)
    size, power, span = 1, 0x9E3779B97F4A7C15, hashes
    done, out = 0, None
    left = window
    while left:
        if left & 1:
            tail = span[done : done + len(hashes) - window + 1]
            out = tail if out is None else out * np.uint64(power) + tail
            done += size
        left >>= 1
        if left:
            span = span[:-size] * np.uint64(power) + span[size:]
            size, power = 2 * size, power * power % (1 << 64)
    mixed = out ^ (out >> np.uint64(32))
    mixed = mixed * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def block_prints(texts: list[str | None], window: int) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block, words per text, starts of its phrases and their fingerprints."""
    words, counts = flat_words(texts)
    table = _word_hashes.table(set(words))
    hashes = np.fromiter(map(table.__getitem__, words), np.uint64, len(words))
    ends = np.cumsum(counts)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    inside = np.zeros(len(words) + 1, np.int32)
    long = counts >= window
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - window + 1, -1)
    at = np.flatnonzero(np.cumsum(inside[:-1]))
    return words, counts, at, phrase_prints(hashes, window)[at] if len(at) else np.zeros(0, np.uint64)


def factors(shared: np.ndarray, window: int) -> np.ndarray:
    """(start, end) of the factors of a document, given which positions start a shared phrase."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], shared, [False]]).astype(np.int8)))
    found = edges.reshape(-1, 2)
    found[:, 1] += window - 1
    return found


def remove_repeats(docs: DataFrame, window: int = WINDOW, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Cut every passage of ``window`` or more words that also starts anywhere else, also in the same text.

    Returns the ``keep`` columns with ``n_words``, ``n_removed``, ``kept_text`` (the
    words left, joined by one space) and ``spans`` (first word and length of each
    removed factor). All copies go, the first included. Rows are texts of their
    own even if their ids repeat; a null text has no words. Phrases are compared by
    64-bit fingerprints: among n phrases, one is taken for a repeat by chance with
    probability n / 2^64.
    """
    own = list(dict.fromkeys([*keep, "text"]))
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARS) or 1
    width = np.uint64((1 << 64) // (total // (6 * RANGE_PRINTS) + 2) + 1)
    key = F.pmod(F.xxhash64(*own), F.lit(blocks)).cast("int")
    dealt = docs.select(*own, key.alias("block_no"))

    def index(key: tuple, table: pa.Table) -> pa.Table:
        """A block's fingerprints, one row for each range of values that holds any."""
        prints = np.unique(block_prints(table.column("text").to_pylist(), window)[3])
        numbers, first = np.unique(prints // width, return_index=True)
        parts = np.split(prints, first[1:]) if len(prints) else []
        return pa.table({
            "range_no": pa.array(numbers.astype(np.int64)),
            "block_no": pa.array([key[0].as_py()] * len(numbers), pa.int32()),
            "prints": pa.array([p.tobytes() for p in parts], pa.binary()),
        })

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        """For every block, which of its fingerprints in this range other blocks hold too."""
        parts = table.column("prints").to_pylist()
        joined = np.frombuffer(b"".join(parts), np.uint64)
        order = np.argsort(joined)
        same = joined[order[1:]] == joined[order[:-1]]
        again = np.zeros(len(joined), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        ends = np.cumsum([len(p) // 8 for p in parts])
        bits = [np.packbits(again[end - len(p) // 8 : end]).tobytes() for p, end in zip(parts, ends, strict=True)]
        return pa.table({"block_no": table.column("block_no"), "range_no": table.column("range_no"), "bits": pa.array(bits, pa.binary())})

    def parse(left: pa.Table, right: pa.Table) -> pa.Table:
        words, counts, at, prints = block_prints(left.column("text").to_pylist(), window)
        known, which, times = np.unique(prints, return_inverse=True, return_counts=True)
        shared = times > 1
        bits = dict(zip(right.column("range_no").to_pylist(), right.column("bits").to_pylist(), strict=True))
        numbers, sizes = np.unique(known // width, return_counts=True)
        if len(numbers):
            elsewhere = [np.unpackbits(np.frombuffer(bits[n], np.uint8), count=size) for n, size in zip(numbers.tolist(), sizes.tolist(), strict=True)]
            shared |= np.concatenate(elsewhere).astype(bool)
        starts = np.zeros(len(words), bool)
        starts[at] = shared[which]
        texts, removed, spans = [], [], []
        begin = 0
        for n in counts:
            found = factors(starts[begin : begin + n], window)
            own = words[begin : begin + n]
            left_over, place, merged = [], 0, []
            for a, b in found.tolist():
                left_over += own[place:a]
                merged.append({"start": max(a, place), "length": b - max(a, place)})
                place = b
            left_over += own[place:]
            texts.append(b" ".join(left_over).decode("utf-8", "surrogatepass"))
            removed.append(int(n) - len(left_over))
            spans.append(merged)
            begin += n
        out = left.select(list(keep))
        for name, column in (
            ("n_words", pa.array(counts)), ("n_removed", pa.array(removed, pa.int64())), ("kept_text", pa.array(texts, pa.string())),
            ("spans", pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))),
        ):
            out = out.append_column(name, column)
        return out

    fingerprints = dealt.groupBy("block_no").applyInArrow(index, "range_no long, block_no int, prints binary")
    found = fingerprints.groupBy("range_no").applyInArrow(compare, "block_no int, range_no long, bits binary")
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "n_words long, n_removed long, kept_text string, spans array<struct<start: long, length: long>>"])
    return dealt.groupBy("block_no").cogroup(found.groupBy("block_no")).applyInArrow(parse, schema)
