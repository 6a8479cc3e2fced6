"""Packing of tokenised documents into training sequences of a fixed length.

Each document becomes token ids followed by an end id. Only documents longer
than a sequence are cut. The pieces are then packed by bin completion: the
largest piece left opens a sequence, the undominated ways to fill the rest of it
are searched branch-and-bound with the best-fit filling as first incumbent, and
the winning filling is used as often as the pieces allow. The search sees only
how many pieces there are of each length, so its cost does not grow with them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import WordCache, map_texts, split_words, word_tokenizer
from tidewater.session import work_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = f"{PIECES}, sequence_id long, offset long"
GROUP_PIECES = 16_384
SEARCH_NODES = 2_000
RUN_WORDS = 500
RUNS_AT_ONCE = 40
MARK = "\x01"


@lru_cache(maxsize=2)
def _word_ids(tokenizer_json: str) -> WordCache:
    """Ids of a word as little-endian unsigned 32-bit bytes, computed about once per worker.

    Where the tokenizer folds case and always parts punctuation from letters,
    "Word." is encoded as "word" followed by ".", so both forms share the work.
    New words are encoded in long runs, parted by a mark with an id of its own.
    """
    tokenizer = word_tokenizer(tokenizer_json)
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    parts = '"Lowercase"' in tokenizer_json and r"|[\\p{N}]|[^\\s\\p{L}\\p{N}]+" in tokenizer_json

    def stem_and_tail(word: bytes) -> tuple[bytes, bytes]:
        if not parts or b"<|" in word:
            return word, b""
        word = word.lower() if word.isascii() else word
        stem = word.rstrip(b".,")
        return (stem, word[len(stem) :]) if stem[-1:].isalnum() else (word, b"")

    def compute(words: list[bytes]) -> Iterator[bytes]:
        split = [stem_and_tail(w) for w in words]
        known = {x: cache[x] for pair in split for x in pair if x in cache}
        new = list({x for pair in split for x in pair} - known.keys())
        marked = [w for w in new if MARK.encode() in w] if len(mark) == 1 else new
        plain = [w for w in new if MARK.encode() not in w] if marked is not new else []
        runs = [[w] for w in marked] + [plain[a : a + RUN_WORDS] for a in range(0, len(plain), RUN_WORDS)]
        for start in range(0, len(runs), RUNS_AT_ONCE):
            part = runs[start : start + RUNS_AT_ONCE]
            texts = [f" {MARK} ".encode().join(run).decode("utf-8", "replace") for run in part]
            for run, found in zip(part, tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
                ids = np.array(found.ids, "<u4")
                ends = [*(np.flatnonzero(ids == mark[0]) * 4).tolist(), 4 * len(ids)] if len(run) > 1 else [4 * len(ids)]
                data, at = ids.tobytes(), 0
                for word, end in zip(run, ends, strict=True):
                    known[word], at = data[at:end], end + 4
        return (known[stem] + known[tail] for stem, tail in split)

    cache = WordCache(compute, 800_000)
    return cache


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document: place, length and checksum.

    The tokenizer must treat white space only as a separator (its ids for a text
    are those of its words in turn), which lets each distinct word be encoded
    once. A null or blank text is the end id alone. Rows with equal or null
    ``doc_id`` are packed as documents of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def start_task():
        cache = _word_ids(shared.value)

        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            split = [split_words(t) for t in batch.column(1).to_pylist()]
            ids_of = cache.table(set().union(*split))
            out: tuple[list, ...] = ([], [], [], [], [])
            for doc_id, words in zip(batch.column(0).to_pylist(), split, strict=True):
                ids = b"".join([*map(ids_of.__getitem__, words), end])
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    for column, value in zip(out, (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)), strict=True):
                        column.append(value)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(out, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

        return work

    return map_texts(docs, ["doc_id", "text"], start_task, PIECES)


def best_filling(counts: np.ndarray, room: int, nodes: float = SEARCH_NODES) -> list[int]:
    """Lengths to add to a sequence with ``room`` tokens left, wasting as little as the search finds.

    ``counts[n]`` is the number of pieces of length ``n`` still unpacked. Fillings
    are tried from the largest piece down, so one that another dominates (same
    room, larger pieces) comes later and is cut by the waste bound. Each step
    settles how many pieces of one length to take, so depth and effort follow the
    distinct lengths and not the pieces.
    """
    best: list[tuple[int, int]] = []
    waste = room
    left = nodes
    sizes = np.flatnonzero(counts[: room + 1])
    tokens = np.concatenate([[0], np.cumsum(sizes * counts[sizes])]).tolist()  # in all pieces of the first sizes

    def extend(chosen: list[tuple[int, int]], room: int, below: int) -> None:
        nonlocal best, waste, left
        if room < waste:
            best, waste = chosen, room
        at = min(below, int(np.searchsorted(sizes, room, "right"))) - 1
        while at >= 0 and left > 0 and room - tokens[at + 1] < waste and waste:
            size = int(sizes[at])
            for times in range(min(int(counts[size]), room // size), 0, -1):
                rest = room - times * size
                if left <= 0 or not waste or rest - tokens[at] >= waste:
                    break
                left -= 1
                extend([*chosen, (size, times)], rest, at)
            at -= 1

    extend([], room, len(sizes))
    return [size for size, times in best for _ in range(times)]


def pack_lengths(lengths: np.ndarray, capacity: int, nodes: float = SEARCH_NODES) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; every length is between 1 and ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=capacity + 1)
    ends = np.cumsum(counts)  # pieces of a length are taken from the end of their run in `order`
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for size in range(capacity, 0, -1):
        while counts[size]:
            counts[size] -= 1
            filling = [size, *best_filling(counts, capacity - size, nodes)]
            counts[size] += 1
            kinds, times = np.unique(filling, return_counts=True)
            repeat = int((counts[kinds] // times).min())
            place = 0
            for part in filling:
                taken = order[ends[part] - repeat : ends[part]]
                ends[part] -= repeat
                counts[part] -= repeat
                sequence[taken] = opened + np.arange(repeat)
                offset[taken] = place
                place += part
            opened += repeat
    return sequence, offset


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES, nodes: float = SEARCH_NODES
) -> DataFrame:
    """Give every piece a sequence and a place in it; sequences hold at most ``capacity`` tokens.

    Pieces are dealt by hash into groups of about ``group_pieces``, which are
    packed on their own: a group leaves about one sequence partly filled. The search for the best
    filling of a sequence ends after ``nodes`` steps; with ``float("inf")`` it is exhaustive.
    """
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        sequence, offset = pack_lengths(table.column("length").to_numpy(), capacity, nodes)
        return (
            table.drop_columns(["pack"])
            .append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32)))
            .append_column("offset", pa.array(offset))
        )

    key = F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("pack", key).groupBy("pack").applyInArrow(pack, PLACES)


def pack_documents(
    docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0, nodes: float = SEARCH_NODES
) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens (see :func:`pack_pieces` for ``nodes``).

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. No document gives no row.
    """
    spark = docs.sparkSession
    path = f"{work_dir(spark, 'pieces')}"
    token_pieces(docs, tokenizer_json, capacity, end_id).write.parquet(path)
    return pack_pieces(spark.read.parquet(path), capacity, nodes=nodes)
