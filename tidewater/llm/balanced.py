"""Packing of tokenised documents into sequences that cost about the same to train on.

A document of n tokens costs n for the layers that treat tokens one by one and
n * n / ``even_length`` for attention, which stays within the document. Documents are
dealt from the longest to the shortest, each to the sequence that costs least so
far among those with room for it. The sequences of a group have room for exactly
its tokens: all are full but the last few, whose lengths are powers of two. Only
a document that no sequence can take whole is cut.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import CACHED_WORD_BYTES, WordCache, map_texts, word_tokenizer

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
PLACES = f"{PIECES}, sequence_id long, offset long"
GROUP_BYTES = 16 << 20  # text bytes packed together, on average
GROUP_DOCS = 16_384
RUN_WORDS = 500
RUNS_AT_ONCE = 40
KNOWN_PARTS = 1_000_000

END = b"\xff"  # between texts: no UTF-8 text holds this byte
WIDE_SPACES = [int.from_bytes(c.encode()) for c in map(chr, range(128, 0x3001)) if c.isspace()]
KINDS = bytes(1 if c in ascii_letters else 2 if c in punctuation and c != "'" else 0 for c in map(chr, range(256)))


def is_visible(chars: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a visible character begins at each place of some UTF-8 bytes, which end in ``END``."""
    first = chars[at]
    found = (first > 32) & (first < END[0])
    wide = np.flatnonzero((first > 127) & (first < 0xF0))
    code = sum(chars[np.minimum(at[wide] + i, len(chars) - 1)].astype(np.int32) << (16 - 8 * i) for i in range(3))
    found[wide] = ~(np.isin(code, WIDE_SPACES) | np.isin(code >> 8, WIDE_SPACES))
    return found


def text_parts(texts: list[bytes], added: list[bytes], starts: bytes = b" \n") -> pa.DictionaryArray:
    """Parts of the texts in turn whose ids don't depend on their neighbours, with ``END`` before, between and behind the texts.

    A token never spans a character of ``starts`` that a visible one follows: it can
    only begin there. Nor does it join Latin letters with the punctuation behind them
    (an apostrophe may begin a token such as 's). A text that holds an ``added`` token is one part.
    """
    data = END + b"".join([t + END for t in texts])
    chars = np.frombuffer(data, np.uint8)
    cut = np.zeros(len(data) + 1, bool)

    at = np.flatnonzero(np.logical_or.reduce([chars == c for c in starts]))
    cut[at[is_visible(chars, at + 1)]] = True

    kinds = np.frombuffer(data.translate(KINDS), np.uint8)
    at = np.flatnonzero(kinds == 2)
    last, lead = chars[at - 1], chars[at - 2]
    sign = (lead == 0xC3) & ((last == 0x97) | (last == 0xB7))  # × and ÷
    latin = (last > 127) & (last < END[0]) & (lead >= 0xC3) & (lead <= 0xC9) & ~sign
    cut[at[(kinds[at - 1] == 1) | latin]] = True

    ends = np.cumsum([0, *[len(t) + 1 for t in texts]])
    for i, text in enumerate(texts):
        if any(token in text for token in added):
            cut[ends[i] + 1 : ends[i + 1]] = False
    cut[ends] = cut[ends + 1] = True
    edges = np.flatnonzero(cut).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()


class PartIds:
    """Ids of text parts as little-endian unsigned 32-bit bytes, computed about once per worker.

    New parts are encoded in long runs. A byte-level token stands for as many bytes
    as its name has characters, so the bytes of the parts tell where the ids of one end.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, added = spec["model"]["vocab"], spec["added_tokens"]
        self.tokenizer = word_tokenizer(tokenizer_json)
        self.widths = np.zeros(max([*vocab.values(), *(t["id"] for t in added)]) + 1, np.int64)
        self.widths[list(vocab.values())] = [len(name) for name in vocab]
        self.added = [t["content"].encode() for t in added]
        # Other patterns than the usual one of byte-level tokenizers may join a line break with what is before it.
        self.starts = b" \n" if (spec["pre_tokenizer"] or {}).get("use_regex") else b" "
        self.clear()

    def clear(self) -> None:
        self.known, self.ids = pa.array([], pa.binary()), pa.array([], pa.large_binary())

    def run_together(self, parts: pa.BinaryArray) -> np.ndarray:
        """Whether each part keeps its ids behind any other: it begins with a space and a visible character."""
        edges = np.frombuffer(parts.buffers()[1], np.int32)[: len(parts) + 1]
        chars = np.frombuffer(parts.buffers()[2].to_pybytes() + END, np.uint8)
        found = np.isin(chars[edges[:-1]], list(self.starts)) & (np.diff(edges) > 1) & is_visible(chars, edges[:-1] + 1)
        for token in self.added:
            found &= ~pc.match_substring(parts, token).to_numpy(zero_copy_only=False)
        return found

    def compute(self, parts: pa.BinaryArray, together: int) -> pa.LargeBinaryArray:
        """Ids of the parts, of which the first ``together`` can be encoded in runs."""
        edges, data = np.frombuffer(parts.buffers()[1], np.int32), parts.buffers()[2].to_pybytes()
        runs = list(pairwise([*range(0, together, RUN_WORDS), *range(together, len(parts) + 1)]))
        ends, found, total = [np.zeros(1, np.int64)], [], 0
        for first in range(0, len(runs), RUNS_AT_ONCE):
            some = runs[first : first + RUNS_AT_ONCE]
            texts = [data[edges[a] : edges[b]].decode() for a, b in some]
            for (a, b), tokens in zip(some, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
                ids = np.array(tokens.ids, "<u4")
                inner = np.searchsorted(np.cumsum(self.widths[ids]), edges[a + 1 : b] - edges[a]) + 1
                ends += [total + inner, np.array([total + len(ids)])]
                found.append(ids)
                total += len(ids)
        buffers = [None, pa.py_buffer(np.concatenate(ends) * 4), pa.py_buffer(b"".join(found))]
        return pa.Array.from_buffers(pa.large_binary(), len(parts), buffers)

    def look_up(self, parts: pa.BinaryArray) -> pa.LargeBinaryArray:
        """Ids of distinct parts; those of short ones are kept for later texts."""
        WordCache.use(self)
        at = pc.index_in(parts, value_set=self.known)
        places, missing = at.fill_null(0).to_numpy().copy(), np.flatnonzero(at.is_null().to_numpy(zero_copy_only=False))
        if not len(missing):
            return self.ids.take(pa.array(places))
        together = self.run_together(parts.take(pa.array(missing)))
        missing = missing[np.argsort(~together, kind="stable")]
        new = parts.take(pa.array(missing))
        new_ids = self.compute(new, int(together.sum()))
        places[missing] = len(self.known) + np.arange(len(missing))
        found = pa.concat_arrays([self.ids, new_ids]).take(pa.array(places))
        if len(self.known) + len(new) > KNOWN_PARTS:
            self.clear()
            new, new_ids = parts, found
        short = pc.less_equal(pc.binary_length(new), CACHED_WORD_BYTES)
        self.known = pa.concat_arrays([self.known, new.filter(short)])
        self.ids = pa.concat_arrays([self.ids, new_ids.filter(short)])
        return found

    def encode(self, texts: list[bytes], end: bytes) -> Iterator[bytes]:
        """Ids of every text, followed by ``end``."""
        parts = text_parts(texts, self.added, self.starts)
        distinct = self.look_up(parts.dictionary[1:])  # the first is END
        ids = pa.concat_arrays([pa.array([end], pa.large_binary()), distinct]).take(parts.indices)
        edges, data = np.frombuffer(ids.buffers()[1], np.int64), ids.buffers()[2]
        bounds = edges[np.flatnonzero(parts.indices.to_numpy() == 0) + 1].tolist()
        return (data[a:b].to_pybytes() for a, b in pairwise(bounds))


@lru_cache(maxsize=2)
def _part_ids(tokenizer_json: str) -> PartIds:
    return PartIds(tokenizer_json)


def document_ids(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Token ids of every document and its end id, in pieces of at most ``capacity``.

    The tokenizer must be a byte-level one that starts a token at each space before a
    word. A null or empty text is the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    names = ["doc_id", "start", "length", "doc_tokens", "ids"]

    def start_task():
        part_ids = _part_ids(shared.value)

        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            encoded = part_ids.encode([(t or "").encode() for t in batch.column(1).to_pylist()], end)
            out: tuple[list, ...] = ([], [], [], [], [])
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at : at + 4 * capacity]
                    for column, value in zip(out, (doc_id, at // 4, len(part) // 4, len(ids) // 4, part), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds, strict=True)], names)

        return work

    return map_texts(docs, ["doc_id", "text"], start_task, PIECES)


def rooms_for(tokens: int, capacity: int) -> list[int]:
    """Lengths of the sequences that hold ``tokens`` without padding: full ones, then powers of two."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def deal(lengths: np.ndarray, capacity: int, even_length: float) -> list[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` of every piece, from the longest document to the shortest."""
    room = np.array(rooms_for(int(lengths.sum()), capacity), np.int64)
    size, cost = room.copy(), np.zeros(len(room))
    placed = []
    for doc in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[doc])
        while left:
            open_cost = np.where(room >= left, cost, np.inf)
            to = int(open_cost.argmin())
            if open_cost[to] == np.inf:
                to = int(np.where(room > 0, cost, np.inf).argmin())
            taken = min(left, int(room[to]))
            placed.append((doc, start, taken, to, int(size[to] - room[to])))
            room[to] -= taken
            cost[to] += taken + taken * taken / even_length
            start, left = start + taken, left - taken
    return placed


def pack_balanced(
    docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 0, even_length: float = 6144.0
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens that cost about the same.

    Returns one row per piece: ``doc_id, start, length, doc_tokens, ids, sequence_id,
    offset``, where ``ids`` holds little-endian unsigned 32-bit token ids. ``even_length``
    is the document length at which attention costs as much as all the rest, about six
    times the width of a transformer. Rows with equal or null ``doc_id`` are documents of
    their own, and no document gives no row. Documents are dealt by hash into groups of
    bounded size, which are packed on their own; each group ends in at most one
    sequence of each power of two below ``capacity``.
    """
    count, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, -(-count // GROUP_DOCS), -(-size // GROUP_BYTES))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        places = np.array(deal(table["length"].to_numpy(), capacity, even_length), np.int64)
        doc, start, length, sequence, offset = places.T
        taken = table.take(pa.array(doc))
        ids = [i[4 * a : 4 * (a + n)] for i, a, n in zip(taken["ids"].to_pylist(), start.tolist(), length.tolist(), strict=True)]
        columns = [taken["doc_id"], pa.array(taken["start"].to_numpy() + start), pa.array(length), taken["doc_tokens"]]
        columns += [pa.array(ids, pa.binary()), pa.array(sequence + (key[0].as_py() << 32)), pa.array(offset)]
        return pa.table(columns, ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"])

    pieces = document_ids(docs, tokenizer_json, capacity, end_id)
    spread = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups)))
    return spread.groupBy("pack").applyInArrow(pack, PLACES)
