"""Encoding to and decoding from the pieces of a SentencePiece model.

The model file is parsed and rebuilt for the ``tokenizers`` library: normaliser,
white-space marker, unigram scores or merge order, and byte fallback. No piece
holds a marker after another sign, so text can be cut before each run of spaces
and each distinct cut encoded once; new ones are encoded in multithreaded batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.words import WordCache, map_texts

MARK = "▁"  # stands for a space
CUTS = re.compile(r" ( *[^ ]*)")
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # piece types of the file format
UNIGRAM, BPE = 1, 2  # model types of the file format
ENCODED = "doc_id long, ids array<int>, n_tokens long, restored boolean"


def _fields(data: bytes) -> Iterator[tuple[int, Any]]:
    """Field numbers and raw values of one protobuf message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value, at
            shift += 7

    at = 0
    while at < len(data):
        key, at = varint(at)
        kind = key & 7
        if kind == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


@dataclass
class PieceModel:
    """What a model file says: pieces as (text, score, type), model type and normaliser settings."""

    pieces: list[tuple[str, float, int]]
    kind: int = UNIGRAM
    charsmap: bytes = b""
    prefix: bool = True
    squeeze: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls([])
        for number, value in _fields(data):
            if number == 1:
                own = dict(_fields(value))
                model.pieces.append((own[1].decode(), float(np.frombuffer(own.get(2, b"\0" * 4), "<f4")[0]), own.get(3, NORMAL)))
            elif number == 2:
                model.kind = dict(_fields(value)).get(3, UNIGRAM)
            elif number == 3:
                own = dict(_fields(value))
                model.charsmap, model.prefix, model.squeeze = own.get(2, b""), bool(own.get(3, 1)), bool(own.get(4, 1))
        return model

    def tokenizer(self):
        """The same model for the ``tokenizers`` library; it takes normalised text with markers."""
        from tokenizers import Tokenizer, models

        ids = {piece: i for i, (piece, _, _) in enumerate(self.pieces)}
        unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        fallback = any(kind == BYTE for _, _, kind in self.pieces)
        if self.kind == UNIGRAM:
            return Tokenizer(models.Unigram([(p, s) for p, s, _ in self.pieces], unknown, fallback))
        if self.kind != BPE:
            raise ValueError("only unigram and BPE models are supported")
        scored = {p: s for p, s, kind in self.pieces if kind == NORMAL}
        merges = [(-s, i, p[:i], p[i:]) for p, s in scored.items() for i in range(1, len(p)) if p[:i] in scored and p[i:] in scored]
        merges.sort(key=lambda m: (m[0], ids[m[2]], ids[m[3]]))
        pairs = [(a, b) for _, _, a, b in merges]
        return Tokenizer(models.BPE(ids, pairs, unk_token=self.pieces[unknown][0], byte_fallback=fallback, fuse_unk=False))


class PieceCoder:
    """Encodes and decodes whole texts; made once per worker."""

    def __init__(self, data: bytes):
        from tokenizers import normalizers

        self.model = PieceModel.parse(data)
        if not self.model.prefix:
            raise ValueError("models that add no leading space are not supported")
        if any(MARK in p.lstrip(MARK) for p, _, _ in self.model.pieces):
            raise ValueError("pieces that span white space are not supported")
        tokenizer = self.model.tokenizer()
        self.charsmap = normalizers.Precompiled(self.model.charsmap) if self.model.charsmap else None

        def compute(cuts: list[str]) -> Iterator[bytes]:
            for start in range(0, len(cuts), 20_000):
                part = [f" {c}".replace(" ", MARK) for c in cuts[start : start + 20_000]]
                for e in tokenizer.encode_batch_fast(part, add_special_tokens=False):
                    yield np.array(e.ids, "<i4").tobytes()

        self.cache = WordCache(compute, 600_000)
        self.bytes_of = [
            bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else p.replace(MARK, " ").encode()
            for p, _, kind in self.model.pieces
        ]

    def normalise(self, text: str) -> str:
        """The text as the model sees it, with plain spaces for markers."""
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if self.model.squeeze:
            text = re.sub(" +", " ", text.strip(" "))
        return f" {text}" if text else text

    def cut(self, text: str) -> list[str]:
        """What follows each space that starts a cut; a text begins with one."""
        return CUTS.findall(text) if "  " in text else text.split(" ")[1:]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; none for null."""
        cuts = [self.cut(self.normalise(t)) if t else [] for t in texts]
        table = self.cache.table(set().union(*cuts))
        return [b"".join(map(table.__getitem__, own)) for own in cuts]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=2)
def coder(data: bytes) -> PieceCoder:
    return PieceCoder(data)


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode the whole text of every document with a model given as the bytes of its file.

    Returns ``doc_id, ids, n_tokens, restored``; ``restored`` tells whether
    decoding the ids gives the text back unchanged (null for a null text, which
    has no ids). It is false where the model's normaliser alters the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start_task():
        own = coder(shared.value)

        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            texts = batch.column(1).to_pylist()
            encoded = own.encode(texts)
            lengths = np.array([len(x) // 4 for x in encoded], np.int64)
            values = np.frombuffer(b"".join(encoded), "<i4")
            ids = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values)
            restored = [None if t is None else own.decode(np.frombuffer(x, "<i4").tolist()) == t for t, x in zip(texts, encoded, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), ids, pa.array(lengths), pa.array(restored, pa.bool_())], ["doc_id", "ids", "n_tokens", "restored"]
            )

        return work

    return map_texts(docs, ["doc_id", "text"], start_task, ENCODED)


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Texts of encoded documents: ``doc_id, text`` from ``doc_id, ids`` (null ids: null text)."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(shared.value)
        for batch in batches:
            texts = [None if ids is None else own.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
