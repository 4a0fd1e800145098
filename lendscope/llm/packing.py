"""Packing tokenised documents into training sequences.

Every sequence has three limits: tokens, segments and tokens that bear loss.
Open documents are vectors of the same three demands; the next one placed is the
one whose demand has the largest dot product with the room left, so the scarcer
a resource, the more it decides.  What no whole document fits is filled by
cutting one.  Each task packs its own rows and holds a fixed number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.tokens import cached_tokenizer, tokenizer_path
from lendscope.session import ship_package
from lendscope.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
OPEN_DOCUMENTS = 256
ROWS_AT_ONCE = 128
_PIECE = ("id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""
    tokens: int = 1024
    segments: int = 1024
    loss_tokens: int = 1024


class _Packer:
    """Open documents of one task, as rests still to be placed."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.sequence = first_sequence
        self.docs: list[tuple] = []  # id, ids, prompt length
        self.start: list[int] = []
        self.need = np.zeros((0, 3))

    def add(self, doc_id: int | None, ids: np.ndarray, prompt: int) -> None:
        self.docs.append((doc_id, ids, prompt))
        self.start.append(0)
        self.need = np.vstack([self.need, self._demand(len(self.docs) - 1)])

    def _demand(self, k: int) -> np.ndarray:
        _, ids, prompt = self.docs[k]
        return np.array([len(ids) - self.start[k], 1, len(ids) - max(self.start[k], min(prompt, len(ids)))], float)

    def _cut(self, room: np.ndarray) -> tuple[int, int]:
        """The document with the most tokens left, and how many of them fit."""
        k = int(self.need[:, 0].argmax())
        prompt_left = int(self.need[k, 0] - self.need[k, 2])
        return k, int(min(self.need[k, 0], room[0], prompt_left + room[2]))

    def next_sequence(self) -> Iterator[tuple]:
        """Fill one sequence and yield its pieces."""
        room, offset = self.limits.copy(), 0
        while len(self.docs) and room[0] and room[1]:
            fits = (self.need <= room).all(axis=1)
            k, length = -1, 0
            if fits.any():
                worth = np.where(fits, self.need @ (room / self.limits ** 2), -1.0)
                k = int(worth.argmax())
                length = int(self.need[k, 0])
            if k < 0 or (room[1] == 1 and length < room[0]):  # the last segment fills the rest
                other, most = self._cut(room)
                if most > length:
                    k, length = other, most
            if not length:
                break
            doc_id, ids, _ = self.docs[k]
            start = self.start[k]
            yield doc_id, start, length, len(ids), self.sequence, offset, ids[start:start + length].tobytes()
            before = self.need[k].copy()
            self.start[k] += length
            self.need[k] = self._demand(k)
            room -= [length, 1, before[2] - self.need[k, 2]]
            offset += length
            if not self.need[k, 0]:
                last = len(self.docs) - 1
                self.docs[k], self.start[k], self.need[k] = self.docs[last], self.start[last], self.need[last]
                self.docs.pop(), self.start.pop()
                self.need = self.need[:last]
        self.sequence += 1


def _pack(batches: Iterator[pa.RecordBatch], path: str | None, limits: Limits) -> Iterator[pa.RecordBatch]:
    tokenizer = cached_tokenizer(tokenizer_path(path, TOKENIZER))
    packer = _Packer(limits, TaskContext.get().partitionId() << 40)
    names = [c.split()[0] for c in _PIECE.split(", ")]
    kinds = [pa.int64()] * 6 + [pa.binary()]

    def drain(down_to: int) -> Iterator[pa.RecordBatch]:
        rows = []
        while len(packer.docs) > down_to:
            rows += packer.next_sequence()
            if len(rows) >= 2000 or len(packer.docs) <= down_to:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
                rows = []

    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE).to_pydict()
            for doc_id, text, prompt in zip(part["id"], part["text"], part["prompt"], strict=True):
                ids = tokenizer.encode(text)
                packer.add(doc_id, np.frombuffer(ids + END_ID.to_bytes(4, "little"), "<u4"), prompt)
            yield from drain(OPEN_DOCUMENTS)
    yield from drain(0)


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prompt_tokens_col: str | None = None,
         limits: Limits = Limits(), tokenizer: str | None = None) -> DataFrame:
    """Pieces of all documents, placed in sequences.

    Columns: ``id_col``, start (tokens of the document before the piece), length,
    doc_tokens, sequence_id, offset (in the sequence, without gaps from 0), ids
    (the piece's tokens, little-endian unsigned 32-bit).  Every document ends in
    token 0 and every token lies in exactly one piece.  ``prompt_tokens_col``
    counts the leading tokens that bear no loss; by default all bear loss.
    Only the last sequence of an input partition may stay short, unless short
    documents use up its segments.

    A NULL or empty text is its end token alone.  Repeated rows and rows without
    an id are packed like others.  Other columns are ignored.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")
    ship_package(docs.sparkSession)
    prompt = F.coalesce(F.col(prompt_tokens_col).cast("long"), F.lit(0)) if prompt_tokens_col else F.lit(0)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.greatest(prompt, F.lit(0)).cast("long").alias("prompt"))
    return rows.mapInArrow(partial(_pack, path=tokenizer, limits=limits), _PIECE).withColumnRenamed("id", id_col)


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return with_checksum(pack(read_table(spark, data_dir, "documents")))
