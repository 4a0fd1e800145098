"""Byte-pair encoding and decoding of word-ended vocabularies.

A word starts as a doubly linked list of symbols.  A priority queue holds the
merge rank of every adjacent pair; the lowest rank is merged first, its
neighbours' new pairs join the queue, and entries whose symbols have changed
since are skipped.  Decoding joins the vocabulary's strings.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.tokens import byte_symbols, tokenizer_path
from lendscope.session import ship_package
from lendscope.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
ROWS_AT_ONCE = 256
CACHED_WORDS = 700_000
_PLACE = (1 << 32) - 1
#: The vocabulary's tokens before merging: contractions, letters, single digits, other signs.
WORD_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


class BytePairEncoder:
    """Encoder for a vocabulary file whose words end in a suffix; lower-cases and drops white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        self.ids: dict[str, int] = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merged = [self.ids[left + right] for left, right in pairs]
        self.ranks = {self.ids[left] << 32 | self.ids[right]: rank << 32 for rank, (left, right) in enumerate(pairs)}
        word_end = model["end_of_word_suffix"] or ""
        self.inner = [self.ids[s] for s in byte_symbols()]
        self.last = [self.ids[s + word_end] for s in byte_symbols()]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.strings = {i: s for s, i in (self.ids | self.special).items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known: dict[str, bytes] = {}  # by word, and by text between white space
        self.shown: dict[str, str] = {}  # what the ids of text between white space decode to

    def encode_word(self, word: str) -> bytes:
        """Ids of one word of the pattern, as 32-bit integers.

        A queue entry is one integer, the pair's rank above the place of its left symbol.
        """
        data = word.encode()
        find, merged, n = self.ranks.get, self.merged, len(data)
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        queue = [rank | i for i, pair in enumerate(zip(symbols, symbols[1:]))
                 if (rank := find(pair[0] << 32 | pair[1])) is not None]
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            left = entry & _PLACE
            right = after[left]
            if right < 0 or find(symbols[left] << 32 | symbols[right]) != entry - left:
                continue  # one of the two symbols has changed since
            symbols[left] = new = merged[entry >> 32]
            symbols[right] = -1
            after[left] = beyond = after[right]
            if beyond >= 0:
                before[beyond] = left
                if (rank := find(new << 32 | symbols[beyond])) is not None:
                    heappush(queue, rank | left)
            ahead = before[left]
            if ahead >= 0 and (rank := find(symbols[ahead] << 32 | new)) is not None:
                heappush(queue, rank | ahead)
        return array("i", [s for s in symbols if s >= 0]).tobytes()

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of a normalised text without spaces, as 32-bit integers."""
        if chunk.isascii() and chunk.isalpha():
            return self.encode_word(chunk)
        ids = []
        for word in WORD_PATTERN.findall(chunk):
            if word not in self.known:
                self.known[word] = self.encode_word(word)
            ids.append(self.known[word])
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """A text's ids as 32-bit integers; what was seen before is looked up."""
        if any(s in text for s in self.special):
            return b"".join(array("i", [self.special[part]]).tobytes() if part in self.special
                            else self.encode_plain(part) for part in self.special_pattern.split(text))
        return self.encode_plain(text)

    def chunks(self, text: str) -> list[str]:
        """The normalised text between white space, for a text without special tokens."""
        # a capital sigma is the only letter whose lower case depends on its place in the word
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        for space in "\t\n\x0b\x0c\r":
            text = text.replace(space, " ")
        return text.split(" ")

    def encode_plain(self, text: str) -> bytes:
        """``encode`` for a text without special tokens."""
        chunks = self.chunks(text)
        for chunk in set(chunks).difference(self.known):
            self.known[chunk] = self.encode_chunk(chunk)
        return b"".join(map(self.known.__getitem__, chunks))

    def round_trip(self, text: str) -> tuple[bytes, str]:
        """A text's ids and what they decode to; both are looked up for what was seen before."""
        if any(s in text for s in self.special):
            ids = self.encode(text)
            return ids, self.decode(array("i", ids))
        chunks = self.chunks(text)
        for chunk in set(chunks).difference(self.shown):
            if chunk not in self.known:
                self.known[chunk] = self.encode_chunk(chunk)
            self.shown[chunk] = self.decode(array("i", self.known[chunk]))
        return (b"".join(map(self.known.__getitem__, chunks)),
                " ".join(filter(None, map(self.shown.__getitem__, chunks))))

    def forget(self) -> None:
        """Start over when too many words are known."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.shown = {}, {}

    def decode(self, ids: Iterable[int]) -> str:
        """The ids' vocabulary strings, joined by spaces as the vocabulary has no decoder."""
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(maxsize=1)
def cached_encoder(path: str) -> BytePairEncoder:
    """The encoder of this Python process, with the words that its earlier tasks met."""
    return BytePairEncoder(path)


def _ids(rows: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), "<i4")))


def _encode(batches: Iterator[pa.RecordBatch], path: str | None) -> Iterator[pa.RecordBatch]:
    encoder = cached_encoder(tokenizer_path(path, TOKENIZER))
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            rows = []
            for text in part.column("text").to_pylist():
                encoder.forget()
                rows.append(encoder.encode(text))
            yield pa.RecordBatch.from_arrays([part.column("id"), _ids(rows)], names=["id", "ids"])


def _round_trip(batches: Iterator[pa.RecordBatch], path: str | None) -> Iterator[pa.RecordBatch]:
    encoder = cached_encoder(tokenizer_path(path, TOKENIZER))
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            rows, texts = [], []
            for text in part.column("text").to_pylist():
                encoder.forget()
                ids, decoded = encoder.round_trip(text)
                rows.append(ids)
                texts.append(decoded)
            yield pa.RecordBatch.from_arrays([part.column("id"), _ids(rows), pa.array(texts, pa.string())],
                                             names=["id", "ids", "decoded"])


def _decode(batches: Iterator[pa.RecordBatch], path: str | None) -> Iterator[pa.RecordBatch]:
    encoder = cached_encoder(tokenizer_path(path, TOKENIZER))
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            texts = [encoder.decode(ids or []) for ids in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                             names=[*part.schema.names, "decoded"])


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           tokenizer: str | None = None) -> DataFrame:
    """Token ids of every whole text: ``id_col`` and ids (array<int>).

    A NULL or empty text has no ids.  Repeated rows and rows without an id are
    encoded like others; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(partial(_encode, path=tokenizer), "id long, ids array<int>").withColumnRenamed("id", id_col))


def decode(encoded: DataFrame, id_col: str = "doc_id", tokenizer: str | None = None) -> DataFrame:
    """``id_col``, ids and their text ``decoded``; NULL ids give an empty text."""
    ship_package(encoded.sparkSession)
    return (encoded.select(F.col(id_col).alias("id"), "ids")
            .mapInArrow(partial(_decode, path=tokenizer), "id long, ids array<int>, decoded string")
            .withColumnRenamed("id", id_col))


def encode_and_decode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer: str | None = None) -> DataFrame:
    """``decode(encode(docs))`` in one pass, in which every word is encoded and decoded once."""
    ship_package(docs.sparkSession)
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(partial(_round_trip, path=tokenizer), "id long, ids array<int>, decoded string")
            .withColumnRenamed("id", id_col))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents' ids and decoded texts."""
    found = encode_and_decode(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
