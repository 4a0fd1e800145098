"""Token ids of texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(path: str | None, name: str) -> str:
    """``path``, or file ``name`` in the folder that TOKENIZER_DIR names on this machine."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class ByteTokenizer:
    """Gives exactly what the tokenizer file gives for the whole text.

    The file's vocabulary is handed to the faster encoder.  That one cannot split
    white space thousands of characters long; such texts take the slower one.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives each task one core
        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        byte = {symbol: b for b, symbol in enumerate(byte_symbols())}
        ranks = {bytes(map(byte.__getitem__, token)): i
                 for token, i in stored["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        try:
            ids = self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # the split ran out of stack
            ids = np.array(self.whole.encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4").tobytes()


@lru_cache(maxsize=1)
def cached_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of this Python process, kept across its tasks."""
    return ByteTokenizer(path)
