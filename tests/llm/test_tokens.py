"""Encoding, packing and token totals against the tokenizers library."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from lendscope.llm.bpe import decode, encode, encode_and_decode
from lendscope.llm.packing import Limits, pack
from lendscope.llm.token_rollup import TokenRollup, count_tokens
from lendscope.llm.tokens import ByteTokenizer
from lendscope.session import run_dir

PIECES = [*"abcXYZ  '\n\t.,!sd0129-_<|>", "'ll", "'S", "<|endoftext|>", "<|startoftext|>", "é", "é", " ",
          "\x1c", "\x85", "Σ", "İ", "ß", "中文", "🙂", "　", "²", " the", " and"]


def texts(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 60))) for _ in range(n)]


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_bpe_equals_the_library(spark):
    rows = [*enumerate(texts(400)), (500, None), (501, "x" * 50_000), (None, "no id"), (1, "again")]
    library = tokenizer("word_bpe_49k.json")
    found = decode(encode(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    expected = [library.encode(t or "", add_special_tokens=False).ids for _, t in rows]
    assert sorted((str(r.doc_id), r.ids, r.decoded) for r in found) == sorted(
        (str(i), ids, library.decode(ids, skip_special_tokens=False)) for (i, _), ids in zip(rows, expected, strict=True))
    both = encode_and_decode(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, both)) == sorted(map(str, found))


def test_long_runs_are_encoded_like_any_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = tokenizer("byte_bpe_50k.json"), ByteTokenizer(path)
    for text in (" " * 300_000 + "x", "\n " * 100_000, "a" * 200_000, ""):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark):
    rows = [(i, t * (i % 40), i % 7) for i, t in enumerate(texts(300, 4))] + [(None, "no id", 0), (900, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prompt int").repartition(2)
    library = tokenizer("byte_bpe_50k.json")
    limits = Limits(tokens=256, segments=8, loss_tokens=200)
    pieces = pack(docs, prompt_tokens_col="prompt", limits=limits).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text, _ in rows:
        own = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    prompt = {i: n for i, _, n in rows}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        loss = sum(p.length - max(0, min(prompt[p.doc_id], p.doc_tokens, p.start + p.length) - p.start) for p in own)
        assert sum(p.length for p in own) <= 256 and len(own) <= 8 and loss <= 200


def test_packing_leaves_little_padding(spark):
    docs = spark.createDataFrame([(i, t * 20) for i, t in enumerate(texts(300, 6))], "doc_id long, text string")
    pieces = pack(docs.coalesce(1)).groupBy("sequence_id").sum("length").collect()
    assert sum(r[1] for r in pieces) > 1024 * (len(pieces) - 1)
    short = spark.createDataFrame([(i, "ab " * (i % 5)) for i in range(2000)], "doc_id long, text string")
    pieces = pack(short.coalesce(1)).groupBy("sequence_id").sum("length").collect()
    assert sum(r[1] for r in pieces) > 1024 * (len(pieces) - 1)
    assert zlib.crc32(b"") == 0 and pack(docs.limit(0)).count() == 0


def test_rollup_follows_inserts_deletes_and_revisions(spark):
    schema = "doc_id long, source string, lang string, text string, tokens string"
    first = [(1, "a", "en", "one two", "x"), (2, "a", "en", "three", "x"), (3, None, "fr", None, "x"), (3, None, "fr", None, "x")]
    second = [(1, "a", "en", "one two three four", "x"), (4, "b", "de", "vier", "x"), (3, None, "fr", None, "x")]
    rollup = TokenRollup(spark, run_dir(spark, "rollup-test"))
    library = tokenizer("byte_bpe_50k.json")

    def totals():
        return {(r.source, r.lang): (r.documents, r.tokens) for r in rollup.totals().collect()}

    for name, rows in (("one", first), ("two", second)):
        changes = rollup.snapshot_changes(count_tokens(spark.createDataFrame(rows, schema)))
        assert rollup.commit(name, changes)
        expected = defaultdict(lambda: (0, 0))
        for _, source, lang, text, _ in rows:
            n, tokens = expected[source, lang]
            expected[source, lang] = n + 1, tokens + len(library.encode(text or "").ids)
        assert totals() == dict(expected)
        assert not rollup.commit(name, changes)
        assert totals() == dict(expected)
    gone = rollup.snapshot_changes(count_tokens(spark.createDataFrame([], schema)))
    assert rollup.commit("three", gone) and totals() == {}
