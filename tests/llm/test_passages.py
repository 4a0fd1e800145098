"""Repeated passages on built documents."""

import random

from lendscope.llm.passages import cut_repeated_passages, repeated_passages


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]


def test_passages_are_found_whole_and_one_copy_stays(spark):
    rng = random.Random(11)
    passages = [words(rng, n) for n in (49, 50, 51, 75, 400)]
    rows, expected = [], {}
    for copy in range(40):
        for p, passage in enumerate(passages):
            before, i = words(rng, rng.randint(0, 60)), len(rows)
            rows.append((i, ", ".join(before + passage + words(rng, rng.randint(0, 60)))))
            if copy and len(passage) >= 50:
                expected[i] = (len(before), len(before) + len(passage), p)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.begin_word, r.end_word, r.first_id) for r in repeated_passages(docs).collect()}
    assert found == expected
    cut = {r.doc_id: [w for w in r.text.split(", ") if w] for r in cut_repeated_passages(docs).collect()}
    for i, text in rows:
        begin, end, _ = expected.get(i, (0, 0, 0))
        assert cut[i] == [w for k, w in enumerate(text.split(", ")) if not begin <= k < end]


def test_partly_shared_passages_match_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for n in (55, 60, 75, 120):
        for _ in range(4):
            passage = words(rng, n)
            parts = [passage[rng.randint(1, n - 45):] for _ in range(12)]  # many share only the end, often too little
            parts += [passage[:rng.randint(45, n)] for _ in range(4)] + [passage] * 3
            for _ in range(3):
                parts.append([w if rng.random() > 0.02 else words(rng, 1)[0] for w in passage])
            texts += [words(rng, rng.randint(0, 50)) + part + words(rng, rng.randint(0, 50)) for part in parts]
    rng.shuffle(texts)
    first, expected = {}, set()
    for i, text in enumerate(texts):
        for at in range(len(text) - 49):
            if first.setdefault(tuple(text[at:at + 50]), (i, at)) != (i, at):
                expected |= {(i, k) for k in range(at, at + 50)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = repeated_passages(docs.repartition(4)).collect()
    assert all(r.first_id < r.doc_id for r in found)
    assert {(r.doc_id, k) for r in found for k in range(r.begin_word, r.end_word)} == expected


def test_later_copies_longer_than_the_earliest_are_found_whole(spark):
    rng = random.Random(6)
    rows, expected = [], {}
    for _ in range(20):
        passage, i = words(rng, 75), len(rows)
        for part in (passage[8:68], passage, passage, passage):
            rows.append((len(rows), " ".join(words(rng, 20) + part + words(rng, 20))))
        expected |= {i + 1: (28, 88), i + 2: (20, 95), i + 3: (20, 95)}
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.begin_word, r.end_word) for r in found} == expected


def test_texts_that_repeat_themselves_keep_one_copy(spark):
    rng = random.Random(9)
    verse, chorus = words(rng, 60), words(rng, 70)
    texts = [["one", "two", "three"] * 40, chorus + verse + chorus, verse * 3]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    cut = {r.doc_id: r.text.split() for r in cut_repeated_passages(docs).collect()}
    assert cut[0] == texts[0][:50]
    assert cut[1] == chorus + verse
    assert len(cut[2]) < 50  # only what spans two verses is new


def test_odd_rows(spark):
    rng = random.Random(2)
    long = " ".join(words(rng, 60))
    rows = [(1, long, 5), (None, long, 5), (2, None, 5), (3, "", 5), (4, "short", 5), (7, long + "!", 5), (7, "other", 5),
            (8, "same " * 20_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _spans int")
    cut = cut_repeated_passages(docs)
    assert cut.columns == docs.columns
    texts = sorted((str(r.doc_id), str(r.text)) for r in cut.collect())
    assert [t for t in texts if t[0] != "8"] == sorted((str(i), str(t)) for i, t, _ in rows if i != 8)
    assert 0 < len(dict(texts)["8"]) < 1000  # a text that repeats itself keeps its beginning
    assert repeated_passages(docs.limit(0)).count() == 0
