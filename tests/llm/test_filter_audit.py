"""Filter interaction against applying the filters one after the other."""

import random
import re
from collections import defaultdict
from itertools import permutations

from lendscope.llm.filter_audit import failure_counts, filter_audit

LABELS = "doc_id long, quality int, toxic int, text string"
DOCS = "doc_id long, text string, source string, part string, failed string"


def fails(letter, text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None}[letter]


def brute_force(rows, good, toxic):
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    failed = []
    for i, text, *_ in rows:
        text = text or ""
        copy = text in first and (i is None or i > first[text])
        failed.append({c for c in "ABCD" if fails(c, text)} | ({"E"} if copy else set()))
    found, removed_by = {}, defaultdict(int)
    for part in {r[2] or "" for r in rows}:
        own = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [k for k in left if letter in failed[k]]
                left = [k for k in left if letter not in failed[k]]
                removed_by[part, letter] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in failed[k] for k in own) - len(gone),
                    sum(failed[k] == {letter} for k in own),
                    sum(rows[k][0] in good for k in gone), sum(rows[k][0] in toxic for k in gone)]
    for (part, order, step), counts in found.items():
        counts.append(removed_by[part, order[step - 1]])
    return found


def test_equals_applying_the_filters(spark):
    rng = random.Random(3)

    def text():
        words = ["".join(rng.choices("abcdefé", k=rng.choice((1, 4)))) for _ in range(rng.choice((10, 49, 50, 90)))]
        if rng.random() < 0.3:
            words = [w.upper() for w in words]
        if rng.random() < 0.3:
            words[3] = rng.choice("#$%&*|")
        return rng.choice((" ", "\n", "\x0b \t", "\xa0")).join(words) + rng.choice(("", " ", "\n\n"))

    texts = [text() for _ in range(60)] + [None, "", " \n", "A", "word " * 20_000]
    rows = [(i, rng.choice(texts), rng.choice(("web", "books", None, ""))) for i in range(300)]
    # Repeated rows, repeated ids and rows without an id, within and across parts.
    rows += [rows[5], rows[5], (0, texts[0], "web"), (0, texts[0], "books"), (None, texts[1], "web"),
             (None, "no other row has this text", "web"), (None, "no other row has this text", None)]
    rng.shuffle(rows)
    labels = [(i, rng.choice((0, 1, None)), rng.choice((0, 1, None))) for i in range(0, 300, 2)]
    labels += [labels[0], (None, 1, 1)]
    found = filter_audit(failure_counts(
        spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS).repartition(5),
        spark.createDataFrame([(*r, "x") for r in labels], LABELS))).collect()
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == brute_force(rows, good, toxic)
    assert len(found) == 3 * 600


def test_no_documents(spark):
    assert filter_audit(failure_counts(spark.createDataFrame([], DOCS),
                                       spark.createDataFrame([], LABELS))).count() == 0
