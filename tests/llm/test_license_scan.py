"""License templates against regular expressions and plain searches."""

import random
import re

import pytest

from lendscope.llm import license_scan
from lendscope.llm.license_scan import TemplateAutomaton, document_licenses, find_templates
from lendscope.llm.license_templates import PHRASES, TEMPLATES

# Each markup beside the regular expression over "word " that says the same.
MARKUP = [
    ("a<<beginOptional>> b <<beginOptional>>c<<endOptional>><<endOptional>> d", "a (b (c )?)?d "),
    ("a<<var;match={1,3}>>d", r"a (\w+ ){1,3}d "),
    ("b <<var;match=a b|c||d d>> a", "b (a b |c |d d )?a "),
    ("c a b", "c a b "),
    ("a<<beginOptional>>a<<endOptional>><<var;match={0,2}>>", r"a (a )?(\w+ ){0,2}"),
]


def test_matches_what_the_markup_says(monkeypatch):
    monkeypatch.setattr(license_scan, "BLOCK_BYTES", 7)  # matches cross many blocks
    rng = random.Random(2)
    automaton = TemplateAutomaton([markup for markup, _ in MARKUP])
    for _ in range(300):
        words = rng.choices("abcde", k=rng.randint(0, 25))
        n_words, found = automaton.scan(rng.choice((" ", ", ", "\n-")).join(words).upper().encode())
        expected = []
        for begin in range(len(words)):
            rest = "".join(w + " " for w in words[begin:])
            for number, (_, pattern) in enumerate(MARKUP):
                ends = [e for e in range(1, len(words) - begin + 1)
                        if re.fullmatch(pattern, "".join(w + " " for w in words[begin:begin + e]))]
                assert bool(ends) == bool(re.match(pattern, rest))
                if ends:
                    expected.append({"template": number, "begin_word": begin, "end_word": begin + max(ends)})
        assert (n_words, found) == (len(words), expected)


def test_markup_that_means_nothing_is_refused():
    for template in ("a <<beginOptional>> b", "a <<endOptional>>", "a <<var>>", "a <<other>>", "",
                     "<<var;match={0,2}>> a", "<<beginOptional>>a<<endOptional>>"):
        with pytest.raises(ValueError):
            TemplateAutomaton([template])


def test_documents(spark, tmp_path):
    mit = dict(TEMPLATES[7:8])["mit"].replace("<<beginOptional>>(including the next paragraph)<<endOptional>>", "") \
        .replace("<<var;match={1,12}>>", "the authors")
    gpl = "This work is licensed under the GNU General Public License, version 3."
    texts = [gpl, "Licensed under CC BY-NC 4.0; the older part under CC-BY.", mit, mit.replace("merge", "marge"),
             None, "", "¿Licençe? émit license", "MIT Licenſe, MIT License", "MIT\x00LICENSE " * 3,
             "x " * 3_000_000 + "apache license 2.0", "Apache License"]
    rows = [(i, t, -1, "x") for i, t in enumerate(texts)] + [(0, gpl, -1, "x"), (None, gpl, -1, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, n_words long, id string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    found = document_licenses(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for k in range(len(words)) for label, phrase in PHRASES
                  if words[k:k + len(phrase.split())] == phrase.lower().split()]
        row = by_id[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert [by_id[i].labels for i in (0, 1, 2, 3, 9)] == [
        "gpl,gpl-3.0", "cc-by,cc-by-nc-4.0", "mit", "", "apache,apache-2.0"]
    assert by_id[2].score == 1 and by_id[0].score == 6 / 12


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert find_templates(empty, ["a b"]).count() == 0
