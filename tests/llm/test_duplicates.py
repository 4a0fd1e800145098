"""Exact, near and line duplicates against brute-force versions on built rows."""

import random
import re
from itertools import combinations
from pathlib import Path

import pytest

from lendscope import session
from lendscope.llm import line_dedup
from lendscope.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from lendscope.llm.line_dedup import similar_lines
from lendscope.llm.near_dedup import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, id string, kept int, _id long"


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA).repartition(3)


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n))


def classes(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_exact_groups_match_brute_force(spark):
    rng = random.Random(3)
    base = [sentence(rng, 5) for _ in range(20)]
    rows = [(i, rng.choice(base).replace(" ", rng.choice([" ", "\n", "  "]))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, " \t"), (303, " "), (None, base[0])]
    rows += [(i, base[1]) for i in range(400, 900)]  # one group far larger than a partition's share
    found = {r.doc_id: r for r in exact_duplicates(table(spark, rows)).collect()}
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i))
    assert len(found) == len(rows)
    for members in groups.values():
        keep = min(members)[2]
        for *_, i in members:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (keep, len(members), i == keep)


def test_exact_repeated_rows_keep_one(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "ab"), (2, "c")]
    assert sum(r.kept for r in exact_duplicates(table(spark, rows)).collect()) == 2
    kept = drop_exact_duplicates(table(spark, rows))
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "a b"), (2, "c")]


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, similar_lines,
                                      drop_exact_duplicates, drop_near_duplicates])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_classes_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(12):
        words = sentence(rng, rng.randint(60, 200)).split()
        for _ in range(rng.randint(1, 12)):
            copy = list(words)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = sentence(rng, 1)
            rows.append((len(rows), " ".join(copy).capitalize()))
    rows += [(900, None), (901, ""), (902, "?!"), (903, "one two"), (904, "One, two"), (905, "word " * 30_000)]
    sets = {i: shingles(t or "") for i, t in rows}
    links = []
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b]:
            score = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            links += [(a, b)] if score >= 0.8 else []
    expected = classes(sets, links)
    found = {r.doc_id: r for r in near_duplicates(table(spark, rows)).collect()}
    assert {i: r.class_id for i, r in found.items()} == expected
    assert all(r.kept == (i == r.class_id) for i, r in found.items())


def test_near_rows_without_id_stay(spark):
    text = "a b c d e f g h i j"
    rows = [(None, text), (None, text), (1, text), (2, text)]
    assert sorted(str(r.doc_id) for r in drop_near_duplicates(table(spark, rows)).collect()) == ["1", "None", "None"]


def test_near_texts_that_share_an_id_are_judged_alone(spark):
    one, two = ("".join(f"{w}{i} " for i in range(30)) for w in "ab")
    rows = [(1, one), (5, one), (5, two), (5, "third text"), (7, two)]
    kept = sorted((r.doc_id, r.text) for r in drop_near_duplicates(table(spark, rows)).collect())
    assert [t for _, t in kept].count(one) == 1 and "third text" in dict(map(reversed, kept))
    assert [t for _, t in kept].count(two) == 1 and len(kept) == 3


def test_lines_count_their_links_and_go_only_for_earlier_ones(spark):
    a, b, c = (" ".join(f"w{k}" for k in range(n, n + 19)) for n in (0, 2, 4))  # a~b and b~c, not a~c
    rows = [(1, a), (2, c), (3, b), (4, b), (5, "other")]
    found = {r.doc_id: (r.links, r.kept, r.first_id) for r in similar_lines(table(spark, rows)).collect()}
    assert found == {1: (2, True, 1), 2: (2, True, 1), 3: (3, False, 1), 4: (3, False, 1), 5: (0, True, 5)}


def test_line_classes_match_brute_force(spark):
    rng = random.Random(9)
    base = [sentence(rng, rng.randint(1, 25)).split() for _ in range(25)]
    rows = []
    for i in range(60):
        lines = []
        for _ in range(rng.randint(0, 6)):
            words = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 2])):
                words[rng.randrange(len(words))] = rng.choice(["the", "of", sentence(rng, 1)])
            lines.append(" ".join(words))
        rows.append((i, "\n".join(lines)))
    rows.append((99, None))
    lines = {(i, n): frozenset(re.findall(r"\w+", line)) for i, t in rows for n, line in enumerate((t or "").split("\n"))}
    lines = {k: v for k, v in lines.items() if v}
    links = [(a, b) for a, b in combinations(lines, 2) if len(lines[a] & lines[b]) >= 0.8 * len(lines[a] | lines[b]) - 1e-9]
    expected = classes(lines, links)
    result = similar_lines(table(spark, rows)).collect()
    found = {(r.doc_id, r.line): (r.first_id, r.first_line) for r in result}
    assert found == expected
    linked = {n: [b if a == n else a for a, b in links if n in (a, b)] for n in lines}
    assert {(r.doc_id, r.line): (r.links, r.kept) for r in result} \
        == {n: (len(others), all(n < m for m in others)) for n, others in linked.items()}


def test_near_copies_are_counted_in_room_for_their_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "GROUP_ROWS", 100)
    shared = Path(session.shared_dir(spark).replace("file:", ""))
    session.ship_package(spark)

    def stored():
        return sum(f.stat().st_size for f in shared.rglob("*") if f.is_file())

    before = stored()
    common = " ".join(f"w{k}" for k in range(30))
    found = similar_lines(table(spark, [(i, f"{common} only{i}") for i in range(400)])).collect()
    assert {(r.first_id, r.class_size, r.links, r.kept) for r in found} == {(0, 400, 399, False), (0, 400, 399, True)}
    assert [r.doc_id for r in found if r.kept] == [0]
    assert stored() - before < 1_000_000  # a table of all 79,800 pairs takes more


def test_near_copies_meet_only_at_their_first_shared_word(spark, monkeypatch):
    stored = []
    candidates = line_dedup._candidates

    def counted(*args):
        found = candidates(*args)
        stored.append(found.count())
        return found

    monkeypatch.setattr(line_dedup, "_candidates", counted)
    common = " ".join(f"w{k}" for k in range(40))
    found = similar_lines(table(spark, [(i, f"{common} only{i}") for i in range(3)])).collect()
    assert [r.links for r in found] == [2, 2, 2]
    assert stored == [3]  # one row a line, though they share all words of their prefixes but one
