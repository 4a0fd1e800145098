"""License wordings in texts, found by token automata.

A template marks which regions of a license may be absent and which may be
replaced.  All templates are compiled into one automaton over words: optional
regions become branches that skip them, replaceable ones branches of permitted
words.  Its deterministic states are built as texts reach them.  A text is
accepted where the automaton ends, so all mandatory words stand there exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.license_templates import PHRASES, TEMPLATES
from lendscope.session import ship_package
from lendscope.sources.tables import read_table

ROWS_AT_ONCE = 1024
BLOCK_BYTES = 1 << 22
ANY = b""  # a move that every word makes
_MARKUP = re.compile(r"<<(\w+)(?:;match=(.*?))?>>", re.S)
#: Lower-cases A-Z and turns ASCII characters that are no letters or digits into spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_FOUND = ("n_words long, matches array<struct<template:int,begin_word:long,end_word:long>>")


def split_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, in lower case."""
    return text.translate(_FOLD).split()


class TemplateAutomaton:
    """All templates as one automaton; deterministic states are found on demand."""

    def __init__(self, templates: list[str]):
        self.moves: list[dict[bytes, set[int]]] = []
        self.skips: list[set[int]] = []
        self.ends: dict[int, int] = {}
        starts = []
        for number, template in enumerate(templates):
            starts.append(self._state())
            self.ends[self._compile(template, starts[-1])] = number
        self.names = {frozenset(): 0}  # set of states -> deterministic state; 0 is the dead end
        self.sets, self.table, self.accepts = [frozenset()], [{}], [()]
        self.start = self._settle(set(starts))
        if any(ANY in self.moves[s] for s in self.sets[self.start]) or self.accepts[self.start]:
            raise ValueError("a template needs a mandatory first word")
        self.heads = {w for s in self.sets[self.start] for w in self.moves[s]}
        self.longest = self._longest()

    def _state(self) -> int:
        self.moves.append({})
        self.skips.append(set())
        return len(self.moves) - 1

    def _words(self, words: list[bytes], at: int) -> int:
        for word in words:
            after = self._state()
            self.moves[at].setdefault(word, set()).add(after)
            at = after
        return at

    def _compile(self, template: str, at: int) -> int:
        """Add ``template`` from state ``at`` on; states only lead to later ones."""
        opened, place = [], 0
        for tag in [*_MARKUP.finditer(template), None]:
            at = self._words(split_words(template[place:tag.start() if tag else None].encode()), at)
            if not tag:
                break
            place = tag.end()
            kind, match = tag.groups()
            if kind == "beginOptional":
                opened.append(at)
            elif kind == "endOptional" and opened:
                after = self._state()
                self.skips[at].add(after)
                self.skips[opened.pop()].add(after)
                at = after
            elif kind == "var" and match is not None:
                at = self._replaceable(match, at)
            else:
                raise ValueError(f"unknown or unbalanced markup {tag.group()!r}")
        if opened:
            raise ValueError("an optional region is not closed")
        return at

    def _replaceable(self, match: str, at: int) -> int:
        if span := re.fullmatch(r"\{(\d+),(\d+)\}", match):
            least, most = map(int, span.groups())
            exits = [at] if not least else []
            for n in range(1, most + 1):
                at = self._words([ANY], at)
                if n >= least:
                    exits.append(at)
        else:
            exits = [self._words(split_words(wording.encode()), at) for wording in match.split("|")]
        after = self._state()
        for end in exits:
            self.skips[end].add(after)
        return after

    def _longest(self) -> int:
        """The most words a match can have."""
        most = [0] * len(self.moves)
        for state in reversed(range(len(most))):
            after = [1 + most[t] for targets in self.moves[state].values() for t in targets]
            most[state] = max(after + [most[t] for t in self.skips[state]], default=0)
        return max(most)

    def _settle(self, states: set[int]) -> int:
        """The deterministic state for ``states`` and all they reach without a word."""
        found, todo = set(states), list(states)
        while todo:
            for state in self.skips[todo.pop()] - found:
                found.add(state)
                todo.append(state)
        key = frozenset(found)
        if key not in self.names:
            self.names[key] = len(self.sets)
            self.sets.append(key)
            self.table.append({})
            self.accepts.append(tuple(sorted(self.ends[s] for s in key if s in self.ends)))
        return self.names[key]

    def step(self, state: int, word: bytes) -> int:
        known = self.table[state]
        if word not in known:
            own = [self.moves[s] for s in self.sets[state]]
            if not any(word in m for m in own):
                if word != ANY:  # all words that no template names here share one move
                    return known[ANY] if ANY in known else self.step(state, ANY)
                known[ANY] = self._settle(set().union(*(m.get(ANY, ()) for m in own)))
            else:
                known[word] = self._settle(set().union(*(m.get(word, set()) | m.get(ANY, set()) for m in own)))
        return known[word]

    def matches_at(self, words: list[bytes], begin: int) -> dict[int, int]:
        """End of the longest match of every template that begins at word ``begin``."""
        found, state = {}, self.start
        for at in range(begin, len(words)):
            state = self.step(state, words[at])
            if not state:
                break
            for template in self.accepts[state]:
                found[template] = at + 1
        return found

    def scan(self, text: bytes) -> tuple[int, list[dict]]:
        """Number of words and all matches of a text, read in blocks of bounded size."""
        found, words, first, at = [], [], 0, 0
        while at < len(text) or words:
            cut = at + BLOCK_BYTES
            while cut < len(text) and _FOLD[text[cut]] != 32:
                cut += 1
            words += split_words(text[at:cut])
            at = cut
            # Words whose longest match may go on in the next block wait for it.
            own = len(words) if at >= len(text) else max(0, len(words) - self.longest)
            for begin in [i for i, word in enumerate(words[:own]) if word in self.heads]:
                found += [{"template": t, "begin_word": first + begin, "end_word": first + end}
                          for t, end in sorted(self.matches_at(words, begin).items())]
            words, first = words[own:], first + own
        return first, found


def _scan(batches: Iterator[pa.RecordBatch], templates: list[str]) -> Iterator[pa.RecordBatch]:
    automaton = TemplateAutomaton(templates)
    kind = pa.list_(pa.struct([("template", pa.int32()), ("begin_word", pa.int64()), ("end_word", pa.int64())]))
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            n_words, matches = zip(*(automaton.scan(t) for t in part.column("text").to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(n_words, pa.int64()), pa.array(matches, kind)],
                names=["id", "n_words", "matches"])


def find_templates(docs: DataFrame, templates: list[str], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every place where a template matches: ``id_col``, n_words and matches.

    ``matches`` lists template (its place in ``templates``), begin_word and
    end_word (excluded), ordered by begin_word.  A template matches at most once
    from each word on, as far as it can reach.  One row per input row, repeated
    ids and rows without an id included.  A NULL or empty text has no words.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(partial(_scan, templates=templates), f"id long, {_FOUND}").withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names or holds.

    n_base, first_word, last_word and base_labels tell of the plain license names
    alone; labels adds the notices and license texts.  score is the share of the
    text's words that lie in matched wording.
    """
    known = [*PHRASES, *TEMPLATES]
    names = F.array(*[F.lit(label) for label, _ in known])
    found = find_templates(read_table(spark, data_dir, "documents"), [wording for _, wording in known])
    base = F.filter("matches", lambda m: m["template"] < len(PHRASES))

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: names[m["template"]]))), ",")

    # Matches come in order of their first word, so each adds what lies beyond the furthest end so far.
    covered = F.aggregate(
        "matches", F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("reach")),
        lambda s, m: F.struct((s["words"] + F.greatest(m["end_word"] - F.greatest(m["begin_word"], s["reach"]),
                                                       F.lit(0))).alias("words"),
                              F.greatest(s["reach"], m["end_word"]).alias("reach")))["words"]
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda m: m["begin_word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda m: m["begin_word"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        (covered / F.greatest("n_words", F.lit(1))).alias("score"))
