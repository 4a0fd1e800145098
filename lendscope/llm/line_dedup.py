"""Near-duplicate lines by an exact set-similarity join.

A line is the set of its lower-case words, ordered from rare to common.  Two
lines of Jaccard similarity t share a word in their prefixes, the first
n - ceil(t n) + 1 words.  Lengths, the places of the shared word, the words just
before it and 64-bit parity maps of the words from it on rule out most pairs that
share one or meet again; the others are verified exactly.  Equal sets are compared
once and count as many times as they occur.  A line is to be removed if an earlier
line is similar to it.

Pairs are verified where their first shared word brings them together, and only
their totals leave that place: a large group of near copies takes time for its
pairs, but room only for its lines.

Rarity comes from counts of hashed words in a table of fixed size over all
lines.  Any order that all lines follow gives right results; a finer one only
gives fewer candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm.components import connected_components
from lendscope.llm.words import Words, mix, word_slices
from lendscope.session import materialize, run_dir, ship_package
from lendscope.sources.tables import read_table

SIMILARITY = 0.8
SLOTS = 1 << 21
COUNT_ROW = 1 << 12
FILTER_BITS = 1 << 27
GROUP_ROWS = 4096  # sets of one shared word that are compared with each other in one piece
FREQUENT = 1 << 16  # lines of a word beyond which all similar sets meet at it, not only those that it is the first for
PAIR_WORDS = 1 << 21  # words of the pairs that are verified at once
_NEWLINE = 10
_LINE = "doc long, line int, id long, members array<int>"
_COUNTS = "at int, n array<int>"
_PREFIX = ("bucket long not null, id long not null, size int not null, place int not null, previous int, "
           "bits long not null")
_LINKS = "id long, lead long, others long, none boolean, doc long, line int"


def _members(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All words of a batch of sets, and the size of every set."""
    sets = batch.column("members")
    return (sets.flatten().to_numpy().view(np.uint32).astype(np.int64),
            pc.list_value_length(sets).to_numpy().astype(np.int64))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        counts += np.bincount(_members(batch)[0] % SLOTS, minlength=SLOTS)
    yield _count_rows(np.arange(SLOTS // COUNT_ROW), counts)


def _count_rows(at: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Counts of consecutive slots, ``COUNT_ROW`` of them in a row."""
    ends = np.arange(0, len(counts) + 1, COUNT_ROW, dtype=np.int32)
    counts = pa.array(np.minimum(counts, 2 ** 31 - 1).astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.ListArray.from_arrays(pa.array(ends), counts)],
                                      names=["at", "n"])


def _sum_counts(rows: pa.Table) -> pa.Table:
    counts = pc.list_flatten(rows["n"]).to_numpy().reshape(-1, COUNT_ROW)
    return pa.Table.from_batches([_count_rows(rows["at"][:1].to_numpy(), counts.sum(axis=0, dtype=np.int64))])


def _line_sets(words: Words, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, line, word) of the distinct words of every line, in that order."""
    line = np.zeros(len(words.hash), np.int64)
    for d, text in enumerate(texts):
        own = slice(words.first[d], words.first[d + 1])
        breaks = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == _NEWLINE)
        line[own] = np.searchsorted(breaks, words.start[own])
    head = np.ones(len(line), bool)
    head[1:] = (words.doc[1:] != words.doc[:-1]) | (line[1:] != line[:-1])
    number = np.cumsum(head) - 1
    both = np.sort(number << 32 | (words.hash >> np.uint64(32)).astype(np.int64))
    both = both[np.append(True, both[1:] != both[:-1])] if len(both) else both
    number = both >> 32
    return words.doc[head][number], line[head][number], both & 0xFFFFFFFF


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with words: its set, and an id that equal sets share."""
    for batch in batches:
        for begin, end, words in word_slices(batch.column("text")):
            doc, line, word = _line_sets(words, batch.column("text")[begin:end].to_pylist())
            if not len(doc):
                continue
            head = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (line[1:] != line[:-1])))
            ends = np.append(head[1:], len(doc))
            key = mix(np.add.reduceat(mix(word.astype(np.uint64) + np.uint64(1)), head)
                      + (ends - head).astype(np.uint64))
            members = pa.ListArray.from_arrays(pa.array(np.append(head, len(doc)).astype(np.int32)),
                                               pa.array(word.astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([
                batch.column("id")[begin:end].take(pa.array(doc[head])), pa.array(line[head].astype(np.int32)),
                pa.array(key.view(np.int64)), members], names=["doc", "line", "id", "members"])


def _prefixes(batches: Iterator[pa.RecordBatch], counts: np.ndarray, similarity: float) -> Iterator[pa.RecordBatch]:
    """The prefix words of every set, without words that no other line has.

    ``bits`` maps the words from the prefix word on, ``previous`` is the word
    before it; for very frequent words it is left out.
    """
    for batch in batches:
        batch = batch.take(pa.array(np.unique(batch.column("id").to_numpy(), return_index=True)[1]))
        word, size = _members(batch)
        own = np.repeat(np.arange(len(size)), size)
        first = np.cumsum(size) - size
        count = counts[word % SLOTS]
        order = np.argsort(own << 32 | count, kind="stable")  # the words of a set are stored in order
        bit = np.uint64(1) << (mix(word[order].astype(np.uint64)) & np.uint64(63))
        before = np.append(np.uint64(0), np.bitwise_xor.accumulate(bit))  # parities of all words before each place
        place = np.arange(len(word)) - first[own]
        length = size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1
        chosen = (place < length[own]) & (count[order] > 1)
        row, own, place = np.flatnonzero(chosen), own[chosen], place[chosen]
        untold = (place == 0) | (count[order[row]] > FREQUENT)
        bits = before[row] ^ before[first[own] + size[own]]
        yield pa.RecordBatch.from_arrays([
            pa.array(word[order[row]]), batch.column("id").take(pa.array(own)), pa.array(size[own].astype(np.int32)),
            pa.array(place.astype(np.int32)), pa.array(word[order[row - 1]].astype(np.uint32).view(np.int32), mask=untold),
            pa.array(bits.view(np.int64))],
            names=["bucket", "id", "size", "place", "previous", "bits"])


def _plausible(similarity: float, a: str, b: str) -> Column:
    """Whether two sets may be similar and share this word as their first one.

    At the first shared word all words before it differ, and of the others at
    least as many as their maps do.  Sets that have the same word just before it
    met there already.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    most = (1 - similarity) / (1 + similarity) * (size_a + size_b) + 2e-9  # words that only one of two similar sets has
    differ = (F.col(f"{a}.place") + F.col(f"{b}.place")
              + F.bit_count(F.col(f"{a}.bits").bitwiseXOR(F.col(f"{b}.bits"))))
    met = F.coalesce(F.col(f"{a}.previous") == F.col(f"{b}.previous"), F.lit(False))
    return ((differ <= most) & ~met & (size_a >= similarity * size_b - 1e-9) & (size_b >= similarity * size_a - 1e-9))


def _candidates(lines: DataFrame, counts: np.ndarray, similarity: float) -> DataFrame:
    """(cell, id, part, place, previous, bits): sets that may be similar to another one with the same prefix word.

    A cell holds sets of one word.  Those of a frequent word are dealt into
    parts, and every two parts meet in a cell of their own.
    """
    prefixes = lines.select("id", "members").mapInArrow(
        partial(_prefixes, counts=counts, similarity=similarity), _PREFIX)
    found = (prefixes.alias("one").join(
        prefixes.alias("two"), (F.col("one.bucket") == F.col("two.bucket")) & (F.col("one.id") != F.col("two.id"))
        & _plausible(similarity, "one", "two"), "left_semi").select("bucket", "id", "place", "previous", "bits").distinct())
    parts = F.ceil(F.count("*").over(Window.partitionBy("bucket")) / GROUP_ROWS)
    dealt = (found.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("parts") - 1).cast("int")))))
    cell = (F.shiftleft("bucket", 30) + F.shiftleft(F.least("part", "other").cast("long"), 15)
            + F.greatest("part", "other"))
    return dealt.select(cell.alias("cell"), "id", "part", "place", "previous", "bits")


def _members_of(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Words, number of lines and earliest line of the candidate sets.

    A bit map of fixed size keeps nearly all other lines from being moved.
    """
    bit = F.pmod("id", F.lit(FILTER_BITS)) + 1
    maps = (candidates.groupBy(F.bitmap_bucket_number(bit).alias("at"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toArrow())
    bits = np.zeros((FILTER_BITS >> 15, 4096), np.uint8)
    for at, data in zip(maps["at"].to_pylist(), maps["bits"].to_pylist(), strict=True):
        bits[at - 1] = np.frombuffer(data, np.uint8)
    shared = lines.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    @F.pandas_udf("boolean")
    def wanted(ids: pd.Series) -> pd.Series:
        at = ids.to_numpy() % FILTER_BITS
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return (lines.filter(wanted("id")).groupBy("id")
            .agg(F.first("members").alias("members"), F.count("*").alias("n"), F.min(_place()).alias("first"))
            .select("id", "members", "n", "first.*"))


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches that never part a cell."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        cell = batch.column("cell").to_numpy()
        if not len(cell):
            continue
        last = int(np.searchsorted(cell, cell[-1]))
        if rest and (last or rest[-1].column("cell")[-1].as_py() != cell[0]):
            yield pa.concat_batches([*rest, batch.slice(0, last)])
            rest = []
        elif last:
            yield batch.slice(0, last)
        rest.append(batch.slice(last))
    if rest:
        yield pa.concat_batches(rest)


def _pairs(cell: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with the same cell, some at a time."""
    after = np.searchsorted(cell, cell, side="right") - np.arange(len(cell)) - 1
    piece = np.cumsum(after) // PAIR_WORDS
    for rows in np.split(np.arange(len(cell)), np.flatnonzero(np.diff(piece)) + 1):
        many = after[rows]
        one = np.repeat(rows, many)
        yield one, one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(many) - many, many)


def _shared_words(word: np.ndarray, first: np.ndarray, size: np.ndarray, one: np.ndarray, two: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
    """(pair, word) of the words that both sets of a pair have, by pair."""
    keys = []
    for side in (one, two):
        many = size[side]
        pair = np.repeat(np.arange(len(side)), many)
        at = np.arange(len(pair)) + np.repeat(first[side] - np.cumsum(many) + many, many)
        keys.append(pair << 32 | word[at])
    both = np.sort(np.concatenate(keys), kind="stable")
    both = both[1:][both[1:] == both[:-1]]
    return both >> 32, both & 0xFFFFFFFF


def _merge(group: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Groups of rows, each named by its first row, after linking ``one`` with ``two``."""
    while True:
        x, y = group[one], group[two]
        apart = x != y
        if not apart.any():
            return group
        np.minimum.at(group, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (group[group] != group).any():
            group = group[group]


def _links(batches: Iterator[pa.RecordBatch], counts: np.ndarray, similarity: float) -> Iterator[pa.RecordBatch]:
    """What the similar sets of a cell add up to, for every set that has any.

    ``lead`` is a set that it is linked with, directly or in steps, ``others``
    the number of similar lines and (none, doc, line) the earliest of them.
    A pair counts only in the cell of the first word that it shares.
    """
    for batch in _whole_cells(batches):
        cell, part, place, n = (batch.column(c).to_numpy() for c in ("cell", "part", "place", "n"))
        bits = batch.column("bits").to_numpy().view(np.uint64)
        previous = batch.column("previous").cast(pa.float64()).to_numpy(zero_copy_only=False)  # NaN equals nothing
        word, size = _members(batch)
        first = np.cumsum(size) - size
        bucket = cell >> 30
        split = (cell >> 15 & 0x7FFF) != (cell & 0x7FFF)
        order = pc.sort_indices(batch.select(["none", "doc", "line"]),
                                sort_keys=[(c, "ascending") for c in ("none", "doc", "line")]).to_numpy().astype(np.int64)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        others, earliest, group = np.zeros(len(n), np.int64), np.full(len(n), len(n)), np.arange(len(n))
        for one, two in _pairs(cell):
            total = size[one] + size[two]
            least = similarity / (1 + similarity) * total - 1e-9
            fits = ((place[one] + place[two] + np.bitwise_count(bits[one] ^ bits[two]) <= total - 2 * least)
                    & (previous[one] != previous[two])
                    & (~split[one] | (part[one] != part[two])))
            one, two, total = one[fits], two[fits], total[fits]
            for some in np.split(np.arange(len(one)), np.flatnonzero(np.diff(np.cumsum(total) // PAIR_WORDS)) + 1):
                a, b = one[some], two[some]
                pair, shared = _shared_words(word, first, size, a, b)
                if not len(pair):
                    continue
                head = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
                a, b, both = a[pair[head]], b[pair[head]], np.diff(np.append(head, len(pair)))
                rarest = np.minimum.reduceat(counts[shared % SLOTS].astype(np.int64) << 32 | shared, head)
                similar = ((both / (size[a] + size[b] - both) >= similarity)
                           & (rarest == (counts[bucket[a] % SLOTS].astype(np.int64) << 32 | bucket[a])))
                a, b = a[similar], b[similar]
                for x, y in ((a, b), (b, a)):
                    np.add.at(others, x, n[y])
                    np.minimum.at(earliest, x, rank[y])
                group = _merge(group, a, b)
        linked = np.flatnonzero(others)
        near = batch.take(pa.array(order[earliest[linked]]))
        ids = batch.column("id")
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(linked)), ids.take(pa.array(group[linked])), pa.array(others[linked]),
             *[near.column(c) for c in ("none", "doc", "line")]], names=["id", "lead", "others", "none", "doc", "line"])


def _place() -> Column:
    """Where a line stands; those of documents without an id come last."""
    return F.struct(F.col("doc").isNull().alias("none"), "doc", "line")


def similar_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  similarity: float = SIMILARITY) -> DataFrame:
    """The class and the similar lines of every line that has words.

    Columns: ``id_col``, line (from 0), first_id and first_line (the class's
    earliest line, by id and then line), class_size (lines in it), links (other
    lines similar to this one), kept (false if one of these is earlier).  Lines whose word sets have a Jaccard similarity of at
    least ``similarity`` are similar; a class holds lines that are so directly or in steps.

    Lines without words and NULL texts have no rows.  Documents without an id
    come last in the order.  Of repeated rows' lines all but one are not kept,
    except that rows sharing both id and line number are kept together.  An
    empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "similar-lines")
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    texts.mapInArrow(_lines, _LINE).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    table = (lines.select("members").mapInArrow(_word_counts, _COUNTS)
             .groupBy("at").applyInArrow(_sum_counts, _COUNTS).toArrow())
    counts = np.zeros((SLOTS // COUNT_ROW, COUNT_ROW), np.int32)
    counts[table["at"].to_numpy()] = pc.list_flatten(table["n"]).to_numpy().reshape(-1, COUNT_ROW)
    counts = counts.reshape(-1)
    _candidates(lines, counts, similarity).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    links = materialize(candidates.join(_members_of(candidates, lines), "id")
                        .repartition("cell").sortWithinPartitions("cell")
                        .mapInArrow(partial(_links, counts=counts, similarity=similarity), _LINKS))

    near = links.groupBy("id").agg(F.min(_place()).alias("near"), F.sum("others").alias("others"))
    labels = connected_components(links.select(F.col("id").alias("a"), F.col("lead").alias("b")))
    # A line that is neither repeated nor similar to another one is its own class.
    labelled = materialize(lines.groupBy("id").agg(F.min(_place()).alias("first"), F.count("*").alias("n"))
                           .join(near.join(labels, "id"), "id", "left").filter("n > 1 or label is not null")
                           .withColumn("label", F.coalesce("label", "id")))
    classes = labelled.groupBy("label").agg(F.min("first").alias("class"), F.sum("n").alias("class_size"))
    facts = labelled.join(classes, "label").select(
        "id", "class", "class_size", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
        F.least("first", "near").alias("earliest"))
    first = F.coalesce("class", _place())
    return lines.select("doc", "line", "id").join(facts, "id", "left").select(
        F.col("doc").alias(id_col), "line", first["doc"].alias("first_id"), first["line"].alias("first_line"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"), F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce(_place() <= F.col("earliest"), F.lit(True)).alias("kept"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of similar lines of all documents."""
    return similar_lines(read_table(spark, data_dir, "documents"))
