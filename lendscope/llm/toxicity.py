"""Toxic passages as maximum-scoring segments of token log-odds.

Tokens are words and their beginnings, which inflected and compound forms share.
Every token has the log-odds of standing in a toxic rather than a clean
document, estimated with a Dirichlet prior drawn from all labelled documents,
and a word scores the highest of its tokens.
Words whose log-odds are not clearly positive cost a little, so the maximal
segments of a text are its toxic passages; a linear scan finds them all.  By
extreme-value theory the best segment of clean text of n words exceeds S with
probability 1 - exp(-K n exp(-lambda S)); that turns segment scores of texts of
any length into one scale, on which a logistic curve gives the probability.

Tokens are counted by 64-bit hash in Spark, and only those whose log-odds are
clearly positive are sent to the tasks.  The model learns from a sample of
labelled documents whose size has a bound, so neither grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.words import Words, word_slices
from lendscope.session import materialize, ship_package
from lendscope.sources.tables import read_table

#: Labelled documents to learn from; of more, a sample of about this size by a hash of their ids.
LABELLED_ROWS = 200_000
STEMS = (4, 6)  # bytes
PRIOR_DOCS = 5.0  # weight of the prior, in documents
#: A toxic token's log-odds, and the standard errors by which its count exceeds an even share.  These and the cost
#: below gave the fewest errors in a three-fold cross-validation on labelled documents that are not held out.
MIN_ODDS, MIN_Z = 1.0, 2.5
STEP_COST = 0.05  # what every other word takes from a segment's score
SIGNIFICANT = 0.01  # a passage is reported below this probability of arising in clean text
_FOUND = ("score double, passages array<struct<begin_word:int,end_word:int,"
          "score:double,p_value:double>>")


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of toxic tokens by sorted hash, the tail's decay and scale, and the logistic curve."""
    tokens: np.ndarray
    odds: np.ndarray
    decay: float
    scale: float
    intercept: float
    slope: float


class WordScores:
    """Segment scores of words: the highest log-odds of a word's tokens, or the cost of a step."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.maybe = np.zeros(1 << 20, bool)  # rules most words out before the search
        self.maybe[self._low(model.tokens)] = True

    def _low(self, token: np.ndarray) -> np.ndarray:
        return (token & np.uint64(len(self.maybe) - 1)).astype(np.int64)

    def __call__(self, words: Words) -> np.ndarray:
        value = np.full(len(words.hash), -STEP_COST)
        for token in (words.hash, *words.stems):
            at = np.flatnonzero(self.maybe[self._low(token)])
            if len(at):
                place = np.minimum(np.searchsorted(self.model.tokens, token[at]), len(self.model.tokens) - 1)
                same = self.model.tokens[place] == token[at]
                value[at[same]] = np.maximum(value[at[same]], self.model.odds[place[same]])
        return value


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Counts (2 x tokens) of the same token summed up."""
    token, place = np.unique(np.concatenate([t for t, _ in parts]), return_inverse=True)
    counts = np.concatenate([c for _, c in parts], axis=1)
    return token, np.array([np.bincount(place, c, len(token)) for c in counts]).astype(np.int64)


def count_tokens(words: Words, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct tokens and the number of clean and of toxic documents that hold each."""
    token, place = np.unique(np.concatenate([words.hash, *words.stems]), return_inverse=True)
    seen = np.unique(np.tile(words.doc, 1 + len(words.stems)) * max(len(token), 1) + place)
    doc, place = np.divmod(seen, max(len(token), 1))
    return token, np.array([np.bincount(place[toxic[doc] == label], minlength=len(token)) for label in (0, 1)])


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either label that hold each token."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for begin, end, words in word_slices(batch.column("text"), STEMS):
            parts.append(count_tokens(words, toxic[begin:end]))
            if len(parts) > 8:
                parts = [_merge(parts)]
    if parts:
        token, counts = _merge(parts)
        yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(counts[0]), pa.array(counts[1])],
                                         names=["token", "clean", "toxic"])


@dataclass(frozen=True)
class Totals:
    """Sums over all tokens, and the number of documents they come from."""
    clean: int
    toxic: int
    tokens: int
    documents: int

    def least_toxic(self) -> int:
        """The fewest toxic documents that can make a token's count surprising."""
        share = self.toxic / (self.clean + self.toxic)
        return int(MIN_Z ** 2 / 2 / (share - 1 - np.log(share)))


def token_odds(clean: np.ndarray, toxic: np.ndarray, totals: Totals) -> np.ndarray:
    """Log-odds of tokens that are clearly toxic, 0 for others.

    Counts are set against all tokens of a label, so that toxic documents may be
    longer than clean ones without making every common word suspicious.
    """
    everything = totals.clean + totals.toxic
    weight = PRIOR_DOCS * everything / totals.documents
    prior = weight * (clean + toxic + 0.01) / (everything + 0.01 * totals.tokens)
    t, c = toxic + prior, clean + prior
    odds = np.log(t / (totals.toxic + weight - t)) - np.log(c / (totals.clean + weight - c))
    expected = (clean + toxic + 1e-9) * totals.toxic / everything + 1e-9
    surprise = 2 * (toxic * np.log(np.maximum(toxic, 1e-9) / expected) - toxic + expected)
    return np.where((odds > MIN_ODDS) & (surprise > MIN_Z ** 2), odds, 0.0)


def segments(score: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (begin, end, score) of one text, in linear time.

    Each positive word opens a candidate; it is merged with earlier candidates
    for as long as that raises the score of the joined segment.
    """
    total = np.concatenate([[0.0], np.cumsum(score)])
    stack: list[list] = []  # begin, end, sum before it, sum at its end
    for at in np.flatnonzero(score > 0).tolist():
        new = [at, at + 1, total[at], total[at + 1]]
        while stack:
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= new[2]:
                k -= 1
            if k < 0 or stack[k][3] >= new[3]:
                break
            new = [stack[k][0], new[1], stack[k][2], new[3]]
            del stack[k:]
        stack.append(new)
    return [(b, e, float(right - left)) for b, e, left, right in stack]


def _scores(texts: pa.Array, model: ToxicityModel) -> Iterator[tuple[int, int, np.ndarray, list[list[dict]]]]:
    """(first row, end row, scores, toxic passages) over slices of lower-case texts."""
    names, score_of = ["begin_word", "end_word", "score", "p_value"], WordScores(model)
    for begin, end, words in word_slices(texts, STEMS):
        value = score_of(words)
        size = np.diff(words.first)
        some = np.add.reduceat(np.append(value > 0, False), words.first[:-1]) * (size > 0)
        best, found = np.zeros(end - begin), [[] for _ in size]
        for d in np.flatnonzero(some).tolist():
            parts = segments(value[words.first[d]:words.first[d + 1]])
            best[d] = max(s for *_, s in parts)
            expected = model.scale * size[d]
            chance = [-np.expm1(-expected * np.exp(-model.decay * s)) for *_, s in parts]
            found[d] = [dict(zip(names, (*part, p), strict=True))
                        for part, p in zip(parts, chance, strict=True) if p < SIGNIFICANT]
        level = model.decay * best - np.log(model.scale * np.maximum(size, 1))
        yield begin, end, 1 / (1 + np.exp(-np.clip(model.intercept + model.slope * level, -50, 50))), found


def _scan(batches: Iterator[pa.RecordBatch], model: ToxicityModel, keep: list[str]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("begin_word", pa.int32()), ("end_word", pa.int32()),
                               ("score", pa.float64()), ("p_value", pa.float64())]))
    for batch in batches:
        for begin, end, score, found in _scores(batch.column("text"), model):
            yield pa.RecordBatch.from_arrays(
                [batch.column(c)[begin:end] for c in keep] + [pa.array(score), pa.array(found, kind)],
                names=[*keep, "score", "passages"])


def _clean_rows(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    """Rows whose last column, a lower-case text, is not toxic; without that column."""
    for batch in batches:
        for begin, end, score, _ in _scores(batch.column(batch.num_columns - 1), model):
            rows = batch.slice(begin, end - begin).filter(pa.array(score < 0.5))
            yield rows.select(batch.schema.names[:-1])


def _tail(value: np.ndarray, weight: np.ndarray) -> float:
    """The decay at which word scores of clean text satisfy E[exp(decay * score)] = 1."""
    low, high = 1e-6, 50.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if (weight * np.exp(np.minimum(mid * value, 700))).sum() < weight.sum() \
            else (low, mid)
    return low


def fit(labelled: DataFrame) -> ToxicityModel:
    """Fit on (id long, text, toxic 0/1) rows; all of them are counted.

    Three quarters of the ids give the word scores, the rest the curve, so the
    curve sees scores of unseen texts.  Without rows of both labels every text
    scores the share of toxic ones, or 0 without any rows.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.lower(F.coalesce("text", F.lit(""))).alias("text"),
                           F.col("toxic").cast("int").alias("toxic"),
                           (F.crc32(F.concat(F.lit("curve"), F.col("id").cast("string"))) % 4 == 0).alias("held"))
    count = {(r["held"], r["toxic"]): r["count"]
             for r in rows.filter("toxic in (0, 1) and held is not null").groupBy("held", "toxic").count().collect()}
    total = sum(count.values())
    share = (sum(n for (_, y), n in count.items() if y) + 1e-9) / (total + 1e-9) if total else 1e-9
    flat = ToxicityModel(np.zeros(1, np.uint64), np.full(1, -STEP_COST), 1.0, 1.0,
                         float(np.log(share / max(1 - share, 1e-9))), 0.0)
    counts = materialize(rows.filter("not held and toxic in (0, 1)").select("text", "toxic")
                         .mapInArrow(_token_counts, "token long, clean long, toxic long")
                         .groupBy("token").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    sums = counts.agg(F.sum("clean"), F.sum("toxic"), F.count("*")).first()
    if not (sums[0] and sums[1]):
        return flat
    totals = Totals(*sums, count.get((False, 0), 0) + count.get((False, 1), 0))
    # Few tokens stand in so many toxic documents of the sample.
    table = counts.filter(F.col("toxic") >= totals.least_toxic()).toPandas()
    clean, toxic = table["clean"].to_numpy(float), table["toxic"].to_numpy(float)
    odds = token_odds(clean, toxic, totals)
    token = table["token"].to_numpy().view(np.uint64)
    order = np.argsort(token)
    order = order[odds[order] > 0]
    if not len(order):
        return flat
    decay = _tail(np.append(odds[order], -STEP_COST),
                  np.append(clean[order] + 1e-9, totals.clean - clean[order].sum()))
    first = ToxicityModel(token[order], odds[order], decay, 1.0, 0.0, 1.0)
    # Levels of the held texts in steps of 0.1: a small table whatever their number.
    level = F.round(F.log(F.greatest("score", F.lit(1e-20)) / F.greatest(1 - F.col("score"), F.lit(1e-20))), 1)
    held = (rows.filter("held and toxic in (0, 1)").select("text", "toxic")
            .mapInArrow(partial(_scan, model=first, keep=["toxic"]), f"toxic int, {_FOUND}")
            .groupBy("toxic", level.alias("level")).count().toPandas())
    x, y, n = (held[c].to_numpy(float) for c in ("level", "toxic", "count"))
    if not (y.any() and (1 - y).any()):
        return flat
    # In clean text the mean of exp(-level) estimates the scale of the extreme-value law.
    calm = y == 0
    scale = float(np.exp(-np.average(-x[calm], weights=n[calm]) - np.euler_gamma))
    x = x - np.log(scale)
    beta = np.zeros(2)
    design = np.column_stack([np.ones(len(x)), x])
    for _ in range(50):  # Newton steps of a logistic regression with a slight ridge
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (n * (y - p)) - 1e-2 * beta
        curve = (design * (n * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return ToxicityModel(first.tokens, first.odds, decay, scale, float(beta[0]), float(beta[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Toxicity of every document: ``id_col``, score (0 to 1) and its toxic passages.

    ``passages`` lists each significant segment in words, with its score and the
    probability of such a segment in clean text.  One row per input row, repeated
    ids and NULL ids included; a NULL or empty text has no passages and the score
    of a text without toxic words.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    return rows.mapInArrow(partial(_scan, model=model, keep=["id"]), f"id long, {_FOUND}") \
        .withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id"):
    """Documents that never teach the model: a fifth, by their id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def fit_on_labels(spark: SparkSession, data_dir: str, most: int = LABELLED_ROWS) -> ToxicityModel:
    """Fit on labelled documents of ``data_dir`` that are not held out, about ``most`` of them at most."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out() & F.col("toxic").isin(0, 1)) \
        .select("doc_id", "toxic")
    share = min(1.0, most / max(labels.count(), 1))
    sample = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # The sample's ids and labels are a few megabytes at most; texts stay where they are read.
    return fit(docs.join(F.broadcast(sample), "doc_id").withColumnRenamed("doc_id", "id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, with the held-out ones marked."""
    found = score_toxicity(read_table(spark, data_dir, "documents"), fit_on_labels(spark, data_dir))
    return found.select("doc_id", held_out().alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose own text has a toxicity of 0.5 or more; all columns stay.

    Every row is judged alone, so repeated ids and rows without an id make no
    difference.  A NULL text counts as empty.
    """
    ship_package(docs.sparkSession)
    lower = max(docs.columns, key=len) + "_lower"  # a name that no column has
    return docs.withColumn(lower, F.lower(F.coalesce(F.col(text_col), F.lit("")))) \
        .mapInArrow(partial(_clean_rows, model=model), docs.schema)
