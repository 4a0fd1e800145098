"""Classes of similar sets from buckets that propose pairs.

Within a bucket every member is compared with one leader only, and linked sets
form classes.  What is then still in different classes of one bucket is compared
pair by pair, unless the caller's own test or, without one, the triangle
inequality of the Jaccard distance or the sets' odd sketches rule the pair out.  An odd sketch holds, for each of its bits,
whether an odd number of members falls there; where two sketches differ, the sets
differ, so the differing bits never exceed the differing members.  So no link between different sets is lost, and a bucket of many
similar sets costs one comparison per member instead of one per pair.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from lendscope.llm.components import connected_components
from lendscope.llm.words import mix
from lendscope.session import materialize

SKETCH_LONGS = 16


@F.pandas_udf(DoubleType())
def jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
    """Jaccard similarity of two sets stored as sorted 32-bit integers."""
    out = []
    for x, y in zip(a, b, strict=True):
        x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
        both = len(np.intersect1d(x, y, assume_unique=True))
        out.append(both / (len(x) + len(y) - both))
    return pd.Series(out, dtype="float64")


@F.pandas_udf(ArrayType(LongType()))
def odd_sketch(members: pd.Series) -> pd.Series:
    """Parity of the number of members in each of the sketch's bits."""
    out = []
    for data in members:
        place = mix(np.frombuffer(data, np.uint32).astype(np.uint64)) % np.uint64(64 * SKETCH_LONGS)
        odd = np.bincount(place.astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
        out.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
    return pd.Series(out)


def _with_sketches(placed: DataFrame, scores: DataFrame, sets: DataFrame) -> DataFrame:
    """Members of buckets that hold several classes, with size, sketch and distance to the leader."""
    mixed = placed.groupBy("bucket").agg(F.min("label").alias("x"), F.max("label").alias("y")) \
        .filter("x < y").select("bucket")
    rest = materialize(placed.filter("b > a").join(mixed, "bucket").join(scores, ["a", "b"], "left")
                       .select("bucket", "row", "b", "label", (1 - F.col("score")).alias("far")))
    sketches = (sets.withColumnRenamed("id", "b").join(rest.select("b").distinct(), "b", "left_semi")
                .select("b", (F.length("members") / 4).alias("members"), odd_sketch("members").alias("sketch")))
    return rest.join(sketches, "b").select(
        "bucket", "row", "label", "far", "members", *[F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH_LONGS)])


def _close_sketches(similarity: float) -> Column:
    """Whether distances to the leader and sketches allow the similarity."""
    near = F.coalesce(F.abs(F.col("one_far") - F.col("two_far")) <= 1 - similarity + 1e-9, F.lit(True))
    differ = reduce(add, [F.bit_count(F.col(f"one_s{i}").bitwiseXOR(F.col(f"two_s{i}"))) for i in range(SKETCH_LONGS)])
    most = (1 - similarity) / (1 + similarity) * (F.col("one_members") + F.col("two_members")) + 1e-6
    return near & (differ <= most)


def similar_classes(buckets: DataFrame, sets: DataFrame, similarity: float,
                    plausible: Callable[[str, str], Column] | None = None) -> DataFrame:
    """(id, label) of every set that is similar to another one, directly or in steps.

    ``buckets`` has bucket, id and whatever columns ``plausible`` looks at; that
    function gets the names of two struct columns of such rows and tells whether
    the pair can reach ``similarity`` at all; without it, sketches tell.  ``sets`` has id and members
    (sorted 32-bit integers).
    """
    facts = [c for c in buckets.columns if c != "bucket"]
    rows = buckets.select("bucket", F.struct("id", *[c for c in facts if c != "id"]).alias("row"))
    leads = (rows.groupBy("bucket").agg(F.min("row").alias("lead"), F.max("row.id").alias("last"))
             .filter("lead.id < last").select("bucket", "lead"))
    rows = materialize(rows.join(leads, "bucket"))

    def can(a: str, b: str) -> Column:
        return plausible(a, b) if plausible else F.lit(True)

    def compare(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("id").alias("a"), F.col("members").alias("left"))
        right = sets.select(F.col("id").alias("b"), F.col("members").alias("right"))
        return materialize(pairs.distinct().join(left, "a").join(right, "b")
                           .select("a", "b", jaccard("left", "right").alias("score")))

    scores = compare(rows.filter(F.col("row.id") > F.col("lead.id")).filter(can("lead", "row"))
                     .select(F.col("lead.id").alias("a"), F.col("row.id").alias("b")))
    links = scores.filter(F.col("score") >= similarity).select("a", "b")
    labels = connected_components(links)

    placed = (rows.select("bucket", "row", F.col("row.id").alias("b"), F.col("lead.id").alias("a"))
              .join(labels.withColumnRenamed("id", "b"), "b", "left")
              .withColumn("label", F.coalesce("label", "b")))
    rest = materialize(placed.filter("b > a").select("bucket", "row", "label") if plausible
                       else _with_sketches(placed, scores, sets))
    one, two = (rest.select("bucket", *[F.col(c).alias(f"{side}_{c}") for c in rest.columns if c != "bucket"])
                for side in ("one", "two"))
    left_over = (one.join(two, "bucket")
                 .filter((F.col("one_row.id") < F.col("two_row.id")) & (F.col("one_label") != F.col("two_label"))
                         & (plausible("one_row", "two_row") if plausible else _close_sketches(similarity)))
                 .select(F.col("one_row.id").alias("a"), F.col("two_row.id").alias("b")))
    more = compare(left_over).filter(F.col("score") >= similarity).select("a", "b")
    return labels if more.isEmpty() else connected_components(links.unionByName(more))
