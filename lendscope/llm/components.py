"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, label) for every id in ``links`` (a, b); the label is the component's smallest id.

    Every step takes the smallest label among the neighbours and then the label
    of that label, so long chains shorten by half each time.  An empty link
    table gives no rows.
    """
    both = materialize(links.select(F.col("a").alias("id"), F.col("b").alias("other"))
                       .unionByName(links.select(F.col("b").alias("id"), F.col("a").alias("other")))
                       .distinct())
    labels = materialize(both.groupBy("id").agg(F.least("id", F.min("other")).alias("label")))
    while True:
        near = (both.join(labels.withColumnRenamed("id", "other"), "other")
                .groupBy("id").agg(F.min("label").alias("near")))
        lower = labels.join(near, "id").select("id", F.col("label").alias("old"),
                                               F.least("label", "near").alias("low"))
        jump = labels.select(F.col("id").alias("low"), F.col("label").alias("far"))
        step = materialize(lower.join(jump, "low")
                           .select("id", "old", F.least("low", "far").alias("label")))
        labels = step.select("id", "label")
        if not step.filter("label < old").limit(1).count():
            return labels
