"""Training rows of the boosted-tree challenger are spread over enough tasks."""

from pyspark.sql import functions as F

from lendscope.operators import boosting


def test_two_million_training_rows_get_a_dozen_partitions(spark):
    rows = spark.range(2_300_000).select(F.col("id").alias("entity_id"), (F.col("id") % 8 == 0).cast("double").alias("_label"))
    assert boosting.with_class_weight(rows).rdd.getNumPartitions() == 12
    assert boosting.with_class_weight(rows.limit(1000)).rdd.getNumPartitions() == 1
