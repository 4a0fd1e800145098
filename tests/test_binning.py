"""Optimal binning against brute force, and the stored-scorecard encodings."""

import itertools
import math

import numpy as np
import pytest

from lendscope.operators import binning
from lendscope.schemas import SCORECARD_BINS


def test_woe_transform_uses_zero_for_missing_and_stored_woe(spark):
    bins = spark.createDataFrame([
        ("f", 0, None, 1.0, False, -0.5), ("f", 1, 1.0, None, False, 0.7),
        ("f", 2, None, None, True, 0.3)], SCORECARD_BINS)
    df = spark.createDataFrame([(1, 0, 0, 0.5), (2, 0, 0, 1.0), (3, 0, 0, None),
                                (4, 0, 0, float("nan"))],
                               "entity_id long, month_offset int, target int, f double")
    out = {r.entity_id: r.woe_f for r in binning.woe_transform(df, bins).collect()}
    assert out == {1: -0.5, 2: 0.7, 3: 0.0, 4: 0.0}
    table = binning.binning_table(df.withColumn("target", df.entity_id % 2), bins)
    by_bin = {r.bin_no: r.n for r in table.collect()}
    assert by_bin == {0: 1, 1: 1, 2: 2}
