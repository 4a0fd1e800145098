"""Merging batches into a table with one row per key."""

import random

import pytest

from lendscope.session import run_dir
from lendscope.streaming.keyed_table import KeyedTable

SCHEMA = "id long, month int, version int, value string"


def contents(spark, table):
    return sorted(tuple(r) for r in table.read(spark).collect())


@pytest.mark.parametrize("period", [None, "month"])
def test_merges_keep_the_greatest_row_of_every_key(spark, period):
    rng = random.Random(3)
    folder = run_dir(spark, "keyed-test")
    best = {}
    for n in range(5):
        rows = [(rng.choice([None, *range(30)]), rng.randint(0, 2), rng.randint(0, 50), rng.choice("ab")) for _ in range(40)]
        batch = spark.createDataFrame(rows, SCHEMA)
        if n in (0, 3):  # a restart goes on from the published version
            table = KeyedTable(spark, folder, SCHEMA, ["id", "month"], ["version"], period, buckets=3 + n)
        table.merge(batch)
        for row in rows:
            best[row[:2]] = max(best.get(row[:2], row), row, key=lambda r: r[2:])
        found = {r[:2]: r for r in map(tuple, table.read(spark).collect())}
        assert found == best and table.read(spark).count() == len(best)
        table.merge(batch)
        assert table.read(spark).count() == len(best)


def test_a_failed_merge_changes_nothing_and_an_empty_one_is_no_version(spark, monkeypatch):
    table = KeyedTable(spark, run_dir(spark, "keyed-test"), SCHEMA, ["id"], ["version"])
    assert contents(spark, table) == []
    table.merge(spark.createDataFrame([(1, 1, 1, "a")], SCHEMA))
    table.merge(spark.createDataFrame([], SCHEMA))
    with monkeypatch.context() as patch:
        patch.setattr(table, "_publish", lambda *_: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError, match="lost"):
            table.merge(spark.createDataFrame([(1, 1, 2, "b"), (2, 1, 1, "c")], SCHEMA))
    assert contents(spark, table) == [(1, 1, 1, "a")]


def test_a_version_stays_readable_during_the_next_merge(spark):
    table = KeyedTable(spark, run_dir(spark, "keyed-test"), SCHEMA, ["id"], ["version"], buckets=1)
    for version in range(4):
        table.merge(spark.createDataFrame([(1, 1, version, "a")], SCHEMA))
        if version:
            assert before.collect()[0].version == version - 1
        before = table.read(spark)
