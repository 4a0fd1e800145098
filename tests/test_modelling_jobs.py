"""Laws of the model-fitting jobs on the given tables."""

import pytest
from pyspark.sql import functions as F
from lendscope.plans import behaviour
from lendscope.sources.tables import read_table


def test_distinct_borrowers_are_estimated_within_five_percent(spark, medium_dir):
    exact = {r[0]: r[1] for r in read_table(spark, medium_dir, "borrower_months").groupBy("region_code")
             .agg(F.count_distinct("entity_id")).collect()}
    found = {r[0]: r[1] for r in behaviour.approx_distinct_borrowers(spark, medium_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(found[k] == pytest.approx(n, rel=0.05, abs=1) for k, n in exact.items())
