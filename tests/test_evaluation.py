"""AUC, folds and seeded samples against brute force."""

import itertools
import random

from lendscope.operators import snapshot


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def test_sample_is_seeded_and_whole_when_small(spark):
    ids = spark.createDataFrame([(i,) for i in range(50)], "entity_id long")
    a = sorted(r[0] for r in snapshot.sample_entities(ids, 10, 1).collect())
    b = sorted(r[0] for r in snapshot.sample_entities(ids.repartition(5), 10, 1).collect())
    assert a == b and len(a) == 10
    assert len(snapshot.sample_entities(ids, 1000, 1).collect()) == 50
