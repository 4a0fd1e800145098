"""Refreshed applicant records: new histories where there are probabilities, stored ones elsewhere."""

from lendscope.plans.challenger import refreshed_records


def test_histories_are_replaced_only_where_there_are_probabilities(spark):
    entry = "array<struct<risk_band:string,month_offset:int,pd:double>>"
    people = spark.createDataFrame([(1, "a", [("High", 0, 0.9)]), (2, "b", [("Low", -1, 0.1)]), (3, None, None)],
                                   f"entity_id long, summary string, history {entry}")
    months = spark.createDataFrame([(1, -2, 0.2), (1, 0, 0.75), (1, -1, 0.3), (9, 0, 0.5)],
                                   "entity_id long, month_offset int, pd double")
    found = {r.entity_id: r for r in refreshed_records(people, months).collect()}
    assert [tuple(e) for e in found[1].history] == [("High", 0, 0.75), ("Medium", -1, 0.3), ("Low", -2, 0.2)]
    assert [tuple(e) for e in found[2].history] == [("Low", -1, 0.1)] and found[3].history is None
    assert [(found[i].summary, found[i].source) for i in (1, 2, 3)] == [("a", "model"), ("b", "stored"), (None, "stored")]
