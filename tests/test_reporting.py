"""Applicant reporting: known values and edge cases on records built here."""

from lendscope import schemas
from lendscope.functions import formatting, scores
from lendscope.operators import reporting
from pyspark.sql import functions as F


def applicant(eid, history=None, salary=None, cats=None, port=None, total_value=None,
              score=None, name="Test Person", street="1 Test Road", title="Analyst"):
    # Made-up applicant record for the tests.
    return {
        "entity_id": eid,
        "personal": {"name": name, "dob": "01/02/1990", "gender": "Female"},
        "chart_path": "charts/x.png", "summary": "summary",
        "history": history,
        "profile": {"avatar": None, "phone": "+00 000", "email": "a@example.test",
                    "address": {"street": street, "city": "Town", "state": "State",
                                "pincode": "123456", "coordinates": None}},
        "employment": {"current_job": {"title": title, "company": None, "industry": None,
                                       "duration": None, "salary": salary,
                                       "employment_type": None},
                       "history": None, "stability_score": score},
        "spending": None if cats is None else {"categories": cats, "trends": None,
                                               "average_monthly": None},
        "investments": None if port is None else {"portfolio": port, "risk_profile": None,
                                                  "total_value": total_value,
                                                  "monthly_investment": None},
        "location": None,
    }


def frame(spark, records):
    return spark.createDataFrame(records, schemas.APPLICANTS)


def entry(band, month, pd):
    return {"risk_band": band, "month_offset": month, "pd": pd}


def test_score_knots_and_monotone(spark):
    df = spark.createDataFrame([(p,) for p in [0.0, 0.15, 0.70, 1.0, 0.5, None]], "pd double")
    got = [r[0] for r in df.select(scores.credit_score(F.col("pd"))).collect()]
    assert got[:4] == [900, 780, 650, 300] and got[5] is None
    grid = spark.range(0, 1001).select((F.col("id") / 1000).alias("pd"))
    vals = [r[0] for r in grid.orderBy("pd").select(scores.credit_score(F.col("pd"))).collect()]
    assert all(a >= b for a, b in zip(vals, vals[1:]))


def test_latest_entry_ties_and_nulls(spark):
    hist = [entry("Low", -1, 0.1), entry("High", 0, 0.8), entry("Low", 0, 0.2),
            entry("Medium", None, 0.5)]
    rows = [applicant(1, hist), applicant(2, []), applicant(3, None),
            applicant(4, [entry(None, None, 0.3)])]
    out = {r.entity_id: r for r in reporting.latest_risk(frame(spark, rows)).collect()}
    assert (out[1].month_offset, out[1].pd, out[1].risk_band) == (0, 0.8, "High")
    assert out[2].pd is None and out[3].pd is None and out[4].month_offset is None


def test_timeline_order(spark):
    hist = [entry("Low", -2, 0.1234), entry("Low", None, 0.2), entry("Low", 0, 0.05),
            entry("Low", -2, 0.3)]
    rows = reporting.risk_timeline(frame(spark, [applicant(1, hist)])).orderBy("position").collect()
    assert [r.month_offset for r in rows] == [0, -2, -2, None]
    assert [r.pd_percent for r in rows] == [5.0, 12.3, 30.0, 20.0]


def test_breakdown_ranks_running_share_and_zero_totals(spark):
    cats = [{"name": "dining", "amount": 50}, {"name": "rent", "amount": None},
            {"name": "other", "amount": 50}, {"name": "savings", "amount": 100}]
    recs = [applicant(1, cats=cats), applicant(2, cats=[{"name": "x", "amount": 0}]),
            applicant(3)]
    rows = reporting.spending_breakdown(frame(spark, recs)).orderBy("position").collect()
    assert [r.entity_id for r in rows] == [1, 1, 1, 1]
    assert [r.rank for r in rows] == [2, 4, 3, 1]
    assert rows[-1].running_percent == 100.0 and rows[0].percent == 25.0


def test_top_category_rules(spark):
    recs = [applicant(1, cats=[{"name": "savings", "amount": 10}, {"name": " dining", "amount": 10}]),
            applicant(2, cats=[{"name": "a", "amount": 0}, {"name": "b", "amount": None}]),
            applicant(3), applicant(4, cats=[])]
    out = {r.entity_id: r.top_category for r in reporting.top_category(frame(spark, recs)).collect()}
    assert out == {1: "Savings", 2: "", 3: "N/A", 4: "N/A"}


def test_indian_grouping_and_compact(spark):
    vals = [1450000, 999, 1000, 100000, 10000000, 123456789, 0, None]
    df = spark.createDataFrame([(v,) for v in vals], "s bigint")
    out = df.select(formatting.rupees(F.col("s")).alias("full"),
                    formatting.compact_rupees(F.col("s")).alias("compact")).collect()
    assert [r.full for r in out] == ["₹14,50,000", "₹999", "₹1,000", "₹1,00,000", "₹1,00,00,000",
                                     "₹12,34,56,789", "₹0", None]
    assert [r.compact for r in out] == ["₹14.5L", "₹999", "₹1.0K", "₹1.0L", "₹1.0Cr", "₹12.3Cr",
                                        "₹0", "₹0"]


def test_ratios_and_placeholders(spark):
    recs = [applicant(1, salary=1200000, cats=[{"name": "a", "amount": 50000}], port=[],
                      total_value=600000, score=0.456),
            applicant(2, salary=0), applicant(3, salary=None, title="")]
    ratios = {r.entity_id: r for r in reporting.income_ratios(frame(spark, recs)).collect()}
    assert ratios[1].monthly_income == 100000 and ratios[1].spending_share == 50.0
    assert ratios[1].savings_rate == 50.0 and ratios[2].monthly_income is None
    inv = {r.entity_id: r.investment_ratio for r in reporting.investment_ratio(frame(spark, recs)).collect()}
    assert inv == {1: 50.0, 2: 0.0, 3: 0.0}
    emp = {r.entity_id: r for r in reporting.employment_indicators(frame(spark, recs)).collect()}
    assert emp[1].stability == 46 and emp[1].income_stability == 60.0 and emp[3].stability == 0
    lst = {r.entity_id: r for r in reporting.monitoring_list(frame(spark, recs)).collect()}
    assert lst[3].occupation == "Not Available" and lst[2].salary == "N/A"
    assert lst[1].salary == "₹12,00,000" and lst[1].location == "Town, State"


def test_imputation_tiers(spark):
    recs = [applicant(1, salary=2000000), applicant(2, salary=None),
            applicant(3, salary=300000, cats=[{"name": "x", "amount": 5}])]
    spend = {(r.entity_id, r.name): r for r in reporting.impute_spending(frame(spark, recs)).collect()}
    assert 3 not in {k[0] for k in spend}
    assert spend[(1, "groceries")].average_monthly == 100000
    assert spend[(1, "groceries")].amount == 25000
    assert spend[(2, "groceries")].average_monthly == 35000
    inv = {(r.entity_id, r.name): r for r in reporting.impute_investments(frame(spark, recs)).collect()}
    assert inv[(1, "stocks")].risk_profile == "Aggressive" and inv[(1, "stocks")].total_value == 6000000
    assert inv[(2, "bonds")].risk_profile == "Conservative" and inv[(3, "fixedDeposits")].amount == 60000


def test_validation_and_defaults(spark):
    good = applicant(1, history=[])
    bad = dict(applicant(2, history=[]), chart_path="", summary=None)
    out = {r.entity_id: r for r in reporting.validation(frame(spark, [good, bad])).collect()}
    assert out[1].is_valid and out[2].missing == ["chart_path", "summary"]
    filled = reporting.fill_defaults(frame(spark, [good])).first()
    assert filled.location.regional_risk == "Unknown"
    names = [c.name for c in filled.spending.categories]
    assert len(names) == 9 and filled.profile.avatar.startswith("https://")
    assert filled.profile.phone == "+00 000"


def test_asset_risk_normalisation(spark):
    port = [{"name": " Equity ", "amount": 1}, {"name": "Fixed Deposits", "amount": 1},
            {"name": "crypto", "amount": 1}, {"name": "STOCKS", "amount": 1}]
    out = [r.risk for r in reporting.asset_risk(frame(spark, [applicant(1, port=port)]))
           .orderBy("position").collect()]
    assert out == ["high", "low", "medium", "high"]
