"""Physical-plan checks: scoring stays in the JVM and never funnels data into one task."""

import pytest

from lendscope.operators import reporting, scoring
from lendscope.plans import applicants, behaviour, common, scorecard
from lendscope.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "woe_transform": scorecard.woe_transform,
    "assign_cohort": scorecard.assign_cohort,
    "state_features": scorecard.state_features,
    "score_portfolio": lambda s, d: scorecard.portfolio_scores(s, d),
    "debt_burden": behaviour.debt_burden,
    "applicant_dossier": lambda s, d: reporting.applicant_dossier(read_table(s, d, "applicants")),
    "spending_breakdown": applicants.spending_breakdown,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_single_partition_exchange(spark, small_dir, name):
    text = plan_text(JOBS[name](spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF"):
        assert marker not in text, f"{name} runs Python: {marker}"
    assert "SinglePartition" not in text, f"{name} gathers rows into one partition"


def test_panel_windows_are_partitioned_by_borrower(spark, small_dir):
    cohorted = common.cohorted_panel(spark, small_dir,
                                     keep=("entity_id", "month_offset", "target",
                                           "income_volatility", "recovery_rate"))
    table = scoring.model_table(cohorted, read_table(spark, small_dir, "cohort_dynamics"))
    text = plan_text(table)
    assert "Window" in text and "hashpartitioning(entity_id" in text
