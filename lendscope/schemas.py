"""Explicit schemas of the feeds and model tables.

Feeds are read with these schemas rather than inferred ones, so a changed
file fails loudly instead of silently changing types downstream.
"""

from pyspark.sql import types as T

BORROWER_MONTHS = T.StructType([
    T.StructField("entity_id", T.LongType()),
    T.StructField("month_offset", T.IntegerType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("income_volatility", T.DoubleType()),
    T.StructField("recovery_rate", T.DoubleType()),
    T.StructField("balance", T.DoubleType()),
    T.StructField("region_code", T.IntegerType()),
    T.StructField("n_lines", T.IntegerType()),
    T.StructField("spend", T.DoubleType()),
    T.StructField("monthly_income", T.DoubleType()),
    T.StructField("utilization", T.DoubleType()),
    T.StructField("days_past_due", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PANEL_COLUMNS = [f.name for f in BORROWER_MONTHS.fields]

# Candidate model features of the panel: everything except the borrower key,
# the month, the label and the load time.
CANDIDATE_FEATURES = [
    "income_volatility", "recovery_rate", "balance", "region_code", "n_lines",
    "spend", "monthly_income", "utilization", "days_past_due",
]

OBLIGATIONS = T.StructType([
    T.StructField("obligation_id", T.LongType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("month_offset", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("lender", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("recorded_at", T.TimestampType()),
])

REGIONS = T.StructType([
    T.StructField("region_code", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("cities", T.ArrayType(T.StringType())),
    T.StructField("pincode_prefix", T.IntegerType()),
    T.StructField("regional_risk", T.StringType()),
    T.StructField("average_income", T.LongType()),
    T.StructField("unemployment_rate", T.DoubleType()),
    T.StructField("cost_of_living", T.StringType()),
])

_NAME_AMOUNT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("amount", T.LongType()),
])

APPLICANTS = T.StructType([
    T.StructField("entity_id", T.LongType()),
    T.StructField("personal", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("dob", T.StringType()),
        T.StructField("gender", T.StringType()),
    ])),
    T.StructField("chart_path", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("history", T.ArrayType(T.StructType([
        T.StructField("risk_band", T.StringType()),
        T.StructField("month_offset", T.IntegerType()),
        T.StructField("pd", T.DoubleType()),
    ]))),
    T.StructField("profile", T.StructType([
        T.StructField("avatar", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("address", T.StructType([
            T.StructField("street", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("state", T.StringType()),
            T.StructField("pincode", T.StringType()),
            T.StructField("coordinates", T.StructType([
                T.StructField("lat", T.DoubleType()),
                T.StructField("lng", T.DoubleType()),
            ])),
        ])),
    ])),
    T.StructField("employment", T.StructType([
        T.StructField("current_job", T.StructType([
            T.StructField("title", T.StringType()),
            T.StructField("company", T.StringType()),
            T.StructField("industry", T.StringType()),
            T.StructField("duration", T.StringType()),
            T.StructField("salary", T.LongType()),
            T.StructField("employment_type", T.StringType()),
        ])),
        T.StructField("history", T.ArrayType(T.StructType([
            T.StructField("title", T.StringType()),
            T.StructField("company", T.StringType()),
            T.StructField("duration", T.StringType()),
            T.StructField("salary", T.LongType()),
        ]))),
        T.StructField("stability_score", T.DoubleType()),
    ])),
    T.StructField("spending", T.StructType([
        T.StructField("categories", T.ArrayType(_NAME_AMOUNT)),
        T.StructField("trends", T.ArrayType(T.StructType([
            T.StructField("month", T.StringType()),
            T.StructField("total", T.LongType()),
            T.StructField("change", T.StringType()),
        ]))),
        T.StructField("average_monthly", T.LongType()),
    ])),
    T.StructField("investments", T.StructType([
        T.StructField("portfolio", T.ArrayType(_NAME_AMOUNT)),
        T.StructField("risk_profile", T.StringType()),
        T.StructField("total_value", T.LongType()),
        T.StructField("monthly_investment", T.LongType()),
    ])),
    T.StructField("location", T.StructType([
        T.StructField("regional_risk", T.StringType()),
        T.StructField("indicators", T.StructType([
            T.StructField("average_income", T.LongType()),
            T.StructField("unemployment_rate", T.DoubleType()),
            T.StructField("cost_of_living", T.StringType()),
            T.StructField("credit_score", T.StringType()),
        ])),
    ])),
])

SCORECARD_BINS = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("bin_no", T.IntegerType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("is_missing", T.BooleanType()),
    T.StructField("woe", T.DoubleType()),
])

COHORT_CENTROIDS = T.StructType([
    T.StructField("cohort", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("center", T.DoubleType()),
])

COHORT_DYNAMICS = T.StructType([
    T.StructField("cohort", T.IntegerType()),
    T.StructField("kappa", T.DoubleType()),
    T.StructField("lambda", T.DoubleType()),
    T.StructField("omega", T.DoubleType()),
])

COHORT_COEFS = T.StructType([
    T.StructField("cohort", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("coef", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "borrower_months": BORROWER_MONTHS,
    "obligations": OBLIGATIONS,
    "applicants": APPLICANTS,
    "regions": REGIONS,
    "scorecard_bins": SCORECARD_BINS,
    "cohort_centroids": COHORT_CENTROIDS,
    "cohort_dynamics": COHORT_DYNAMICS,
    "cohort_coefs": COHORT_COEFS,
}

# Role columns a feed must carry; reading fails clearly without them.
ROLE_COLUMNS = {
    "borrower_months": ["entity_id", "month_offset", "target", "loaded_at"],
    "obligations": ["obligation_id", "entity_id", "month_offset", "recorded_at"],
    "applicants": ["entity_id"],
}
