"""Applicant reporting: latest risk, scores, breakdowns, ratios and report rows.

Applicant records are nested: the risk history, spending categories and
portfolio holdings are arrays inside one row.  Every calculation here works
on those arrays with higher-order functions (``transform``, ``filter``,
``aggregate``, ``sort_array``), so it is a projection: no explode-and-regroup,
no shuffle, and the work is spread over the table's partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions import formatting, scores

NOT_AVAILABLE = "Not Available"
# Asset risk levels by normalised asset name; every other name is medium.
HIGH_RISK_ASSETS = ["stocks", "equity"]
LOW_RISK_ASSETS = ["bonds", "debt", "fixeddeposits"]
# Salary used when it is missing or 0, and the salary thresholds of the
# imputation tiers.
DEFAULT_SALARY = 600_000
# Spending imputation: share of monthly salary spent, by tier, and the split.
SPEND_SHARE_HIGH, SPEND_SHARE_LOW, SPEND_SHARE_MID = 0.60, 0.85, 0.70
SPENDING_SPLIT = [("groceries", 0.25), ("transportation", 0.18), ("utilities", 0.12),
                  ("entertainment", 0.15), ("shopping", 0.12), ("dining", 0.10),
                  ("healthcare", 0.05), ("other", 0.03)]
# Investment imputation: capacity multiples of salary and the profile splits of
# stocks, mutualFunds, bonds, fixedDeposits and other.
ASSET_NAMES = ["stocks", "mutualFunds", "bonds", "fixedDeposits", "other"]
PROFILE_SPLITS = {
    "Aggressive": [0.50, 0.25, 0.10, 0.10, 0.05],
    "Moderate": [0.35, 0.30, 0.15, 0.15, 0.05],
    "Conservative": [0.25, 0.25, 0.20, 0.25, 0.05],
}
REQUIRED_SECTIONS = ["personal", "chart_path", "summary", "history"]
ENHANCED_SECTIONS = ["profile", "employment", "spending", "investments", "location"]


# ---------------------------------------------------------------- history

def latest_entry(history: Column | None = None) -> Column:
    """History entry with the greatest month_offset; first stored wins ties.

    Entries with a NULL offset never win; NULL for a NULL or empty history.
    """
    history = F.col("history") if history is None else history
    keyed = F.transform(history, lambda e, i: F.struct(
        e["month_offset"].alias("mo"), (-i).alias("neg_i"), e.alias("e")))
    candidates = F.filter(keyed, lambda k: k["mo"].isNotNull())
    return F.array_max(candidates)["e"]


def latest_risk(applicants: DataFrame) -> DataFrame:
    e = latest_entry()
    return applicants.select("entity_id", e["month_offset"].alias("month_offset"),
                             e["pd"].alias("pd"), e["risk_band"].alias("risk_band"))


def credit_scores(applicants: DataFrame) -> DataFrame:
    latest = latest_risk(applicants)
    return latest.select("entity_id", "pd", scores.credit_score(F.col("pd")).alias("credit_score"))


def risk_bands(applicants: DataFrame, cuts: tuple[float, float] = scores.BAND_CUTS) -> DataFrame:
    """Computed band from the latest pd; a stored band wins where present."""
    latest = latest_risk(applicants)
    return latest.select(
        "entity_id", "pd", F.col("risk_band").alias("stored_band"),
        F.coalesce(F.col("risk_band"), scores.risk_band(F.col("pd"), cuts)).alias("risk_band"))


def ordered_history(history: Column | None = None) -> Column:
    """History sorted newest first, equal offsets in stored order, NULL offsets last.

    Returns an array of ``struct(position, month_offset, pd, risk_band)``.
    """
    history = F.col("history") if history is None else history
    keyed = F.transform(history, lambda e, i: F.struct(
        e["month_offset"].isNull().alias("k0"),
        (-e["month_offset"].cast("long")).alias("k1"),
        i.alias("k2"), e.alias("e")))
    ordered = F.sort_array(keyed)
    return F.transform(ordered, lambda k, i: F.struct(
        (i + 1).alias("position"), k["e"]["month_offset"].alias("month_offset"),
        k["e"]["pd"].alias("pd"), k["e"]["risk_band"].alias("risk_band")))


def risk_timeline(applicants: DataFrame) -> DataFrame:
    rows = applicants.select("entity_id", F.inline(ordered_history()))
    return rows.select("entity_id", "position", "month_offset",
                       scores.round_half_up(F.col("pd") * 100, 1).alias("pd_percent"),
                       "risk_band")


def trajectory_volatility(applicants: DataFrame) -> DataFrame:
    """Sample standard deviation of the non-NULL history probabilities (n >= 2)."""
    pds = F.transform(F.filter("history", lambda e: e["pd"].isNotNull()), lambda e: e["pd"])
    out = applicants.select("entity_id", pds.alias("_p"))
    n = F.size("_p")
    mean = F.aggregate("_p", F.lit(0.0), lambda acc, p: acc + p) / n
    ss = F.aggregate("_p", F.lit(0.0), lambda acc, p: acc + (p - mean) * (p - mean))
    return (out.where(F.coalesce(n, F.lit(0)) >= 2)
               .select("entity_id", n.cast("int").alias("n_points"),
                       F.sqrt(ss / (n - 1)).alias("volatility")))


# ---------------------------------------------------------------- spending and assets

def _total(items: Column) -> Column:
    return F.coalesce(F.aggregate(items, F.lit(0).cast("long"),
                                  lambda acc, c: acc + F.coalesce(c["amount"], F.lit(0))),
                      F.lit(0).cast("long"))


def _count(items: Column) -> Column:
    return F.coalesce(F.size(items), F.lit(0)).cast("int")


def category_totals(applicants: DataFrame) -> DataFrame:
    cats, port = F.col("spending.categories"), F.col("investments.portfolio")
    return applicants.select(
        "entity_id", _total(cats).alias("spending_total"), _count(cats).alias("n_categories"),
        _total(port).alias("portfolio_total"), _count(port).alias("n_holdings"))


def breakdown(items: Column) -> Column:
    """Per entry: position, name, amount (NULL as 0), percent, rank, running percent."""
    total = _total(items)
    keyed = F.transform(items, lambda c, i: F.struct(
        (i + 1).alias("position"), c["name"].alias("name"),
        F.coalesce(c["amount"], F.lit(0)).cast("long").alias("amount")))

    def row(e):
        rank = F.size(F.filter(keyed, lambda o: (o["amount"] > e["amount"]) |
                               ((o["amount"] == e["amount"]) & (o["position"] < e["position"])))) + 1
        running = F.aggregate(F.filter(keyed, lambda o: o["position"] <= e["position"]),
                              F.lit(0).cast("long"), lambda acc, o: acc + o["amount"])
        return F.struct(e["position"].alias("position"), e["name"].alias("name"),
                        e["amount"].alias("amount"),
                        (F.lit(100.0) * e["amount"] / total).alias("percent"),
                        rank.cast("int").alias("rank"),
                        (F.lit(100.0) * running / total).alias("running_percent"))

    return F.when(total > 0, F.transform(keyed, row))


def spending_breakdown(applicants: DataFrame) -> DataFrame:
    return applicants.select("entity_id", F.inline_outer(breakdown(F.col("spending.categories")))) \
                     .where(F.col("position").isNotNull())


def asset_breakdown(applicants: DataFrame) -> DataFrame:
    return applicants.select("entity_id", F.inline_outer(breakdown(F.col("investments.portfolio")))) \
                     .where(F.col("position").isNotNull())


def top_category(applicants: DataFrame) -> DataFrame:
    """Largest positive category (earliest on ties), first letter upper-cased.

    ``N/A`` with no categories; the empty string when none is positive.
    """
    return applicants.select("entity_id", top_category_label().alias("top_category"))


def top_category_label(cats: Column | None = None) -> Column:
    cats = F.col("spending.categories") if cats is None else cats
    keyed = F.transform(cats, lambda c, i: F.struct(c["amount"].alias("a"), (-i).alias("neg_i"),
                                                    c["name"].alias("name")))
    best = F.array_max(F.filter(keyed, lambda k: k["a"] > 0))
    label = (F.when(cats.isNull() | (F.size(cats) == 0), F.lit("N/A"))
              .when(best.isNull(), F.lit(""))
              .otherwise(formatting.capitalize_first(best["name"])))
    return label


def asset_risk_level(normalized: Column) -> Column:
    return (F.when(normalized.isin(*HIGH_RISK_ASSETS), F.lit("high"))
             .when(normalized.isin(*LOW_RISK_ASSETS), F.lit("low"))
             .otherwise(F.lit("medium")))


def asset_risk(applicants: DataFrame) -> DataFrame:
    holdings = F.transform("investments.portfolio", lambda h, i: F.struct(
        (i + 1).alias("position"), h["name"].alias("name")))
    rows = applicants.select("entity_id", F.inline(holdings))
    norm = formatting.compact_name(F.col("name"))
    return rows.select("entity_id", "position", "name", norm.alias("normalized"),
                       asset_risk_level(norm).alias("risk"))


# ---------------------------------------------------------------- ratios

def _salary() -> Column:
    return F.col("employment.current_job.salary")


def income_ratios(applicants: DataFrame) -> DataFrame:
    return applicants.select("entity_id", *income_ratio_columns())


def income_ratio_columns(cats: Column | None = None, present: Column | None = None) -> list[Column]:
    s = _salary().cast("double")
    m = _total(F.col("spending.categories") if cats is None else cats).cast("double")
    ok = s.isNotNull() & (s != 0) & (F.col("spending").isNotNull() if present is None else present)
    ratio = F.lit(1200.0) * m / s
    return [
        F.when(s.isNotNull() & (s != 0), F.floor(s / 12 + 0.5)).cast("long").alias("monthly_income"),
        F.when(ok, F.least(ratio, F.lit(100.0))).otherwise(F.lit(0.0)).alias("spending_share"),
        F.when(ok, F.greatest(F.lit(100.0) - ratio, F.lit(0.0))).otherwise(F.lit(0.0))
         .alias("savings_rate")]


def investment_ratio(applicants: DataFrame) -> DataFrame:
    return applicants.select("entity_id", investment_ratio_column())


def investment_ratio_column(value: Column | None = None) -> Column:
    s = _salary().cast("double")
    v = (F.col("investments.total_value") if value is None else value).cast("double")
    ok = s.isNotNull() & (s != 0) & v.isNotNull()
    return F.when(ok, F.least(F.lit(100.0) * v / s, F.lit(100.0))).otherwise(F.lit(0.0)) \
            .alias("investment_ratio")


def employment_indicators(applicants: DataFrame) -> DataFrame:
    return applicants.select("entity_id", *employment_columns())


def employment_columns() -> list[Column]:
    score = F.col("employment.stability_score")
    s = _salary().cast("double")
    return [
        F.coalesce(F.floor(F.lit(100.0) * score + 0.5), F.lit(0)).cast("int").alias("stability"),
        F.when(s.isNull(), F.lit(0.0))
         .otherwise(F.least(F.lit(100.0) * s / F.lit(2_000_000.0), F.lit(100.0)))
         .alias("income_stability")]


# ---------------------------------------------------------------- text fields

def personal_fields() -> Column:
    """The six labelled personal fields, with the joined postal address."""
    addr = F.col("profile.address")
    street = addr["street"]
    address = F.when(street.isNotNull() & (street != ""), F.concat(
        street, F.lit(", "), addr["city"], F.lit(", "), addr["state"], F.lit(" "),
        addr["pincode"]))
    fields = [("Full Name", F.col("personal.name")), ("Date of Birth", F.col("personal.dob")),
              ("Gender", F.col("personal.gender")), ("Phone", F.col("profile.phone")),
              ("Email", F.col("profile.email")), ("Address", address)]
    return F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(label).alias("label"),
                              value.cast("string").alias("value"))
                     for i, (label, value) in enumerate(fields)])


def personal_details(applicants: DataFrame) -> DataFrame:
    kept = F.filter(personal_fields(), lambda f: f["value"].isNotNull() & (f["value"] != ""))
    return applicants.select("entity_id", F.inline(kept))


def format_amounts(applicants: DataFrame) -> DataFrame:
    s = _salary()
    return applicants.select("entity_id", s.alias("salary"),
                             formatting.rupees(s).alias("full"),
                             formatting.compact_rupees(s).alias("compact"))


def monitoring_list(applicants: DataFrame) -> DataFrame:
    """One summary line per applicant with placeholders for missing fields."""
    e = latest_entry()
    pd_pct = scores.round_half_up(e["pd"] * 100, 2)
    title = F.col("employment.current_job.title")
    addr = F.col("profile.address")
    s = _salary()
    return applicants.select(
        "entity_id", F.col("personal.name").alias("name"),
        e["risk_band"].alias("risk_band"),
        # format_string renders NULL as text, so NULL is kept explicitly.
        F.when(e["pd"].isNotNull(), F.format_string("%.2f", pd_pct)).alias("pd_percent"),
        F.when(title.isNull() | (title == ""), F.lit(NOT_AVAILABLE)).otherwise(title)
         .alias("occupation"),
        F.when(addr.isNull(), F.lit("Location Not Available"))
         .otherwise(F.concat_ws(", ", addr["city"], addr["state"])).alias("location"),
        F.when(s.isNull() | (s == 0), F.lit("N/A")).otherwise(formatting.rupees(s))
         .alias("salary"))


# ---------------------------------------------------------------- validation and defaults

def missing_sections() -> Column:
    """Required sections that are NULL (or empty strings), in a fixed order."""
    checks = []
    for name in REQUIRED_SECTIONS:
        col = F.col(name)
        bad = col.isNull()
        if name in ("chart_path", "summary"):
            bad = bad | (col == "")
        checks.append(F.when(bad, F.lit(name)))
    return F.array_compact(F.array(*checks))


def has_enhanced() -> Column:
    cond = F.lit(True)
    for name in ENHANCED_SECTIONS:
        cond = cond & F.col(name).isNotNull()
    return cond


def validation(applicants: DataFrame) -> DataFrame:
    missing = missing_sections()
    return applicants.select("entity_id", (F.size(missing) == 0).alias("is_valid"),
                             missing.alias("missing"), has_enhanced().alias("has_enhanced_data"))


def chosen_applicants(applicants: DataFrame, ids: list[int] | None) -> DataFrame:
    """The records of ``ids``, or all of them; unknown ids give nothing."""
    return applicants if ids is None else applicants.where(F.col("entity_id").isin(ids))


def valid_applicants(applicants: DataFrame, ids: list[int] | None = None) -> DataFrame:
    return validation(chosen_applicants(applicants, ids)).where("is_valid").select("entity_id", "has_enhanced_data")


def has_enhanced_data(applicants: DataFrame) -> DataFrame:
    return applicants.select("entity_id", has_enhanced().alias("has_enhanced_data"))


# Default template of the five optional sections.
DEFAULT_AVATAR = "https://example.com/avatar.png"
DEFAULT_SPENDING_KEYS = ["groceries", "entertainment", "utilities", "transportation",
                         "healthcare", "shopping", "dining", "savings", "other"]
DEFAULT_ASSET_KEYS = ["stocks", "mutualFunds", "bonds", "fixedDeposits", "ppf", "other"]
UNKNOWN = "Unknown"


def _merge_by_name(items: Column, keys: list[str]) -> Column:
    """Stored entries in order, then a 0 entry for each default key not present."""
    stored = F.coalesce(items, F.array().cast("array<struct<name:string,amount:bigint>>"))
    defaults = F.array(*[F.struct(F.lit(k).alias("name"), F.lit(0).cast("long").alias("amount"))
                         for k in keys])
    absent = F.filter(defaults, lambda d: ~F.exists(stored, lambda s: s["name"].eqNullSafe(d["name"])))
    return F.concat(stored, absent)


def fill_defaults(applicants: DataFrame) -> DataFrame:
    """Each record with its five enhanced sections merged over the default template."""
    return applicants.select("entity_id", "personal", "chart_path", "summary", "history",
                             *filled_sections())


def filled_sections() -> list[Column]:
    """Deep-merge the five enhanced sections over the default template.

    A NULL section or field takes the default; stored values (including
    stored arrays, which replace the default whole) are kept; the spending
    and asset lists gain a 0 entry for each default name they lack.
    """
    na = F.lit(NOT_AVAILABLE)

    def d(col: Column, default):
        return F.coalesce(col, default if isinstance(default, Column) else F.lit(default))

    p, a = F.col("profile"), F.col("profile.address")
    profile = F.struct(
        d(p["avatar"], DEFAULT_AVATAR).alias("avatar"), d(p["phone"], na).alias("phone"),
        d(p["email"], na).alias("email"),
        F.struct(d(a["street"], "Address Not Available").alias("street"),
                 d(a["city"], UNKNOWN).alias("city"), d(a["state"], UNKNOWN).alias("state"),
                 d(a["pincode"], "000000").alias("pincode"),
                 F.struct(d(a["coordinates"]["lat"], 0.0).alias("lat"),
                          d(a["coordinates"]["lng"], 0.0).alias("lng")).alias("coordinates"))
        .alias("address"))
    e, j = F.col("employment"), F.col("employment.current_job")
    employment = F.struct(
        F.struct(d(j["title"], na).alias("title"), d(j["company"], na).alias("company"),
                 d(j["industry"], na).alias("industry"), d(j["duration"], na).alias("duration"),
                 d(j["salary"], F.lit(0).cast("long")).alias("salary"),
                 d(j["employment_type"], na).alias("employment_type")).alias("current_job"),
        d(e["history"], F.array().cast(
            "array<struct<title:string,company:string,duration:string,salary:bigint>>"))
        .alias("history"),
        d(e["stability_score"], 0.0).alias("stability_score"))
    s = F.col("spending")
    spending = F.struct(
        _merge_by_name(s["categories"], DEFAULT_SPENDING_KEYS).alias("categories"),
        d(s["trends"], F.array().cast("array<struct<month:string,total:bigint,change:string>>"))
        .alias("trends"),
        d(s["average_monthly"], F.lit(0).cast("long")).alias("average_monthly"))
    i = F.col("investments")
    investments = F.struct(
        _merge_by_name(i["portfolio"], DEFAULT_ASSET_KEYS).alias("portfolio"),
        d(i["risk_profile"], na).alias("risk_profile"),
        d(i["total_value"], F.lit(0).cast("long")).alias("total_value"),
        d(i["monthly_investment"], F.lit(0).cast("long")).alias("monthly_investment"))
    loc, ind = F.col("location"), F.col("location.indicators")
    location = F.struct(
        d(loc["regional_risk"], UNKNOWN).alias("regional_risk"),
        F.struct(d(ind["average_income"], F.lit(0).cast("long")).alias("average_income"),
                 d(ind["unemployment_rate"], 0.0).alias("unemployment_rate"),
                 d(ind["cost_of_living"], UNKNOWN).alias("cost_of_living"),
                 d(ind["credit_score"], UNKNOWN).alias("credit_score")).alias("indicators"))
    return [profile.alias("profile"), employment.alias("employment"),
            spending.alias("spending"), investments.alias("investments"),
            location.alias("location")]


# ---------------------------------------------------------------- imputation

def _imputation_salary() -> Column:
    s = _salary().cast("double")
    return F.when(s.isNull() | (s == 0), F.lit(float(DEFAULT_SALARY))).otherwise(s)


def needs_spending() -> Column:
    cats = F.col("spending.categories")
    return cats.isNull() | (F.size(cats) == 0) | (_total(cats) == 0)


def needs_investments() -> Column:
    port = F.col("investments.portfolio")
    return port.isNull() | (F.size(port) == 0) | (_total(port) == 0)


def imputed_spending() -> Column:
    """Salary-tier spending categories: array of (name, amount) and the monthly total."""
    s = _imputation_salary()
    f = (F.when(s > 1_500_000, F.lit(SPEND_SHARE_HIGH))
          .when(s < 400_000, F.lit(SPEND_SHARE_LOW)).otherwise(F.lit(SPEND_SHARE_MID)))
    total = s / 12 * f
    cats = F.array(*[F.struct(F.lit(n).alias("name"),
                              F.floor(total * F.lit(share) + 0.5).cast("long").alias("amount"))
                     for n, share in SPENDING_SPLIT])
    return F.struct(cats.alias("categories"),
                    F.floor(total + 0.5).cast("long").alias("average_monthly"))


def impute_spending(applicants: DataFrame) -> DataFrame:
    imp = imputed_spending()
    rows = applicants.where(needs_spending()).select("entity_id", imp.alias("_i"))
    return rows.select("entity_id", F.inline("_i.categories"), F.col("_i.average_monthly")) \
               .select("entity_id", "name", "amount", "average_monthly")


def imputed_investments() -> Column:
    s = _imputation_salary()
    capacity = s * (F.when(s > 1_500_000, F.lit(3.0)).when(s > 1_000_000, F.lit(2.5))
                     .when(s < 500_000, F.lit(0.8)).otherwise(F.lit(1.5)))
    profile = (F.when(s > 1_500_000, F.lit("Aggressive"))
                .when(s > 800_000, F.lit("Moderate")).otherwise(F.lit("Conservative")))

    def split(name_idx):
        return (F.when(profile == "Aggressive", F.lit(PROFILE_SPLITS["Aggressive"][name_idx]))
                 .when(profile == "Moderate", F.lit(PROFILE_SPLITS["Moderate"][name_idx]))
                 .otherwise(F.lit(PROFILE_SPLITS["Conservative"][name_idx])))

    portfolio = F.array(*[F.struct(F.lit(n).alias("name"),
                                   F.floor(capacity * split(k) + 0.5).cast("long").alias("amount"))
                          for k, n in enumerate(ASSET_NAMES)])
    return F.struct(portfolio.alias("portfolio"), profile.alias("risk_profile"),
                    F.floor(capacity + 0.5).cast("long").alias("total_value"))


def impute_investments(applicants: DataFrame) -> DataFrame:
    imp = imputed_investments()
    rows = applicants.where(needs_investments()).select("entity_id", imp.alias("_i"))
    return rows.select("entity_id", F.inline("_i.portfolio"), F.col("_i.total_value"),
                       F.col("_i.risk_profile"))


# ---------------------------------------------------------------- behavioural flags

PREFERENCE_BETA0 = -1.0
# Discretionary categories and their weights in the latent preference.
PREFERENCE_BETAS = [("entertainment", 0.6), ("dining", 0.4), ("shopping", 0.5)]


def latent_preference(applicants: DataFrame, beta0: float = PREFERENCE_BETA0,
                      betas: list[tuple[str, float]] = PREFERENCE_BETAS) -> DataFrame:
    """Logistic preference from discretionary-spending flags."""
    cats = F.coalesce(F.col("spending.categories"),
                      F.array().cast("array<struct<name:string,amount:bigint>>"))
    def matches(name):
        return lambda c: (F.lower(F.trim(c["name"])) == name) & \
            (F.coalesce(c["amount"], F.lit(0)) > 0)

    flags = [F.when(F.exists(cats, matches(name)), 1).otherwise(0).alias(f"flag_{name}")
             for name, _ in betas]
    out = applicants.select("entity_id", *flags)
    z = F.lit(beta0)
    for name, beta in betas:
        z = z + F.lit(beta) * F.col(f"flag_{name}")
    return out.withColumn("preference", 1 / (1 + F.exp(-z)))


# ---------------------------------------------------------------- full report

DEFAULT_SUMMARY = "No summary is available for this applicant."

def applicant_dossier(applicants: DataFrame, ids: list[int] | None = None) -> DataFrame:
    """One report row per applicant: score, band, timeline, breakdowns, ratios, texts.

    Sections missing from a record are filled from the default template, and
    spending or holdings that are missing or all zero are imputed from salary
    tiers (flagged).  The totals, the top category and the ratios use the imputed
    figures too.  ``ids`` limits the report to some applicants.
    """
    base = chosen_applicants(applicants, ids).select(
        "*", needs_spending().alias("spending_imputed"),
        needs_investments().alias("investments_imputed"),
        imputed_spending().alias("_imp_s"), imputed_investments().alias("_imp_i"))
    e = latest_entry()
    pd_col = e["pd"]
    s = _salary()
    cats = F.when(F.col("spending_imputed"), F.col("_imp_s.categories")) \
            .otherwise(F.col("spending.categories"))
    port = F.when(F.col("investments_imputed"), F.col("_imp_i.portfolio")) \
            .otherwise(F.col("investments.portfolio"))
    sections = filled_sections()
    return base.select(
        "entity_id",
        F.col("personal.name").alias("name"),
        pd_col.alias("pd"),
        scores.credit_score(pd_col).alias("credit_score"),
        F.coalesce(e["risk_band"], scores.risk_band(pd_col)).alias("risk_band"),
        ordered_history().alias("timeline"),
        breakdown(cats).alias("spending_breakdown"),
        breakdown(port).alias("asset_breakdown"),
        F.transform(port, lambda h: F.struct(h["name"].alias("name"),
                                             asset_risk_level(formatting.compact_name(h["name"]))
                                             .alias("risk"))).alias("asset_risk"),
        _total(cats).alias("spending_total"), _total(port).alias("portfolio_total"),
        "spending_imputed", "investments_imputed",
        F.when(F.col("investments_imputed"), F.col("_imp_i.risk_profile"))
         .otherwise(F.col("investments.risk_profile")).alias("risk_profile"),
        top_category_label(cats).alias("top_category"),
        *income_ratio_columns(cats, F.col("spending_imputed") | F.col("spending").isNotNull()),
        investment_ratio_column(F.when(F.col("investments_imputed"), F.col("_imp_i.total_value"))
                                 .otherwise(F.col("investments.total_value"))), *employment_columns(),
        formatting.rupees(s).alias("salary_full"),
        formatting.compact_rupees(s).alias("salary_compact"),
        F.filter(personal_fields(), lambda f: f["value"].isNotNull() & (f["value"] != ""))
         .alias("personal_details"),
        F.when(F.col("summary").isNull() | (F.col("summary") == ""),
               F.lit(DEFAULT_SUMMARY)).otherwise(F.col("summary")).alias("summary"),
        sections[0], sections[1], sections[4])
