"""Weight of Evidence binning, Information Value and scorecard application.

A bin table has the columns ``feature, bin_no, lower, upper, is_missing, woe``.
A non-missing bin holds ``lower <= x < upper`` (NULL bounds are unbounded);
the ``is_missing`` bin holds NULL and NaN values.  Bin tables are model
artifacts with a handful of rows per feature, so they are read once on the
driver and turned into ``CASE WHEN`` expressions: applying a scorecard is a
projection inside whole-stage code generation, with no join or shuffle.

WoE and IV of a bin, with ``g`` and ``b`` its shares of all non-events and all
events of the feature: ``woe = ln(g / b)`` and ``iv = (g - b) * woe``; both are
0 for a bin with no events or no non-events.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest bin table we are willing to inline as expressions.
MAX_BIN_ROWS = 20000


@dataclass(frozen=True)
class Bin:
    bin_no: int
    lower: float | None
    upper: float | None
    is_missing: bool
    woe: float | None


def collect_bins(bins: DataFrame) -> dict[str, list[Bin]]:
    """Read a (small, bounded) bin table into ``{feature: [Bin, ...]}``."""
    rows = bins.select("feature", "bin_no", "lower", "upper", "is_missing", "woe") \
               .limit(MAX_BIN_ROWS + 1).collect()
    if len(rows) > MAX_BIN_ROWS:
        raise ValueError(f"bin table has more than {MAX_BIN_ROWS} rows")
    out: dict[str, list[Bin]] = {}
    for r in rows:
        out.setdefault(r["feature"], []).append(
            Bin(r["bin_no"], _num(r["lower"]), _num(r["upper"]), bool(r["is_missing"]),
                _num(r["woe"])))
    for feature in out:
        out[feature].sort(key=lambda b: b.bin_no)
    return out


def _num(v):
    if v is None or v != v:
        return None
    return float(v)


def _in_bin(x: Column, b: Bin) -> Column:
    cond = F.lit(True)
    if b.lower is not None:
        cond = cond & (x >= F.lit(b.lower))
    if b.upper is not None:
        cond = cond & (x < F.lit(b.upper))
    return cond


def missing_value(x: Column) -> Column:
    return x.isNull() | F.isnan(x)


def bin_number(x: Column, bins: list[Bin]) -> Column:
    """Bin number of ``x``: the missing bin for NULL/NaN, NULL if no bin holds it."""
    x = x.cast("double")
    missing = [b for b in bins if b.is_missing]
    expr = F.when(missing_value(x),
                  F.lit(missing[0].bin_no) if missing else F.lit(None).cast("int"))
    for b in bins:
        if not b.is_missing:
            expr = expr.when(_in_bin(x, b), F.lit(b.bin_no))
    return expr.cast("int")


def woe_value(x: Column, bins: list[Bin], missing_woe: float = 0.0) -> Column:
    """Stored WoE of the bin holding ``x``; ``missing_woe`` for NULL/NaN or no bin."""
    x = x.cast("double")
    expr = F.when(missing_value(x), F.lit(missing_woe))
    for b in bins:
        if not b.is_missing:
            expr = expr.when(_in_bin(x, b), F.lit(b.woe if b.woe is not None else 0.0))
    return expr.otherwise(F.lit(missing_woe)).cast("double")


def woe_transform(panel: DataFrame, bins: dict[str, list[Bin]] | DataFrame,
                  keep: tuple[str, ...] = ("entity_id", "month_offset", "target"),
                  features: list[str] | None = None) -> DataFrame:
    """Replace each binned feature by ``woe_<feature>`` on every row."""
    table = collect_bins(bins) if isinstance(bins, DataFrame) else bins
    names = features or sorted(table)
    return panel.select(*keep, *[woe_value(F.col(f), table[f]).alias(f"woe_{f}")
                                 for f in names])


def woe_iv(counts: DataFrame, group: str = "feature") -> DataFrame:
    """Add ``non_events, event_rate, woe, iv`` to per-bin ``n`` and ``events``.

    ``counts`` is one row per (group, bin): a tiny table, so the per-feature
    totals are a window over it.
    """
    w = Window.partitionBy(group)
    ne = F.col("n") - F.col("events")
    tot_e = F.sum("events").over(w)
    tot_ne = F.sum(ne).over(w)
    g = F.try_divide(ne.cast("double"), tot_ne)
    b = F.try_divide(F.col("events").cast("double"), tot_e)
    has_both = (F.col("events") > 0) & (ne > 0)
    woe = F.when(has_both, F.log(g / b)).otherwise(F.lit(0.0))
    return (counts.withColumn("non_events", ne)
                  .withColumn("event_rate", F.try_divide(F.col("events").cast("double"), F.col("n")))
                  .withColumn("woe", woe)
                  .withColumn("iv", F.when(has_both, (g - b) * woe).otherwise(F.lit(0.0))))


def bin_counts(snapshot: DataFrame, table: dict[str, list[Bin]],
               target: str = "target") -> DataFrame:
    """Rows per (feature, bin_no) and events, in one pass over ``snapshot``.

    Each row contributes one (feature, bin) cell per feature; partial
    aggregation keeps the shuffle at one row per cell and partition.
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), bin_number(F.col(f), bs).alias("bin_no"))
        for f, bs in sorted(table.items())]))
    long = snapshot.select(F.col(target).alias("_t"), cells.alias("c"))
    return (long.groupBy(F.col("c.feature").alias("feature"), F.col("c.bin_no").alias("bin_no"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("_t").alias("events")))


def binning_table(snapshot: DataFrame, bins: DataFrame, target: str = "target") -> DataFrame:
    """Count, events, event rate, WoE and IV per stored bin, empty bins included."""
    table = collect_bins(bins)
    counts = bin_counts(snapshot, table, target)
    all_bins = bins.select("feature", "bin_no")
    joined = (all_bins.join(counts, ["feature", "bin_no"], "left")
                      .select("feature", "bin_no",
                              F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                              F.coalesce("events", F.lit(0)).cast("long").alias("events")))
    return woe_iv(joined).select("feature", "bin_no", "n", "events", "non_events",
                                 "event_rate", "woe", "iv")


def information_value(table: DataFrame, double_count: bool = False) -> DataFrame:
    """Total IV per feature over all of its bins.

    ``double_count=True`` doubles it, reproducing a selection made on a sum
    that also included a totals row.
    """
    iv = F.sum("iv")
    if double_count:
        iv = iv * 2
    return table.groupBy("feature").agg(iv.alias("iv"))


def select_by_iv(iv: DataFrame, low: float = 0.02, high: float = 0.5) -> DataFrame:
    """Flag features whose IV lies in ``[low, high]``."""
    return iv.withColumn("selected", F.col("iv").between(F.lit(low), F.lit(high)))
