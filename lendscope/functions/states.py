"""Closed-form solution of the behavioural state equations.

Each state follows ``y' = -a*y + b*u(t)``, with ``a > 0`` constant per
borrower and ``u(t)`` the observation nearest in time, i.e. piecewise
constant between the midpoints of consecutive observation times.  For times
``t_1 < ... < t_n = T``:

    lo_i = (t_(i-1) + t_i) / 2   (t_1 for the first row)
    hi_i = (t_i + t_(i+1)) / 2   (T for the last row)
    y(T) = y_1*exp(-a(T - t_1)) + (b/a) * sum_i u_i*(exp(-a(T - hi_i)) - exp(-a(T - lo_i)))

so the ODE needs no numerical solver: each row contributes one term and the
state is a grouped sum.  Every exponent is <= 0, so nothing overflows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StateSpec:
    """One state: its driver ``u``, decay ``a``, gain ``b`` and start value.

    ``a``, ``b`` and ``start`` are taken from each borrower's earliest row;
    ``start`` defaults to the first observation of ``u``.
    """
    name: str
    u: Column
    a: Column
    b: Column
    start: Column | None = None


def final_states(df: DataFrame, specs: list[StateSpec], key: str | list[str] = "entity_id",
                 time: str = "month_offset", min_rows: int = 2,
                 latest: list[str] | None = None) -> DataFrame:
    """Final value of each state per ``key``; NULL with fewer than ``min_rows``
    rows or when any driver value of that state is NULL.

    One window pass (partitioned by ``key``, ordered by ``time``) supplies the
    neighbours and the final time; one grouped sum finishes the job.  Columns
    named in ``latest`` are returned as they are on each key's latest row,
    from the same aggregation.
    """
    latest = list(latest or [])
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy("_t")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    t = F.col(time).cast("double")
    base = df.select(
        *keys, t.alias("_t"), *[F.col(c) for c in latest],
        *[s.u.cast("double").alias(f"_u_{s.name}") for s in specs],
        *[s.a.cast("double").alias(f"_a_{s.name}") for s in specs],
        *[s.b.cast("double").alias(f"_b_{s.name}") for s in specs],
        *[(s.start if s.start is not None else s.u).cast("double").alias(f"_y0_{s.name}")
          for s in specs])
    framed = base.select(
        "*",
        F.lag("_t").over(w).alias("_tp"),
        F.lead("_t").over(w).alias("_tn"),
        F.max("_t").over(whole).alias("_tend"),
        F.row_number().over(w).alias("_i"),
        *[F.first(f"_a_{s.name}").over(whole).alias(f"_ka_{s.name}") for s in specs],
        *[F.first(f"_b_{s.name}").over(whole).alias(f"_kb_{s.name}") for s in specs])
    lo = F.coalesce((F.col("_tp") + F.col("_t")) / 2, F.col("_t"))
    hi = F.coalesce((F.col("_t") + F.col("_tn")) / 2, F.col("_t"))
    aggs = [F.count(F.lit(1)).alias("_n"), F.max("_tend").alias("_tend"), F.min("_t").alias("_t1")]
    if latest:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in latest]), "_t").alias("_last"))
    for s in specs:
        a, u = F.col(f"_ka_{s.name}"), F.col(f"_u_{s.name}")
        term = u * (F.exp(-a * (F.col("_tend") - hi)) - F.exp(-a * (F.col("_tend") - lo)))
        aggs += [F.sum(term).alias(f"_s_{s.name}"),
                 F.count(u).alias(f"_nu_{s.name}"),
                 F.max(F.when(F.col("_i") == 1, F.col(f"_y0_{s.name}"))).alias(f"_y1_{s.name}"),
                 F.max(a).alias(f"_ka_{s.name}"),
                 F.max(F.col(f"_kb_{s.name}")).alias(f"_kb_{s.name}")]
    grouped = framed.groupBy(*keys).agg(*aggs)
    outs = []
    for s in specs:
        a, b = F.col(f"_ka_{s.name}"), F.col(f"_kb_{s.name}")
        y = (F.col(f"_y1_{s.name}") * F.exp(-a * (F.col("_tend") - F.col("_t1")))
             + b / a * F.col(f"_s_{s.name}"))
        ok = ((F.col("_n") >= min_rows) & (F.col(f"_nu_{s.name}") == F.col("_n"))
              & F.col(f"_y1_{s.name}").isNotNull())
        outs.append(F.when(ok, y).alias(s.name))
    return grouped.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in latest], *outs)
