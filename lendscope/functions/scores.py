"""Probability, score and band expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Knots of the piecewise-linear score: probability 0, 0.15, 0.70 and 1 map to
# 900, 780, 650 and 300.
SCORE_KNOTS = [(0.0, 900.0), (0.15, 780.0), (0.70, 650.0), (1.0, 300.0)]
# Band cut points: Low below 0.30, Medium from 0.30 to 0.70, High above 0.70.
BAND_CUTS = (0.30, 0.70)


def round_half_up(x: Column, digits: int = 0) -> Column:
    """``floor(x * 10^d + 0.5) / 10^d``, the same on every engine."""
    scale = 10.0 ** digits
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale) if digits else \
        F.floor(x + F.lit(0.5))


def clip_probability(x: Column) -> Column:
    """Clip to [0, 1], keeping NULL as NULL (``least``/``greatest`` skip NULLs)."""
    return F.when(x.isNull(), F.lit(None).cast("double")) \
            .otherwise(F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)))


def credit_score(pd_col: Column) -> Column:
    """300-900 score, linear between the knots, rounded half up; no clamp."""
    p = pd_col.cast("double")
    score = (F.when(p <= 0.15, 780 + (1 - p / 0.15) * 120)
              .when(p <= 0.70, 650 + (1 - (p - 0.15) / 0.55) * 130)
              .otherwise(300 + (1 - (p - 0.70) / 0.30) * 350))
    return F.when(p.isNull(), F.lit(None).cast("int")) \
            .otherwise(F.floor(score + F.lit(0.5)).cast("int"))


def risk_band(pd_col: Column, cuts: tuple[float, float] = BAND_CUTS) -> Column:
    """Low below the first cut, High above the second, Medium in between."""
    low, high = cuts
    p = pd_col.cast("double")
    return (F.when(p.isNull(), F.lit(None).cast("string"))
             .when(p < low, F.lit("Low"))
             .when(p <= high, F.lit("Medium"))
             .otherwise(F.lit("High")))
