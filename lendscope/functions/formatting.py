"""Text expressions for report columns: rupee amounts, names, normalised labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUPEE = "₹"
# Compact amount units, largest first: crore, lakh and thousand.
COMPACT_UNITS = [(10_000_000, "Cr"), (100_000, "L"), (1_000, "K")]


def indian_grouping(amount: Column) -> Column:
    """Whole number with Indian digit grouping: last three digits, then pairs.

    1450000 -> "14,50,000".  NULL stays NULL.
    """
    n = amount.cast("long")
    digits = F.abs(n).cast("string")
    length = F.length(digits)
    head = F.regexp_replace(F.substr(digits, F.lit(1), length - 3), r"(\d)(?=(\d{2})+$)", "$1,")
    tail = F.substr(digits, length - 2, F.lit(3))
    body = F.when(length <= 3, digits).otherwise(F.concat(head, F.lit(","), tail))
    sign = F.when(n < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(n.isNull(), F.lit(None).cast("string")).otherwise(F.concat(sign, body))


def rupees(amount: Column) -> Column:
    """"₹" followed by the Indian-grouped whole amount; NULL stays NULL."""
    return F.concat(F.lit(RUPEE), indian_grouping(amount))


def compact_rupees(amount: Column) -> Column:
    """Compact amount: ₹14.5L, ₹1.2Cr, ₹3.0K; below 1000 the full amount; ₹0 for NULL or 0.

    The unit value is rounded half up to one decimal, which is always shown.
    """
    x = amount.cast("double")
    expr = F.when(x.isNull() | (x == 0), F.lit(f"{RUPEE}0"))
    for size, unit in COMPACT_UNITS:
        scaled = F.floor(x / F.lit(float(size)) * 10 + 0.5) / 10
        expr = expr.when(x >= size, F.concat(F.lit(RUPEE), F.format_string("%.1f", scaled),
                                             F.lit(unit)))
    return expr.otherwise(rupees(amount))


def capitalize_first(text: Column) -> Column:
    """Upper-case only the first character, leaving the rest as it is."""
    return F.concat(F.upper(F.substr(text, F.lit(1), F.lit(1))), F.substr(text, F.lit(2)))


def normalize_kind(kind: Column) -> Column:
    """Trim, lower-case and join inner white-space runs with one underscore."""
    trimmed = F.regexp_replace(kind, r"^\s+|\s+$", "")
    return F.regexp_replace(F.lower(trimmed), r"\s+", "_")


def compact_name(name: Column) -> Column:
    """Lower-case with all white space removed (asset names)."""
    return F.lower(F.regexp_replace(name, r"\s+", ""))
