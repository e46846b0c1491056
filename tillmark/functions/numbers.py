"""Exact arithmetic for monetary amounts, and ratio helpers.

Amounts stay exact through every sum and comparison, so results do not depend on how rows are
partitioned. They are cast to double only in a job's final projection. Arguments are SQL expression strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums have Spark's maximum decimal precision, and further arithmetic on that type loses scale.
# This type leaves enough headroom to keep all eight decimal places through a subtraction or a percentage.
AMOUNT_TYPE = "DECIMAL(33, 8)"

# Spark sums high-precision decimals several times more slowly than longs. High-cardinality aggregations therefore
# split amounts into nine-digit long limbs, least significant first, which allows four billion rows per group.
_LIMB_BASE = 10**9


def exact_sum(amount: str) -> Column:
    """Return a decimal sum that can be subtracted, scaled and compared without rounding."""
    return F.expr(f"CAST(sum({amount}) AS {AMOUNT_TYPE})")


def weighted_amount(amount: str, weight: str) -> Column:
    """Multiply ``amount`` by ``weight``, the number of times a join would duplicate its row."""
    return F.expr(_exact_product_sql(amount, weight))


def weighted_sum(amount: str, weight: str) -> Column:
    """Return the exact sum with each row counted ``weight`` times, or null if no row contributes."""
    return exact_sum(
        f"CASE WHEN {weight} > 0 THEN {_exact_product_sql(amount, weight)} END"
    )


def to_unscaled_long(amount: str, scale: int) -> str:
    """Convert a decimal of up to 18 digits to its unscaled long value.

    Values of up to 14 digits are converted via a double, which is exact in that range.
    """
    unscaled = f"double({amount}) * {10**scale}"
    return f"IF(abs({unscaled}) < 1e14, bigint(rint({unscaled})), bigint({amount} * {10**scale}))"


def split_into_limbs(unscaled: str) -> list[str]:
    """Split a long into limbs that can be summed separately and recombined with ``from_limbs``."""
    return [f"({unscaled} % {_LIMB_BASE})", f"({unscaled} DIV {_LIMB_BASE})"]


def product_limbs(unscaled: str, factor: str) -> list[str]:
    """Return the limbs of the exact product of two longs, of up to 18 and 9 digits respectively."""
    (low, carry), (middle, high) = (
        split_into_limbs(f"({limb} * {factor})") for limb in split_into_limbs(unscaled)
    )
    return [low, f"({carry} + {middle})", high]


def from_limbs(limbs: Sequence[str], scale: int) -> str:
    """Reconstruct a decimal from the limbs of its unscaled value."""
    unscaled = " + ".join(
        f"CAST({limb} AS DECIMAL(19, 0)) * {_LIMB_BASE**i}BD"
        for i, limb in enumerate(limbs)
    )
    return f"CAST({unscaled} AS DECIMAL({37 - scale}, 0)) * {10**-scale:.{scale}f}BD"


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero or null."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def round_to_whole_units(quantity: str) -> Column:
    """Round a quantity to a long, half away from zero. A plain cast would truncate."""
    return F.expr(f"bigint(round({quantity}))")


def cast_to_doubles(*names: str) -> list[Column]:
    """Cast the named columns to double."""
    return [F.expr(f"double(`{name}`) AS `{name}`") for name in names]


def _exact_product_sql(amount: str, weight: str) -> str:
    """Return SQL for ``amount * weight``.

    Most rows have a weight of 1. For the rest, both factors are cast to a lower precision to keep the product exact.
    """
    return f"IF({weight} = 1, {amount}, CAST({amount} AS DECIMAL(26, 8)) * CAST({weight} AS DECIMAL(11, 0)))"
