"""Pricing rules and averages in exact decimal arithmetic, rounding half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, try_mod

from orderlake.schemas import MONEY_TOTAL

# Wide enough for any price times any 32-bit quantity, so pricing never overflows.
WIDE_MONEY = "decimal(22,2)"
CENT = Decimal("0.01")


def total_amount(unit_price: Column, quantity: Column) -> Column:
    """Return the amount before discount."""
    return (unit_price * quantity).cast(WIDE_MONEY)


def final_amount(gross_amount: Column, discount_pct: Column) -> Column:
    """Return the amount after discount. A ``discount_pct`` of 25 means 25% off."""
    return F.round(gross_amount * (100 - discount_pct) * lit(CENT), 2).cast(WIDE_MONEY)


def profit(net_amount: Column, cost_price: Column, quantity: Column) -> Column:
    return (net_amount - cost_price * quantity).cast(WIDE_MONEY)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def mean_amount(total: Column, count: Column, scale: int = 2) -> Column:
    """Return ``total / count`` rounded once to ``scale`` decimals, or null if ``count`` is 0.

    Spark's ``avg`` and ``/`` round their result, and double rounding can change the last digit.
    Subtracting the remainder first makes the quotient exact at ``scale + 1`` decimals.
    """
    modulus = count * lit(Decimal(1).scaleb(-scale - 1))
    quotient = try_divide(total - try_mod(total, modulus), count)
    return F.round(quotient, scale).cast(
        f"decimal({10 if scale == 2 else 10 + scale},{scale})"
    )
