"""Arithmetic on prices, which are stored as doubles but represent decimal amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds of a valid price, in currency units.
MIN_PRICE = 0.01
MAX_PRICE = 500.0


def is_valid_price(
    price_col: str, low: float = MIN_PRICE, high: float = MAX_PRICE
) -> Column:
    """Check that the price is within the bounds; null for a null price."""
    return F.col(price_col).between(low, high)


def both_prices_valid(low: float = MIN_PRICE, high: float = MAX_PRICE) -> Column:
    """Check that ``list_price`` and ``current_price`` are both within the bounds."""
    return is_valid_price("list_price", low, high) & is_valid_price(
        "current_price", low, high
    )


def round_half_away(value: Column, decimals: int) -> Column:
    """Round half away from zero, matching decimal arithmetic.

    An exact decimal tie, such as the mean of 1.00 and 1.01, can fall just short of the midpoint
    as a double. The value is therefore shifted away from zero by an epsilon slightly larger than
    that floating-point error, but far smaller than the gap between two distinct price ratios.
    """
    scale = 10.0**decimals
    scaled = value * scale
    epsilon = F.least(F.abs(scaled) * 2e-15 + 1e-9, F.lit(1e-3))
    # Adding 0.0 normalises -0.0 to 0.0.
    return F.rint(scaled + F.signum(scaled) * epsilon) / scale + 0.0


def relative_change(value_col: str, base_col: str) -> Column:
    """Return ``(value - base) / base`` as a fraction with 4 decimals; null for a base of 0."""
    return round_half_away(
        F.try_divide(F.col(value_col) - F.col(base_col), base_col), 4
    )


def percent_change(value_col: str, base_col: str) -> Column:
    """Return ``(value - base) / base`` as a percentage with 2 decimals; null for a base of 0."""
    return percentage(F.col(value_col) - F.col(base_col), F.col(base_col))


def percentage(numerator: Column, denominator: Column, decimals: int = 2) -> Column:
    """Return ``numerator / denominator`` as a rounded percentage; null for a denominator of 0."""
    return round_half_away(F.try_divide(numerator * 100.0, denominator), decimals)


def discount_depth() -> Column:
    """Return the discount rate: negative for a mark-up, null if ``list_price`` is 0."""
    return round_half_away(
        F.expr("try_divide(list_price - current_price, list_price)"), 4
    )


def money_sum(price_col: str, weight: Column | int = 1) -> Column:
    """Sum prices, optionally weighted, so that the result does not depend on row order.

    Whole cents sum exactly as doubles, so they are summed separately from sub-cent remainders.
    """
    amount = F.col(price_col)
    cents = F.rint(amount * 100.0)
    return F.sum(cents * weight) / 100.0 + F.sum((amount - cents / 100.0) * weight)
