"""Expressions for unscaled prices and discount bands."""

from pyspark.sql import Column

from tillroll.functions import ColumnOrName, as_column
from tillroll.functions.numbers import finite_or_null, round_half_away, scale_half_up

# Stored prices are actual prices divided by this factor.
PRICE_SCALE = 590
# Discount increment, in percentage points.
DISCOUNT_STEP = 5


def unscale_price(price: ColumnOrName, scale: float = PRICE_SCALE) -> Column:
    """Convert a stored price to the price the customer paid, or null if the stored price is not finite."""
    return finite_or_null(price) * scale


def price_cents(price: ColumnOrName, scale: float = PRICE_SCALE) -> Column:
    """Return the unscaled price in integer cents, or null if it is not finite or overflows 64 bits."""
    return finite_or_null(round_half_away(as_column(price) * (100 * scale))).try_cast(
        "bigint"
    )


def apply_discount(list_cents: ColumnOrName, discount_pct: Column | int) -> Column:
    """Apply a percentage discount to the list price, rounding half up to cents."""
    return scale_half_up(list_cents, 100 - discount_pct, 100)


def discount_band(
    paid_cents: ColumnOrName, list_cents: ColumnOrName, step: int = DISCOUNT_STEP
) -> Column:
    """Return the percentage discount off the list price, rounded half up to a multiple of ``step``."""
    if 100 % step:
        raise ValueError(f"The discount step must divide 100, but is {step}")
    list_cents = as_column(list_cents)
    return (
        scale_half_up(list_cents - as_column(paid_cents), 100 // step, list_cents)
        * step
    ).cast("int")
