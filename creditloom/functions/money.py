"""SQL expressions for exact sums and means of monetary amounts using fast double arithmetic.

An amount is interpreted as its printed decimal value, so 1.005 is a tie that rounds up to 1.01.
Summing doubles loses such ties and depends on row order; summing high-precision decimals allocates
objects for every row. Each amount is therefore split into two integers that doubles can sum exactly:
whole cents, and a remainder in units of 1e-8 cents. Decimal arithmetic is used only for amounts
with fractional cents.

Results are exact for amounts with up to ten decimal places and totals below 3e12. Beyond that they
fall back to double precision without overflowing.
"""

import math

REMAINDER_UNITS_PER_CENT = 100_000_000


def cents(amount: str) -> str:
    """Return the whole number of cents nearest to ``amount``."""
    return f"rint({amount} * 100D)"


def cent_remainder(amount: str) -> str:
    """Return the signed difference between ``amount`` and its :func:`cents`, in units of 1e-8 cents."""
    is_whole_cents = f"{cents(amount)} / 100D = {amount} OR abs({amount}) >= 1e13"
    fraction = f"CAST({amount} AS DECIMAL(33, 20)) * 100 - CAST({cents(amount)} AS DECIMAL(16, 0))"
    return f"IF({is_whole_cents}, 0D, CAST(CAST({fraction} AS DECIMAL(21, 20)) * {REMAINDER_UNITS_PER_CENT} AS DOUBLE))"


def round_to_cents(amount: str) -> str:
    """Round half away from zero to two decimal places, skipping Spark's slow ``round`` for whole-cent amounts."""
    return f"IF({cents(amount)} / 100D = {amount}, {amount}, round({amount}, 2))"


def add_remainder(cents_sum: str, remainder_sum: str) -> str:
    """Return a total in cents that rounds the same way as the exact total, even after division by a count.

    Ties occur only at multiples of half a cent, so a remainder between two multiples can be replaced by their midpoint.
    """
    half_cents = f"{remainder_sum} / {REMAINDER_UNITS_PER_CENT // 2}D"
    return f"({cents_sum} + (floor({half_cents}) + ceil({half_cents})) * 0.25D)"


def cents_to_amount(amount_cents: str) -> str:
    """Convert cents to an amount, rounded half away from zero.

    ``rint`` rounds half to even, so values are first scaled by the next double above 1 to break ties away from zero.
    Adding 0 normalises negative zero.
    """
    return f"rint({amount_cents} * {math.nextafter(1, 2)}D) / 100D + 0D"
