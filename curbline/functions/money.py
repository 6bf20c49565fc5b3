"""Monetary sums that do not depend on row order.

Amounts are summed as cents. Integers add exactly in a double up to 2**53 cents, so a total is
the same under any partitioning, at the speed of a plain double sum and with no risk of overflow.
"""


def cents(amount: str) -> str:
    """Convert dollars to cents, preserving true fractional cents and treating NaN as null."""
    scaled = f"(nanvl({amount}, NULL) * 100)"
    return f"if(abs({scaled} - rint({scaled})) < 1e-6, rint({scaled}), {scaled})"


def cents_to_dollars(total_cents: str) -> str:
    """Convert cents to dollars, treating null as 0."""
    return f"(coalesce({total_cents}, 0) / 100)"


def sum_cents(amount: str) -> str:
    """Sum amounts as cents, giving a subtotal to re-aggregate before :func:`cents_to_dollars`."""
    return f"sum({cents(amount)})"


def sum_dollars(amount: str) -> str:
    """Sum amounts in dollars, ignoring null and NaN. The sum is 0 if no amounts are valid."""
    return cents_to_dollars(sum_cents(amount))


def count_valid_amounts(amount: str) -> str:
    """Count the non-null, non-NaN amounts, which are those that :func:`sum_dollars` includes."""
    return f"count(nanvl({amount}, NULL))"
