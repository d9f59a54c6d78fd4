"""Monetary sums that are independent of row order.

Amounts are summed as whole cents stored in doubles. These sums are exact up to 2**53 cents, so equal
totals compare equal regardless of shuffle order. Unlike decimals, doubles do not overflow on extreme
outliers, and they keep Spark on its primitive-type aggregation path.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, when

from farelake.functions.numeric import total


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to cents. Amounts with more than two decimal places keep their fractional cents."""
    amount = col(amount) if isinstance(amount, str) else amount
    cents = amount * 100
    rounded_cents = rint(cents)
    return when(rounded_cents / 100 == amount, rounded_cents).otherwise(cents)


def money_total(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return total(to_cents(amount)) / 100
