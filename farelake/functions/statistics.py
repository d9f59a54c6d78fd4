"""Statistical functions that Spark lacks or defines differently from the standard textbook form."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, reflect, skewness, sqrt, try_divide, when


def has_multiple_values(value: Column | str) -> Column:
    """Return true if a group has at least two distinct values. Avoids the floating-point error of a variance check."""
    return F.min(value) < F.max(value)


def adjusted_skewness(value: Column | str) -> Column:
    """Compute a group's bias-adjusted skewness; null for fewer than three values and 0 for constant input."""
    n = count(value).cast("double")
    adjusted = skewness(value) * try_divide(sqrt(n * (n - 1)), n - 2)
    return when(n >= 3, when(has_multiple_values(value), adjusted).otherwise(0.0))


def correlation_p_value(r: Column, n: Column) -> Column:
    """Compute the two-sided p-value of a correlation over ``n`` pairs; null for fewer than three pairs.

    The two-tailed probability of Student's t with n - 2 degrees of freedom equals the regularized incomplete
    beta function I(1 - r²; (n - 2) / 2, 1 / 2), provided by the Commons Math library bundled with Spark.
    """
    p_value = reflect(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        (1 - r) * (1 + r),
        (n - 2) / 2,
        lit(0.5),
    )
    return when(
        n >= 3, when(F.abs(r) < 1, p_value.cast("double")).when(F.abs(r) >= 1, 0.0)
    )
