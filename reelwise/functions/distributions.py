"""Tail probabilities computed with the Commons Math library bundled with Spark.

Relative precision is preserved in the extreme tails, which matters for the tiny p-values of large samples.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = (arg.cast("double") for arg in args)
    return F.reflect(
        F.lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), F.lit(method), *double_args
    ).cast("double")


def normal_upper_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds `z`."""
    return F.when(z.isNotNull(), _call_special_function("Erf", "erfc", z / 2**0.5) / 2)


def correlation_pvalue(r: Column, dof: Column) -> Column:
    """Return the two-sided t-test p-value for correlation `r` with `dof` degrees of freedom."""
    r_squared, half = r * r, F.lit(0.5)
    # The forms are equivalent: the first preserves precision for tiny r, the second for tiny p.
    p_weak_corr = 1 - _call_special_function(
        "Beta", "regularizedBeta", r_squared, half, dof / 2
    )
    p_strong_corr = _call_special_function(
        "Beta", "regularizedBeta", 1 - r_squared, dof / 2, half
    )
    p_value = F.when(r_squared * dof < 0.5, p_weak_corr).otherwise(p_strong_corr)
    return F.when(r.isNotNull() & (dof > 0), p_value)
