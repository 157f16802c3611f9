"""Numeric column expressions shared by several reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, log, when

# Probabilities are clipped to at least this distance from 0 and 1 before taking the logarithm.
PROBABILITY_FLOOR = 2.0**-52


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def to_fixed_point(value: Column) -> Column:
    """Cast `value` to a decimal with scale 20. Unlike sums of doubles, decimal sums do not depend on row order."""
    return value.cast("decimal(38,20)")


def count_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts, or null if either is 0."""
    return expr(
        f"IF({numerator} > 0 AND {denominator} > 0, {numerator} / {denominator}, NULL)"
    )


def rounded_count_ratio(numerator: str, denominator: str) -> Column:
    """Return `count_ratio` rounded half up to two decimal places. Integer division keeps ties exact."""
    hundredths = f"(200 * {numerator} + {denominator}) DIV (2 * {denominator})"
    return expr(
        f"IF({numerator} > 0 AND {denominator} > 0, ({hundredths}) / 100, NULL)"
    )


def correlation(a: str, b: str) -> Column:
    """Return the Pearson correlation of two columns as an aggregate, or null if either is constant."""
    ratio = f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
    return expr(
        f"IF(min({a}) < max({a}) AND min({b}) < max({b}), greatest(-1D, least(1D, {ratio})), NULL)"
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clip `value` to the range [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def negative_log_likelihood(label: Column, probability: Column) -> Column:
    """Return the per-row log loss (natural log). Clipping keeps it finite for a probability of 0 or 1."""
    clipped = clip(probability.cast("double"), PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR)
    return -log(when(label, clipped).otherwise(1 - clipped))


def squared_error(label: Column, probability: Column) -> Column:
    """Return the squared error between a probability and its binary label. The mean is the Brier score."""
    return F.pow(probability.cast("double") - label.cast("double"), 2)
