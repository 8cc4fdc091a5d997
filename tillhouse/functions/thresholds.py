"""Outlier thresholds defined as the mean plus a multiple of the standard deviation."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MOMENTS = ("amounts", "cents", "squared_cents")

_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Moments:
    """Count, sum and sum of squares of amounts in cents, as computed by :func:`money_moments`."""

    count: int
    cents: int
    squared_cents: int

    def __sub__(self, other: Moments) -> Moments:
        return Moments(
            self.count - other.count,
            self.cents - other.cents,
            self.squared_cents - other.squared_cents,
        )

    @property
    def mean(self) -> float:
        return self.cents / (100 * self.count)

    @property
    def deviation(self) -> float:
        """Sample standard deviation, or 0 for a single amount."""
        denominator = self.count * max(self.count - 1, 1)
        return (
            math.sqrt((self.count * self.squared_cents - self.cents**2) / denominator)
            / 100
        )


@dataclass(frozen=True)
class SigmaRule:
    """Threshold of mean + ``sigmas`` * sample standard deviation, or ``fallback`` * mean if the variance is zero."""

    sigmas: float
    fallback: float

    def threshold_of(self, moments: Moments) -> float:
        """Return the threshold for precomputed moments."""
        return (
            moments.mean + self.sigmas * moments.deviation
            if moments.deviation
            else moments.mean * self.fallback
        )

    def aggregate(self, column: str) -> Column:
        """Return an aggregate expression for the threshold over a column's non-null values."""
        # Merging partial aggregates of identical values can yield floating-point noise instead of zero.
        stddev = F.when(has_multiple_values(column), F.stddev_samp(column))
        return self._threshold(F.avg(F.col(column).cast("double")), stddev)

    def from_moments(self) -> Column:
        """Compute the threshold from a row's :func:`money_moments` columns, or null if the count is zero."""
        count, sum_cents, sum_squares = (F.col(name) for name in MOMENTS)
        # Center on whole cents to keep the large terms in exact decimals and avoid catastrophic cancellation.
        center = F.call_function("div", sum_cents, count)
        remainder = sum_cents % count
        sum_squared_deviations = (sum_squares - center * (sum_cents + remainder)).cast(
            "double"
        ) - F.pow(remainder, 2) / count
        stddev = F.sqrt(F.try_divide(sum_squared_deviations, count - 1))
        return F.when(
            count > 0, self._threshold(sum_cents.cast("double") / count, stddev) / 100
        )

    def _threshold(self, mean: Column, stddev: Column) -> Column:
        return F.when(stddev > 0, mean + self.sigmas * stddev).otherwise(
            mean * self.fallback
        )


def has_multiple_values(column: str) -> Column:
    """Return an aggregate expression that checks whether the column has at least two distinct values."""
    return F.min(column) < F.max(column)


def exceeds_threshold(value: Column | str, threshold: Column | float) -> Column:
    """Check whether a value exceeds a computed threshold by more than the floating-point tolerance."""
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("double") - threshold > _TOLERANCE


def money_moments(amount_col: str) -> list[Column]:
    """Return the count, sum and sum of squares of amounts in cents, aliased as ``MOMENTS``.

    The aggregates are exact, so they can be summed across days or batches in any order.
    """
    cents = (F.col(amount_col) * 100).cast("decimal(14,0)")
    aggregates = (F.count(amount_col), F.sum(cents), F.sum(cents * cents))
    return [aggregate.alias(name) for aggregate, name in zip(aggregates, MOMENTS)]
