"""Approximate aggregates with stated error bounds.

Both sketches merge: each task builds a partial sketch and only sketches are
shuffled, so a key holding a large share of the rows costs one sketch per
input partition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 1% keeps a 5% bound at 5 sigma.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column) -> Column:
    """HyperLogLog++ estimate of distinct values, as a double."""
    return F.approx_count_distinct(c, DISTINCT_RSD).cast("double")


def approx_quantiles(c: Column, probabilities: list[float]) -> Column:
    """Values at the given ranks from a mergeable quantile sketch."""
    return F.percentile_approx(c, probabilities, QUANTILE_ACCURACY)
