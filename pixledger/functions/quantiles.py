"""Approximate quantiles from a mergeable sketch, so groups of any size are partially aggregated before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PERCENTILES = (50, 90, 99)

# Bounds the rank error to 1/1000 of the group size.
_ACCURACY = 1000


def quantile_columns(value: Column, unit: str) -> list[Column]:
    """Return the ``p50_<unit>``, ``p90_<unit>`` and ``p99_<unit>`` aggregates, computed from a single sketch."""
    quantiles = F.percentile_approx(
        value, [percentile / 100 for percentile in PERCENTILES], _ACCURACY
    )
    return [
        quantiles[index].alias(f"p{percentile}_{unit}")
        for index, percentile in enumerate(PERCENTILES)
    ]
