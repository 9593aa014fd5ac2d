"""Sample-weighted measures and the rounding rules used by every report.

A log row stands for ``weight`` requests, so a request count is ``sum(weight)``
and a mean latency is ``sum(response_ms * weight) / sum(weight)``. A NULL
latency adds nothing to the numerator but its weight still counts in the
denominator. Ratios are NULL when the denominator is zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weight_sum(weight: str = "weight") -> Column:
    """Sample-corrected request count."""
    return F.sum(F.col(weight))


def latency_sum(latency: str = "response_ms", weight: str = "weight") -> Column:
    """Weighted latency total; NULL latencies add nothing."""
    return F.sum(F.col(latency) * F.col(weight))


def success_weight(status: str = "status_code", weight: str = "weight") -> Column:
    """Weight of 2xx requests; a NULL status is not a success."""
    ok = F.col(status).between(200, 299)
    return F.sum(F.when(ok, F.col(weight)).otherwise(F.lit(0)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Division that is NULL, not an error, on a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def r2(x: Column) -> Column:
    """Round half up to two decimals on the binary double: floor(100x + 0.5) / 100."""
    return F.floor(x * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)


def pct(x: Column) -> Column:
    """A ratio as a percentage with two decimals: floor(10000x + 0.5) / 100."""
    return F.floor(x * F.lit(10000.0) + F.lit(0.5)) / F.lit(100.0)


def mean_latency(latency_total: Column, count: Column) -> Column:
    """Rounded weighted mean latency from its additive parts."""
    return r2(ratio(latency_total, count))


def success_rate(success_total: Column, count: Column) -> Column:
    """Rounded share of 2xx requests, in percent."""
    return pct(ratio(success_total, count))


def per_second(count: Column, seconds: int) -> Column:
    """Mean request rate over a period, rounded to two decimals."""
    return r2(count.cast("double") / F.lit(float(seconds)))
