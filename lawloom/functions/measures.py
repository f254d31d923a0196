"""Health and skew metrics shared by the monitoring jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lawloom.functions.columns import or_default

HEALTH_WINDOW = "30 minutes"
MAX_FAILURE_PERCENT = 10


def is_degraded(failures: Column, total: Column) -> Column:
    """Check whether the failure rate exceeds ``MAX_FAILURE_PERCENT``, using exact arithmetic."""
    return failures * 100 > total * MAX_FAILURE_PERCENT


def health_window_start(time_col: str) -> Column:
    """Return the start of the 30-minute tumbling window that contains the timestamp."""
    return F.window(time_col, HEALTH_WINDOW)["start"].alias("window_start")


def distribution_score(count_variance: Column, total: Column) -> Column:
    """Score a message distribution from 0 (most skewed) to 100 (uniform, or no messages)."""
    score = 100 - F.try_divide(400 * count_variance, F.pow(total, 2))
    return F.greatest(or_default(score, 100.0), F.lit(0.0))
