"""The temperature validity rule and the reasons a reading fails it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatwise.schemas import VALID_HIGH, VALID_LOW

# Reasons a reading fails the validity filter, in the order they are tested.
REASONS = ["null_temperature", "nan_temperature", "not_above_zero", "not_below_400"]


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_valid_temperature(temp: Column | str = "temperature", low: float = VALID_LOW,
                         high: float = VALID_HIGH) -> Column:
    """True when the temperature is a real number strictly between ``low`` and ``high``.

    Spark orders NaN above every number, so NaN is excluded explicitly rather than relying
    on the comparison. The result is never null (a null temperature fails the first test),
    and the null test and comparisons reach a Parquet scan as pushed filters.
    """
    t = _col(temp)
    return t.isNotNull() & ~F.isnan(t) & (t > F.lit(low)) & (t < F.lit(high))


def invalid_reason(temp: Column | str = "temperature", low: float = VALID_LOW,
                   high: float = VALID_HIGH) -> Column:
    """The first rule a temperature breaks, or null for a valid one."""
    t = _col(temp)
    return (
        F.when(t.isNull(), F.lit(REASONS[0]))
        .when(F.isnan(t), F.lit(REASONS[1]))
        .when(t <= F.lit(low), F.lit(REASONS[2]))
        .when(t >= F.lit(high), F.lit(REASONS[3]))
    )
