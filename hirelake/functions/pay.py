"""Pay expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.schemas import IMPUTED_MONEY


def impute_median(med: Column, low: Column, high: Column) -> Column:
    """A median of 0 means "not given": use the midpoint of the range.

    The midpoint is exact as decimal(16,3); a NULL bound gives NULL, a NULL
    median stays NULL, and any other median is kept.
    """
    midpoint = ((high + low) / F.lit(2)).cast(IMPUTED_MONEY)
    return F.when(med == 0, midpoint).otherwise(med.cast(IMPUTED_MONEY))


def mean_as_double(c: Column) -> Column:
    """Mean of the non-NULL values as a double, NULL when there are none.

    The decimal sum is exact, so the result does not depend on row order.
    """
    return F.try_divide(F.sum(c).cast("double"), F.count(c))
