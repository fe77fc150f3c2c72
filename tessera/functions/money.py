"""Money: prices and subtotals arrive as floats; sums are taken in exact cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def cents(col: Column | str) -> Column:
    """Round a float amount to the cent as an exact decimal(18,2) (half away from zero)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Exact sum of amounts already in cents; nulls add nothing and an all-null group is 0.00."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0).cast(MONEY)).cast(MONEY)
