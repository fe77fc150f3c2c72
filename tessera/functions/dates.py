"""Date parsing and derived date keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Day-month-year text such as 03-Jan-2013 or 3-Jan-2013: one or two day digits, an English month
# abbreviation and four year digits. Anything else (ISO dates, N/A, day 00 or 32) is unusable.
DAY_MONTH_YEAR_SHAPE = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$"
DAY_MONTH_YEAR_FORMAT = "d-MMM-yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_month_year(col: Column | str) -> Column:
    """Parse day-month-year text to a date; null when the text is missing or not a real date."""
    c = _col(col)
    return F.when(c.rlike(DAY_MONTH_YEAR_SHAPE), F.try_to_date(c, DAY_MONTH_YEAR_FORMAT))


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A time-zone-free timestamp constant, built from text so that neither the Python process's
    nor the session's time zone can shift it."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def month_text(col: Column | str) -> Column:
    """yyyy-MM of a date or timestamp."""
    return F.date_format(_col(col), "yyyy-MM")


def year_month_number(col: Column | str) -> Column:
    """yyyyMM text of a date or timestamp."""
    return F.date_format(_col(col), "yyyyMM")


def day_number(col: Column | str) -> Column:
    """yyyyMMdd of a date as a number."""
    return F.date_format(_col(col), "yyyyMMdd").cast("int")


def epoch_millis(col: Column | str) -> Column:
    """Milliseconds since 1970-01-01 of a time-zone-free timestamp read as UTC; exact in any year."""
    c = _col(col)
    days = F.unix_date(F.to_date(c)).cast("bigint")
    millis_of_day = (F.hour(c) * 3600000 + F.minute(c) * 60000 + F.second(c) * 1000
                     + F.date_format(c, "SSS").cast("int")).cast("bigint")
    return days * 86400000 + millis_of_day


def from_epoch_millis(col: Column | str) -> Column:
    """Inverse of :func:`epoch_millis`: a time-zone-free timestamp."""
    return F.timestamp_add("MILLISECOND", _col(col),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def register_date_function(spark: SparkSession, name: str = "translate_date") -> None:
    """Make the day-month-year parser callable from SQL as ``name(text)``."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS DATE "
        f"RETURN CASE WHEN s RLIKE '{DAY_MONTH_YEAR_SHAPE}' THEN try_to_date(s, '{DAY_MONTH_YEAR_FORMAT}') END"
    )
