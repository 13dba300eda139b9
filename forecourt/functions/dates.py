"""Date expressions over the manually entered day, month and year of a sale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, last_day, lit, make_date, when

FIRST_YEAR = 1900
LAST_YEAR = 2999


def has_valid_month() -> Column:
    """Return true if the year is non-null and the month is 1 to 12, regardless of the day."""
    return col("sale_year").isNotNull() & col("sale_month").between(1, 12)


def sale_date() -> Column:
    """Return the sale date, or null if it is invalid or outside the supported year range."""
    year = col("sale_year")
    month = col("sale_month")
    day = col("sale_day")
    # make_date raises on invalid dates, so build the first of a valid month and add the days after.
    month_start = make_date(
        when(year.between(FIRST_YEAR, LAST_YEAR), year),
        when(month.between(1, 12), month),
        lit(1),
    )
    return when(
        day.between(1, F.day(last_day(month_start))), date_add(month_start, day - 1)
    )
