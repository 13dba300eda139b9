"""A calendar table that extends the date dimension for queries by year, month or weekday.

The dimension itself holds only opaque ids, because sales with the same id report conflicting
dates. The calendar uses the most frequent date and records the fraction of sales that agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, quarter, weekday, year

from forecourt.functions.dates import sale_date
from forecourt.functions.measures import most_frequent
from forecourt.schema import DATE
from forecourt.sources.warehouse import Warehouse

CALENDAR_TABLE = "date_calendar"


def reported_dates(sales: DataFrame) -> DataFrame:
    """Summarize the valid sale dates reported for each date id, including the most frequent."""
    mode_date, mode_count = most_frequent("sale_date")
    return (
        sales.groupBy("date_id", "sale_year", "sale_month", "sale_day")
        .count()
        .withColumn("sale_date", sale_date())
        .dropna(subset=["date_id", "sale_date"])
        .groupBy("date_id")
        .agg(
            count("*").alias("date_count"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            mode_date.alias("usual_date"),
            mode_count.alias("usual_rows"),
            (F.sum("count") - mode_count).alias("other_rows"),
        )
    )


def build_calendar(sales: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish one row per date key, with null calendar columns if it has no valid sale date."""
    mode_date = col("usual_date")
    mode_count = col("usual_rows")
    joined = warehouse.read(DATE.table).join(reported_dates(sales), DATE.id, "left")
    calendar = joined.select(
        DATE.key,
        DATE.id,
        mode_date.alias("calendar_date"),
        year(mode_date).alias("calendar_year"),
        quarter(mode_date).alias("calendar_quarter"),
        month(mode_date).alias("calendar_month"),
        (weekday(mode_date) + 1).alias("iso_weekday"),
        (mode_count / (mode_count + col("other_rows"))).alias("agreement"),
    )
    return warehouse.publish(CALENDAR_TABLE, calendar)
