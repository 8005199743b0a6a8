"""The date and month dimensions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    dayofyear,
    floor,
    greatest,
    last_day,
    least,
    lit,
    month,
    quarter,
    trunc,
    weekofyear,
    when,
    year,
)

from tallyhouse.functions.dates import month_start, month_range
from tallyhouse.rules import CALENDAR_END, CALENDAR_START

_SUNDAY, _SATURDAY = 1, 7


def build_date_dimension(spark: SparkSession) -> DataFrame:
    """Build the date dimension with one row per calendar day."""
    day = col("date_day")
    weekday = dayofweek(day)
    boundary_flags = []
    for period in ("month", "quarter", "year"):
        boundary_flags.append((day == trunc(day, period)).alias(f"is_{period}_start"))
        boundary_flags.append(
            (day + 1 == trunc(day + 1, period)).alias(f"is_{period}_end")
        )
    days = spark.range(0, (CALENDAR_END - CALENDAR_START).days + 1, numPartitions=1)
    return days.select(
        date_add(lit(CALENDAR_START), col("id").cast("int")).alias("date_day")
    ).select(
        day,
        year(day).alias("year"),
        month(day).alias("month"),
        dayofmonth(day).alias("day"),
        quarter(day).alias("quarter"),
        date_format(day, "yyyy-MM").alias("year_month"),
        month_start(day).alias("month_start_date"),
        last_day(day).alias("month_end_date"),
        date_format(day, "yyyy-'Q'Q").alias("year_quarter"),
        weekday.alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        # Weeks begin on Sunday, and the days before a year's first Sunday are week 0.
        floor((dayofyear(day) + 7 - weekday) / 7).cast("int").alias("week_of_year"),
        weekofyear(day).alias("iso_week"),
        weekday.isin(_SUNDAY, _SATURDAY).alias("is_weekend"),
        *boundary_flags,
    )


def build_month_dimension(dim_date: DataFrame) -> DataFrame:
    """Build the month dimension with one row per month in the date dimension."""
    return dim_date.filter("is_month_start").select(
        "month_start_date",
        "year",
        col("month").alias("month_number"),
        col("year_month").alias("year_month_string"),
    )


def month_spine(df: DataFrame) -> Column:
    """Return an array of months from the earliest to the latest `sales_month` in `df`, clamped to the calendar.

    The result is null if no row has a date or all rows fall outside the calendar range.
    """
    min_month = F.min("sales_month")
    max_month = F.max("sales_month")
    spine = month_range(
        greatest(min_month, lit(CALENDAR_START)),
        least(max_month, lit(CALENDAR_END.replace(day=1))),
    )
    return df.agg(when(min_month.isNotNull(), spine)).scalar()
