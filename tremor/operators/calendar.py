"""Calendar dimension, its attributes, the many-to-one joins and the Year > Day rollup.

A calendar holds one row per day from 1 January of the first event year to 31 December of
the last.  It is generated from two scalars (the minimum and maximum date) with
``explode(sequence(...))``, so its size is bounded by the span of years (366 rows a year),
never by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.functions.columns import utc_date
from tremor.schemas import CALENDAR_ATTRIBUTES


def calendar_dimension(df: DataFrame, column: str = "time") -> DataFrame:
    """Every date from 1 January of the first year of ``column`` to 31 December of the last."""
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    lo, hi = utc_date("lo"), utc_date("hi")
    first = F.make_date(F.year(lo), F.lit(1), F.lit(1))
    last = F.make_date(F.year(hi), F.lit(12), F.lit(31))
    return bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias("Date")
    )


def calendar_attributes(dates: DataFrame, column: str = "Date", prefix: str = "") -> DataFrame:
    """Year, month number and name, quarter number and label, and day of a date column."""
    d = F.col(column)
    month_no = F.month(d).cast("long")
    quarter_no = ((month_no + F.lit(2)) / F.lit(3)).cast("long")
    attrs = {
        "Year": F.year(d).cast("long"),
        "MonthNo": month_no,
        "Month": F.date_format(d, "MMMM"),
        "QuarterNo": quarter_no,
        "Quarter": F.concat(F.lit("Qtr "), quarter_no.cast("string")),
        "Day": F.dayofmonth(d).cast("long"),
    }
    return dates.select("*", *[attrs[a].alias(prefix + a) for a in CALENDAR_ATTRIBUTES])


def calendar_table(df: DataFrame, column: str = "time", prefix: str = "") -> DataFrame:
    """The calendar of ``column`` with its attributes."""
    return calendar_attributes(calendar_dimension(df, column), prefix=prefix)


def calendar_join(df: DataFrame, column: str = "time", prefix: str = "") -> DataFrame:
    """Attach the calendar attributes of each row's UTC date of ``column``; every row kept.

    A calendar spans all years of its column, so every date is in it and its attributes follow
    from the date alone: one scan and no join.  Rows with a NULL time keep NULL attributes.
    """
    return calendar_attributes(df.withColumn("__date", utc_date(column)), "__date", prefix).drop("__date")


def calendar_rollup(df: DataFrame, column: str = "time") -> DataFrame:
    """Events and strongest magnitude at every level of Year > Quarter > Month > Day.

    One ``rollup`` aggregation: level 0 is the grand total, level 4 single days.  The
    attributes are computed per row from the date (the same values the calendar holds), so
    no join is needed; rows with a NULL time fall into the grand total only.
    """
    d = utc_date(column)
    month_no = F.month(d).cast("long")
    keyed = df.select(
        "id",
        "mag",
        F.year(d).cast("long").alias("Year"),
        ((month_no + F.lit(2)) / F.lit(3)).cast("long").alias("QuarterNo"),
        month_no.alias("MonthNo"),
        F.dayofmonth(d).cast("long").alias("Day"),
    )
    out = keyed.rollup("Year", "QuarterNo", "MonthNo", "Day").agg(
        F.count("id").alias("number_of_eq"),
        F.max("mag").alias("strongest_eq"),
        F.grouping_id().alias("__gid"),
    )
    # grouping_id has one bit per rolled-up column, Day being the lowest.
    level = (
        F.when(F.col("__gid") == 15, 0)
        .when(F.col("__gid") == 7, 1)
        .when(F.col("__gid") == 3, 2)
        .when(F.col("__gid") == 1, 3)
        .otherwise(4)
        .cast("int")
    )
    out = out.select(level.alias("level"), "Year", "QuarterNo", "MonthNo", "Day", "number_of_eq", "strongest_eq")
    # A NULL time gives NULL attributes; those rows belong to the grand total only.
    return out.filter((F.col("level") == 0) | F.col("Year").isNotNull())
