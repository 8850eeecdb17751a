"""Report jobs over the gold table: each reads a folder of tables and returns a DataFrame.

These are the queries behind the seismic report: the card, the country/severity map, the
slicers, the calendar drill-down and the analytical views built on the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.columns import classify_significance as significance_band
from tremor.functions.columns import utc_date
from tremor.operators import borders, calendar, filters, report
from tremor.operators.tiles import tile_pyramid
from tremor.operators.versions import latest_version
from tremor.schemas import GOLD_COLUMNS, SILVER_COLUMNS
from tremor.sources.tables import COUNTRY_BORDERS, GOLD_EVENTS, SILVER_EVENTS, read_table


def _gold(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GOLD_EVENTS)


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Card: number of events and strongest magnitude over all of gold."""
    return report.kpi_summary(_gold(spark, root))


def country_severity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Events and strongest magnitude per country code and class, no time filter."""
    return report.country_severity_summary(_gold(spark, root))


def country_severity_report(spark: SparkSession, root: str, start=filters.REPORT_START) -> DataFrame:
    """The report's map: per country and class, events since the slicer start."""
    return report.country_severity_summary(filters.filter_time_range(_gold(spark, root), start))


def default_sums(spark: SparkSession, root: str) -> DataFrame:
    """The model's default sums per significance class."""
    return report.default_sums(_gold(spark, root))


def slicer_values(spark: SparkSession, root: str) -> DataFrame:
    return report.slicer_values(_gold(spark, root))


def slicer_time_bounds(spark: SparkSession, root: str) -> DataFrame:
    return report.slicer_time_bounds(_gold(spark, root))


def sort_result(spark: SparkSession, root: str) -> DataFrame:
    """Map groups ranked by events, as the report lists them."""
    return report.sort_result(report.country_severity_summary(_gold(spark, root)))


def sort_by_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts in calendar order."""
    return report.sort_by_ordinal(report.monthly_counts(_gold(spark, root)))


def monthly_country_counts(spark: SparkSession, root: str) -> DataFrame:
    return report.monthly_country_counts(_gold(spark, root))


def strongest_events_topk(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return report.strongest_events_topk(_gold(spark, root), k)


def magnitude_histogram(spark: SparkSession, root: str) -> DataFrame:
    return report.magnitude_histogram(_gold(spark, root))


def approx_distinct_by_country(spark: SparkSession, root: str) -> DataFrame:
    return report.approx_distinct_by_country(_gold(spark, root))


def approx_magnitude_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return report.approx_magnitude_quantiles(_gold(spark, root))


def serving_projection(spark: SparkSession, root: str) -> DataFrame:
    return report.serving_projection(_gold(spark, root))


def filter_time_range(spark: SparkSession, root: str, start=filters.REPORT_START, end=None) -> DataFrame:
    return filters.filter_time_range(_gold(spark, root), start, end)


def filter_category(spark: SparkSession, root: str, values=()) -> DataFrame:
    return filters.filter_category(_gold(spark, root), values)


def drillthrough_times(gold: DataFrame, n: int = 20) -> DataFrame:
    """Drill-through values a user would pick: times of the ``n`` strongest rows (ties by id)."""
    return gold.orderBy(F.col("mag").desc_nulls_last(), F.col("id").asc_nulls_first()).limit(n).select("time")


def filter_drillthrough(spark: SparkSession, root: str, times=None) -> DataFrame:
    """Gold narrowed to drill-through times; by default those of the 20 strongest rows."""
    gold = _gold(spark, root)
    return filters.filter_drillthrough(gold, drillthrough_times(gold) if times is None else times)


def filter_cross_select(
    spark: SparkSession, root: str, start=filters.REPORT_START, classes=(), picks=()
) -> DataFrame:
    """Card measures under the time slicer, the class slicer and the map picks."""
    passing = filters.filter_cross_select(_gold(spark, root), start, classes, picks)
    return report.kpi_summary(passing)


def calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    return calendar.calendar_dimension(_gold(spark, root), "time")


def calendar_attributes(spark: SparkSession, root: str) -> DataFrame:
    return calendar.calendar_table(_gold(spark, root), "time")


def calendar_join_time(spark: SparkSession, root: str) -> DataFrame:
    return calendar.calendar_join(_gold(spark, root), "time")


def calendar_join_updated(spark: SparkSession, root: str) -> DataFrame:
    return calendar.calendar_join(_gold(spark, root), "updated", prefix="updated_")


def calendar_rollup(spark: SparkSession, root: str) -> DataFrame:
    return calendar.calendar_rollup(_gold(spark, root), "time")


def calendar_rollup_updated(spark: SparkSession, root: str) -> DataFrame:
    return calendar.calendar_rollup(_gold(spark, root), "updated")


# -- silver-side analyses ------------------------------------------------------------------


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SILVER_EVENTS)


def classify_significance(spark: SparkSession, root: str) -> DataFrame:
    """Each stored event's significance band."""
    return _silver(spark, root).select("id", "sig", significance_band("sig").alias("sig_class"))


def latest_run_date(silver: DataFrame) -> dt.date | None:
    """The day after the newest stored event: the run date a daily job would use."""
    row = silver.agg(F.max(utc_date("time")).alias("d")).first()
    if row is None or row["d"] is None:
        return None
    return row["d"] + dt.timedelta(days=1)


def filter_lookback(spark: SparkSession, root: str, as_of=None, days: int = filters.LOOKBACK_DAYS) -> DataFrame:
    """Stored events within the lookback of the run date (default: the day after the newest)."""
    silver = _silver(spark, root)
    as_of = as_of or latest_run_date(silver) or dt.datetime.now(dt.timezone.utc).date()
    return filters.filter_lookback(silver, as_of, days).select(*SILVER_COLUMNS)


def sig_magnitude_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit sig = a + b * mag^2 on the latest version of each stored event."""
    latest = latest_version(_silver(spark, root), columns=SILVER_COLUMNS)
    train = latest.filter(F.col("sig").isNotNull() & F.col("mag").isNotNull() & (F.col("mag") > 0))
    return report.sig_magnitude_fit(train)


def gold_projection(df: DataFrame) -> DataFrame:
    return df.select(*GOLD_COLUMNS)


def magnitude_frequency_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country, where the catalogue is complete and how frequency falls with magnitude."""
    return report.magnitude_frequency(_gold(spark, root))


def border_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every gold event's stored country code beside that of the borders that contain it."""
    return borders.border_country_codes(_gold(spark, root), read_table(spark, root, COUNTRY_BORDERS))


def map_tile_pyramid(spark: SparkSession, root: str) -> DataFrame:
    """Events and strongest magnitude per map tile and class, for every zoom level of the report's map."""
    return tile_pyramid(_gold(spark, root))
