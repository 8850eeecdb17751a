"""Report measures over the gold table: cards, the country/severity map and its helpers.

The report counts events as rows with a non-null id (repeated rows each count) and shows
the strongest magnitude as ``max(mag)``.  Every measure is a single ``groupBy().agg()``, so
Spark aggregates partially on the map side and shuffles one row per group and partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.functions.columns import utc_date
from tremor.operators.versions import latest_version
from tremor.schemas import GOLD_COLUMNS


def _measures() -> list[Column]:
    return [F.max("mag").alias("strongest_eq"), F.count("id").alias("number_of_eq")]


def kpi_summary(gold: DataFrame) -> DataFrame:
    """The card: events (non-null ids) and the strongest magnitude; 0 and NULL when empty."""
    return gold.agg(F.count("id").alias("total_eq"), F.max("mag").alias("strongest_eq"))


def country_severity_summary(gold: DataFrame) -> DataFrame:
    """The map: events and strongest magnitude per country code and significance class."""
    return gold.groupBy("country_code", "sig_class").agg(*_measures())


# Doubles are summed as exact decimals with this many fraction digits, so a sum does not
# depend on the order in which partitions are combined.
SUM_SCALE = 12


def _exact_sum(column: str) -> Column:
    return F.sum(F.col(column).cast(f"decimal(26,{SUM_SCALE})")).cast("double")


def default_sums(gold: DataFrame, by: Sequence[str] = ("sig_class",)) -> DataFrame:
    """The model's default sums of the numeric columns per group.

    ``sig`` sums as an exact integer; the coordinates and magnitude sum as decimals (each
    value rounded to 12 fraction digits) and are returned as doubles, identical on every
    run whatever the partitioning.
    """
    return gold.groupBy(*by).agg(
        _exact_sum("longitude").alias("sum_longitude"),
        _exact_sum("latitude").alias("sum_latitude"),
        _exact_sum("elevation").alias("sum_elevation"),
        F.sum("sig").alias("sum_sig"),
        _exact_sum("mag").alias("sum_mag"),
    )


def slicer_values(gold: DataFrame, column: str = "sig_class") -> DataFrame:
    """Distinct non-null values a slicer offers, with the rows holding each."""
    return gold.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def slicer_time_bounds(gold: DataFrame, column: str = "time") -> DataFrame:
    """Earliest and latest time: the ends of the time slicer."""
    return gold.agg(F.min(column).alias("min_time"), F.max(column).alias("max_time"))


def sort_result(summary: DataFrame) -> DataFrame:
    """Number the map's groups as the report lists them: most events first.

    The groups number a few hundred at most (countries x classes), so a single ordered
    window over them is cheap; the ranking of the underlying events stays distributed.
    """
    order = Window.orderBy(
        F.col("number_of_eq").desc(),
        F.col("strongest_eq").desc_nulls_last(),
        F.col("country_code").asc_nulls_first(),
        F.col("sig_class").asc_nulls_first(),
    )
    return summary.select(
        F.row_number().over(order).cast("int").alias("position"),
        "country_code",
        "sig_class",
        "number_of_eq",
        "strongest_eq",
    )


def monthly_counts(gold: DataFrame, column: str = "time") -> DataFrame:
    """Events per UTC (Year, MonthNo) of a time column, rows with a NULL time left out."""
    d = utc_date(column)
    return (
        gold.filter(F.col(column).isNotNull())
        .groupBy(F.year(d).cast("long").alias("Year"), F.month(d).cast("long").alias("MonthNo"))
        .agg(F.count("id").alias("number_of_eq"))
    )


def sort_by_ordinal(monthly: DataFrame) -> DataFrame:
    """Order months by year and month number, never alphabetically by name.

    One row per month of the catalogue, so the global window sees at most a few thousand rows.
    """
    order = Window.orderBy("Year", "MonthNo")
    return monthly.select(
        F.row_number().over(order).cast("int").alias("position"),
        "Year",
        "MonthNo",
        F.date_format(F.make_date("Year", "MonthNo", F.lit(1)), "MMMM").alias("Month"),
        "number_of_eq",
    )


def monthly_country_counts(gold: DataFrame) -> DataFrame:
    """Per country and UTC month of time: rows, distinct events and strongest magnitude."""
    d = utc_date("time")
    return (
        gold.filter(F.col("time").isNotNull())
        .groupBy(
            "country_code",
            F.year(d).cast("long").alias("Year"),
            F.month(d).cast("long").alias("MonthNo"),
        )
        .agg(
            F.count("id").alias("number_of_eq"),
            F.countDistinct("id").alias("distinct_ids"),
            F.max("mag").alias("strongest_eq"),
        )
    )


# Buckets a country's ids are spread over before the per-country ranking.
TOPK_SALT = 32


def strongest_events_topk(gold: DataFrame, k: int = 5, salt: int = TOPK_SALT) -> DataFrame:
    """The k strongest distinct events per country code, ties broken by id.

    Repeated ids are first reduced to their largest magnitude (a partial aggregation).
    The ranking is two-level so that a country holding a third of all events is not
    sorted in one task: the top k of each (country, id bucket) are kept first, then the
    top k of those few candidates per country.  Top-k is exact under this split, because
    a country's k strongest are each among the k strongest of their own bucket.
    """
    per_id = (
        gold.filter(F.col("id").isNotNull() & F.col("mag").isNotNull())
        .groupBy("country_code", "id")
        .agg(F.max("mag").alias("mag"))
    )
    order = [F.col("mag").desc(), F.col("id").asc()]
    bucket = F.pmod(F.xxhash64("id"), F.lit(salt))
    local = Window.partitionBy("country_code", "__bucket").orderBy(*order)
    candidates = (
        per_id.withColumn("__bucket", bucket)
        .withColumn("__r", F.row_number().over(local))
        .filter(F.col("__r") <= k)
    )
    rank = Window.partitionBy("country_code").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(rank).cast("int"))
        .filter(F.col("rank") <= k)
        .select("country_code", "rank", "id", "mag")
    )


def magnitude_histogram(gold: DataFrame, width: float = 0.5) -> DataFrame:
    """Rows per significance class and magnitude bin of the given width."""
    bin_ = (F.floor(F.col("mag") / F.lit(width)) * F.lit(width)).cast("double")
    return gold.filter(F.col("mag").isNotNull()).groupBy("sig_class", bin_.alias("bin")).agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_by_country(gold: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct events per country; a few KB of state per group."""
    return gold.groupBy("country_code").agg(F.approx_count_distinct("id", rsd).cast("long").alias("approx_ids"))


def approx_magnitude_quantiles(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of magnitude per class (relative rank error 1/accuracy)."""
    q = F.percentile_approx("mag", [0.5, 0.9, 0.99], accuracy)
    return (
        gold.filter(F.col("mag").isNotNull())
        .groupBy("sig_class")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "sig_class",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def sig_magnitude_fit(events: DataFrame) -> DataFrame:
    """Least-squares fit of sig = a + b * mag^2 from sufficient statistics.

    One pass of sums (x, y, x^2, xy, y^2) aggregated partially on every partition; the
    closed form runs on the single resulting row.
    """
    x = F.col("mag") * F.col("mag")
    y = F.col("sig").cast("double")
    stats = events.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"),
        F.sum(y * y).alias("syy"),
    )
    n = F.col("n").cast("double")
    sxx_c = F.col("sxx") - F.col("sx") * F.col("sx") / n
    sxy_c = F.col("sxy") - F.col("sx") * F.col("sy") / n
    syy_c = F.col("syy") - F.col("sy") * F.col("sy") / n
    # try_divide: a constant magnitude or score gives NULL instead of a division error.
    b = F.try_divide(sxy_c, sxx_c)
    a = F.try_divide(F.col("sy") - b * F.col("sx"), n)
    # Residual sum of squares of the fitted line, from the centred sums.
    rss = syy_c - b * sxy_c
    ok = F.col("n") >= 2
    return stats.select(
        F.when(ok, a).alias("a"),
        F.when(ok, b).alias("b"),
        F.when(ok, F.lit(1.0) - F.try_divide(rss, syy_c)).alias("r2"),
        F.col("n").cast("long").alias("n"),
    )


def serving_projection(gold: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """The report's typed 13-column contract with display names (``sig_class`` -> ``Severity``)."""
    from tremor.schemas import GOLD

    names = {"sig_class": "Severity"} if labels is None else labels
    return gold.select(*[F.col(f.name).cast(f.dataType).alias(names.get(f.name, f.name)) for f in GOLD.fields])


def gold_columns(df: DataFrame) -> DataFrame:
    return df.select(*GOLD_COLUMNS)


def magnitude_frequency(gold: DataFrame) -> DataFrame:
    """Completeness magnitude and Gutenberg-Richter a and b values per country code.

    Each id counts once, with its latest version.  The fullest bin of 0.1 is taken as the
    magnitude above which the catalogue is complete (ties: the highest bin).  Events are reduced
    to one row per country and bin before any window, so no group grows with the data.
    """
    events = latest_version(gold, columns=GOLD_COLUMNS).filter("mag IS NOT NULL AND NOT isnan(mag) AND abs(mag) < double('Infinity')")
    bins = events.groupBy("country_code", F.floor(F.col("mag") * 10).alias("bin")).agg(
        F.count("*").alias("n"), F.sum("mag").alias("total"), F.min("mag").alias("low"), F.max("mag").alias("high"))
    fullest = F.max(F.struct("n", "bin")).over(Window.partitionBy("country_code"))["bin"]
    complete = bins.withColumn("first", fullest).filter("bin >= first").groupBy("country_code", (F.col("first") / 10).alias("mc")).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high"))
    spread = (F.col("low") != F.col("mc")) | (F.col("high") != F.col("mc"))
    b = F.when(spread, F.lit(math.log10(math.e)) / (F.col("total") / F.col("n") - F.col("mc")))
    return complete.withColumn("b_value", b).select(
        "country_code", "mc", "n", "b_value", (F.log10("n") + F.col("b_value") * F.col("mc")).alias("a_value"))
