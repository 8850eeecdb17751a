"""Smoothed rates of stronger earthquakes on a grid of half-degree cells."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.operators.sphere import EARTH_RADIUS_KM, great_circle_km

#: Rows of cells from pole to pole, and cells in each row.
ROWS, COLUMNS = 360, 720
MICROS_PER_YEAR = 365.25 * 86_400_000_000


def _centre(index: Column) -> Column:
    return (index + 0.5) / 2


def neighbours(spark, reach_km: float, width_km: float) -> DataFrame:
    """Weights of all cells within ``reach_km`` of a cell: by its row, theirs, and the columns between.

    The table depends on the grid and the reach alone, not on any data.
    """
    rows = math.floor(reach_km / (EARTH_RADIUS_KM * math.radians(0.5)))
    pairs = spark.range(-ROWS // 2, ROWS // 2).select(
        F.col("id").alias("row"), F.explode(F.sequence(F.col("id") - rows, F.col("id") + rows)).alias("to_row"))
    pairs = pairs.where(F.col("to_row").between(-ROWS // 2, ROWS // 2 - 1)).withColumn(
        "aside", F.explode(F.sequence(F.lit(-COLUMNS // 2), F.lit(COLUMNS // 2 - 1))))
    km = great_circle_km(_centre(F.col("row")), F.lit(0.0), _centre(F.col("to_row")), F.col("aside") / 2)
    return pairs.withColumn("km", km).where(F.col("km") <= reach_km).select(
        "row", "to_row", "aside", F.exp(-F.pow(F.col("km") / width_km, F.lit(2))).alias("weight"))


def smoothed_seismicity(latest: DataFrame, min_mag: float = 4.0, reach_km: float = 150.0, width_km: float = 50.0) -> DataFrame:
    """Events a year of at least ``min_mag`` in each cell, as a weighted mean over its neighbours.

    ``latest`` holds one row per event.  Those without a finite magnitude, a time or a position take no
    part.  A neighbour at distance d weighs exp(-(d / ``width_km``)^2), and those without events count
    too.  ``rate`` is null where all events have one time.  Events shrink to one row per cell first.
    """
    strong = latest.where((F.col("mag") >= min_mag) & (F.col("mag") < float("inf")) & F.col("time").isNotNull()
                          & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    column = F.floor(F.col("longitude") * 2)
    cells = strong.groupBy(
        F.least(F.floor(F.col("latitude") * 2), F.lit(ROWS // 2 - 1)).alias("row"),
        F.when(column == COLUMNS // 2, -COLUMNS // 2).otherwise(column).alias("column"),
    ).agg(F.count(F.lit(1)).alias("n"), F.min("time").alias("first"), F.max("time").alias("last"))
    years = cells.agg((F.unix_micros(F.max("last")) - F.unix_micros(F.min("first"))) / MICROS_PER_YEAR).scalar()

    near = neighbours(latest.sparkSession, reach_km, width_km)
    target = F.pmod(F.col("column") + F.col("aside") + COLUMNS // 2, F.lit(COLUMNS)) - COLUMNS // 2
    own = (F.col("row") == F.col("to_row")) & (F.col("aside") == 0)
    spread = cells.join(near, "row").groupBy("to_row", target.alias("to_column")).agg(
        F.sum(F.when(own, F.col("n")).otherwise(0)).alias("n_events"), F.sum(F.col("n") * F.col("weight")).alias("weighted"))
    totals = near.groupBy("to_row").agg(F.sum("weight").alias("total"))
    return spread.join(totals, "to_row").select(
        _centre(F.col("to_row")).alias("lat"), _centre(F.col("to_column")).alias("lon"), "n_events",
        F.try_divide(F.col("weighted") / F.col("total"), years).alias("rate"))
