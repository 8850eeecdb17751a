"""Event measures per map tile, for every zoom level of a web map."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The web map ends at this latitude, north and south.
MAP_EDGE = 85.0511


def tile_pyramid(gold: DataFrame, max_zoom: int = 12) -> DataFrame:
    """Number of events and strongest magnitude per ``zoom``, tile ``x``, ``y`` and ``sig_class``.

    Rows without a position on the globe are left out.  Events are read once, for the finest tiles; all
    other zooms add up those tiles.  Events without an id don't count, and a NaN magnitude is none.
    """
    tiles = 1 << max_zoom
    lat = F.radians(F.greatest(F.lit(-MAP_EDGE), F.least(F.lit(MAP_EDGE), F.col("latitude"))))
    x = F.least(F.lit(tiles - 1), F.floor(tiles * (F.col("longitude") + 180) / 360))
    y = F.floor(tiles * (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2)
    placed = gold.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    finest = placed.groupBy(x.cast("int").alias("x"), y.cast("int").alias("y"), "sig_class").agg(
        F.count("id").alias("n"), F.max(F.when(~F.isnan("mag"), F.col("mag"))).alias("strongest"))
    zooms = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    up = lambda at: F.expr(f"shiftright({at}, {max_zoom} - zoom)").alias(at)
    return zooms.groupBy("zoom", up("x"), up("y"), "sig_class").agg(
        F.sum("n").alias("number_of_eq"), F.max("strongest").alias("strongest_eq"))
