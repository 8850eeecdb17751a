"""How many people live within a radius of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.operators.sphere import cell, centre, covering, great_circle_km, known_position

#: Cells in a radius.  More cells leave fewer places to compare one by one.
CELLS_PER_RADIUS = 3
#: Distances this near a cell's limit are compared place by place.
SLACK_KM = 1e-3


def exposed_population(events: DataFrame, places: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """Per event: the places within ``radius_km``, their population and the largest of them.

    Each cell of the gazetteer is summed up once.  Cells wholly within an event's circle add their
    sums; only the places of cells that the circle cuts are compared one by one.  Every distinct
    position is looked up once.  Events without a position are left out.
    """
    size = radius_km / CELLS_PER_RADIUS
    lat, lon = F.col("lat"), F.col("lon")
    one = F.struct(F.lit(1).cast("long").alias("n"), F.col("population").cast("long").alias("people"), F.struct("population", -F.col("place_id")).alias("largest"))
    people = places.where(known_position("lat", "lon") & F.col("population").isNotNull()).select("lat", "lon", one.alias("sums"), cell(lat, lon, size).alias("cell"))
    total = [F.sum("sums.n").alias("n"), F.sum("sums.people").alias("people"), F.max("sums.largest").alias("largest")]
    reach = F.max(great_circle_km(lat, lon, *centre(F.col("cell"), size))).alias("reach")
    cells = people.groupBy("cell").agg(F.struct(*total).alias("sums"), reach)

    events = events.where(known_position("latitude", "longitude"))
    at = [F.col("latitude"), F.col("longitude")]
    near = events.select(*at).distinct().withColumn("cell", F.explode(covering(*at, radius_km, size))).join(cells, "cell")
    away = great_circle_km(*at, *centre(F.col("cell"), size))
    near = near.withColumn("whole", away + F.col("reach") < radius_km - SLACK_KM).where(away - F.col("reach") < radius_km + SLACK_KM)
    # A cell within the circle meets no places: its row stays alone, with the sums it has.
    places = people.select("lat", "lon", F.col("sums").alias("own"), F.col("cell").alias("own_cell"))
    parts = near.join(places, (F.col("cell") == F.col("own_cell")) & ~F.col("whole"), "left").where(F.col("whole") | (great_circle_km(*at, lat, lon) <= radius_km))
    found = parts.select(*at, F.when(F.col("whole"), F.col("sums")).otherwise(F.col("own")).alias("sums")).groupBy(*at).agg(*total)
    return events.join(found, ["latitude", "longitude"], "left").select(
        "id", F.coalesce("n", F.lit(0)).alias("n_places"), F.coalesce("people", F.lit(0)).alias("population"), (-F.col("largest.col2")).alias("largest_place_id"))
