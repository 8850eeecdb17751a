"""Which country's outline contains a position."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.session import ship_by_value

ship_by_value(__name__)


def contains(lat: np.ndarray, lon: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """Whether each point lies in a ring of (lon, lat) corners: a ray to the east crosses it an odd number of times."""
    x1, y1 = ring.T
    x2, y2 = np.roll(ring, -1, axis=0).T
    slanted = y1 != y2
    x1, y1, x2, y2 = x1[slanted], y1[slanted], x2[slanted], y2[slanted]
    la, lo = lat[:, None], lon[:, None]
    crossed = ((y1 > la) != (y2 > la)) & (lo < x1 + (la - y1) * (x2 - x1) / (y2 - y1))
    return crossed.sum(axis=1) % 2 == 1


def border_country_codes(events: DataFrame, borders: DataFrame) -> DataFrame:
    """Every event's stored country code beside that of the outline that holds it.

    The lowest ``border_id`` wins where outlines overlap; offshore events and those without a
    position get NULLs.  The few dozen country outlines go to every task, so events are read once
    and never shuffled.
    """
    whole = borders.filter("ring IS NOT NULL AND NOT exists(ring, c -> c IS NULL OR c.lon IS NULL OR c.lat IS NULL) AND size(ring) > 0")
    rows = whole.select("border_id", "cc", "ring").orderBy("border_id").collect()
    outlines = borders.sparkSession.sparkContext.broadcast(
        [(r["border_id"], r["cc"], np.array([(c["lon"], c["lat"]) for c in r["ring"]])) for r in rows])

    def locate(batches):
        for pdf in batches:
            lat, lon = pdf["latitude"].to_numpy(dtype="float64"), pdf["longitude"].to_numpy(dtype="float64")
            found, code = np.full(len(pdf), None), np.full(len(pdf), None)
            for border_id, cc, ring in outlines.value:
                near = np.flatnonzero(pd.isna(found) & (lat >= ring[:, 1].min()) & (lat <= ring[:, 1].max()) & ~np.isnan(lon))
                inside = near[contains(lat[near], lon[near], ring)]
                found[inside], code[inside] = border_id, cc
            yield pdf.assign(border_id=pd.Series(found, dtype="Int64"), border_code=code)

    return events.select("id", "latitude", "longitude", F.col("country_code").alias("stored_code")).mapInPandas(
        locate, "id string, latitude double, longitude double, stored_code string, border_id bigint, border_code string")
