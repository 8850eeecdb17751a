"""Nearest-place lookup: the country code of the closest gazetteer place for each point.

The gazetteer is cut into blocks of neighbouring places, each with a centre and a reach.  A block
holds a place within its reach of its centre, so no point is farther from its nearest place than that,
and only blocks that come as close can hold it.  Every distinct location meets just these blocks, in an
ordinary join, and the nearest place of all its blocks wins.  This holds for any metric, near clusters,
at the poles and in the middle of an ocean alike.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.operators.sphere import EARTH_RADIUS_KM, cell
from tremor.session import cut_lineage, ship_by_value

ship_by_value(__name__)

# Distances within this many km count as equal on the sphere; the lower place_id wins.
SPHERE_TIE_KM = 1e-9
# Places in a block, and neighbouring points that meet it together.
BLOCK_PLACES, BLOCK_POINTS = 4096, 4096
# Distances that a task works out at a time; they fit a processor cache.
TILE_DISTANCES = 1 << 18
# Places in one broadcast part of the SQL function: about 50 MB of arrays.
PART_PLACES = 1_000_000
# Cosines of angles this close may belong to equal distances.
SAME_COSINE = 1e-12


def _valid_point(lat: Column, lon: Column) -> Column:
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def gazetteer_parts(places: DataFrame, part_places: int = PART_PLACES) -> list:
    """The places that have a position, as broadcast NumPy arrays sorted by ``place_id``."""
    lat, lon = F.col("lat").cast("double"), F.col("lon").cast("double")
    valid = places.filter(_valid_point(lat, lon)).select(F.col("place_id").cast("long"), lat.alias("lat"), lon.alias("lon"), "cc")
    n = valid.count() // part_places + 1
    parts = []
    for i in range(n):
        pdf = valid.filter(F.pmod(F.xxhash64("place_id"), F.lit(n)) == i).toPandas().sort_values("place_id", kind="stable")
        if len(pdf):
            parts.append(places.sparkSession.sparkContext.broadcast({c: pdf[c].to_numpy() for c in pdf.columns}))
    return parts


def distances(lat, lon, plat, plon, metric: str) -> np.ndarray:
    """Squared degrees without a wrap at the antimeridian, or km on the sphere."""
    if metric == "planar":
        dlat, dlon = lat - plat, lon - plon
        return dlat * dlat + dlon * dlon
    dlat, dlon = np.radians(plat - lat) / 2, np.radians(plon - lon) / 2
    h = np.sin(dlat) ** 2 + np.cos(np.radians(lat)) * np.cos(np.radians(plat)) * np.sin(dlon) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(1.0, h)))


def _vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    la, lo = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(la) * np.cos(lo), np.cos(la) * np.sin(lo), np.sin(la)], axis=1)


def nearest_indices(lat: np.ndarray, lon: np.ndarray, g: dict, metric: str) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest place among those given by ``place_id``, and its distance."""
    idx, dist = np.zeros(len(lat), np.int64), np.zeros(len(lat))
    tile = max(1, TILE_DISTANCES // len(g["lat"]))
    places = _vectors(g["lat"], g["lon"]).T if metric != "planar" else None
    for s in range(0, len(lat), tile):
        la, lo = lat[s : s + tile], lon[s : s + tile]
        if metric == "planar":
            d = distances(la[:, None], lo[:, None], g["lat"], g["lon"], metric)
            idx[s : s + tile] = best = d.argmin(axis=1)
            dist[s : s + tile] = d[np.arange(len(la)), best]
            continue
        # The largest cosine finds the nearest places fast; their exact distances decide.
        cosines = _vectors(la, lo) @ places
        row, near = np.nonzero(cosines >= cosines.max(axis=1, keepdims=True) - SAME_COSINE)
        d = distances(la[row], lo[row], g["lat"][near], g["lon"][near], metric)
        starts = np.searchsorted(row, np.arange(len(la)))
        least = np.minimum.reduceat(d, starts)
        near = np.where(d <= least[row] + SPHERE_TIE_KM, near, len(g["lat"]))
        idx[s : s + tile] = best = np.minimum.reduceat(near, starts)
        dist[s : s + tile] = distances(la, lo, g["lat"][best], g["lon"][best], metric)
    return idx, dist


def lookup(lat: np.ndarray, lon: np.ndarray, parts: list, metric: str) -> pd.DataFrame:
    """``place_id``, ``country_code`` and ``distance`` of each point's nearest place in any part.

    Equal distances go to the lowest ``place_id``; without places all three are null.
    """
    out = None
    tie = 0.0 if metric == "planar" else SPHERE_TIE_KM
    for part in parts:
        g = part.value
        idx, dist = nearest_indices(lat, lon, g, metric)
        new = pd.DataFrame({"place_id": g["place_id"][idx], "country_code": g["cc"][idx], "distance": dist})
        if out is None:
            out = new
        else:
            nearer = (dist < out["distance"] - tie) | ((dist <= out["distance"] + tie) & (new["place_id"] < out["place_id"]))
            out = out.where(~nearer, new)
    if out is None:
        none = np.full(len(lat), None)
        return pd.DataFrame({"place_id": pd.Series(none, dtype="Int64"), "country_code": none, "distance": pd.Series(none, dtype="Float64")})
    return out


def place_blocks(places: DataFrame, metric: str, block_places: int = BLOCK_PLACES) -> DataFrame:
    """The places that have a position, as written rows of at most ``block_places`` neighbours."""
    lat, lon = F.col("lat").cast("double"), F.col("lon").cast("double")
    valid = places.filter(_valid_point(lat, lon)).select(F.col("place_id").cast("long"), lat.alias("lat"), lon.alias("lon"), "cc")
    dealt = valid.withColumn("cell", cell(F.col("lat"), F.col("lon"), 1000.0)).repartitionByRange("cell", "lat", "lon").sortWithinPartitions("cell", "lat", "lon")

    def cut(batches):
        for pdf in batches:
            for s in range(0, len(pdf), block_places):
                own = pdf.iloc[s : s + block_places].sort_values("place_id", kind="stable")
                la, lo = own["lat"].to_numpy(), own["lon"].to_numpy()
                centre = (la.min() + la.max()) / 2, (lo.min() + lo.max()) / 2
                reach = _length(distances(*centre, la, lo, metric), metric).max()
                yield pd.DataFrame([{"centre_lat": centre[0], "centre_lon": centre[1], "reach": reach, "place_id": own["place_id"].to_numpy(), "lat": la, "lon": lo, "cc": own["cc"].to_numpy()}])

    kind = "centre_lat double, centre_lon double, reach double, place_id array<long>, lat array<double>, lon array<double>, cc array<string>"
    return cut_lineage(dealt.mapInPandas(cut, kind).withColumn("block", F.monotonically_increasing_id()), "places")


def _length(distance: np.ndarray, metric: str) -> np.ndarray:
    return np.sqrt(distance) if metric == "planar" else distance


def nearest_place(points: DataFrame, places: DataFrame, metric: str = "planar", block_places: int = BLOCK_PLACES) -> DataFrame:
    """Nearest place of every distinct valid (latitude, longitude) of ``points``.

    ``metric`` is ``"planar"`` (squared degrees, column ``dist2``, exact ties to the lowest
    place_id) or ``"great_circle"`` (column ``dist_km``; distances within 1e-9 km tie and
    go to the lowest place_id).  Points with a NULL or NaN coordinate are left out; with
    an empty gazetteer every point gets NULLs.  The driver sees one row per block of places.
    """
    if metric not in ("planar", "great_circle"):
        raise ValueError(f"unknown metric {metric!r}")
    blocks = place_blocks(places, metric, block_places)
    outline = blocks.select("block", "centre_lat", "centre_lon", "reach").toPandas()

    def meet(batches):
        """Groups of neighbouring points, once for each block that may hold their nearest places."""
        block, lat, lon, reach = (outline[c].to_numpy() for c in outline.columns)
        for pdf in batches:
            for s in range(0, len(pdf), BLOCK_POINTS):
                la, lo = pdf["latitude"].to_numpy()[s : s + BLOCK_POINTS], pdf["longitude"].to_numpy()[s : s + BLOCK_POINTS]
                if not len(block):
                    yield pd.DataFrame({"block": [None], "latitude": [la], "longitude": [lo]}).astype({"block": "Int64"})
                    continue
                away = _length(distances(la[:, None], lo[:, None], lat, lon, metric), metric)
                # The slack covers rounding, so that no tie is lost.
                near = away - reach <= ((away + reach).min(axis=1, keepdims=True)) * (1 + 1e-9) + 1e-6
                some = np.flatnonzero(near.any(axis=0))
                yield pd.DataFrame({"block": pd.array(block[some], "Int64"), "latitude": [la[near[:, b]] for b in some], "longitude": [lo[near[:, b]] for b in some]})

    def search(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                out = pd.DataFrame({"latitude": row.latitude, "longitude": row.longitude})
                if row.place_id is None:
                    yield out.assign(distance=None, place_id=None, country_code=None)
                    continue
                idx, dist = nearest_indices(row.latitude, row.longitude, {"lat": row.lat, "lon": row.lon}, metric)
                yield out.assign(distance=dist, place_id=row.place_id[idx], country_code=row.cc[idx])

    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    n = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Repeated locations collapse before the shuffle; the fixed count keeps the search spread.
    distinct = points.filter(_valid_point(lat, lon)).select(lat.alias("latitude"), lon.alias("longitude")).distinct().repartition(n, "latitude", "longitude")
    if len(outline) > 1:
        distinct = distinct.sortWithinPartitions(cell(F.col("latitude"), F.col("longitude"), 1000.0), "latitude")
    met = distinct.mapInPandas(meet, "block long, latitude array<double>, longitude array<double>").join(blocks.select("block", "place_id", "lat", "lon", "cc"), "block", "left")
    found = met.drop("block").mapInPandas(search, "latitude double, longitude double, distance double, place_id long, country_code string")
    name = "dist2" if metric == "planar" else "dist_km"
    if len(outline) > 1:
        tie = 0.0 if metric == "planar" else SPHERE_TIE_KM
        all_found = found.groupBy("latitude", "longitude").agg(F.min("distance").alias("least"), F.collect_list(F.struct("place_id", "country_code", "distance")).alias("all"))
        found = all_found.select("latitude", "longitude", F.array_min(F.filter("all", lambda p: p["distance"] <= F.col("least") + tie)).alias("best")).select("latitude", "longitude", "best.*")
    return found.select("latitude", "longitude", "place_id", "country_code", F.col("distance").alias(name))


def country_code_udf(places: DataFrame, metric: str = "planar", part_places: int = PART_PLACES):
    """Column form of the lookup: a pandas UDF ``f(latitude, longitude) -> country code``.

    Latitude comes first.  Row order is kept and a NULL or NaN coordinate gives NULL.  It looks
    up every row; :func:`attach_country_code` looks up every distinct location once.
    """
    parts = gazetteer_parts(places, part_places)

    def country_code(lat, lon):
        la, lo = (pd.to_numeric(c, errors="coerce").to_numpy(dtype="float64", na_value=np.nan) for c in (lat, lon))
        ok = ~(np.isnan(la) | np.isnan(lo))
        out = np.full(len(la), None, dtype=object)
        if ok.any():
            out[ok] = lookup(la[ok], lo[ok], parts, metric)["country_code"].to_numpy()
        return pd.Series(out, dtype=object)

    # Series-to-Series hints select the scalar pandas UDF kind.
    country_code.__annotations__ = {"lat": pd.Series, "lon": pd.Series, "return": pd.Series}
    return F.pandas_udf(country_code, "string")


def attach_country_code(
    events: DataFrame, places: DataFrame, metric: str = "planar", column: str = "country_code"
) -> DataFrame:
    """Add the nearest place's country code to every event row, keeping all rows.

    The search runs once per distinct location and the codes are joined back on the
    coordinates; rows with a NULL or NaN coordinate get NULL.  A heavily repeated location
    is a skewed join key, which adaptive execution splits across tasks.
    """
    codes = nearest_place(events, places, metric=metric).select(
        F.col("latitude").alias("__lat"), F.col("longitude").alias("__lon"), F.col("country_code").alias("__code")
    )
    cols = [c for c in events.columns if c != column]
    joined = events.join(
        codes,
        (events["latitude"] == codes["__lat"]) & (events["longitude"] == codes["__lon"]),
        "left",
    )
    return joined.select(*[events[c] for c in cols], F.col("__code").alias(column))
