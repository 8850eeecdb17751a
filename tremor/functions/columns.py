"""Scalar column expressions used across the operators.

All of them are built from Spark's own functions, so they run JVM-side inside generated
code and never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Default significance bands: below 100 is Low, below 500 Moderate, anything else High.
SIG_BOUNDS = (100, 500)
SIG_LABELS = ("Low", "Moderate", "High")

# The public event service the feed is requested from, and its two request kinds.
FEED_BASE_URL = "https://feed.example.org/fdsnws/event/1/"
QUERY_PATH = "query?format=geojson&starttime="
COUNT_PATH = "count?starttime="


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coordinate(coordinates: Column | str, index: int) -> Column:
    """Element ``index`` (0-based) of a coordinate array; NULL when absent or short."""
    return F.get(_col(coordinates), index)


def split_coordinates(coordinates: Column | str) -> tuple[Column, Column, Column]:
    """Longitude, latitude and elevation (depth in km, unchanged) of a GeoJSON point."""
    return (
        coordinate(coordinates, 0).alias("longitude"),
        coordinate(coordinates, 1).alias("latitude"),
        coordinate(coordinates, 2).alias("elevation"),
    )


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Exact UTC timestamp of an epoch-millisecond value (NULL stays NULL)."""
    return F.timestamp_millis(_col(ms))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(d: Column | str) -> Column:
    """The timestamp of 00:00:00 UTC on a date."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY))


def classify_significance(
    sig: Column | str, bounds: tuple[int, int] = SIG_BOUNDS, labels: tuple[str, str, str] = SIG_LABELS
) -> Column:
    """Band a significance score; a NULL score falls in the top band."""
    s = _col(sig)
    low, high = bounds
    return (
        F.when(s < F.lit(low), F.lit(labels[0]))
        .when(s < F.lit(high), F.lit(labels[1]))
        .otherwise(F.lit(labels[2]))
    )


def normalize_magtype(raw: Column | str) -> Column:
    """Magnitude type without surrounding white space, lower-cased."""
    return F.lower(F.btrim(_col(raw), F.lit(" \t\n\x0b\x0c\r")))


# White space a count reply may carry around its integer: space, tab, CR, LF.
_COUNT_TRIM = " \t\r\n"


def parse_count_body(body: Column | str) -> Column:
    """The integer of a count reply, or NULL when the trimmed body is not a decimal integer."""
    trimmed = F.btrim(_col(body), F.lit(_COUNT_TRIM))
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("long"))


def feed_url(kind: Column | str, starttime: Column | str, endtime: Column | str, base: str = FEED_BASE_URL) -> Column:
    """Request URL of a window: the GeoJSON event query or the event count."""
    k = _col(kind)
    path = F.when(k == F.lit("query"), F.lit(QUERY_PATH)).when(k == F.lit("count"), F.lit(COUNT_PATH))
    return F.concat(F.lit(base), path, _col(starttime), F.lit("&endtime="), _col(endtime))
