"""Schemas of the feed, the stored tables and the calendar.

Raw features are read with an explicit schema: inference scans the data twice, fails on
an empty ``[]`` file and types whole-number magnitudes as integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The properties of one GeoJSON feature, in the feed's field order.
PROPERTIES = T.StructType(
    [
        T.StructField("mag", T.DoubleType()),
        T.StructField("place", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("tz", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("felt", T.LongType()),
        T.StructField("cdi", T.DoubleType()),
        T.StructField("mmi", T.DoubleType()),
        T.StructField("alert", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("tsunami", T.LongType()),
        T.StructField("sig", T.LongType()),
        T.StructField("net", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("ids", T.StringType()),
        T.StructField("sources", T.StringType()),
        T.StructField("types", T.StringType()),
        T.StructField("nst", T.LongType()),
        T.StructField("dmin", T.DoubleType()),
        T.StructField("rms", T.DoubleType()),
        T.StructField("gap", T.DoubleType()),
        T.StructField("magType", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

GEOMETRY = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ]
)

# One raw feature as the feed sends it.
RAW_FEATURE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("geometry", GEOMETRY),
        T.StructField("properties", PROPERTIES),
    ]
)

# The eleven flat columns of a stored (silver) event, in their fixed order.
SILVER_COLUMNS = [
    "id",
    "longitude",
    "latitude",
    "elevation",
    "title",
    "place_description",
    "sig",
    "mag",
    "magType",
    "time",
    "updated",
]

SILVER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("place_description", T.StringType()),
        T.StructField("sig", T.LongType()),
        T.StructField("mag", T.DoubleType()),
        T.StructField("magType", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("updated", T.TimestampType()),
    ]
)

# Gold adds the enrichment columns.
GOLD_COLUMNS = SILVER_COLUMNS + ["country_code", "sig_class"]

GOLD = T.StructType(
    list(SILVER.fields)
    + [
        T.StructField("country_code", T.StringType()),
        T.StructField("sig_class", T.StringType()),
    ]
)

# Calendar attributes, in the order the report model declares them.
CALENDAR_ATTRIBUTES = ["Year", "MonthNo", "Month", "QuarterNo", "Quarter", "Day"]


def ddl(schema: T.StructType) -> str:
    """DDL string of a schema, for readers that take one."""
    return schema.simpleString()[len("struct<") : -1]
