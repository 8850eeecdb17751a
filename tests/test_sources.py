"""Reading landed JSON-array files, count probes through a transport, and the column-form
geocoder."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from tremor.operators.geocode import country_code_udf


def _write(folder, name, features):
    with open(os.path.join(folder, name), "w") as fh:
        json.dump(features, fh, indent=4)


def test_country_code_udf_keeps_row_order_and_nulls(spark):
    places = spark.createDataFrame(
        [(2, 0.0, 1.0, "BB"), (1, 0.0, -1.0, "AA"), (3, 50.0, 50.0, "CC")], "place_id long, lat double, lon double, cc string"
    )
    code = country_code_udf(places)
    pts = spark.createDataFrame(
        [(1, 0.0, 0.0), (2, 49.0, 49.5), (3, None, 1.0), (4, float("nan"), 2.0), (5, 0.1, 0.9)],
        "k int, lat double, lon double",
    )
    got = {r["k"]: r["cc"] for r in pts.select("k", code("lat", "lon").alias("cc")).collect()}
    assert got == {1: "AA", 2: "CC", 3: None, 4: None, 5: "BB"}
    assert pts.limit(0).select(code("lat", "lon")).count() == 0
    assert pts.select(code(F.col("lat").cast("float"), "lon")).count() == 5


def test_silver_merges_read_a_landing_folder(spark, data_dir, scratch):
    from tremor.plans import loads

    src = os.path.join(data_dir, "sf0.001")
    tables = os.path.join(scratch, "tables")
    spark.read.parquet(f"{src}/silver_events.parquet").write.parquet(f"{tables}/silver_events.parquet")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made-up landed windows.
    f1 = {"id": "nw1", "geometry": {"coordinates": [1.0, 2.0]}, "properties": {"mag": 3, "time": 0, "updated": 0, "title": "t"}}
    f2 = dict(f1, id="nw2")
    _write(landing, "2024-02-01_earthquake_data.json", [f1])
    _write(landing, "2024-02-02_earthquake_data.json", [f2, f1])
    base = spark.read.parquet(f"{tables}/silver_events.parquet").count()
    daily = loads.silver_daily_merge(spark, tables, store_root=f"{scratch}/a", landing_folder=landing, start="2024-02-01")
    assert daily.count() == base + 1
    full = loads.silver_backfill_merge(spark, tables, store_root=f"{scratch}/b", landing_folder=landing)
    assert full.count() == base + 2 and full.filter(F.col("id") == "nw1").first()["elevation"] is None
