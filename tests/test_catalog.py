"""Stored tables under names in the session catalog, and tables kept by month."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tremor.plans import loads
from tremor.plans.workspace import Workspace
from tremor.sources.store import TableStore


def files_by_month(store: TableStore, name: str) -> dict:
    rows = store.read_months(name).select("month", F.col("_metadata.file_path").alias("file")).distinct().collect()
    out = {}
    for r in rows:
        out.setdefault(r["month"], set()).add(r["file"])
    return out


def test_other_sessions_find_the_names(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    stored = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in ("silver_events", "gold_events")}
    added = loads.gold_backfill_enrich(spark, folder, store_root=f"{scratch}/other").count()
    found = {r["name"]: r for r in loads.publish_named_tables(spark, folder, store_root=f"{scratch}/a").collect()}
    assert {n: r["kind"] for n, r in found.items()} == {"silver_events": "table", "gold_events": "table", "gold_live": "view"}
    assert added > 0 and found["gold_events"]["n_rows"] == stored["gold_events"].count() + added == found["gold_live"]["n_rows"]
    assert found["silver_events"]["n_ids"] == stored["silver_events"].select("id").where("id IS NOT NULL").distinct().count()
    assert spark.newSession().table("silver_events").exceptAll(stored["silver_events"]).isEmpty()
    again = {r["name"]: r for r in loads.publish_named_tables(spark, folder).collect()}
    assert again == found

    loads.serve_gold(spark, folder, store_root=f"{scratch}/a")
    rows = found["gold_events"]["n_rows"]
    store, count = TableStore(spark, f"{scratch}/a"), lambda name: spark.newSession().table(name).count()
    store.append("gold_events", store.read("gold_events").limit(3))
    assert count("gold_events") == count("gold_live") == rows + 3
    store.replace("gold_events", store.read("gold_events").limit(5))
    assert count("gold_events") == count("gold_live") == 5
    loads.gold_regeocode(spark, folder, store_root=f"{scratch}/a")  # keeps gold by month from now on
    store.append("gold_events", store.read("gold_events").limit(1))
    assert count("gold_events") == count("gold_live") == 6
    store.replace("gold_events", store.read("gold_events").limit(2))
    assert count("gold_events") == count("gold_live") == 2


def test_temporary_views_do_not_hide_published_tables(spark, data_dir, scratch):
    spark.range(1).createOrReplaceTempView("gold_events")
    try:
        loads.serve_gold(spark, os.path.join(data_dir, "sf0.001"), store_root=scratch)
        gold = spark.read.parquet(os.path.join(data_dir, "sf0.001", "gold_events.parquet"))
        assert spark.table("gold_live").count() == gold.count()
    finally:
        spark.catalog.dropTempView("gold_events")


def test_names_of_others_are_never_taken(spark, scratch):
    spark.sql(f"CREATE TABLE made_up_name USING parquet LOCATION '{scratch}/foreign' AS SELECT 1 AS x")
    store = TableStore(spark, f"{scratch}/lake")
    store.replace("made_up_name", spark.range(3))
    with pytest.raises(ValueError):
        store.publish("made_up_name")
    assert spark.table("made_up_name").columns == ["x"]


def test_month_store_adds_only_to_months_with_new_rows(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    gold = spark.read.parquet(f"{folder}/gold_events.parquet")
    lake = Workspace(spark, folder, scratch)
    lake.adopt("gold_events", by_month=True)
    before = files_by_month(lake.store, "gold_events")
    out = {r["month"]: r for r in loads.monthly_gold_store(spark, folder, store_root=scratch).collect()}
    after = files_by_month(lake.store, "gold_events")
    stored = lake.store.read("gold_events")
    assert gold.exceptAll(stored).isEmpty() and stored.columns == gold.columns
    assert sum(r["n_rows"] for r in out.values()) == stored.count() == gold.count() + sum(r["n_added"] for r in out.values())
    for month, r in out.items():
        own = [x for x in stored.select("id", "country_code", F.date_format("time", "yyyy-MM-01").alias("m")).collect() if x["m"] == (month and str(month))] if r["n_rows"] < 40 else None
        if own is not None:
            assert (r["n_rows"], r["n_ids"], r["n_countries"]) == (len(own), len({x["id"] for x in own} - {None}), len({x["country_code"] for x in own} - {None}))
        assert before.get(month, set()) <= after[month] and (r["n_added"] > 0) == (before.get(month) != after[month])
    assert sum(r["n_added"] for r in loads.monthly_gold_store(spark, folder, store_root=scratch).collect()) == 0


def test_regeocoding_touches_only_its_months(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    lake = Workspace(spark, folder, scratch)
    lake.adopt("gold_events", by_month=True)
    before = files_by_month(lake.store, "gold_events")
    start, end = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc), dt.datetime(2024, 4, 2, tzinfo=dt.timezone.utc)
    new = loads.gold_regeocode(spark, folder, start, end, store_root=scratch)
    after = files_by_month(lake.store, "gold_events")
    assert before.keys() == after.keys()
    assert {m for m in before if before[m] != after[m]} == {dt.date(2024, 3, 1), dt.date(2024, 4, 1)} & before.keys()
    old = spark.read.parquet(f"{folder}/gold_events.parquet")
    rest = [c for c in old.columns if c != "country_code"]
    assert old.select(rest).exceptAll(new.select(rest)).isEmpty() and new.count() == old.count()
    outside = ~((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end))) | F.col("time").isNull()
    assert old.where(outside).exceptAll(new.where(outside)).isEmpty()


def test_one_month_is_read_by_its_partition(spark, data_dir, scratch):
    lake = Workspace(spark, os.path.join(data_dir, "odd"), scratch)
    lake.adopt("gold_events", by_month=True)
    day = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    march = lake.store.read_months("gold_events", day, day)
    assert len(march.inputFiles()) < len(lake.store.read_months("gold_events").inputFiles())
    assert {r[0] for r in march.select("month").distinct().collect()} <= {dt.date(2024, 3, 1)}


def test_months_are_found_again_without_a_catalog(spark, data_dir, scratch):
    """As in another application: the catalog has forgotten the table, the folders are all there is."""
    folder = os.path.join(data_dir, "odd")
    codes = None
    for start in (dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 10)):
        codes = loads.gold_regeocode(spark, folder, start, dt.datetime(2024, 4, 1), store_root=scratch)
    expected = sorted(map(str, codes.collect()))
    store = TableStore(spark, scratch)
    spark.sql(f"DROP TABLE {store._month_table('gold_events')}")
    again = TableStore(spark, scratch)
    assert sorted(map(str, again.read("gold_events").collect())) == expected
    again.append("gold_events", again.read("gold_events").limit(2))
    assert again.read("gold_events").count() == len(expected) + 2
