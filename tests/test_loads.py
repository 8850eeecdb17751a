"""Loading jobs write what they return, reruns add nothing, and streams resume."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tremor.plans import loads
from tremor.plans.workspace import Workspace
from tremor.sources.store import TableStore
from tremor.streaming import jobs as streaming

UTC = dt.timezone.utc
LOG = "reply_id long, run_id long, kind string, starttime string, endtime string, url string, requested_at timestamp, status int, body string"


def _fc(ids):
    # A made-up FeatureCollection body holding the given event ids.
    return '{"type":"FeatureCollection","features":[' + ",".join('{"id":"%s","properties":{"mag":1}}' % i for i in ids) + "]}"


def test_store_versions_and_appends(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    assert not store.exists("t")
    store.append("t", spark.range(3))
    store.append("t", spark.range(2))
    assert store.read("t").count() == 5
    first = store.location("t")
    store.replace("t", store.read("t").filter("id > 0"))
    assert store.location("t") != first and store.read("t").count() == 3
    assert spark.read.parquet(first).count() == 5


def test_silver_merges_are_rerun_safe(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    store_root = f"{scratch}/lake"
    once = loads.silver_backfill_merge(spark, folder, store_root=store_root).count()
    twice = loads.silver_backfill_merge(spark, folder, store_root=store_root).count()
    assert once == twice
    stored = spark.read.parquet(f"{folder}/silver_events.parquet")
    assert once >= stored.count()
    quarantine = TableStore(spark, store_root).read(loads.SILVER_QUARANTINE)
    assert quarantine.filter(F.col("id").isNotNull()).count() == 0


def test_gold_enrichment_appends_each_new_id_once(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    store_root = f"{scratch}/lake"
    appended = loads.gold_backfill_enrich(spark, folder, store_root=store_root)
    ids = [r["id"] for r in appended.collect()]
    assert len(ids) == len(set(ids))
    again = loads.gold_backfill_enrich(spark, folder, store_root=store_root)
    assert again.count() == 0


def test_daily_load_lands_merges_and_enriches(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    store_root = f"{scratch}/lake"
    appended = loads.daily_load(spark, folder, store_root=store_root)
    rows = appended.collect()
    assert len({r["id"] for r in rows}) == len(rows)
    store = TableStore(spark, store_root)
    assert store.exists("silver_events_added") and store.exists("gold_events_added")
    assert not store.exists("silver_events") and not store.exists("gold_events")  # stored rows are not copied
    gold = Workspace(spark, folder, store_root).table("gold_events")
    assert gold.count() == spark.read.parquet(f"{folder}/gold_events.parquet").count() + len(rows)
    assert loads.daily_load(spark, folder, store_root=store_root).count() == 0


def test_serve_gold_snapshot_and_live_view(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    snap = loads.serve_gold(spark, folder, store_root=f"{scratch}/lake")
    gold = spark.read.parquet(f"{folder}/gold_events.parquet")
    assert snap.count() == gold.count() == spark.table(loads.GOLD_LIVE_VIEW).count()
    assert [f.name for f in snap.schema.fields][-1] == "sig_class"
    store = TableStore(spark, f"{scratch}/lake")
    store.append("gold_events", gold.limit(3))
    assert spark.table(loads.GOLD_LIVE_VIEW).count() == gold.count() + 3
    assert snap.count() == gold.count()
    loads.gold_regeocode(spark, folder, store_root=f"{scratch}/lake")
    assert spark.table(loads.GOLD_LIVE_VIEW).count() == gold.count() + 3


def test_incremental_ingest_resumes_without_reloading(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    folder = f"{scratch}/tables"
    features = spark.read.parquet(f"{src}/feed_features.parquet")
    files = [r[0] for r in features.select("source_file").distinct().orderBy("source_file").collect()]
    half = files[: len(files) // 2]
    for name in ("silver_events", "landed_files"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    features.filter(F.col("source_file").isin(half)).write.parquet(f"{folder}/feed_features.parquet")
    store_root = f"{scratch}/lake"
    first = streaming.incremental_ingest(spark, folder, store_root=store_root).count()
    features.filter(~F.col("source_file").isin(half)).write.mode("append").parquet(f"{folder}/feed_features.parquet")
    second = streaming.incremental_ingest(spark, folder, store_root=store_root).count()
    # A fresh run over all files at once gives the same table as the two increments.
    whole = streaming.incremental_ingest(spark, folder, store_root=f"{scratch}/lake2").count()
    assert first <= second == whole
    again = streaming.incremental_ingest(spark, folder, store_root=store_root).count()
    assert again == second


def test_daily_load_without_a_good_reply_records_failure(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    store_root = f"{scratch}/lake"
    # No reply exists for this run date: the window is recorded as failed, silver gains nothing.
    appended = loads.daily_load(spark, folder, as_of="2021-03-04", store_root=store_root)
    store = TableStore(spark, store_root)
    silver_before = spark.read.parquet(f"{folder}/silver_events.parquet").count()
    assert Workspace(spark, folder, store_root).table("silver_events").count() == silver_before
    failed = [(r["window_start"], r["window_end"]) for r in store.read(loads.FAILED_WINDOWS).collect()]
    assert failed == [("2021-03-03", "2021-03-04")]
    ids = [r["id"] for r in appended.collect()]
    assert len(ids) == len(set(ids))


def test_backfill_load_merges_everything_once(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    store_root = f"{scratch}/lake"
    appended = loads.backfill_load(spark, folder, store_root=store_root)
    store = TableStore(spark, store_root)
    gold_ids = {r["id"] for r in Workspace(spark, folder, store_root).table("gold_events").select("id").distinct().collect()}
    silver_ids = {r["id"] for r in Workspace(spark, folder, store_root).table("silver_events").select("id").distinct().collect()} - {None}
    assert silver_ids <= gold_ids
    plan = store.read("backfill_plan").orderBy("window_start").collect()
    for a, b in zip(plan, plan[1:]):
        assert a["window_end"] == b["window_start"]
    assert appended.count() == len({r["id"] for r in appended.collect()})
    assert loads.backfill_load(spark, folder, store_root=store_root).count() == 0


def test_stream_gold_enrich_restart_appends_nothing_twice(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    store_root = f"{scratch}/lake"
    first = {r["id"] for r in streaming.stream_gold_enrich(spark, folder, store_root=store_root).collect()}
    gold_rows = TableStore(spark, store_root).read("gold_events").count()
    second = {r["id"] for r in streaming.stream_gold_enrich(spark, folder, store_root=store_root).collect()}
    assert first == second
    assert TableStore(spark, store_root).read("gold_events").count() == gold_rows


def test_stream_report_equals_batch_report(spark, data_dir, scratch):
    from tremor.plans import report

    folder = os.path.join(data_dir, "odd")
    live = streaming.stream_country_severity(spark, folder, store_root=f"{scratch}/lake")
    batch = report.country_severity_report(spark, folder)
    assert sorted(map(tuple, live.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_incremental_ingest_from_a_landing_folder(spark, data_dir, scratch):
    import json
    import time

    src = os.path.join(data_dir, "sf0.001")
    folder = f"{scratch}/tables"
    spark.read.parquet(f"{src}/silver_events.parquet").write.parquet(f"{folder}/silver_events.parquet")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    t = 1704067200000

    def feature(i, mag, updated):
        return {"id": f"zz{i}", "geometry": {"coordinates": [10.0 + i, 20.0, 5.0]},
                "properties": {"mag": mag, "time": t, "updated": updated, "title": f"made-up {i}"}}

    def land(name, features):
        with open(os.path.join(landing, name), "w") as fh:
            json.dump(features, fh)
        time.sleep(1.1)

    # Made-up landed files: a revision of zz1 lands later and must not replace the first.
    land("2024-01-01_earthquake_data.json", [feature(1, 1.0, t), feature(2, 2.0, t)])
    land("2024-01-02_earthquake_data.json", [])
    store_root = f"{scratch}/lake"
    first = streaming.incremental_ingest(spark, folder, store_root=store_root, landing_folder=landing)
    land("2024-01-03_earthquake_data.json", [feature(1, 9.0, t + 1000), feature(3, 3.0, t), {"id": None, "properties": {}}])
    second = streaming.incremental_ingest(spark, folder, store_root=store_root, landing_folder=landing)
    base = spark.read.parquet(f"{folder}/silver_events.parquet").count()
    mags = {r["id"]: r["mag"] for r in second.filter(F.col("id").startswith("zz")).collect()}
    assert first.count() == base + 2 and second.count() == base + 3
    assert mags == {"zz1": 1.0, "zz2": 2.0, "zz3": 3.0}


def test_backfill_boundary_without_stored_events(spark, data_dir, scratch):
    import datetime as dt2

    from tremor.plans import feed

    as_of = dt2.date(2026, 12, 4)
    missing = f"{scratch}/missing"
    os.makedirs(missing)
    assert feed.backfill_boundary(spark, missing, as_of=as_of).first()["boundary"] == as_of
    empty = f"{scratch}/empty"
    spark.read.parquet(f"{data_dir}/sf0.001/silver_events.parquet").limit(0).write.parquet(f"{empty}/silver_events.parquet")
    assert feed.backfill_boundary(spark, empty, as_of=as_of).first()["boundary"] == as_of
    stored = feed.backfill_boundary(spark, os.path.join(data_dir, "sf0.001"), as_of=as_of).first()["boundary"]
    assert stored < as_of


def test_stream_landing_tracks_failures_across_batches(spark, scratch):
    t = lambda d: dt.datetime(2024, 1, d, tzinfo=UTC)
    folder = f"{scratch}/tables"
    first = spark.createDataFrame([(1, 1, "query", "2024-01-01", "2024-01-02", "u", t(2), 503, "busy"),
                                   (2, 1, "query", "2024-01-02", "2024-01-03", "u", t(2), 500, None)], LOG)
    second = spark.createDataFrame([(3, 2, "query", "2024-01-01", "2024-01-02", "u", t(3), 200, _fc(["a"]))], LOG)
    first.coalesce(1).write.parquet(f"{folder}/feed_replies.parquet")
    second.coalesce(1).write.mode("append").parquet(f"{folder}/feed_replies.parquet")
    store_root = f"{scratch}/lake"
    landed = streaming.stream_reply_landing(spark, folder, store_root=store_root, max_files_per_trigger=1)
    assert [r["id"] for r in landed.collect()] == ["a"]
    failed = [(r["window_start"], r["last_status"]) for r in TableStore(spark, store_root).read(loads.FAILED_WINDOWS).collect()]
    assert failed == [("2024-01-02", 500)]


def test_compaction_keeps_rows_and_reduces_files(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    for i in range(5):
        store.append("t", spark.range(i * 10, i * 10 + 10).repartition(3))
    before = sorted(r[0] for r in store.read("t").collect())
    files = store.file_count("t")
    old = store.location("t")
    store.compact("t")
    assert sorted(r[0] for r in store.read("t").collect()) == before
    assert store.file_count("t") < files and store.location("t") != old
    assert spark.read.parquet(old).count() == len(before)


def test_text_after_the_reply_object_is_a_failure(spark):
    from tremor.operators.replies import features_array

    bodies = spark.createDataFrame([('{"features": [{"id": "a"}]}',), ('{"features": []} junk',), ('{"features": []}, {}',), ("busy",), (None,)], "body string")
    assert [r[0] if r[0] is None else len(r[0]) for r in bodies.select(features_array("body")).collect()] == [1, None, None, None, None]


def test_streams_do_not_depend_on_batches(spark, data_dir, scratch):
    """Made-up split of one landed file over two part files, the later part with the newer revision."""
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "feed_features.parquet"))
    row = raw.filter("id IS NOT NULL AND properties.mag IS NOT NULL").limit(1).withColumn("id", F.lit("made-up"))
    newer = row.withColumn("properties", F.col("properties").withField("mag", F.lit(9.9)).withField("updated", F.col("properties.updated") + 1))
    tables = f"{scratch}/tables"
    for name in ("silver_events", "gold_events", "places", "landed_files"):
        spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet")).write.parquet(f"{tables}/{name}.parquet")
    for part in (row, newer):
        part.coalesce(1).write.mode("append").parquet(f"{tables}/feed_features.parquet")
    for files in (1, None):
        silver = streaming.incremental_ingest(spark, tables, store_root=f"{scratch}/{files}", max_files_per_trigger=files)
        assert [r["mag"] for r in silver.filter("id = 'made-up'").collect()] == [9.9]

    lake = f"{scratch}/gold"
    for mag, day in ((1.0, 1), (9.0, 2)):
        event = silver.filter("id = 'made-up'").withColumn("mag", F.lit(mag)).withColumn("updated", F.lit(dt.datetime(2026, 1, day, tzinfo=UTC)))
        event.coalesce(1).write.mode("append").parquet(f"{tables}/silver_events.parquet")
        out = streaming.stream_gold_enrich(spark, tables, store_root=lake)
        stored = TableStore(spark, lake).read("gold_events").filter("id = 'made-up'").collect()
        assert [r["mag"] for r in stored] == [mag] == [r["mag"] for r in out.filter("id = 'made-up'").collect()]


def test_live_view_follows_appends_and_rewrites(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    loads.serve_gold(spark, folder, store_root=f"{scratch}/a")
    store = TableStore(spark, f"{scratch}/a")
    before = spark.table("gold_live").count()
    store.compact("gold_events")
    store.append("gold_events", store.read("gold_events").limit(3))
    assert spark.table("gold_live").count() == before + 3
    other = TableStore(spark, f"{scratch}/b")
    other.replace("gold_events", store.read("gold_events").limit(1))
    assert spark.table("gold_live").count() == before + 3


def test_quarantine_does_not_grow_on_reruns(spark, data_dir, scratch):
    counts = set()
    for _ in range(2):
        loads.silver_backfill_merge(spark, os.path.join(data_dir, "odd"), store_root=scratch)
        counts.add(TableStore(spark, scratch).read(loads.SILVER_QUARANTINE).count())
    assert len(counts) == 1 and counts != {0}


def test_gold_refresh_takes_newer_revisions_once(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    before = spark.read.parquet(f"{folder}/gold_events.parquet")
    landed = spark.read.parquet(f"{folder}/feed_features.parquet").groupBy("id").agg(F.timestamp_millis(F.max("properties.updated")).alias("newest"))
    first = loads.gold_refresh_revisions(spark, folder, store_root=scratch)
    known = before.filter("id IS NOT NULL")
    assert first.filter("id IS NOT NULL").count() == known.select("id").distinct().count()
    assert first.filter("id IS NULL").count() == before.filter("id IS NULL").count()
    assert first.join(landed, "id").filter("updated < newest").count() == 0
    unchanged = known.join(landed, "id", "left").filter("newest IS NULL OR newest <= updated").select(*before.columns)
    assert first.join(unchanged.distinct(), before.columns, "left_semi").count() > 0
    again = loads.gold_refresh_revisions(spark, folder, store_root=scratch)
    assert again.exceptAll(first).isEmpty() and first.exceptAll(again).isEmpty()


def test_country_code_function_is_callable_from_sql(spark, data_dir):
    from tremor.plans import feed

    folder = os.path.join(data_dir, "sf0.001")
    out = feed.country_code_function(spark, folder)
    assert out.count() == spark.read.parquet(f"{folder}/feed_features.parquet").count()
    codes = {(r["latitude"], r["longitude"]): r["country_code"] for r in feed.nearest_place(
        spark, folder).collect()}
    for r in out.select("latitude", "longitude", "country_code").distinct().collect():
        if (r["latitude"], r["longitude"]) in codes:
            assert r["country_code"] == codes[r["latitude"], r["longitude"]]
    assert spark.sql("SELECT country_code(CAST(NULL AS DOUBLE), 1.0D)").first()[0] is None


def test_few_fetched_replies_share_a_file(spark, scratch):
    """Replies can run to megabytes each, and a file's rows are read by batches."""
    from pyspark.sql import functions as F

    from tremor.plans.loads import FETCH_LOG, fetch_into_log
    from tremor.plans.workspace import Workspace

    class Feed:
        """Answers all requests with the same made-up, empty reply."""

        def fetch(self, requests):
            return requests.select("*", F.lit(200).alias("status"), F.lit('{"features":[]}').alias("body"))

    lake = Workspace(spark, None, f"{scratch}/store")
    asked = spark.range(20).coalesce(1).select(F.lit("query").alias("kind"), F.lit("a").alias("starttime"), F.lit("b").alias("endtime"), F.col("id").cast("string").alias("url"))
    for rows in (fetch_into_log(lake, asked, Feed(), 0), lake.store.read(FETCH_LOG)):
        sizes = [r[1] for r in rows.groupBy(F.input_file_name()).count().collect()]
        assert sum(sizes) == 20 and max(sizes) <= 8
