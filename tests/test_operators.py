"""Edge cases of the operators, on small rows built here (all values are made up)."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tremor.functions.columns import classify_significance, epoch_ms_to_timestamp, parse_count_body
from tremor.operators import calendar, filters, report, replies
from tremor.operators.geocode import nearest_place
from tremor.operators.versions import dedupe_by_key, version_history
from tremor.schemas import GOLD, RAW_FEATURE, SILVER

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def naive(v):
    return v.astimezone(UTC).replace(tzinfo=None) if v.tzinfo else v


def silver_rows(spark, rows):
    full = [tuple(r) + (None,) * (11 - len(r)) for r in rows]
    return spark.createDataFrame(full, SILVER)


def test_classify_significance_bands(spark):
    df = spark.createDataFrame([(99,), (100,), (499,), (500,), (None,)], "sig bigint")
    got = [r[0] for r in df.select(classify_significance("sig")).collect()]
    assert got == ["Low", "Moderate", "Moderate", "High", "High"]


def test_epoch_ms_is_exact(spark):
    df = spark.createDataFrame([(1704067200123,), (None,)], "ms bigint")
    got = df.select(epoch_ms_to_timestamp("ms").alias("t"), F.unix_millis(epoch_ms_to_timestamp("ms")).alias("back")).collect()
    assert naive(got[0]["t"]) == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    assert got[0]["back"] == 1704067200123
    assert got[1]["t"] is None


def test_count_body_parsing(spark):
    bodies = [(" 412 \n",), ("518\r\n",), ("\t7",), ("12a",), ("",), (None,), ("Bad Gateway",)]
    got = [r[0] for r in spark.createDataFrame(bodies, "b string").select(parse_count_body("b")).collect()]
    assert got == [412, 518, 7, None, None, None, None]


def _raw(spark, features):
    return spark.createDataFrame(features, RAW_FEATURE).withColumn("source_file", F.lit("f1"))


def test_whole_number_magnitude_in_reply_is_double(spark):
    body = '{"type":"FeatureCollection","features":[{"id":"x","geometry":{"coordinates":[1,2,3]},"properties":{"mag":5,"time":0,"updated":0}}]}'
    log = spark.createDataFrame(
        [(1, 1, "query", "2024-01-01", "2024-01-02", "u", ts(2024, 1, 2), 200, body)],
        "reply_id long, run_id long, kind string, starttime string, endtime string, url string, requested_at timestamp, status int, body string",
    )
    row = replies.feed_unwrap(log).collect()[0]
    assert row["mag"] == 5.0 and isinstance(row["mag"], float) and row["position"] == 0


def test_lookback_is_strict(spark):
    df = silver_rows(spark, [("a", None, None, None, "t", None, None, None, None, ts(2024, 1, 1), ts(2024, 1, 1)),
                             ("b", None, None, None, "t", None, None, None, None, ts(2024, 1, 1, 0, 0, 0, 1000), ts(2024, 1, 1))])
    got = [r["id"] for r in filters.filter_lookback(df, dt.date(2024, 1, 8)).collect()]
    assert got == ["b"]


def test_time_range_start_is_inclusive(spark):
    df = silver_rows(spark, [("a", None, None, None, "t", None, None, None, None, ts(2023, 1, 1), ts(2023, 1, 1)),
                             ("b", None, None, None, "t", None, None, None, None, ts(2022, 12, 31, 23, 59, 59), ts(2023, 1, 1)),
                             ("c", None, None, None, "t", None, None, None, None, None, ts(2023, 1, 1))])
    assert [r["id"] for r in filters.filter_time_range(df).collect()] == ["a"]


def test_dedupe_keeps_latest_then_greatest(spark):
    df = silver_rows(
        spark,
        [
            ("x", 1.0, 1.0, 1.0, "old", None, 10, 1.0, "ml", ts(2024, 1, 1), ts(2024, 1, 1)),
            ("x", 1.0, 1.0, 1.0, "new", None, 20, 2.0, "ml", ts(2024, 1, 1), ts(2024, 1, 2)),
            ("y", None, 1.0, 1.0, "a", None, 1, 1.0, "ml", ts(2024, 1, 1), ts(2024, 1, 1)),
            ("y", 5.0, 1.0, 1.0, "b", None, 1, 1.0, "ml", ts(2024, 1, 1), ts(2024, 1, 1)),
            (None, 1.0, 1.0, 1.0, "n", None, 1, 1.0, "ml", ts(2024, 1, 1), ts(2024, 1, 9)),
        ],
    )
    got = {r["id"]: r["title"] for r in dedupe_by_key(df).collect()}
    assert got == {"x": "new", "y": "b"}


def test_version_intervals(spark):
    df = silver_rows(spark, [("x", 1.0, 1.0, 1.0, "a", None, 1, 1.0, "ml", ts(2024, 1, 1), ts(2024, 1, 1)),
                             ("x", 1.0, 1.0, 1.0, "b", None, 1, 1.0, "ml", ts(2024, 1, 1), ts(2024, 1, 3)),
                             ("x", 1.0, 1.0, 1.0, "c", None, 1, 1.0, "ml", ts(2024, 1, 1), ts(2024, 1, 3))])
    rows = sorted(version_history(df).collect(), key=lambda r: r["valid_from"])
    assert [r["title"] for r in rows] == ["a", "c"]
    assert rows[0]["valid_to"] == rows[1]["valid_from"] and rows[1]["is_current"] and not rows[0]["is_current"]


PLACES = "place_id long, lat double, lon double, cc string"


@pytest.mark.parametrize("block_places", [100, 2])
def test_nearest_ties_nulls_and_antimeridian(spark, block_places):
    places = spark.createDataFrame(
        [(2, 0.0, 1.0, "BB"), (1, 0.0, -1.0, "AA"), (3, 0.0, -179.9, "WW"), (4, 0.0, 170.0, "EE"), (5, None, 3.0, "NN"), (6, float("nan"), 0.0, "XX")], PLACES
    )
    points = spark.createDataFrame(
        [(0.0, 0.0), (0.0, 179.9), (None, 1.0), (float("nan"), 1.0)], "latitude double, longitude double"
    )
    planar = {(r["latitude"], r["longitude"]): r["country_code"] for r in nearest_place(points, places, block_places=block_places).collect()}
    assert planar == {(0.0, 0.0): "AA", (0.0, 179.9): "EE"}
    sphere = {(r["latitude"], r["longitude"]): r["country_code"] for r in nearest_place(points, places, "great_circle", block_places=block_places).collect()}
    assert sphere[(0.0, 179.9)] == "WW" and sphere[(0.0, 0.0)] == "AA"


def test_nearest_with_empty_gazetteer(spark):
    places = spark.createDataFrame([], PLACES)
    points = spark.createDataFrame([(1.0, 2.0)], "latitude double, longitude double")
    rows = nearest_place(points, places).collect()
    assert len(rows) == 1 and rows[0]["place_id"] is None and rows[0]["country_code"] is None


def test_nearest_places_equal_brute_force(spark):
    import random

    rnd = random.Random(7)
    # Made-up gazetteer: dense clusters plus scattered places, some on the antimeridian.
    pl = []
    for i in range(400):
        if i % 3 == 0:
            lat, lon = rnd.uniform(-89, 89), rnd.uniform(-180, 180)
        else:
            c = [(35.0, 139.0), (-33.0, 151.0), (0.0, 179.95)][i % 3 - 1 if i % 3 else 0]
            lat, lon = c[0] + rnd.gauss(0, 0.3), max(-180.0, min(180.0, c[1] + rnd.gauss(0, 0.3)))
        pl.append((i + 1, round(lat, 3), round(lon, 3), f"C{i % 17}"))
    pl.append((1000, pl[5][1], pl[5][2], "DUP"))
    pts = [(round(rnd.uniform(-90, 90), 2), round(rnd.uniform(-180, 180), 2)) for _ in range(600)]
    pts += [(p[1], p[2]) for p in pl[:30]]
    places = spark.createDataFrame(pl, PLACES)
    points = spark.createDataFrame(pts, "latitude double, longitude double")
    for metric in ("planar", "great_circle"):
        expect = {}
        for la, lo in set(pts):
            best = None
            for pid, plat, plon, cc in sorted(pl):
                if metric == "planar":
                    d = (la - plat) * (la - plat) + (lo - plon) * (lo - plon)
                else:
                    h = math.sin(math.radians(plat - la) / 2) ** 2 + math.cos(math.radians(la)) * math.cos(
                        math.radians(plat)
                    ) * math.sin(math.radians(plon - lo) / 2) ** 2
                    d = 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))
                if best is None or d < best[0] - (1e-9 if metric != "planar" else 0):
                    best = (d, pid)
            expect[(la, lo)] = best[1]
        for block_places in (1000, 20):
            got = {(r["latitude"], r["longitude"]): r["place_id"] for r in nearest_place(points, places, metric, block_places=block_places).collect()}
            assert got == expect, (metric, block_places)


def test_large_gazetteer_equals_a_full_scan():
    """Made-up places, mostly in one corner, so that ocean points lie far from all of them."""
    from tremor.operators.geocode import distances, nearest_indices

    rng = np.random.default_rng(5)
    g = {"lat": np.append(rng.normal(40, 2, 12_000), rng.uniform(-80, 80, 50)), "lon": np.append(rng.normal(20, 3, 12_000), rng.uniform(-170, 170, 50))}
    lat, lon = np.append(rng.normal(41, 2, 600), rng.uniform(-90, 90, 300)), np.append(rng.normal(21, 2, 600), rng.uniform(-180, 180, 300))
    for metric in ("planar", "great_circle"):
        full = distances(lat[:, None], lon[:, None], g["lat"], g["lon"], metric)
        idx, dist = nearest_indices(lat, lon, g, metric)
        assert (idx == full.argmin(1)).all() and (dist == full.min(1)).all()


def test_calendar_joins_on_utc_date_and_keeps_null_times(spark):
    gold = spark.createDataFrame(
        [("a",) + (None,) * 8 + (ts(2023, 12, 31, 23, 59, 59, 999000), ts(2024, 1, 1), None, "Low"),
         ("b",) + (None,) * 8 + (None, ts(2024, 1, 1), None, "Low")],
        GOLD,
    )
    rows = {r["id"]: r for r in calendar.calendar_join(gold, "time").collect()}
    assert (rows["a"]["Year"], rows["a"]["MonthNo"], rows["a"]["Day"], rows["a"]["Quarter"], rows["a"]["Month"]) == (
        2023, 12, 31, "Qtr 4", "December")
    assert rows["b"]["Year"] is None
    assert calendar.calendar_dimension(gold, "time").count() == 365
    two_years = spark.createDataFrame([(ts(2023, 5, 1),), (ts(2024, 2, 1),)], "time timestamp")
    assert calendar.calendar_dimension(two_years, "time").count() == 731
    assert calendar.calendar_dimension(two_years.limit(0), "time").count() == 0


def test_rollup_levels_add_up(spark, data_dir):
    gold = spark.read.parquet(f"{data_dir}/odd/gold_events.parquet")
    r = calendar.calendar_rollup(gold, "time").toPandas()
    total = r[r.level == 0].number_of_eq.sum()
    assert total == gold.filter(F.col("id").isNotNull()).count()
    years = r[r.level == 1].number_of_eq.sum()
    assert years == gold.filter(F.col("id").isNotNull() & F.col("time").isNotNull()).count()
    for lvl in (2, 3, 4):
        assert r[r.level == lvl].number_of_eq.sum() == years


def test_kpi_of_empty_input(spark):
    empty = spark.createDataFrame([], GOLD)
    row = report.kpi_summary(empty).collect()[0]
    assert row["total_eq"] == 0 and row["strongest_eq"] is None


def test_card_total_equals_map_counts(spark, data_dir):
    gold = spark.read.parquet(f"{data_dir}/odd/gold_events.parquet")
    card = report.kpi_summary(filters.filter_time_range(gold)).collect()[0]["total_eq"]
    mapped = report.country_severity_summary(filters.filter_time_range(gold)).agg(F.sum("number_of_eq")).collect()[0][0]
    assert card == mapped


LOG = "reply_id long, run_id long, kind string, starttime string, endtime string, url string, requested_at timestamp, status int, body string"


def test_latest_successful_reply_and_failures(spark):
    fc = lambda ids: '{"type":"FeatureCollection","metadata":{},"features":[' + ",".join('{"id":"%s"}' % i for i in ids) + "]}"
    log = spark.createDataFrame(
        [
            (1, 1, "query", "2024-01-01", "2024-01-02", "u1", ts(2024, 1, 1), 503, "busy"),
            (2, 1, "query", "2024-01-01", "2024-01-02", "u1", ts(2024, 1, 2), 200, fc(["a", "b"])),
            (3, 2, "query", "2024-01-01", "2024-01-02", "u1", ts(2024, 1, 3), 200, '{"features": [{"id": "c"'),
            (4, 2, "query", "2024-01-02", "2024-01-03", "u2", ts(2024, 1, 3), 429, None),
            (5, 3, "query", "2024-01-03", "2024-01-04", "u3", ts(2024, 1, 4), 200, fc([])),
            (6, 3, "count", "2024-01-03", "2024-01-04", "u4", ts(2024, 1, 4), 200, " 412 \n"),
        ],
        LOG,
    )
    rows = replies.land_rows(log).collect()
    assert sorted((r["window_start"], r["position"], r["id"]) for r in rows) == [("2024-01-01", 0, "a"), ("2024-01-01", 1, "b")]
    failed = {(r["window_start"], r["last_status"]) for r in replies.failed_query_windows(log).collect()}
    assert failed == {("2024-01-02", 429)}
    assert [r["reply_id"] for r in replies.unparseable_replies(log).collect()] == [3]
    probes = replies.count_probes(log).collect()
    assert [(r["n"], r["ok"]) for r in probes] == [(412, True)]


def test_sig_magnitude_fit_recovers_a_line_and_handles_degenerate_input(spark):
    rows = [(float(m), 10 + 3 * m * m) for m in (1.0, 2.0, 3.0, 4.5)]
    df = spark.createDataFrame(rows, "mag double, sig double")
    r = report.sig_magnitude_fit(df).collect()[0]
    assert math.isclose(r["a"], 10.0, abs_tol=1e-9) and math.isclose(r["b"], 3.0, rel_tol=1e-12)
    assert math.isclose(r["r2"], 1.0, rel_tol=1e-12) and r["n"] == 4
    flat = report.sig_magnitude_fit(spark.createDataFrame([(2.0, 5.0), (2.0, 7.0)], "mag double, sig double")).collect()[0]
    assert flat["b"] is None and flat["n"] == 2
    one = report.sig_magnitude_fit(spark.createDataFrame([(2.0, 5.0)], "mag double, sig double")).collect()[0]
    assert one["a"] is None and one["n"] == 1


def test_approximate_aggregates_within_their_bounds(spark, data_dir):
    gold = spark.read.parquet(f"{data_dir}/sf0.01/gold_events.parquet")
    exact = {r[0]: r[1] for r in gold.groupBy("country_code").agg(F.countDistinct("id")).collect()}
    for r in report.approx_distinct_by_country(gold).collect():
        e = exact[r["country_code"]]
        assert (e == 0 and r["approx_ids"] == 0) or abs(r["approx_ids"] - e) <= 0.05 * e
    mags = {}
    for r in gold.filter(F.col("mag").isNotNull()).select("sig_class", "mag").collect():
        mags.setdefault(r[0], []).append(r[1])
    for r in report.approx_magnitude_quantiles(gold).collect():
        values = sorted(mags[r["sig_class"]])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(v < r[col] for v in values)
            hi = sum(v <= r[col] for v in values)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_ingest_lag_counts_and_bounds(spark, data_dir):
    from tremor.operators.audit import ingest_lag

    raw = spark.read.parquet(f"{data_dir}/sf0.01/feed_features.parquet")
    per_id = {}
    for r in raw.filter("id is not null and properties.time is not null and properties.updated is not null").select(
        "id", "properties.time", "properties.updated", "properties.net"
    ).collect():
        t, u, net = per_id.get(r["id"], (r["time"], r["updated"], r["net"]))
        per_id[r["id"]] = (min(t, r["time"]), min(u, r["updated"]), max(filter(None, [net, r["net"]]), default=None))
    by_net = {}
    for t, u, net in per_id.values():
        by_net.setdefault(net, []).append((u - t) / 3_600_000.0)
    for r in ingest_lag(raw).collect():
        lags = sorted(by_net[r["net"]])
        n = len(lags)
        assert r["n_ids"] == n
        assert math.isclose(r["share_late"], sum(x > 168 for x in lags) / n)
        lo = sum(x < r["p90_hours"] for x in lags)
        hi = sum(x <= r["p90_hours"] for x in lags)
        assert lo - 0.01 * n <= 0.9 * n <= hi + 0.01 * n


def test_magnitude_frequency_counts_from_the_fullest_bin(spark):
    from tremor.operators.report import magnitude_frequency
    from tremor.schemas import GOLD

    def event(i, mag, cc, day=1):
        return {"id": i, "mag": mag, "country_code": cc, "updated": dt.datetime(2024, 1, day), "title": "t", "sig_class": "Low"}

    # Made-up events: "a" was revised from 1.0 to 2.0, and "e" has no usable magnitude.
    rows = [event("a", 1.0, "AA"), event("a", 2.0, "AA", 2), event("a", 2.0, "AA", 2), event("b", 2.0, "AA"), event("c", 3.5, "AA"),
            event("d", 1.5, "AA"), event("e", float("nan"), "AA"), event(None, 9.0, "AA"), event("f", 4.0, None)]
    rows = [{f.name: r.get(f.name) for f in GOLD.fields} for r in rows]
    got = {r["country_code"]: r for r in magnitude_frequency(spark.createDataFrame(rows, GOLD)).collect()}
    assert (got["AA"]["mc"], got["AA"]["n"]) == (2.0, 3)
    b = math.log10(math.e) / 0.5
    assert got["AA"]["b_value"] == pytest.approx(b) and got["AA"]["a_value"] == pytest.approx(math.log10(3) + 2 * b)
    assert tuple(got[None]) == (None, 4.0, 1, None, None)
