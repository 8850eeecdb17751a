"""Physical plans: filters reach the scan, small sides are broadcast, no Cartesian products,
and results do not depend on partitioning."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from tremor.operators import calendar, versions
from tremor.operators.geocode import nearest_place
from tremor.plans import feed, report


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filter_is_pushed_and_columns_pruned(spark, data_dir):
    df = report.country_severity_report(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan_text(df)
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in text
    assert "ReadSchema: struct<id:string,mag:double,time:timestamp,country_code:string,sig_class:string>" in text


def test_calendar_attributes_take_one_scan_and_no_join(spark, data_dir):
    gold = spark.read.parquet(os.path.join(data_dir, "sf0.001", "gold_events.parquet"))
    df = calendar.calendar_join(gold, "time")
    text = plan_text(df)
    assert "Join" not in text and "Exchange" not in text


def test_geocoding_has_no_cartesian_product(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    silver = spark.read.parquet(f"{folder}/silver_events.parquet")
    places = spark.read.parquet(f"{folder}/places.parquet")
    df = nearest_place(silver, places)
    df.collect()
    text = plan_text(df)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_latest_version_combines_before_shuffle(spark, data_dir):
    flat = feed.flatten_features(spark, os.path.join(data_dir, "sf0.001"))
    text = versions.dedupe_by_key(flat)._jdf.queryExecution().executedPlan().toString()
    # Partial aggregation below the exchange, final above it; no window sort.
    assert "Window" not in text and "partial_max" in text


ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),
        st.integers(min_value=0, max_value=3),
        st.sampled_from([None, 1.0, 2.5]),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=15, deadline=None)
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=5))
def test_latest_version_ignores_partitioning(spark, rows, parts):
    import datetime as dt

    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [(i, u, m, base + dt.timedelta(hours=u)) for i, u, m in rows]
    df = spark.createDataFrame(data, "id string, u int, mag double, updated timestamp")
    one = versions.latest_version(df.coalesce(1), columns=["id", "updated", "u", "mag"])
    many = versions.latest_version(df.repartition(parts), columns=["id", "updated", "u", "mag"])
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)
    expect = {}
    for i, u, m in rows:
        if i is None:
            continue
        key = (u, -1 if m is None else m)
        if i not in expect or key > expect[i]:
            expect[i] = key
    got = {r["id"]: (r["u"], -1 if r["mag"] is None else r["mag"]) for r in one.collect()}
    assert got == expect
