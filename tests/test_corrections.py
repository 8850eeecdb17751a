"""Withdrawn events and non-earthquakes leave the stored tables, once, and are kept aside."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tremor.operators.drift import json_paths, schema_drift
from tremor.operators.identities import event_identities
from tremor.plans.corrections import remove_non_earthquakes, withdrawn_events
from tremor.plans.workspace import Workspace
from tremor.schemas import GOLD, RAW_FEATURE, SILVER

UTC = dt.timezone.utc
REPLY = "reply_id long, run_id long, kind string, starttime string, endtime string, url string, requested_at timestamp, status int, body string"


def reply(reply_id: int, start: str, end: str, day: int, ids: list | None, status: int = 200) -> tuple:
    """A made-up answer of the feed, requested in February 2024."""
    body = "busy" if ids is None else json.dumps({"type": "FeatureCollection", "features": [{"id": i} for i in ids]})
    return (reply_id, 1, "query", start, end, "", dt.datetime(2024, 2, day, tzinfo=UTC), status, body)


def stored(event: str | None, day: int | None, updated: dt.datetime = dt.datetime(2024, 1, 20, tzinfo=UTC)) -> tuple:
    time = dt.datetime(2024, 1, day, 12, tzinfo=UTC) if day else None
    return (event, 1.0, 2.0, 3.0, "t", None, 5, 1.5, "ml", time, updated)


def test_withdrawn_events_leave_both_layers_once(spark, scratch):
    silver = [
        stored("kept", 3), stored("gone", 3), stored("gone", 3), stored("GONE", 3), stored(None, 3), stored("gone", None),
        stored("uncovered", 9), stored("edited since", 3, dt.datetime(2024, 2, 9, tzinfo=UTC)),
        stored("moved to another window", 3), stored("emptied", 5), stored("back again", 4),
    ]
    answers = [
        reply(1, "2024-01-01", "2024-01-05", 1, ["kept", "gone", "GONE", "back again"]),
        reply(2, "2024-01-03", "2024-01-04", 3, ["kept", "GONE"]),
        reply(3, "2024-01-04", "2024-01-05", 3, []),
        reply(4, "2024-01-04", "2024-01-05", 3, ["back again"]),      # same time as the one before, larger id
        reply(5, "2024-01-20", "2024-01-21", 4, ["moved to another window"]),
        reply(6, "2024-01-05", "2024-01-06", 2, []),
        reply(7, "2024-01-09", "2024-01-10", 5, None),                # no list of features, so no answer
        reply(8, "2024-01-09", "2024-01-10", 5, [], status=500),
    ]
    spark.createDataFrame(silver, SILVER).write.parquet(f"{scratch}/in/silver_events.parquet")
    spark.createDataFrame([(*r, "XX", "Low") for r in silver[:2]], GOLD).write.parquet(f"{scratch}/in/gold_events.parquet")
    spark.createDataFrame(answers, REPLY).write.parquet(f"{scratch}/in/feed_replies.parquet")

    run = lambda: sorted((r["layer"], r["id"], r["reply_id"]) for r in withdrawn_events(spark, f"{scratch}/in", f"{scratch}/store").collect())
    assert run() == [("gold", "gone", 2), ("silver", "emptied", 6), ("silver", "gone", 2), ("silver", "gone", 2)]
    assert run() == []
    lake = Workspace(spark, f"{scratch}/in", f"{scratch}/store")
    left = [(r["id"], r["time"] is None) for r in lake.table("silver_events").collect()]
    assert len(left) == 8 and ("gone", True) in left and ("gone", False) not in left and (None, False) in left
    assert [r["id"] for r in lake.table("gold_events").collect()] == ["kept"]
    assert lake.store.read("withdrawn_events_silver").count() == 3


def test_non_earthquakes_leave_gold_once(spark, scratch):
    rows = [("quake", " Earthquake\n", 1), ("blast", "quarry blast", 2), ("blast", "earthquake", 1), ("relabelled", "explosion", 1),
            ("relabelled", "earthquake", 2), ("untyped", None, 1), ("blank", " \t", 1), (None, "quarry blast", 1), ("tied", "earthquake", 1), ("tied", "sonic boom", 1)]
    raw = spark.createDataFrame(rows, "id string, kind string, updated long")
    raw.select("id", F.struct(F.col("kind").alias("type"), "updated").alias("properties")).write.parquet(f"{scratch}/in/feed_features.parquet")
    gold = [(*stored(i, 3), "XX", "Low") for i in ["quake", "blast", "blast", "relabelled", "untyped", "blank", None, "tied", "never landed"]]
    spark.createDataFrame(gold, GOLD).write.parquet(f"{scratch}/in/gold_events.parquet")
    run = lambda: sorted((r["id"], r["event_type"]) for r in remove_non_earthquakes(spark, f"{scratch}/in", f"{scratch}/store").collect())
    assert run() == [("blast", "quarry blast"), ("blast", "quarry blast"), ("tied", "sonic boom")]
    assert run() == []
    assert Workspace(spark, f"{scratch}/in", f"{scratch}/store").table("gold_events").count() == 6


def test_ids_meet_through_any_number_of_others(spark):
    chain = [(f"n{i:03}", f",n{i + 1:03},") for i in range(60)]
    rows = chain + [("a", ",b,"), ("b", ",c,a,"), (None, ",d,c,"), ("alone", None), ("", ",,"), ("A", ",A,"), (None, None), (" a", ",")]
    raw = spark.createDataFrame(rows, "id string, ids string").select("id", F.struct("ids").alias("properties"))
    gold = spark.createDataFrame([("a",), ("a",), ("d",), ("n007",), ("elsewhere",), (None,)], "id string")
    found = {r["id"]: tuple(r)[1:] for r in event_identities(raw, gold).collect()}
    assert found == {**{f"n{i:03}": ("n000", 61, 1) for i in range(61)}, **{i: ("a", 4, 2) for i in "abcd"},
                     "alone": ("alone", 1, 0), "A": ("A", 1, 0), " a": (" a", 1, 0)}


def test_paths_and_types_of_replies(spark):
    assert json_paths('{"a": {"b": [1, 2.0, 3e1, [true]], "B": null}, "a.b": "x"}') == {
        ("a", "object"), ("a.b", "array"), ("a.b[]", "integer"), ("a.b[]", "fraction"), ("a.b[]", "array"), ("a.b[][]", "boolean"), ("a.B", "null"), ("a.b", "string")}
    assert json_paths("[]") == json_paths("7") == json_paths("no json") == json_paths(None) == json_paths("") == set()
    body = lambda *features: '{"features": [%s]}' % ", ".join(features)
    at = lambda day: dt.datetime(2024, 2, day, tzinfo=UTC)
    log = [(1, 1, "query", "a", "b", "", at(1), 200, body('{"mag": 1}', '{"mag": 1.0}', "{}")), (2, 1, "query", "a", "b", "", at(3), 200, body('{"mag": 2}')),
           (3, 1, "query", "a", "b", "", at(5), 500, body('{"mag": 2}')), (4, 1, "query", "a", "b", "", at(5), 200, body('{"mag": 2}')[:-2]),
           (5, 1, "count", "a", "b", "", at(5), 200, "7"), (6, 1, "query", "a", "b", "", at(5), 200, body())]
    found = schema_drift(spark.createDataFrame(log, REPLY)).withColumn("first_seen", F.dayofmonth("first_seen")).withColumn("last_seen", F.dayofmonth("last_seen"))
    assert sorted(map(tuple, found.collect())) == [("mag", "fraction", 1, 1, 1), ("mag", "integer", 2, 1, 3)]
    assert schema_drift(spark.createDataFrame(log[4:], REPLY)).collect() == []
