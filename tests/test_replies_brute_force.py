"""Reply handling equals a plain-Python reading of the request log."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tremor.plans import feed, loads
from tremor.streaming import jobs as streaming

EPOCH = dt.datetime(1970, 1, 1)


def _log(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/feed_replies.parquet").collect()]


def _features(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("features"), list):
        return None
    return doc["features"]


def expected_landing(rows):
    best = {}
    for r in rows:
        if r["kind"] != "query" or r["status"] != 200:
            continue
        feats = _features(r["body"])
        if feats is None:
            continue
        key = (r["starttime"], r["endtime"])
        order = (r["requested_at"], r["reply_id"])
        if key not in best or order > best[key][0]:
            best[key] = (order, r["reply_id"], feats)
    out = {}
    for (start, end), (_, reply_id, feats) in best.items():
        for pos, f in enumerate(feats):
            fid = f.get("id") if isinstance(f, dict) else None
            out[(start, end, pos)] = (reply_id, fid, f)
    return out


def _check_landing(df, rows):
    got = {(r["window_start"], r["window_end"], r["position"]): r for r in df.collect()}
    expect = expected_landing(rows)
    assert set(got) == set(expect)
    for key, (reply_id, fid, feature) in expect.items():
        row = got[key]
        assert row["reply_id"] == reply_id and row["id"] == fid
        assert json.loads(row["feature"]) == feature


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_bronze_landing_matches_log(spark, data_dir, scratch, table_set):
    folder = os.path.join(data_dir, table_set)
    _check_landing(loads.bronze_land_replies(spark, folder, store_root=f"{scratch}/lake"), _log(spark, folder))


def test_stream_landing_matches_log(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    _check_landing(streaming.stream_reply_landing(spark, folder, store_root=f"{scratch}/lake"), _log(spark, folder))


def test_unwrap_matches_log(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = _log(spark, folder)
    expect = {}
    for r in rows:
        if r["kind"] != "query" or r["status"] != 200:
            continue
        feats = _features(r["body"]) or []
        for pos, f in enumerate(feats):
            props = f.get("properties") or {}
            coords = (f.get("geometry") or {}).get("coordinates") or []
            ms = props.get("time")
            expect[(r["reply_id"], pos)] = (
                f.get("id"),
                coords[1] if len(coords) > 1 else None,
                None if props.get("mag") is None else float(props["mag"]),
                None if ms is None else EPOCH + dt.timedelta(milliseconds=ms),
            )
    got = {}
    for r in feed.feed_unwrap(spark, folder).collect():
        t = r["time"]
        if t is not None and t.tzinfo is not None:
            t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        got[(r["reply_id"], r["position"])] = (r["id"], r["latitude"], r["mag"], t)
    assert got == expect


def expected_manifest(files):
    suffix = "_earthquake_data.json"
    by_folder = {}
    for path, name in files:
        by_folder.setdefault(path[: len(path) - len(name)], []).append((path, name))
    out = {}
    for folder, entries in by_folder.items():
        taken = {name for _, name in entries if ":" not in name}
        for path, name in sorted((e for e in entries if ":" in e[1]), key=lambda e: e[1].encode()):
            stamp = name[: -len(suffix)] if name.endswith(suffix) else name
            day = stamp[:10]
            hhmmss = "".join(ch for ch in stamp[11:19] if ch.isdigit()) or "000000"
            base = f"{day}_{hhmmss}"
            candidate, n = f"{base}{suffix}", 0
            while candidate in taken:
                n += 1
                candidate = f"{base}_{n}{suffix}"
            taken.add(candidate)
            out[path] = (name, day, hhmmss, candidate)
        for path, name in entries:
            if ":" not in name:
                out[path] = (name, None, None, name)
    return out


@pytest.mark.parametrize("table_set", ["sf0.01", "sf0.1", "odd"])
def test_manifest_matches_plain_python(spark, data_dir, table_set):
    folder = os.path.join(data_dir, table_set)
    files = [(r["path"], r["name"]) for r in spark.read.parquet(f"{folder}/landed_files.parquet").collect()]
    got = {r["path"]: (r["name"], r["day"], r["hhmmss"], r["canonical_name"]) for r in loads.bronze_manifest(spark, folder).collect()}
    assert got == expected_manifest(files)
