"""Swarm alarms do not depend on how events are dealt over batches, nor on restarts."""

from __future__ import annotations

import datetime as dt

import numpy as np

from tremor.schemas import SILVER, SILVER_COLUMNS
from tremor.streaming.swarms import stream_swarm_alarms


def expected(rows: list[tuple], gap: dt.timedelta, least: int) -> set[tuple]:
    """Bursts of the latest versions, found by walking through each area's events."""
    latest: dict = {}
    for r in rows:
        row = dict(zip(SILVER_COLUMNS, r))
        if row["id"] not in latest or row["updated"] > latest[row["id"]]["updated"]:
            latest[row["id"]] = row
    areas: dict = {}
    for row in latest.values():
        if row["time"] and row["latitude"] is not None and np.isfinite(row["latitude"]):
            areas.setdefault((int(np.floor(row["latitude"])), int(np.floor(row["longitude"]))), []).append((row["time"], row["mag"]))
    out = set()
    for area, events in areas.items():
        events.sort(key=lambda e: e[0])
        burst = []
        for event in [*events, (dt.datetime.max.replace(tzinfo=dt.timezone.utc), 0)]:
            if burst and event[0] - burst[-1][0] >= gap:
                if len(burst) >= least:
                    out.add((*area, burst[0][0].timestamp(), burst[-1][0].timestamp(), len(burst), max((m for _, m in burst if not np.isnan(m)), default=None)))
                burst = []
            burst.append(event)
    return out


def test_batches_and_restarts_give_the_same_alarms(spark, scratch):
    rng = np.random.default_rng(5)
    start = dt.datetime(2023, 12, 30, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):
        version = start + dt.timedelta(days=30, seconds=i)
        time = start + dt.timedelta(minutes=int(rng.integers(0, 4000)) * 6)
        lat = float(rng.choice([-0.5, 0.5, 1.5])) if i % 50 else float("nan")
        # Ids recur, so that later versions move events to another time or area.
        rows.append((f"e{int(rng.integers(0, 250))}", -179.5, lat, 1.0, "t", None, 1, float("nan") if i % 7 == 0 else i / 100, "ml", time if i % 41 else None, version))
    table = f"{scratch}/in/silver_events.parquet"
    gap, least = 3.0, 4
    run = lambda store, **options: {
        (r["area_lat"], r["area_lon"], r["start_time"].timestamp(), r["end_time"].timestamp(), r["n_events"], r["strongest_mag"])
        for r in stream_swarm_alarms(spark, f"{scratch}/in", f"{scratch}/{store}", gap_hours=gap, min_events=least, **options).collect()}
    order = rng.permutation(len(rows))
    for part in range(4):
        known = [rows[i] for i in order[: (part + 1) * 100]]
        spark.createDataFrame([rows[i] for i in order[part * 100 : (part + 1) * 100]], SILVER).coalesce(1).write.mode("append").parquet(table)
        found = run("restarted")
        assert found == expected(known, dt.timedelta(hours=gap), least)
    assert len(found) > 5
    assert run("restarted") == found == run("one by one", max_files_per_trigger=1) == run("at once")
