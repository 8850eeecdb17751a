"""Space-time clusters equal a brute-force union of linked pairs, on rows built here."""

from __future__ import annotations

import datetime as dt
import random

from tremor.operators.clusters import event_clusters

UTC = dt.timezone.utc


def brute_force(rows, hours=24.0, radius=0.5):
    ev = [r for r in rows if None not in r and r[2] == r[2] and r[3] == r[3]]
    parent = {r[0]: r[0] for r in ev}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(ev):
        for b in ev[i + 1 :]:
            close = abs((a[1] - b[1]).total_seconds()) <= hours * 3600
            if close and (a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2 <= radius * radius:
                parent[find(a[0])] = find(b[0])
    groups = {}
    for r in ev:
        groups.setdefault(find(r[0]), []).append(r[0])
    return {m: (min(g), len(g)) for g in groups.values() for m in g}


def test_clusters_match_brute_force(spark):
    rnd = random.Random(11)
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = []
    # Made-up events: a dense swarm, a chain that links only through its neighbours, scattered
    # events, exact duplicates of position and time, and rows missing a time or position.
    for i in range(150):
        rows.append((f"s{i:03d}", base + dt.timedelta(hours=rnd.uniform(0, 400)), 10 + rnd.gauss(0, 0.08), 20 + rnd.gauss(0, 0.08)))
    for i in range(20):
        rows.append((f"c{i:02d}", base + dt.timedelta(hours=23.9 * i), -5.0 + 0.49 * i, 100.0))
    for i in range(120):
        rows.append((f"r{i:03d}", base + dt.timedelta(hours=rnd.uniform(0, 2000)), rnd.uniform(-60, 60), rnd.uniform(-179, 179)))
    rows.append(("d1", base, 0.0, 0.0))
    rows.append(("d2", base, 0.0, 0.0))
    rows.append(("e1", base + dt.timedelta(hours=24), 0.3, 0.4))
    rows.append(("n1", None, 1.0, 1.0))
    rows.append(("n2", base, None, 1.0))
    rows.append(("n3", base, float("nan"), 1.0))
    df = spark.createDataFrame(rows, "id string, time timestamp, latitude double, longitude double")
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in event_clusters(df).collect()}
    assert got == brute_force(rows)
    assert got["c19"] == ("c00", 20) and got["d1"] == got["e1"] == ("d1", 3)


def test_swarm_summary_spans_its_members(spark):
    from tremor.operators.clusters import swarm_summary

    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    # Made-up events: a three-event chain, a pair, and a lone event left out of the summary.
    rows = [("a", base, 1.0, 1.0, 3.0), ("b", base + dt.timedelta(hours=20), 1.3, 1.2, 4.5),
            ("c", base + dt.timedelta(hours=40), 1.6, 1.4, 2.0), ("p", base, 30.0, 30.0, 1.0),
            ("q", base + dt.timedelta(hours=1), 30.1, 30.0, None), ("z", base, -40.0, 100.0, 6.0)]
    df = spark.createDataFrame(rows, "id string, time timestamp, latitude double, longitude double, mag double")
    got = {r["cluster_id"]: r for r in swarm_summary(df, event_clusters(df)).collect()}
    assert set(got) == {"a", "p"}
    a = got["a"]
    assert a["cluster_size"] == 3 and a["strongest_mag"] == 4.5
    assert (a["min_latitude"], a["max_latitude"], a["min_longitude"], a["max_longitude"]) == (1.0, 1.6, 1.0, 1.4)
    assert got["p"]["strongest_mag"] == 1.0


def test_long_chain_is_one_cluster(spark):
    """Each event is close only to the next one, over many more links than there are rounds."""
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"e{i:04d}", start + dt.timedelta(hours=20 * i), 10.0, 20.0) for i in range(300)]
    events = spark.createDataFrame(rows, "id string, time timestamp, latitude double, longitude double")
    found = event_clusters(events).select("cluster_id", "cluster_size").distinct().collect()
    assert [tuple(r) for r in found] == [("e0000", 300)]


def test_cells_meet_all_their_neighbours_once(spark):
    """Neighbouring cells equal brute force."""
    from tremor.operators.clusters import _boxes, _neighbours

    rnd = random.Random(5)
    cells = sorted({(rnd.randint(-9, 9), rnd.randint(-18, 18), rnd.randint(-18, 18)) for _ in range(900)})
    points = spark.createDataFrame([(c, float(c[0]), float(c[1]), float(c[2])) for c in cells],
                                   "node struct<ct: long, ci: long, cj: long>, t double, lat double, lon double")
    pairs = _neighbours(_boxes(points, 0, (1.0, 1.0, 1.0)))
    near = lambda x, y: abs(x[0] - y[0]) <= 1 and abs(x[1] - y[1]) <= 2 and abs(x[2] - y[2]) <= 2
    found = [(tuple(r.a), tuple(r.b)) for r in pairs.select("a", "b").collect()]
    assert sorted(found) == [(x, y) for i, x in enumerate(cells) for y in cells[i + 1 :] if near(x, y)]
