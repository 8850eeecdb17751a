"""Cells on the globe lose no neighbour, and the searches built on them equal comparing all pairs."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tremor.operators.exposure import exposed_population
from tremor.operators.sphere import cell, covering


def km(a, b) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def positions(n: int, seed: int) -> list[tuple[float, float]]:
    """Made-up positions, many of them at the poles, at the antimeridian and close together."""
    rng = np.random.default_rng(seed)
    out = [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0), (89.9, -180.0)]
    out += [(float(a), float(b)) for a, b in zip(rng.uniform(-90, 90, n), rng.uniform(-180, 180, n))]
    out += [(float(a), float(b)) for a, b in zip(90 - rng.exponential(0.5, n).clip(0, 90), rng.uniform(-180, 180, n))]
    return out + [(float(a), 179.5 + float(b) if b < 0.5 else float(b) - 180.5) for a, b in zip(rng.uniform(-2, 2, n), rng.uniform(0, 1, n))]


@pytest.mark.parametrize("radius, size", [(100, 33), (50, 50), (3000, 700), (20, 400), (15_000, 2000)])
def test_covering_holds_every_position_within_the_radius(spark, radius, size):
    points = positions(60, 1)
    rows = spark.createDataFrame(points, "lat double, lon double").select(
        cell(F.col("lat"), F.col("lon"), size).alias("own"), covering(F.col("lat"), F.col("lon"), radius, size).alias("all")).collect()
    for a, r in zip(points, rows):
        assert len(set(r["all"])) == len(r["all"])
        assert all(q["own"] in r["all"] for b, q in zip(points, rows) if km(a, b) <= radius)


@pytest.mark.parametrize("radius", [100.0, 900.0])
def test_population_equals_comparing_all_places(spark, radius):
    places = [(i, a, b, (i * 37) % 50 if i % 9 else None) for i, (a, b) in enumerate(positions(150, 2))] + [(9999, None, 1.0, 5), (9998, float("nan"), 1.0, 5)]
    events = positions(40, 3)
    out = exposed_population(
        spark.createDataFrame([(str(i), *e) for i, e in enumerate(events)] + [("none", None, 1.0)], "id string, latitude double, longitude double"),
        spark.createDataFrame(places, "place_id long, lat double, lon double, population long"), radius)
    found = {r["id"]: tuple(r)[1:] for r in out.collect()}
    assert len(found) == len(events)
    for i, e in enumerate(events):
        near = [(p, -n) for n, a, b, p in places if None not in (a, p) and a == a and km(e, (a, b)) <= radius]
        assert found[str(i)] == (len(near), sum(p for p, _ in near), -max(near)[1] if near else None)


def test_no_join_compares_all_pairs(spark, data_dir):
    from tremor.plans import feed

    for query in (feed.aftershock_declustering, feed.exposed_population):
        plan = query(spark, f"{data_dir}/odd")._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
