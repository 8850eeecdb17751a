"""Space-time clusters: connected chains of events close in place and time, such as swarms.

Two events are linked when their times differ by at most ``max_hours`` and their squared
planar distance is at most ``radius``^2 degrees^2; a cluster is a connected set under
linking.  Enumerating linked pairs is quadratic inside a swarm, so the job never does it:

1. **Clique cells.**  Events are bucketed into cells of ``max_hours`` in time and
   ``radius / 2`` degrees in latitude and longitude.  Any two events of one cell are linked
   (time difference below the bucket width, distance below the cell diagonal), so each
   occupied cell is one node, however many events it holds.
2. **Cell links by refinement.**  Two neighbouring cells are linked when some pair of their
   events is.  Each candidate cell pair is decided from bounding boxes: if the farthest
   corners of two boxes are within both limits, every pair is linked; if the nearest sides
   are beyond a limit, none is; otherwise both boxes are split in half along every axis and
   the sub-box pairs are examined in the next round.  Boxes holding only a few events are
   compared event by event.  A cell pair is dropped from the search as soon as one linked
   sub-pair is found, so dense swarms (where the first boxes are already fully linked)
   cost almost nothing, and comparisons are spent only on sparse cell boundaries.
3. **Components.**  Min-label propagation with pointer jumping over the cell graph, with
   each round's labels written out so the lineage stays short.

Every step is a join or a partial aggregate keyed by cells or boxes; a swarm that packs a
third of all events into one zone becomes a handful of cell nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.operators.components import components
from tremor.session import cut_lineage

HOUR_MS = 3_600_000
# Boxes with at most this many events on both sides are compared event by event.
EXACT_BOX_EVENTS = 8
# Beyond this many halvings boxes are compared event by event whatever their size.
MAX_LEVELS = 30


# Cells per side, in time, latitude and longitude, of the blocks in which neighbouring cells meet.
BLOCK = {"bt": 8, "bi": 16, "bj": 16}
# How many cells apart, at most, two cells with linked events are.
REACH = {"bt": 1, "bi": 2, "bj": 2}


def _neighbours(boxes: DataFrame) -> DataFrame:
    """Pairs of occupied cells within reach of each other, each unordered pair once.

    A cell is listed in the few blocks that its reach touches, and meets there only their cells.
    """
    x, y = _side(boxes.drop("node"), "x"), _side(boxes.drop("node"), "y")
    for c, cells in BLOCK.items():
        # Of a pair the later cell is always on the y side.
        first = F.col(f"x_{c}") - (0 if c == "bt" else REACH[c])
        blocks = F.sequence(F.floor(first / cells), F.floor((F.col(f"x_{c}") + REACH[c]) / cells))
        x, y = x.withColumn(f"block_{c}", F.explode(blocks)), y.withColumn(f"block_{c}", F.floor(F.col(f"y_{c}") / cells))
    keys = [f"block_{c}" for c in BLOCK]
    pairs = x.join(y, keys).where(F.struct(*[f"y_{c}" for c in BLOCK]) > F.struct(*[f"x_{c}" for c in BLOCK]))
    for c, reach in REACH.items():
        pairs = pairs.where(F.abs(F.col(f"y_{c}") - F.col(f"x_{c}")) <= reach)
    a, b = (F.struct(*[F.col(f"{side}_{c}").alias(name) for c, name in zip(BLOCK, ("ct", "ci", "cj"))]) for side in "xy")
    return pairs.drop(*keys).select(a.alias("a"), b.alias("b"), "*")


def _linked(t1, la1, lo1, t2, la2, lo2, max_ms: int, r2: float):
    dla, dlo = la1 - la2, lo1 - lo2
    return (F.abs(t1 - t2) <= F.lit(max_ms)) & (dla * dla + dlo * dlo <= F.lit(r2))


def _box_keys(level: int, sizes: tuple[float, float, float]) -> list:
    scale = float(2**level)
    return [
        F.floor(F.col("t") / F.lit(sizes[0] / scale)).cast("long").alias("bt"),
        F.floor(F.col("lat") / F.lit(sizes[1] / scale)).cast("long").alias("bi"),
        F.floor(F.col("lon") / F.lit(sizes[2] / scale)).cast("long").alias("bj"),
    ]


def _boxes(points: DataFrame, level: int, sizes) -> DataFrame:
    """Occupied boxes of one level with their event counts and bounding boxes."""
    return (
        points.select("node", "t", "lat", "lon", *_box_keys(level, sizes))
        .groupBy("node", "bt", "bi", "bj")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("t").alias("t0"),
            F.max("t").alias("t1"),
            F.min("lat").alias("a0"),
            F.max("lat").alias("a1"),
            F.min("lon").alias("o0"),
            F.max("lon").alias("o1"),
        )
    )


def _classify(pairs: DataFrame, max_ms: int, r2: float) -> DataFrame:
    """Tag box pairs as full (every pair linked), none (no pair can be) or partial."""

    def gap(lo1, hi1, lo2, hi2):
        return F.greatest(F.col(lo2) - F.col(hi1), F.col(lo1) - F.col(hi2), F.lit(0.0))

    def span(lo1, hi1, lo2, hi2):
        return F.greatest(F.col(hi2) - F.col(lo1), F.col(hi1) - F.col(lo2))

    tmin, tmax = gap("x_t0", "x_t1", "y_t0", "y_t1"), span("x_t0", "x_t1", "y_t0", "y_t1")
    la_min, la_max = gap("x_a0", "x_a1", "y_a0", "y_a1"), span("x_a0", "x_a1", "y_a0", "y_a1")
    lo_min, lo_max = gap("x_o0", "x_o1", "y_o0", "y_o1"), span("x_o0", "x_o1", "y_o0", "y_o1")
    near = la_min * la_min + lo_min * lo_min
    far = la_max * la_max + lo_max * lo_max
    state = (
        F.when((tmax <= F.lit(max_ms)) & (far <= F.lit(r2)), F.lit("full"))
        .when((tmin > F.lit(max_ms)) | (near > F.lit(r2)), F.lit("none"))
        .otherwise(F.lit("partial"))
    )
    return pairs.withColumn("state", state)


def _side(boxes: DataFrame, prefix: str) -> DataFrame:
    return boxes.select(*[F.col(c).alias(f"{prefix}_{c}") for c in boxes.columns])


def cell_links(points: DataFrame, max_ms: int, radius: float) -> DataFrame:
    """Pairs of cell nodes ``(a, b)`` holding at least one linked pair of events."""
    r2 = radius * radius
    sizes = (float(max_ms), radius / 2.0, radius / 2.0)
    # Level-0 boxes are the cells themselves.
    pairs = _neighbours(_boxes(points, 0, sizes))
    found = []
    for level in range(MAX_LEVELS + 1):
        tagged = cut_lineage(_classify(pairs, max_ms, r2), "clusters")
        found.append(tagged.filter(F.col("state") == "full").select("a", "b"))
        partial = tagged.filter(F.col("state") == "partial")
        if partial.isEmpty():
            break
        # From here on only events of cells with an undecided pair are read.
        undecided = partial.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        points = cut_lineage(points.select("node", "t", "lat", "lon").join(undecided, "node", "left_semi"), "clusters")
        small = (F.col("x_n") <= EXACT_BOX_EVENTS) & (F.col("y_n") <= EXACT_BOX_EVENTS)
        exact = partial.filter(small | F.lit(level == MAX_LEVELS))
        found.append(_exact_links(exact, points, level, sizes, max_ms, r2))
        decided = cut_lineage(found[-2].unionByName(found[-1]).distinct(), "clusters")
        found[-2:] = [decided]
        rest = partial.filter(~(small | F.lit(level == MAX_LEVELS))).join(decided, ["a", "b"], "left_anti")
        if level == MAX_LEVELS or rest.limit(1).count() == 0:
            break
        pairs = _refine(rest, points, level, sizes)
    links = found[0]
    for part in found[1:]:
        links = links.unionByName(part)
    return links.distinct()


def _exact_links(pairs: DataFrame, points: DataFrame, level: int, sizes, max_ms: int, r2: float) -> DataFrame:
    """Compare the events of small box pairs one by one."""
    keyed = points.select("node", "t", "lat", "lon", *_box_keys(level, sizes))
    x = keyed.select(*[F.col(c).alias(f"p_{c}") for c in keyed.columns])
    y = keyed.select(*[F.col(c).alias(f"q_{c}") for c in keyed.columns])
    box_pairs = pairs.select("a", "b", "x_bt", "x_bi", "x_bj", "y_bt", "y_bi", "y_bj")
    joined = (
        box_pairs.join(
            x,
            (F.col("a") == F.col("p_node")) & (F.col("x_bt") == F.col("p_bt")) & (F.col("x_bi") == F.col("p_bi"))
            & (F.col("x_bj") == F.col("p_bj")),
        )
        .join(
            y,
            (F.col("b") == F.col("q_node")) & (F.col("y_bt") == F.col("q_bt")) & (F.col("y_bi") == F.col("q_bi"))
            & (F.col("y_bj") == F.col("q_bj")),
        )
    )
    hit = _linked(F.col("p_t"), F.col("p_lat"), F.col("p_lon"), F.col("q_t"), F.col("q_lat"), F.col("q_lon"), max_ms, r2)
    return joined.filter(hit).select("a", "b").distinct()


def _refine(pairs: DataFrame, points: DataFrame, level: int, sizes) -> DataFrame:
    """Replace each partial box pair by the pairs of its child boxes one level down."""
    children = _boxes(points, level + 1, sizes)
    parent = children.select(
        "*",
        F.floor(F.col("bt") / 2).cast("long").alias("pt"),
        F.floor(F.col("bi") / 2).cast("long").alias("pi"),
        F.floor(F.col("bj") / 2).cast("long").alias("pj"),
    )
    x = _side(parent, "x")
    y = _side(parent, "y")
    keep = pairs.select("a", "b", "x_bt", "x_bi", "x_bj", "y_bt", "y_bi", "y_bj").withColumnsRenamed(
        {"x_bt": "xp_t", "x_bi": "xp_i", "x_bj": "xp_j", "y_bt": "yp_t", "y_bi": "yp_i", "y_bj": "yp_j"}
    )
    joined = keep.join(
        x,
        (F.col("a") == F.col("x_node")) & (F.col("xp_t") == F.col("x_pt")) & (F.col("xp_i") == F.col("x_pi"))
        & (F.col("xp_j") == F.col("x_pj")),
    ).join(
        y,
        (F.col("b") == F.col("y_node")) & (F.col("yp_t") == F.col("y_pt")) & (F.col("yp_i") == F.col("y_pi"))
        & (F.col("yp_j") == F.col("y_pj")),
    )
    return joined.drop("x_node", "y_node", "xp_t", "xp_i", "xp_j", "yp_t", "yp_i", "yp_j", "x_pt", "x_pi", "x_pj", "y_pt", "y_pi", "y_pj")


def event_clusters(events: DataFrame, max_hours: float = 24.0, radius: float = 0.5) -> DataFrame:
    """``(id, cluster_id, cluster_size)`` for events with non-null id, time and position.

    ``events`` has ``id``, ``time``, ``latitude`` and ``longitude`` with one row per id.
    ``cluster_id`` is the smallest id of the cluster (binary order).
    """
    max_ms = int(max_hours * HOUR_MS)
    half = radius / 2.0
    pts = events.filter(
        F.col("id").isNotNull()
        & F.col("time").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~F.isnan("latitude")
        & ~F.isnan("longitude")
    ).select(
        "id",
        F.unix_millis("time").alias("t"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
    )
    keyed = pts.select(
        "*",
        F.floor(F.col("t") / F.lit(max_ms)).cast("long").alias("ct"),
        F.floor(F.col("lat") / F.lit(half)).cast("long").alias("ci"),
        F.floor(F.col("lon") / F.lit(half)).cast("long").alias("cj"),
    )
    keyed = cut_lineage(keyed.withColumn("node", F.struct("ct", "ci", "cj")), "clusters")
    links = cut_lineage(cell_links(keyed, max_ms, radius), "clusters")
    # Nodes without a smaller one in their component label themselves.
    labels = components(links).select("node", F.col("root").alias("label"))
    members = keyed.join(labels, "node", "left").select("id", F.coalesce("label", "node").alias("label"))
    summary = members.groupBy("label").agg(F.min("id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return members.join(summary, "label").select("id", "cluster_id", "cluster_size")


def swarm_summary(events: DataFrame, clusters: DataFrame, min_size: int = 2) -> DataFrame:
    """Per cluster of at least ``min_size`` events: its time span, bounding box and strongest
    magnitude.  One partial aggregate per cluster, so a swarm holding a third of all events
    is combined on every partition before the shuffle."""
    joined = clusters.filter(F.col("cluster_size") >= min_size).join(events, "id")
    return joined.groupBy("cluster_id", "cluster_size").agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
        F.max("mag").alias("strongest_mag"),
    )
