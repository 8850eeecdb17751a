"""Jobs over the feed request log and the landed features.

Requests, count probes, failed windows and backfill planning come from ``feed_replies``;
flattening, versions and quality views come from ``feed_features``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.columns import FEED_BASE_URL, utc_date
from tremor.functions.columns import epoch_ms_to_timestamp as ms_to_ts
from tremor.operators import audit, replies, windows
from tremor.operators.aftershocks import aftershocks
from tremor.operators.drift import schema_drift
from tremor.operators.exposure import exposed_population as _exposed
from tremor.operators.flatten import flatten_features as _flatten
from tremor.operators.geocode import attach_country_code, country_code_udf, nearest_place as _nearest
from tremor.operators.identities import event_identities as _identities
from tremor.operators.seismicity import smoothed_seismicity as _smoothed
from tremor.operators.versions import dedupe_by_key as _dedupe, revision_history as _revisions, version_history
from tremor.functions.columns import classify_significance as significance_band
from tremor.schemas import SILVER_COLUMNS
from tremor.session import cut_lineage
from tremor.sources.tables import (
    FEED_FEATURES,
    FEED_REPLIES,
    GOLD_EVENTS,
    LANDED_FILES,
    PLACES,
    SILVER_EVENTS,
    read_table,
    table_exists,
    table_path,
)


def _replies(spark, root):
    return read_table(spark, root, FEED_REPLIES)


def _features(spark, root):
    return read_table(spark, root, FEED_FEATURES)


# -- request log ---------------------------------------------------------------------------


def feed_requests(spark: SparkSession, root: str, base: str = FEED_BASE_URL) -> DataFrame:
    """Query and count request URLs of every requested window."""
    return replies.feed_requests(_replies(spark, root), base)


def feed_count_parse(spark: SparkSession, root: str) -> DataFrame:
    """One event count per run and window from the count probes."""
    return replies.count_probes(_replies(spark, root)).select("run_id", "day", "end_day", "n", "ok")


def feed_status_split(spark: SparkSession, root: str) -> DataFrame:
    """Windows of each run that never got a successful reply."""
    return replies.feed_status_split(_replies(spark, root))


def failed_window_retry(spark: SparkSession, root: str, base: str = FEED_BASE_URL) -> DataFrame:
    """Retry requests for windows no run fetched successfully."""
    return replies.failed_window_retry(_replies(spark, root), base)


def feed_unwrap(spark: SparkSession, root: str) -> DataFrame:
    """Flat rows of every feature of every successful query reply."""
    return replies.feed_unwrap(_replies(spark, root))


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """The fields and types that the feed's events really have, and since when."""
    return schema_drift(_replies(spark, root))


def count_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Feed day counts against the distinct events landed for each probed day."""
    probes = replies.count_probes(_replies(spark, root))
    return audit.count_reconcile(probes, _features(spark, root))


def _scalar(df: DataFrame):
    row = df.first()
    return None if row is None else row[0]


def backfill_boundary_of(silver: DataFrame, as_of) -> DataFrame:
    """One row: the UTC date of the earliest stored time, or ``as_of`` when there is none."""
    return silver.agg(F.coalesce(utc_date(F.min("time")), F.lit(windows._date(as_of))).alias("boundary"))


def backfill_boundary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Where a backfill stops: the earliest stored silver day, or ``as_of`` (default today)."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    if not table_exists(spark, table_path(root, SILVER_EVENTS)):
        return spark.range(1).select(F.lit(windows._date(as_of)).alias("boundary"))
    return backfill_boundary_of(read_table(spark, root, SILVER_EVENTS), as_of)


def probe_boundary(replies_df: DataFrame) -> dt.date:
    """End of the latest probed count window: how far the probes reach."""
    return windows._date(_scalar(replies_df.filter(F.col("kind") == "count").agg(F.max("endtime"))))


def plan_capped_windows(
    spark: SparkSession, root: str, boundary=None, seed=windows.DEFAULT_SEED, cap: int = windows.DEFAULT_CAP
) -> DataFrame:
    """Per run, count-capped windows from the seed to the boundary (default: probe reach)."""
    rep = _replies(spark, root)
    probes = replies.count_probes(rep)
    boundary = boundary or probe_boundary(rep)
    runs = probes.select("run_id").distinct()
    counts = windows.day_counts_from_probes(probes)
    return windows.plan_capped_windows(counts, boundary, seed, cap, by=["run_id"], plans=runs)


def plan_windows_from_features(
    spark: SparkSession, root: str, boundary=None, seed=windows.DEFAULT_SEED, cap: int = windows.DEFAULT_CAP
) -> DataFrame:
    """Count-capped windows planned from the landed events' own day counts.

    The default boundary is the day after the newest landed event, so the plan covers
    everything landed since the seed.
    """
    raw = _features(spark, root)
    if boundary is None:
        last = _scalar(raw.agg(F.max(utc_date(ms_to_ts("properties.time")))))
        boundary = (last + dt.timedelta(days=1)) if last else windows._date(seed)
    return windows.plan_capped_windows(windows.day_counts_from_features(raw), boundary, seed, cap)


# -- landed features -----------------------------------------------------------------------


def flatten_features(spark: SparkSession, root: str) -> DataFrame:
    return _flatten(_features(spark, root))


def split_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates split into longitude, latitude and elevation, with the array length."""
    raw = _features(spark, root)
    coords = F.col("geometry.coordinates")
    return raw.select(
        "id",
        "source_file",
        F.get(coords, 0).alias("longitude"),
        F.get(coords, 1).alias("latitude"),
        F.get(coords, 2).alias("elevation"),
        F.when(coords.isNotNull(), F.size(coords)).alias("n_coordinates"),
    )


def epoch_ms_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    raw = _features(spark, root)
    return raw.select(
        "id",
        F.col("properties.time").alias("time_ms"),
        ms_to_ts("properties.time").alias("time"),
        F.col("properties.updated").alias("updated_ms"),
        ms_to_ts("properties.updated").alias("updated"),
    )


def dedupe_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every event across all landed files."""
    return _dedupe(_flatten(_features(spark, root)))


def event_versions_scd2(spark: SparkSession, root: str) -> DataFrame:
    return version_history(_flatten(_features(spark, root)))


def revision_history(spark: SparkSession, root: str) -> DataFrame:
    return _revisions(_features(spark, root))


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return audit.daily_event_counts(_features(spark, root))


def network_activity(spark: SparkSession, root: str) -> DataFrame:
    return audit.network_activity(_features(spark, root))


def landed_file_stats(spark: SparkSession, root: str) -> DataFrame:
    return audit.landed_file_stats(read_table(spark, root, LANDED_FILES), _features(spark, root))


def repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    return audit.repeated_rows(_features(spark, root))


def magtype_variants(spark: SparkSession, root: str) -> DataFrame:
    return audit.magtype_variants(_features(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return audit.late_arrivals(_features(spark, root))


def window_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return audit.window_coverage_gaps(_features(spark, root))


def stale_silver_rows(spark: SparkSession, root: str) -> DataFrame:
    return audit.stale_silver_rows(read_table(spark, root, SILVER_EVENTS), _features(spark, root))


def silver_gold_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return audit.silver_gold_reconcile(read_table(spark, root, SILVER_EVENTS), read_table(spark, root, GOLD_EVENTS))


# -- geocoding -----------------------------------------------------------------------------


def nearest_place(spark: SparkSession, root: str) -> DataFrame:
    """Nearest gazetteer place (planar degrees) of every distinct stored location."""
    silver = read_table(spark, root, SILVER_EVENTS)
    return _nearest(silver, read_table(spark, root, PLACES), metric="planar")


def nearest_place_great_circle(spark: SparkSession, root: str) -> DataFrame:
    """Nearest gazetteer place by great-circle distance of every distinct stored location."""
    silver = read_table(spark, root, SILVER_EVENTS)
    return _nearest(silver, read_table(spark, root, PLACES), metric="great_circle")


def enrich_events(spark: SparkSession, root: str) -> DataFrame:
    """Every stored event with its country code and significance class, without merging."""
    silver = read_table(spark, root, SILVER_EVENTS).select(*SILVER_COLUMNS)
    coded = attach_country_code(silver, read_table(spark, root, PLACES))
    return coded.withColumn("sig_class", significance_band("sig"))


def country_code_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.country_code_audit(read_table(spark, root, GOLD_EVENTS), read_table(spark, root, PLACES))


def event_clusters(spark: SparkSession, root: str, max_hours: float = 24.0, radius: float = 0.5) -> DataFrame:
    """Space-time clusters of the latest version of every stored event."""
    from tremor.operators.clusters import event_clusters as _clusters

    latest = _dedupe(read_table(spark, root, SILVER_EVENTS).select(*SILVER_COLUMNS))
    return _clusters(latest, max_hours, radius)


def exposed_population(spark: SparkSession, root: str, radius_km: float = 100.0) -> DataFrame:
    """People who live within a radius of each stored event, to rank events by whom they reach."""
    latest = _dedupe(read_table(spark, root, SILVER_EVENTS).select(*SILVER_COLUMNS))
    return _exposed(latest, read_table(spark, root, PLACES), radius_km)


def aftershock_declustering(spark: SparkSession, root: str) -> DataFrame:
    """Each stored event with the event that it is an aftershock of, if any, as rate studies need."""
    return aftershocks(_dedupe(read_table(spark, root, SILVER_EVENTS).select(*SILVER_COLUMNS)))


def smoothed_seismicity(spark: SparkSession, root: str) -> DataFrame:
    """Yearly rate of earthquakes of magnitude 4 or more per half-degree cell, smoothed as hazard maps need."""
    return _smoothed(_dedupe(read_table(spark, root, SILVER_EVENTS).select(*SILVER_COLUMNS)))


def event_identities(spark: SparkSession, root: str) -> DataFrame:
    """Which landed ids name the same earthquake, and how many of them gold counts."""
    return _identities(_features(spark, root), read_table(spark, root, GOLD_EVENTS))


def swarm_summary(spark: SparkSession, root: str, min_size: int = 2) -> DataFrame:
    """Space-time clusters of two or more stored events, with their span and strongest event."""
    from tremor.operators.clusters import event_clusters as _clusters, swarm_summary as _summary

    latest = _dedupe(read_table(spark, root, SILVER_EVENTS).select(*SILVER_COLUMNS))
    # Written once: both steps read it.
    latest = cut_lineage(latest.select("id", "time", "latitude", "longitude", "mag"), "clusters")
    return _summary(latest, _clusters(latest), min_size)


def ingest_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per network, the delay between event time and first publication."""
    return audit.ingest_lag(_features(spark, root))


def felt_reports_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Where events were felt: reports and intensities per country and class."""
    return audit.felt_reports_by_country(_features(spark, root), read_table(spark, root, GOLD_EVENTS))


def tsunami_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Tsunami-flagged and alerted events per country and day."""
    return audit.tsunami_alerts(_features(spark, root), read_table(spark, root, GOLD_EVENTS))


def country_code_function(spark: SparkSession, root: str) -> DataFrame:
    """Register the geocoder as SQL function ``country_code(latitude, longitude)``; apply it to all landed features."""
    spark.udf.register("country_code", country_code_udf(read_table(spark, root, PLACES)))
    points = _features(spark, root).selectExpr(
        "source_file", "id", "get(geometry.coordinates, 1) latitude", "get(geometry.coordinates, 0) longitude")
    return points.selectExpr("*", "country_code(latitude, longitude) country_code")
