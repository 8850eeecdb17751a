"""Loading jobs: bronze landing, silver merges, gold enrichment, repairs and serving.

Every job reads the feed's tables from ``root`` and writes to a table store (see
:class:`~tremor.plans.workspace.Workspace`).  A batch that will be appended is first
written as its own table, then appended from that copy and returned from it: the returned
rows are exactly the rows written, the lineage is cut, and a lost executor recomputes
from the written copy rather than from the feed.

Semantics shared by the loads:

* silver is insert-only: an id keeps the version stored first; a new id enters with its
  latest version (largest ``updated``, ties by the other columns, NULL lowest);
* rows with a NULL id are set aside in ``silver_quarantine`` and never merged;
* gold takes silver ids it lacks, adds the nearest place's country code and the
  significance class, and is insert-only too.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.columns import classify_significance, utc_date
from tremor.operators import filters, replies, windows
from tremor.operators.flatten import flatten_features, split_valid
from tremor.operators.geocode import attach_country_code
from tremor.operators.manifest import canonical_names
from tremor.operators.merge import merge_insert_only as _anti, upsert_latest
from tremor.operators.versions import latest_version
from tremor.plans.workspace import Workspace
from tremor.schemas import GOLD, GOLD_COLUMNS, SILVER_COLUMNS
from tremor.sources.feed import ReplayTransport, feed_day_counts, feed_fetch as _fetch
from tremor.sources.landing import BronzeZone, read_landed_files, read_landed_window
from tremor.sources.tables import (
    FEED_FEATURES,
    FEED_REPLIES,
    GOLD_EVENTS,
    LANDED_FILES,
    PLACES,
    SILVER_EVENTS,
)

SILVER_QUARANTINE = "silver_quarantine"
FEATURE_QUARANTINE = "feature_quarantine"
REPLY_QUARANTINE = "reply_quarantine"
FAILED_WINDOWS = "failed_windows"
GOLD_SNAPSHOT = "gold_snapshot"
GOLD_LIVE_VIEW = "gold_live"


#: A fetched reply holds up to a full window of events, some megabytes; so many share a file.
FETCHED_PER_FILE = 8
#: Bytes of logged replies that share a file, at most about.
REPLY_BYTES_PER_FILE = 64_000_000


def _materialize(lake: Workspace, name: str, df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as a run table and read it back."""
    return lake.spark.read.parquet(lake.store.replace(name, df, rows_per_file))


def set_aside(lake: Workspace, name: str, rows: DataFrame) -> None:
    """Add rows to a quarantine table, except those it holds already: reruns add nothing."""
    if lake.store.exists(name):
        rows = rows.exceptAll(lake.store.read(name).select(*rows.columns))
    lake.store.append(name, rows)


def merge_new_into_silver(lake: Workspace, flat: DataFrame) -> DataFrame:
    """Append the latest version of every new non-null id of ``flat``; return those rows."""
    flat = flat.select(*SILVER_COLUMNS)
    set_aside(lake, SILVER_QUARANTINE, flat.filter(F.col("id").isNull()))
    # Written once: the merge reads it for its keys and again for its rows.
    latest = _materialize(lake, "_silver_latest", latest_version(flat, columns=SILVER_COLUMNS))
    new = _anti(latest, lake.table(SILVER_EVENTS)) if lake.has_table(SILVER_EVENTS) else latest
    batch = _materialize(lake, "_silver_batch", new.sortWithinPartitions("time"))
    lake.append(SILVER_EVENTS, batch)
    return batch


def enrich_into_gold(lake: Workspace, silver_rows: DataFrame, places: DataFrame) -> DataFrame:
    """Enrich silver ids missing from gold and append them; return the appended rows.

    Ids already in gold are removed before the geocoder runs, so stored events are never
    looked up again.
    """
    src = silver_rows.filter(F.col("id").isNotNull()).select(*SILVER_COLUMNS)
    if lake.has_table(GOLD_EVENTS):
        src = _anti(src, lake.table(GOLD_EVENTS))
    latest = latest_version(src, columns=SILVER_COLUMNS)
    enriched = attach_country_code(latest, places).withColumn("sig_class", classify_significance("sig"))
    batch = _materialize(lake, "_gold_batch", enriched.select(*GOLD_COLUMNS).sortWithinPartitions("time"))
    lake.append(GOLD_EVENTS, batch)
    return batch


# -- silver -------------------------------------------------------------------------------


def latest_landed_path(files: DataFrame) -> str | None:
    """Path of the most recently written landed file (then the greatest path)."""
    row = files.agg(F.max(F.struct("modified", "path")).alias("m")).first()
    return None if row is None or row["m"] is None else row["m"]["path"]


def silver_daily_merge(
    spark: SparkSession,
    root: str,
    path: str | None = None,
    store_root: str | None = None,
    landing_folder: str | None = None,
    start: str | None = None,
) -> DataFrame:
    """Merge one landed file into silver; return the silver table after the merge.

    By default the file is the newest in the ``landed_files`` listing, read from the
    ``feed_features`` table; with ``landing_folder`` and ``start`` it is that window's
    landed JSON-array file.
    """
    lake = Workspace(spark, root, store_root, "silver-daily")
    if landing_folder:
        raw = read_landed_window(spark, landing_folder, start)
    else:
        path = path or latest_landed_path(lake.source(LANDED_FILES))
        raw = lake.source(FEED_FEATURES).filter(F.col("source_file") == F.lit(path))
    merge_new_into_silver(lake, flatten_features(raw))
    return lake.table(SILVER_EVENTS)


def silver_backfill_merge(
    spark: SparkSession, root: str, store_root: str | None = None, landing_folder: str | None = None
) -> DataFrame:
    """Merge every landed file into silver; return the silver table after the merge.

    The landed features come from the ``feed_features`` table, or with ``landing_folder``
    from every landed JSON-array file in that folder.
    """
    lake = Workspace(spark, root, store_root, "silver-backfill")
    raw = read_landed_files(spark, landing_folder) if landing_folder else lake.source(FEED_FEATURES)
    merge_new_into_silver(lake, flatten_features(raw))
    return lake.table(SILVER_EVENTS)


def merge_insert_only(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Plain insert-only merge of all landed rows into silver; return the appended rows.

    No deduplication: repeated rows and several versions of a new id all pass, and NULL
    ids match nothing.
    """
    lake = Workspace(spark, root, store_root, "merge")
    source = flatten_features(lake.source(FEED_FEATURES))
    new = _anti(source, lake.table(SILVER_EVENTS)) if lake.has_table(SILVER_EVENTS) else source
    batch = _materialize(lake, "_merge_batch", new)
    lake.append(SILVER_EVENTS, batch)
    return batch


def feature_validation(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Quarantine raw features that cannot be loaded; merge the valid ones into silver.

    Returns the quarantined rows (source file, id, first failed rule).
    """
    lake = Workspace(spark, root, store_root, "validate")
    valid, rejected = split_valid(lake.source(FEED_FEATURES))
    bad = _materialize(lake, FEATURE_QUARANTINE, rejected)
    merge_new_into_silver(lake, flatten_features(valid))
    return bad


def silver_repair(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Rewrite silver with one row per id (its latest version); quarantine NULL ids."""
    lake = Workspace(spark, root, store_root, "silver-repair")
    lake.adopt(SILVER_EVENTS)
    silver = lake.table(SILVER_EVENTS).select(*SILVER_COLUMNS)
    set_aside(lake, SILVER_QUARANTINE, silver.filter(F.col("id").isNull()))
    lake.store.replace(SILVER_EVENTS, latest_version(silver, columns=SILVER_COLUMNS))
    return lake.store.read(SILVER_EVENTS)


def silver_upsert_latest(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Rewrite silver so each id holds its latest revision across stored and landed rows."""
    lake = Workspace(spark, root, store_root, "silver-upsert")
    lake.adopt(SILVER_EVENTS)
    stored = lake.table(SILVER_EVENTS)
    landed = flatten_features(lake.source(FEED_FEATURES)).filter(F.col("id").isNotNull())
    lake.store.replace(SILVER_EVENTS, upsert_latest(stored, landed))
    return lake.store.read(SILVER_EVENTS)


# -- gold ---------------------------------------------------------------------------------


def default_as_of(silver: DataFrame) -> dt.date:
    """The day after the newest stored event (today when silver has no time)."""
    from tremor.plans.report import latest_run_date

    return latest_run_date(silver) or dt.datetime.now(dt.timezone.utc).date()


def gold_daily_enrich(spark: SparkSession, root: str, as_of=None, store_root: str | None = None) -> DataFrame:
    """Enrich silver events of the last seven days missing from gold; return appended rows."""
    lake = Workspace(spark, root, store_root, "gold-daily")
    silver = lake.table(SILVER_EVENTS)
    as_of = as_of or default_as_of(silver)
    recent = filters.filter_lookback(silver, as_of)
    return enrich_into_gold(lake, recent, lake.source(PLACES))


def gold_backfill_enrich(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Enrich every silver event missing from gold, whatever its time; return appended rows."""
    lake = Workspace(spark, root, store_root, "gold-backfill")
    return enrich_into_gold(lake, lake.table(SILVER_EVENTS), lake.source(PLACES))


def gold_refresh_revisions(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Rewrite gold with the newest landed revision of each event it holds; return the new gold.

    At equal ``updated`` the stored row stays, its country code and class included; only rows
    taken from the landed files are geocoded.  Ids that gold lacks are not added, and rows with a
    NULL id stay as they are.
    """
    lake = Workspace(spark, root, store_root, "gold-refresh")
    lake.adopt(GOLD_EVENTS)
    gold = lake.table(GOLD_EVENTS).select(*GOLD_COLUMNS)
    stored = gold.filter(F.col("id").isNotNull())
    landed = flatten_features(lake.source(FEED_FEATURES)).join(stored.select("id").distinct(), "id", "left_semi")
    candidates = stored.withColumn("kept", F.lit(True)).unionByName(landed.withColumn("kept", F.lit(False)), allowMissingColumns=True)
    rest = [c for c in GOLD_COLUMNS if c not in ("id", "updated")]
    best = candidates.groupBy("id").agg(F.max(F.struct("updated", "kept", *rest)).alias("best")).select("id", "best.*")
    best = _materialize(lake, "_gold_refreshed", best)
    taken = attach_country_code(best.filter("NOT kept").select(*SILVER_COLUMNS), lake.source(PLACES)).withColumn(
        "sig_class", classify_significance("sig"))
    rows = gold.filter(F.col("id").isNull()).union(best.filter("kept").select(*GOLD_COLUMNS)).union(taken.select(*GOLD_COLUMNS))
    lake.store.replace(GOLD_EVENTS, rows)
    return lake.store.read(GOLD_EVENTS)


DEFAULT_REGEOCODE_RANGE = (
    dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
    dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
)


def gold_regeocode(
    spark: SparkSession, root: str, start=None, end=None, store_root: str | None = None
) -> DataFrame:
    """Recompute country codes of gold rows with ``start <= time < end``; return the new gold.

    Gold is kept by month, and only the months that the range touches are read and rewritten.
    """
    start, end = filters._utc(start or DEFAULT_REGEOCODE_RANGE[0]), filters._utc(end or DEFAULT_REGEOCODE_RANGE[1])
    lake = Workspace(spark, root, store_root, "gold-regeocode")
    lake.adopt(GOLD_EVENTS, by_month=True)
    months = lake.store.read_months(GOLD_EVENTS, start, end).select(*GOLD_COLUMNS)
    in_range = (F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end))
    inside = attach_country_code(months.filter(in_range), lake.source(PLACES)).select(*GOLD_COLUMNS)
    lake.store.replace_months(GOLD_EVENTS, months.filter(~in_range).unionByName(inside))
    return lake.store.read(GOLD_EVENTS)


def monthly_gold_store(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Keep gold by month, add the silver events that it lacks, and sum up each month.

    The load writes only to the months of its new rows; running it again adds nothing.  Returns per
    ``month`` (null for rows without a time) the rows, those just added, and the distinct ids and countries.
    """
    lake = Workspace(spark, root, store_root, "gold-by-month")
    lake.adopt(GOLD_EVENTS, by_month=True)
    added = enrich_into_gold(lake, lake.table(SILVER_EVENTS), lake.source(PLACES))
    added = added.groupBy(F.trunc(utc_date("time"), "month").alias("added_to")).agg(F.count(F.lit(1)).alias("n_added"))
    months = lake.store.read_months(GOLD_EVENTS).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_ids"), F.countDistinct("country_code").alias("n_countries"))
    return months.join(added, F.col("month").eqNullSafe(F.col("added_to")), "left").select(
        "month", "n_rows", F.coalesce("n_added", F.lit(0)).alias("n_added"), "n_ids", "n_countries")


def publish_gold(lake: Workspace) -> None:
    """Give gold its lasting name, and the report a live view of it with 13 typed columns."""
    lake.adopt(GOLD_EVENTS)
    lake.store.publish(GOLD_EVENTS)
    lake.store.publish_view(GOLD_LIVE_VIEW, GOLD_EVENTS, GOLD)


def serve_gold(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Publish gold as a fixed snapshot table and a live view with the 13 typed columns.

    The snapshot keeps its rows until the next publish; the view ``gold_live`` shows the current gold
    table to every session, whichever process appends to it or rewrites it.  Returns the snapshot.
    """
    lake = Workspace(spark, root, store_root, "serve")
    publish_gold(lake)
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in GOLD.fields]
    return _materialize(lake, GOLD_SNAPSHOT, lake.table(GOLD_EVENTS).select(*typed))


def publish_named_tables(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Publish silver, gold and the live view by name, then load what gold lacks.

    Returns for each name what another session then finds under it: its kind, rows and distinct ids.
    Publishing again from the same input gives the same result.
    """
    lake = Workspace(spark, root, store_root, "named-tables")
    lake.adopt(SILVER_EVENTS)
    lake.store.publish(SILVER_EVENTS)
    publish_gold(lake)
    enrich_into_gold(lake, lake.table(SILVER_EVENTS), lake.source(PLACES))
    found = None
    for name, kind in ((SILVER_EVENTS, "table"), (GOLD_EVENTS, "table"), (GOLD_LIVE_VIEW, "view")):
        counts = spark.table(lake.store.full_name(name)).agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_ids"))
        counts = counts.select(F.lit(name).alias("name"), F.lit(kind).alias("kind"), "n_rows", "n_ids")
        found = counts if found is None else found.union(counts)
    return found


# -- bronze -------------------------------------------------------------------------------


def land_replies(lake: Workspace, log: DataFrame, bronze: BronzeZone, history: DataFrame | None = None) -> None:
    """Land every window's latest successful reply; record failures and bad bodies.

    Bodies are parsed once into a written copy that all three outputs read.  ``history``
    (all replies seen so far, for a stream landing batch by batch) decides which windows
    are still failed; by default the given log alone does.
    """
    largest = log.agg(F.max(F.octet_length("body"))).first()[0] or 1
    per_file = max(1, REPLY_BYTES_PER_FILE // max(1, largest))
    log = _materialize(lake, "_parsed_replies", replies.parse_replies(log), per_file)
    bronze.land(replies.latest_query_replies(log), per_file)
    failed = replies.failed_query_windows(history if history is not None else log)
    if history is None and lake.store.exists(FAILED_WINDOWS):
        # Windows that failed earlier stay listed until a later request for them.
        asked = log.filter(F.col("kind") == "query").selectExpr("starttime window_start", "endtime window_end").distinct()
        earlier = lake.store.read(FAILED_WINDOWS).join(asked, ["window_start", "window_end"], "left_anti")
        failed = failed.unionByName(earlier)
    lake.store.replace(FAILED_WINDOWS, failed)
    set_aside(lake, REPLY_QUARANTINE, replies.unparseable_replies(log))


def bronze_land_replies(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Land each window's latest successful query reply; return the landed rows read back."""
    lake = Workspace(spark, root, store_root, "bronze")
    bronze = BronzeZone(lake.store)
    land_replies(lake, lake.source(FEED_REPLIES), bronze)
    return bronze.read_current()


def bronze_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Canonical names of the landed files whose names carry a raw time stamp."""
    from tremor.sources.tables import read_table

    return canonical_names(read_table(spark, root, LANDED_FILES))


def feed_fetch(spark: SparkSession, root: str, transport=None) -> DataFrame:
    """Replies to the query and count request of every window in the request log.

    Without a transport the recorded log answers (latest reply per URL), so the job runs
    without a network; pass :class:`~tremor.sources.feed.HttpTransport` to fetch live.
    """
    from tremor.sources.tables import read_table

    log = read_table(spark, root, FEED_REPLIES)
    requests = replies.feed_requests(log)
    return _fetch(requests, transport or ReplayTransport(log))


# -- end-to-end loads -----------------------------------------------------------------------


def latest_query_day(log: DataFrame) -> dt.date | None:
    """End day of the newest requested query window: the run date of the last daily load."""
    row = log.filter(F.col("kind") == "query").agg(F.max("endtime")).first()
    return None if row is None or row[0] is None else windows._date(row[0])


FETCH_LOG = "fetched_replies"


def fetch_into_log(lake: Workspace, requests: DataFrame, transport, run_id: int) -> DataFrame:
    """Fetch requests through a transport and append the replies to the store's reply log.

    The replies are written before anything branches on them, since Spark may run a fetch
    task twice; returns the appended rows in the reply-log layout.
    """
    fetched = _fetch(requests, transport).select(
        F.xxhash64(F.lit(uuid.uuid4().hex), "kind", "url").alias("reply_id"),
        F.lit(run_id).cast("long").alias("run_id"),
        "kind",
        "starttime",
        "endtime",
        "url",
        F.current_timestamp().alias("requested_at"),
        F.col("status").cast("int").alias("status"),
        "body",
    )
    written = _materialize(lake, "_fetched_batch", fetched, FETCHED_PER_FILE)
    lake.store.append(FETCH_LOG, written, FETCHED_PER_FILE)
    return written


def daily_load(
    spark: SparkSession, root: str, as_of=None, store_root: str | None = None, transport=None
) -> DataFrame:
    """Land yesterday's reply, merge it into silver, enrich the last seven days into gold.

    Without a transport the window's reply is taken from the recorded request log; with
    one (for example :class:`~tremor.sources.feed.HttpTransport`) the window is fetched
    now and the reply is appended to the store's log first.  Returns the rows appended to
    gold.
    """
    lake = Workspace(spark, root, store_root, "daily")
    log = lake.source(FEED_REPLIES) if transport is None or lake.has_source(FEED_REPLIES) else None
    default_day = latest_query_day(log) if log is not None else None
    as_of = windows._date(as_of) if as_of else (default_day or dt.datetime.now(dt.timezone.utc).date())
    start, end = replies.daily_window(as_of)
    if transport is not None:
        window = spark.range(1).select(F.lit(start).alias("starttime"), F.lit(end).alias("endtime"))
        requests = replies.feed_requests(window).filter(F.col("kind") == "query")
        run_id = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1000)
        log = fetch_into_log(lake, requests, transport, run_id)
    window_log = log.filter((F.col("starttime") == start) & (F.col("endtime") == end))
    bronze = BronzeZone(lake.store)
    land_replies(lake, window_log, bronze)
    # A window never requested at all is a failure too: list it with no attempts.
    requested = spark.range(1).select(F.lit(start).alias("window_start"), F.lit(end).alias("window_end"))
    landed_ok = replies.latest_query_replies(window_log).select(
        F.col("starttime").alias("window_start"), F.col("endtime").alias("window_end")
    )
    failed = lake.store.read(FAILED_WINDOWS)
    missing = requested.join(landed_ok, ["window_start", "window_end"], "left_anti").join(
        failed.select("window_start", "window_end"), ["window_start", "window_end"], "left_anti"
    )
    lake.store.append(
        FAILED_WINDOWS,
        missing.select(
            "window_start",
            "window_end",
            F.lit(0).cast("long").alias("attempts"),
            F.lit(None).cast("int").alias("last_status"),
            F.lit(None).cast("timestamp").alias("last_requested_at"),
        ),
    )
    landed = bronze.read_current().filter((F.col("window_start") == start) & (F.col("window_end") == end))
    merge_new_into_silver(lake, replies.flat_from_feature_text(landed))
    recent = filters.filter_lookback(lake.table(SILVER_EVENTS), as_of)
    return enrich_into_gold(lake, recent, lake.source(PLACES))


def live_day_counts(lake: Workspace, transport, seed, boundary, cap: int) -> DataFrame:
    """The feed's own event count for each day of ``[seed, boundary)``, asked for now.

    A day whose count the feed does not give counts as full, so it gets a window of its own.
    """
    seed, boundary = windows._date(seed), windows._date(boundary)
    days = lake.spark.range(max(0, (boundary - seed).days)).select(F.date_add(F.lit(seed), F.col("id").cast("int")).alias("day"))
    counts = feed_day_counts(days, transport).select("day", F.coalesce("n", F.lit(cap)).cast("long").alias("n"))
    return _materialize(lake, "feed_day_counts", counts)


def land_planned_windows(lake: Workspace, day_counts: DataFrame, seed, boundary, cap: int, transport) -> DataFrame:
    """Plan windows under the feed's cap, fetch and land them; return all rows landed so far."""
    plan = _materialize(lake, "backfill_plan", windows.plan_capped_windows(day_counts, boundary, seed, cap))
    requests = plan.select(
        F.date_format("window_start", "yyyy-MM-dd").alias("starttime"),
        F.date_format("window_end", "yyyy-MM-dd").alias("endtime"),
    )
    queries = replies.feed_requests(requests).filter(F.col("kind") == "query")
    bronze = BronzeZone(lake.store)
    land_replies(lake, fetch_into_log(lake, queries, transport, 0), bronze)
    return bronze.read_current()


def first_backfill(
    spark: SparkSession,
    places: DataFrame,
    transport,
    as_of,
    seed=windows.DEFAULT_SEED,
    cap: int = windows.DEFAULT_CAP,
    store_root: str | None = None,
) -> DataFrame:
    """First historical load into an empty store: all events with ``seed <= time < as_of``.

    Asks the feed for its event counts, plans windows under its cap, fetches and lands each,
    and fills silver and gold.  Returns gold with ``window_start``, the first day of the window
    that brought the event.  Running it again on the same store adds nothing.
    """
    lake = Workspace(spark, None, store_root, "first-backfill")
    counts = live_day_counts(lake, transport, seed, as_of, cap)
    landed = land_planned_windows(lake, counts, seed, as_of, cap, transport)
    merge_new_into_silver(lake, replies.flat_from_feature_text(landed))
    enrich_into_gold(lake, lake.table(SILVER_EVENTS), places)
    window = landed.groupBy("id").agg(F.min(F.to_date("window_start")).alias("window_start"))
    return lake.table(GOLD_EVENTS).join(window, "id").select(*GOLD_COLUMNS, "window_start")


def backfill_load(
    spark: SparkSession,
    root: str,
    seed=windows.DEFAULT_SEED,
    as_of=None,
    cap: int = windows.DEFAULT_CAP,
    store_root: str | None = None,
    transport=None,
) -> DataFrame:
    """Historical load: plan capped windows up to the boundary, fetch and land them, merge
    every landed file into silver and enrich all of silver into gold.

    The boundary is the earliest stored silver day (``as_of`` when silver is empty).  With a
    transport, the feed is asked for its event count of each day; without one, the counts are
    the latest successful probe of each day in the recorded log, which also answers the
    queries.  Returns the rows appended to gold.
    """
    from tremor.plans.feed import backfill_boundary_of

    lake = Workspace(spark, root, store_root, "backfill")
    log = lake.source(FEED_REPLIES) if transport is None or lake.has_source(FEED_REPLIES) else None
    last_day = latest_query_day(log) if as_of is None and log is not None else None
    as_of = windows._date(as_of) if as_of else (last_day or dt.datetime.now(dt.timezone.utc).date())
    silver = lake.table(SILVER_EVENTS) if lake.has_table(SILVER_EVENTS) else None
    boundary = (
        backfill_boundary_of(silver, as_of).first()["boundary"] if silver is not None else as_of
    )
    if transport is None:
        probes = replies.count_probes(log.withColumn("run_id", F.lit(0).cast("long")))
        counts, transport = windows.day_counts_from_probes(probes), ReplayTransport(log)
    else:
        counts = live_day_counts(lake, transport, seed, boundary, cap)
    landed_now = replies.flat_from_feature_text(land_planned_windows(lake, counts, seed, boundary, cap, transport))
    landed_before = flatten_features(lake.source(FEED_FEATURES))
    merge_new_into_silver(lake, landed_before.unionByName(landed_now))
    return enrich_into_gold(lake, lake.table(SILVER_EVENTS), lake.source(PLACES))
