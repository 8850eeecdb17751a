"""Data-quality views over landed features and stored tables.

They answer the questions an operator of the loads asks: how many events per day and per
network, what each landed file holds, which files repeat rows, which revisions the
insert-only loads ignored, which events arrive too late for the daily lookback, and where
the silver and gold tables disagree.  Each is one or two aggregates with map-side
combining; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremor.functions.columns import epoch_ms_to_timestamp, normalize_magtype, utc_date
from tremor.operators.geocode import nearest_place

MS_PER_DAY = 86_400_000


def _event_day(raw: DataFrame) -> F.Column:
    return utc_date(epoch_ms_to_timestamp(F.col("properties.time")))


def daily_event_counts(raw: DataFrame) -> DataFrame:
    """Rows, distinct ids and strongest magnitude per UTC day of event time."""
    return (
        raw.filter(F.col("properties.time").isNotNull())
        .groupBy(_event_day(raw).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("id").alias("n_ids"),
            F.max(F.col("properties.mag").cast("double")).alias("max_mag"),
        )
    )


def network_activity(raw: DataFrame) -> DataFrame:
    """Rows, distinct events and share of all rows per contributing network."""
    per_net = raw.groupBy(F.col("properties.net").alias("net")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_ids")
    )
    # One row per network (a few dozen), so the grand total is a window over all of them.
    total = F.sum("n_rows").over(Window.partitionBy())
    return per_net.select("net", "n_rows", "n_ids", (F.col("n_rows") / total).alias("share"))


def landed_file_stats(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct ids, missing ids and the event-time range."""
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id").alias("n_ids"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("n_null_id"),
        F.min("properties.time").alias("__lo"),
        F.max("properties.time").alias("__hi"),
    )
    joined = files.select("path", "name").join(per_file, files["path"] == per_file["source_file"], "left")
    return joined.select(
        "path",
        "name",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_ids", F.lit(0)).cast("long").alias("n_ids"),
        F.coalesce("n_null_id", F.lit(0)).cast("long").alias("n_null_id"),
        epoch_ms_to_timestamp("__lo").alias("min_time"),
        epoch_ms_to_timestamp("__hi").alias("max_time"),
    )


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Files holding exact repeated rows (all columns, nested fields included).

    Rows are compared through a SHA-256 digest of their JSON form (a NULL field is left
    out of the JSON, so NULLs compare equal), which keeps the shuffle to a file name and
    32 bytes per distinct row instead of the whole raw feature.
    """
    cols = [c for c in raw.columns if c != "source_file"]
    digest = F.sha2(F.to_json(F.struct(*cols)), 256)
    copies = raw.groupBy("source_file", digest.alias("__row")).agg(F.count(F.lit(1)).alias("__copies"))
    per_file = copies.groupBy("source_file").agg(
        F.sum("__copies").alias("n_rows"), F.count(F.lit(1)).alias("__distinct")
    )
    return per_file.select(
        "source_file", "n_rows", (F.col("n_rows") - F.col("__distinct")).alias("n_repeats")
    ).filter(F.col("n_repeats") > 0)


def magtype_variants(raw: DataFrame) -> DataFrame:
    """Every raw magnitude-type spelling with its normalized form and row count."""
    mt = F.col("properties.magType")
    return raw.groupBy(mt.alias("magType")).agg(F.count(F.lit(1)).alias("n")).select(
        "magType", normalize_magtype("magType").alias("normalized"), "n"
    )


def late_arrivals(raw: DataFrame, days: float = 7.0) -> DataFrame:
    """Events first published more than ``days`` after they happened."""
    t, u = F.col("properties.time"), F.col("properties.updated")
    per_id = (
        raw.filter(F.col("id").isNotNull() & t.isNotNull() & u.isNotNull())
        .groupBy("id")
        .agg(F.min(t).alias("__t"), F.min(u).alias("__u"))
    )
    lag = (F.col("__u") - F.col("__t")).cast("double") / F.lit(float(MS_PER_DAY))
    return per_id.select(
        "id",
        epoch_ms_to_timestamp("__t").alias("time"),
        epoch_ms_to_timestamp("__u").alias("first_updated"),
        lag.alias("lag_days"),
    ).filter(F.col("lag_days") > F.lit(days))


def stale_silver_rows(silver: DataFrame, raw: DataFrame) -> DataFrame:
    """Stored ids for which the landed files hold a newer revision."""
    stored = silver.filter(F.col("id").isNotNull()).groupBy("id").agg(F.max("updated").alias("stored_updated"))
    landed = (
        raw.filter(F.col("id").isNotNull())
        .select("id", epoch_ms_to_timestamp("properties.updated").alias("u"))
        .distinct()
    )
    joined = landed.join(stored, "id", "inner")
    return (
        joined.groupBy("id", "stored_updated")
        .agg(
            F.max("u").alias("latest_updated"),
            F.count(F.when(F.col("u") > F.col("stored_updated"), 1)).alias("n_newer"),
        )
        .filter(F.col("latest_updated") > F.col("stored_updated"))
        .select("id", "stored_updated", "latest_updated", F.col("n_newer").cast("long"))
    )


def silver_gold_reconcile(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Ids found only in silver or only in gold, with their row counts on that side."""
    s = silver.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("ns"))
    g = gold.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("ng"))
    both = s.join(g, "id", "full_outer")
    return both.filter(F.col("ns").isNull() | F.col("ng").isNull()).select(
        "id",
        F.when(F.col("ng").isNull(), F.lit("silver_only")).otherwise(F.lit("gold_only")).alias("side"),
        F.coalesce("ns", "ng").alias("n"),
    )


def window_coverage_gaps(raw: DataFrame) -> DataFrame:
    """UTC days strictly inside the landed span on which no feature has its time.

    The days with events are a set bounded by the calendar span (one row per day), so the
    candidate days are generated from the two bounds and anti-joined against it.
    """
    days = raw.filter(F.col("properties.time").isNotNull()).select(_event_day(raw).alias("day")).distinct()
    bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    span = bounds.filter(F.col("hi") > F.date_add("lo", 1)).select(
        F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("day")
    )
    return span.join(days, "day", "left_anti")


def count_reconcile(probes: DataFrame, raw: DataFrame) -> DataFrame:
    """Feed day counts against the distinct landed ids of each probed window.

    Landed rows are first reduced to distinct (day, id) pairs, so repeated rows and copies
    in several files shuffle once per partition; each probed window (a day or a few) then
    counts the distinct ids over its days.
    """
    pairs = (
        raw.filter(F.col("id").isNotNull() & F.col("properties.time").isNotNull())
        .select(_event_day(raw).alias("__d"), "id")
        .distinct()
    )
    ok = probes.filter("ok").select("run_id", "day", "end_day", F.col("n").alias("n_probe"))
    days = ok.filter(F.col("end_day") > F.col("day")).select(
        "run_id", "day", F.explode(F.sequence("day", F.date_sub("end_day", 1))).alias("__d")
    )
    landed = days.join(pairs, "__d", "inner").groupBy("run_id", "day").agg(F.countDistinct("id").alias("n_landed"))
    out = ok.join(landed, ["run_id", "day"], "left")
    n_landed = F.coalesce("n_landed", F.lit(0)).cast("long")
    return out.select(
        "run_id", "day", "n_probe", n_landed.alias("n_landed"), (F.col("n_probe") - n_landed).cast("long").alias("diff")
    )


def country_code_audit(gold: DataFrame, places: DataFrame) -> DataFrame:
    """Gold rows whose stored country code differs from the nearest gazetteer place's."""
    rows = gold.filter(F.col("id").isNotNull())
    nearest = nearest_place(rows, places).select(
        F.col("latitude").alias("__lat"),
        F.col("longitude").alias("__lon"),
        F.col("place_id"),
        F.col("country_code").alias("computed_code"),
    )
    joined = rows.join(
        nearest, (rows["latitude"] == nearest["__lat"]) & (rows["longitude"] == nearest["__lon"]), "left"
    )
    return joined.filter(~F.col("country_code").eqNullSafe(F.col("computed_code"))).select(
        "id",
        "latitude",
        "longitude",
        F.col("country_code").alias("stored_code"),
        "computed_code",
        "place_id",
    )


def ingest_lag(raw: DataFrame, lookback_days: float = 7.0, accuracy: int = 10_000) -> DataFrame:
    """Per contributing network: how long its events take to be first published.

    For each id, the lag is its first update minus its event time; per network the job
    reports the number of events, approximate median, 90th and 99th percentile lags in
    hours, and the share of events first published later than the daily lookback.
    """
    t, u = F.col("properties.time"), F.col("properties.updated")
    per_id = (
        raw.filter(F.col("id").isNotNull() & t.isNotNull() & u.isNotNull())
        .groupBy("id")
        .agg(F.min(t).alias("__t"), F.min(u).alias("__u"), F.max(F.col("properties.net")).alias("net"))
    )
    lag_h = ((F.col("__u") - F.col("__t")).cast("double") / F.lit(3_600_000.0)).alias("lag_hours")
    lags = per_id.select("net", lag_h)
    q = F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], accuracy)
    return lags.groupBy("net").agg(
        F.count(F.lit(1)).alias("n_ids"),
        q.alias("__q"),
        F.avg((F.col("lag_hours") > F.lit(lookback_days * 24.0)).cast("double")).alias("share_late"),
    ).select(
        "net",
        "n_ids",
        F.col("__q")[0].alias("p50_hours"),
        F.col("__q")[1].alias("p90_hours"),
        F.col("__q")[2].alias("p99_hours"),
        "share_late",
    )


def latest_properties(raw: DataFrame, fields: list[str]) -> DataFrame:
    """Per non-null id, the given properties of its latest revision (largest ``updated``,
    then the greatest values), as one partial aggregate."""
    u = F.col("properties.updated")
    best = raw.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(F.struct(u.alias("updated"), *[F.col(f"properties.{f}").alias(f) for f in fields])).alias("__p")
    )
    return best.select("id", *[F.col(f"__p.{f}").alias(f) for f in fields])


def _gold_codes(gold: DataFrame) -> DataFrame:
    """One (id, country_code, sig_class) per gold id: the row of its latest update."""
    return (
        gold.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct("updated", "country_code", "sig_class")).alias("__g"))
        .select("id", F.col("__g.country_code").alias("country_code"), F.col("__g.sig_class").alias("sig_class"))
    )


def felt_reports_by_country(raw: DataFrame, gold: DataFrame) -> DataFrame:
    """Per country code and class: events people reported feeling, the reports, and the
    strongest community (cdi) and instrumental (mmi) intensities, from each event's latest
    revision."""
    props = latest_properties(raw, ["felt", "cdi", "mmi"])
    joined = _gold_codes(gold).join(props, "id")
    return joined.groupBy("country_code", "sig_class").agg(
        F.count(F.when(F.col("felt") > 0, 1)).alias("felt_events"),
        F.coalesce(F.sum("felt"), F.lit(0)).cast("long").alias("felt_reports"),
        F.max("cdi").alias("max_cdi"),
        F.max("mmi").alias("max_mmi"),
    )


def tsunami_alerts(raw: DataFrame, gold: DataFrame) -> DataFrame:
    """Per country code and UTC day: events flagged for tsunami or carrying an alert level,
    with the strongest magnitude and the alert levels seen (a handful of values)."""
    props = latest_properties(raw, ["tsunami", "alert", "time", "mag"])
    flagged = props.filter((F.col("tsunami") == 1) | F.col("alert").isNotNull())
    joined = flagged.join(_gold_codes(gold), "id", "left")
    day = utc_date(epoch_ms_to_timestamp("time"))
    return joined.filter(F.col("time").isNotNull()).groupBy("country_code", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("tsunami") == 1, 1)).alias("n_tsunami"),
        F.max(F.col("mag").cast("double")).alias("strongest_mag"),
        F.array_sort(F.collect_set("alert")).alias("alert_levels"),
    )
