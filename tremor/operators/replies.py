"""The feed request log: building requests, judging replies and unwrapping features.

A reply log row is one HTTP exchange: ``(reply_id, run_id, kind, starttime, endtime, url,
requested_at, status, body)``.  ``kind`` is ``count`` (a bare integer body) or ``query``
(a GeoJSON FeatureCollection).  Retries, repeated windows and truncated bodies are normal,
so every consumer picks per window the latest usable reply, ordered by
``(requested_at, reply_id)``, with one aggregate per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.functions.columns import FEED_BASE_URL, feed_url, parse_count_body
from tremor.operators.flatten import flat_columns
from tremor.schemas import RAW_FEATURE, SILVER_COLUMNS

# The envelope is parsed only down to the features array; each feature stays JSON text.
ENVELOPE = "features ARRAY<STRING>"


def features_array(body: Column | str = "body") -> Column:
    """The ``features`` array of a FeatureCollection body as JSON texts; NULL when the body
    is not a JSON object holding an array under ``features``."""
    b = F.col(body) if isinstance(body, str) else body
    # As the one element of an array, a body with text after its object does not parse.
    parsed = F.from_json(F.concat(F.lit("["), b, F.lit("]")), f"ARRAY<STRUCT<{ENVELOPE.replace(' ', ': ', 1)}>>")
    return F.when(F.size(parsed) == 1, parsed[0]["features"])


def parse_replies(replies: DataFrame) -> DataFrame:
    """The reply log with each query body's features array parsed into ``features``.

    Writing this once lets every consumer (landing, failures, quarantine) share one parse of
    bodies that can run to megabytes each.
    """
    return replies.withColumn(
        "features", F.when(F.col("kind") == "query", features_array("body"))
    )


def _features_of(df: DataFrame) -> Column:
    return F.col("features") if "features" in df.columns else features_array("body")


def reply_ok(kind: str = "kind", status: str = "status", body: str = "body", features: Column | None = None) -> Column:
    """Whether a reply succeeded: status 200 and a body usable for its kind."""
    parsed = features if features is not None else features_array(body)
    usable = (
        F.when(F.col(kind) == "count", parse_count_body(body).isNotNull())
        .when(F.col(kind) == "query", parsed.isNotNull())
        .otherwise(F.lit(False))
    )
    return (F.col(status) == 200) & F.coalesce(usable, F.lit(False))


def _latest(order_cols: list[str], payload: list[Column]) -> Column:
    return F.max(F.struct(*[F.col(c) for c in order_cols], *payload))


def feed_requests(windows: DataFrame, base: str = FEED_BASE_URL) -> DataFrame:
    """Two requests per distinct (starttime, endtime): the event query and the event count."""
    pairs = windows.select("starttime", "endtime").distinct()
    kinds = F.explode(F.array(F.lit("query"), F.lit("count"))).alias("kind")
    req = pairs.select("starttime", "endtime", kinds)
    return req.select("starttime", "endtime", "kind", feed_url("kind", "starttime", "endtime", base).alias("url"))


def daily_window(as_of) -> tuple[str, str]:
    """The daily load's window: from the day before ``as_of`` to ``as_of`` (yyyy-MM-dd)."""
    import datetime as dt

    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)[:10])
    return (d - dt.timedelta(days=1)).isoformat(), d.isoformat()


def count_probes(replies: DataFrame) -> DataFrame:
    """One event count per (run_id, starttime, endtime) of the count probes.

    ``n`` is the integer of the latest status-200 reply whose trimmed body is a decimal
    integer; windows without one keep ``n`` NULL and ``ok`` false.
    """
    counts = replies.filter(F.col("kind") == "count").select(
        "run_id",
        "starttime",
        "endtime",
        "requested_at",
        "reply_id",
        F.when(F.col("status") == 200, parse_count_body("body")).alias("n"),
    )
    good = F.when(F.col("n").isNotNull(), F.struct("requested_at", "reply_id", "n"))
    per_window = counts.groupBy("run_id", "starttime", "endtime").agg(F.max(good).alias("__best"))
    return per_window.select(
        "run_id",
        F.col("starttime").try_cast("date").alias("day"),
        F.col("endtime").try_cast("date").alias("end_day"),
        F.col("__best.n").alias("n"),
        F.col("__best").isNotNull().alias("ok"),
        "starttime",
        "endtime",
    )


def feed_status_split(replies: DataFrame, by: tuple[str, ...] = ("kind", "run_id", "starttime", "endtime")) -> DataFrame:
    """Windows that never got a successful reply, with attempts and their last failure."""
    per_window = replies.groupBy(*by).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(reply_ok(features=_features_of(replies)).cast("int")).alias("__any_ok"),
        _latest(["requested_at", "reply_id"], [F.col("status")]).alias("__last"),
    )
    return per_window.filter(F.col("__any_ok") == 0).select(
        *by,
        "attempts",
        F.col("__last.status").alias("last_status"),
        F.col("__last.requested_at").alias("last_requested_at"),
    )


def failed_window_retry(replies: DataFrame, base: str = FEED_BASE_URL) -> DataFrame:
    """Retry requests for every (kind, window) that no run ever fetched successfully."""
    failed = feed_status_split(replies, by=("kind", "starttime", "endtime"))
    return failed.select(
        "kind", "starttime", "endtime", "attempts", feed_url("kind", "starttime", "endtime", base).alias("url")
    )


def query_replies(replies: DataFrame) -> DataFrame:
    """Status-200 query replies with their parsed features array (NULL when unparseable)."""
    return replies.filter((F.col("kind") == "query") & (F.col("status") == 200)).select(
        "reply_id", "run_id", "starttime", "endtime", "requested_at", _features_of(replies).alias("features")
    )


def unparseable_replies(replies: DataFrame) -> DataFrame:
    """Status-200 query replies whose body is not a FeatureCollection: the quarantine."""
    parsed = replies.filter((F.col("kind") == "query") & (F.col("status") == 200)).withColumn(
        "__features", _features_of(replies)
    )
    return parsed.filter(F.col("__features").isNull()).drop("__features", "features")


def latest_query_replies(replies: DataFrame) -> DataFrame:
    """Per (starttime, endtime): the latest status-200 query reply that parses.

    The aggregate keeps the parsed array of one reply per window and partition, so the
    shuffle carries each window's winning body once.
    """
    ok = query_replies(replies).filter(F.col("features").isNotNull())
    best = ok.groupBy("starttime", "endtime").agg(
        F.max(F.struct("requested_at", "reply_id", "features")).alias("__best")
    )
    return best.select(
        "starttime",
        "endtime",
        F.col("__best.reply_id").alias("reply_id"),
        F.col("__best.requested_at").alias("requested_at"),
        F.col("__best.features").alias("features"),
    )


def explode_features(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per array element: ``keep`` columns, ``position`` and the ``feature`` text."""
    return parsed.select(*keep, F.posexplode("features").alias("position", "feature")).withColumn(
        "position", F.col("position").cast("int")
    )


def land_rows(replies: DataFrame) -> DataFrame:
    """Rows to land: each window's latest successful reply, one row per feature."""
    best = latest_query_replies(replies)
    rows = explode_features(best, ["starttime", "endtime", "reply_id"])
    return rows.select(
        F.col("starttime").alias("window_start"),
        F.col("endtime").alias("window_end"),
        "reply_id",
        "position",
        F.get_json_object("feature", "$.id").alias("id"),
        "feature",
    )


def failed_query_windows(replies: DataFrame) -> DataFrame:
    """Query windows with no parseable status-200 reply, with their latest status."""
    q = replies.filter(F.col("kind") == "query")
    return feed_status_split(q, by=("starttime", "endtime")).select(
        F.col("starttime").alias("window_start"),
        F.col("endtime").alias("window_end"),
        "attempts",
        "last_status",
        "last_requested_at",
    )


def parse_features(features: DataFrame, column: str = "feature") -> DataFrame:
    """Parse feature JSON texts with the raw feature schema into a struct column ``f``."""
    return features.withColumn("f", F.from_json(F.col(column), RAW_FEATURE))


def feed_unwrap(replies: DataFrame) -> DataFrame:
    """One flat silver-shaped row per feature of every successful query reply."""
    ok = query_replies(replies).filter(F.col("features").isNotNull())
    rows = parse_features(explode_features(ok, ["reply_id"]))
    return rows.select("reply_id", "position", *flat_columns("f."))


def flat_from_feature_text(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Silver columns of landed feature texts (the ``feature`` column)."""
    parsed = parse_features(rows)
    return parsed.select(*(keep or []), *flat_columns("f.")).select(*(keep or []), *SILVER_COLUMNS)
