"""Alarms for bursts of earthquakes in one area, kept current as events arrive.

Events come in any order, years late, and in several versions, so no watermark can close a burst.  The
stream's state holds each event's latest version, in the state store.  An event counts in one slot, an area
during one span of time no longer than the gap that ends a burst: events of one slot always belong together.
Each batch counts only the slots anew that its events enter or leave, and bursts are chains of slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.plans.workspace import Workspace
from tremor.schemas import SILVER_COLUMNS
from tremor.sources.tables import SILVER_EVENTS
from tremor.streaming.jobs import _run, table_stream

MEMBERS, SLOTS, ALARMS = "swarm_members", "swarm_slots", "swarm_alarms"
SLOT = ["area_lat", "area_lon", "span"]


def slot_of(event: str, gap_hours: float) -> Column:
    """The slot of an event; null without a time or a finite position."""
    lat, lon, time = (F.col(f"{event}.{c}") for c in ("latitude", "longitude", "time"))
    finite = (F.abs(lat) < float("inf")) & (F.abs(lon) < float("inf"))
    span = F.floor(F.unix_micros(time) / int(gap_hours * 3_600_000_000))
    return F.when(finite & time.isNotNull(), F.struct(
        F.floor(lat).cast("int").alias("area_lat"), F.floor(lon).cast("int").alias("area_lon"), span.alias("span")))


def bursts(slots: DataFrame, gap_hours: float, min_events: int) -> DataFrame:
    """Chains of slots in which every event follows the one before it by less than the gap."""
    before = Window.partitionBy("area_lat", "area_lon").orderBy("span")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(before)) >= int(gap_hours * 3_600_000_000)
    chained = slots.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("burst", F.sum("starts").over(before))
    return chained.groupBy("area_lat", "area_lon", "burst").agg(
        F.min("first").alias("start_time"), F.max("last").alias("end_time"), F.sum("n").alias("n_events"), F.max("strongest").alias("strongest_mag"),
    ).where(F.col("n_events") >= min_events).drop("burst")


def stream_swarm_alarms(
    spark: SparkSession, root: str, store_root: str | None = None, gap_hours: float = 6.0, min_events: int = 10,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bursts of at least ``min_events`` earthquakes in areas of one square degree, from silver as it grows.

    A burst ends when no event follows within ``gap_hours``.  The table ``swarm_alarms`` is current after
    each batch, and neither batches nor restarts change the result.
    """
    lake = Workspace(spark, root, store_root, "swarms")
    members, slots = f"{lake.store.root}/{MEMBERS}", f"{lake.store.root}/{SLOTS}"

    rest = [c for c in SILVER_COLUMNS if c not in ("id", "updated")]
    version = F.struct("updated", *rest)
    events = table_stream(spark, root, SILVER_EVENTS, max_files_per_trigger).where("id IS NOT NULL").withColumn("version", version)
    events = events.withColumn("slot", slot_of("version", gap_hours))
    # An event leaves a slot when a later version moves it, so the state keeps all slots it was in.
    tracked = events.groupBy("id").agg(F.max("version").alias("version"), F.collect_set("slot").alias("slots"))

    def count_anew(batch: DataFrame, batch_id: int) -> None:
        current = slot_of("version", gap_hours)
        entries = batch.withColumn("current", current).select("id", F.explode("slots").alias("slot"), "current", "version.time", "version.mag")
        entries = entries.select("id", "slot.*", F.when(F.col("slot") == F.col("current"), F.struct("time", "mag")).alias("event"))
        # Slots of one month share a folder, so that a batch reads only the months it touches.  A batch that is
        # run again after a failure adds the same rows once more, which changes nothing below.
        month = F.date_format(F.timestamp_micros((F.col("span") * int(gap_hours * 3_600_000_000)).cast("long")), "yyyy-MM")
        entries.withColumn("month", month).write.mode("append").partitionBy("month").parquet(f"{members}/batch={batch_id}")

        stored = spark.read.schema("id string, area_lat int, area_lon int, span long, event struct<time: timestamp, mag: double>, batch long, month string").parquet(members)
        stored = stored.where(F.col("batch") <= batch_id)
        touched = stored.where(F.col("batch") == batch_id).select("month", *SLOT).distinct()
        latest = stored.join(touched, ["month", *SLOT], "left_semi").groupBy(*SLOT, "id").agg(F.max_by("event", "batch").alias("event"))
        mag = F.when(~F.isnan("event.mag"), F.col("event.mag"))
        latest.groupBy(*SLOT).agg(F.count("event").alias("n"), F.min("event.time").alias("first"), F.max("event.time").alias("last"),
                                  F.max(mag).alias("strongest")).write.mode("append").parquet(f"{slots}/batch={batch_id}")

        counted = spark.read.schema("area_lat int, area_lon int, span long, n long, first timestamp, last timestamp, strongest double, batch long").parquet(slots)
        newest = counted.where(F.col("batch") <= batch_id).groupBy(*SLOT).agg(F.max_by(F.struct("n", "first", "last", "strongest"), "batch").alias("counted"))
        lake.store.replace(ALARMS, bursts(newest.select(*SLOT, "counted.*").where("n > 0"), gap_hours, min_events))

    _run(tracked, lake, "swarms", count_anew, trigger, output_mode="update")
    return lake.store.read(ALARMS)
