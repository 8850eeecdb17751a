"""Events that the feed has withdrawn: a later answer covers their time and no longer holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.functions.columns import utc_date
from tremor.operators.replies import query_replies


def answers(replies: DataFrame) -> DataFrame:
    """Successful query replies as ``answer`` (request time, then reply id), their window and features."""
    return query_replies(replies).where("features IS NOT NULL").select(
        F.struct("requested_at", "reply_id").alias("answer"), F.col("starttime").try_cast("date").alias("start"),
        F.col("endtime").try_cast("date").alias("end"), "features")


def latest_answers(answered: DataFrame) -> DataFrame:
    """The latest answer that covers each UTC day: at most one row per day, however many windows overlap."""
    days = F.explode(F.sequence("start", F.date_sub("end", 1)))
    return answered.where("start < end").select(days.alias("day"), "answer").groupBy("day").agg(F.max("answer").alias("judge"))


def last_seen(answered: DataFrame) -> DataFrame:
    """The latest answer that holds each event id."""
    ids = answered.select("answer", F.explode("features").alias("feature")).select(F.get_json_object("feature", "$.id").alias("id"), "answer")
    return ids.where("id IS NOT NULL").groupBy("id").agg(F.max("answer").alias("seen"))


def withdrawn(stored: DataFrame, judges: DataFrame, seen: DataFrame) -> DataFrame:
    """The stored rows that were withdrawn, with ``reply_id``, the answer that shows it.

    The latest answer covering a row's time judges it.  The row is withdrawn if that answer is newer than
    the row's ``updated``, and neither it nor a later one holds the id.  Rows without an id or a time,
    and those that no answer covers, stay.
    """
    judged = stored.where("id IS NOT NULL").withColumn("day", utc_date("time")).join(judges, "day")
    return judged.where("judge.requested_at > updated").join(seen, "id", "left").where("seen IS NULL OR seen < judge").select(
        *stored.columns, F.col("judge.reply_id").alias("reply_id"))
