"""Jobs that take rows out of stored tables which insert-only loading would keep for ever.

What is taken out is written to a table of its own before the stored table is rewritten without it, so
a job that is stopped and run again loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.operators.withdrawals import answers, last_seen, latest_answers, withdrawn
from tremor.plans.loads import set_aside
from tremor.plans.workspace import Workspace
from tremor.session import cut_lineage
from tremor.sources.tables import FEED_FEATURES, FEED_REPLIES, GOLD_EVENTS, SILVER_EVENTS

#: Rows taken out of silver and gold go to one table each, named after the layer.
WITHDRAWN = "withdrawn_events"
NON_EARTHQUAKES = "non_earthquakes"


def take_out(lake: Workspace, name: str, rows: DataFrame, key: list[str]) -> None:
    """Rewrite a stored table without the rows whose ``key`` is among ``rows``; without any, it stays as it is."""
    if not rows.isEmpty():
        lake.store.replace(name, lake.table(name).join(rows.select(key).distinct(), key, "left_anti").select(lake.table(name).columns))


def withdrawn_events(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Take events that the feed has withdrawn out of silver and gold; return what was taken out.

    See :func:`~tremor.operators.withdrawals.withdrawn` for what counts as withdrawn.  Running it again
    on the same store withdraws nothing.
    """
    lake = Workspace(spark, root, store_root, "withdrawals")
    answered = answers(lake.source(FEED_REPLIES))
    judges, seen = cut_lineage(latest_answers(answered), "judges"), cut_lineage(last_seen(answered), "seen")
    found = []
    for layer, name in (("silver", SILVER_EVENTS), ("gold", GOLD_EVENTS)):
        rows = cut_lineage(withdrawn(lake.table(name), judges, seen).withColumn("layer", F.lit(layer)), "withdrawn")
        set_aside(lake, f"{WITHDRAWN}_{layer}", rows)
        take_out(lake, name, rows, ["id", "time", "updated"])
        found.append(rows.select("layer", "id", "time", "updated", "reply_id"))
    return found[0].union(found[1])


def event_types(raw: DataFrame) -> DataFrame:
    """The type of each landed event in its latest revision, such as ``earthquake`` or ``quarry blast``."""
    newest = F.max(F.struct("properties.updated", "properties.type"))
    return raw.where("id IS NOT NULL").groupBy("id").agg(newest.alias("newest")).select("id", F.col("newest.type").alias("event_type"))


def remove_non_earthquakes(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Take quarry blasts, explosions and the like out of gold; return the removed rows.

    Flattening drops the event type, so the landed features tell it.  Events without a type stay, and so
    do those never landed.  Running it again on the same store removes nothing.
    """
    lake = Workspace(spark, root, store_root, "non-earthquakes")
    kind = F.lower(F.btrim("event_type", F.lit(" \t\r\n")))
    others = event_types(lake.source(FEED_FEATURES)).where(~kind.isin("", "earthquake"))
    rows = cut_lineage(lake.table(GOLD_EVENTS).join(others, "id"), "non-earthquakes")
    set_aside(lake, NON_EARTHQUAKES, rows)
    take_out(lake, GOLD_EVENTS, rows, ["id"])
    return rows.select("id", "event_type", "country_code", "sig_class", "mag", "time")
