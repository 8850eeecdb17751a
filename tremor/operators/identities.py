"""Which ids name the same event: networks rename events and list the other names they know."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.operators.components import components
from tremor.session import cut_lineage


def event_identities(raw: DataFrame, gold: DataFrame) -> DataFrame:
    """Every id of the landed features with ``event_id``, the smallest id of its event.

    A feature links its own id and all that ``properties.ids`` lists between commas; null and empty
    ids are ignored.  ``n_ids`` counts the event's ids, and ``n_gold`` those that gold holds: above 1,
    the report counts the event more than once.
    """
    listed = F.concat(F.split(F.coalesce("properties.ids", F.lit("")), ","), F.array("id"))
    names = raw.select(F.filter(listed, lambda name: name != "").alias("names"))
    # One link from each name to the smallest of its row connects them all.
    links = names.select(F.explode("names").alias("a"), F.array_min("names").alias("b")).distinct()
    links = cut_lineage(links, "identities")
    roots = components(links).withColumnRenamed("node", "id")
    known = links.select(F.col("a").alias("id")).distinct().join(roots, "id", "left")
    known = known.join(gold.select("id", F.lit(1).alias("stored")).distinct(), "id", "left")
    known = cut_lineage(known.select("id", F.coalesce("root", "id").alias("event_id"), "stored"), "identities")
    sizes = known.groupBy("event_id").agg(F.count("id").alias("n_ids"), F.count("stored").alias("n_gold"))
    return known.join(sizes, "event_id").select("id", "event_id", "n_ids", "n_gold")
