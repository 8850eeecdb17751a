"""Mix sources to target weights.

Targets are weighted shares of the mix, and no source is taken more often than allowed.  The
mix is dealt out in blocks of equal size: sources, and then the shards of each source, get whole
numbers of blocks by highest quotients (votes / 1, / 3, / 5, ...).  Each shard lays its documents
end to end in a seeded order and takes its blocks from the front, going round again if needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tremor.llm.common import WORD, settle, text_or_empty


def source_targets(sources: DataFrame, weights: Sequence[int], total_share: float, max_repeats: int) -> DataFrame:
    """Adds ``target`` to one row per source with ``source`` and ``source_size``.

    Weights repeat over the sources in code point order, nulls last.  A source above
    ``max_repeats`` times its size is cut there and its excess shared by weight.  With sources
    in order of limit / weight, those cut come first, so the common level of the others is the
    largest value of (mix - limits before) / (weights from here on).
    """
    everything = Window.partitionBy()
    ranked = sources.withColumn("nth", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    ranked = ranked.select("*", F.element_at(F.array(*map(F.lit, weights)), (F.col("nth") - 1) % len(weights) + 1).cast("double").alias("weight"),
                           (F.col("source_size") * max_repeats).cast("double").alias("limit"))
    before = Window.orderBy(F.col("limit") / F.col("weight"), "nth").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(F.col("limit") / F.col("weight"), "nth").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levelled = ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levelled.withColumn("target", F.least("limit", F.col("level") * F.col("weight"))).drop("nth", "weight", "limit", "level")


def apportion(parties: DataFrame, group: Sequence[str], key: str, votes: str, seats: str, out: str) -> DataFrame:
    """Adds ``out``, the whole number of ``seats`` (one value per group) that each party gets.

    Highest quotients, odd divisors; equal quotients go to the smaller ``key``.  A party's seats
    differ from its exact share by at most half a seat plus its share of half the number of
    parties, so only the seats in that range compete.
    """
    everyone = Window.partitionBy(*group)
    share = F.coalesce(F.col(votes) / F.nullif(F.sum(votes).over(everyone), F.lit(0)), F.lit(0.0))
    bounded = parties.withColumn("_share", share).withColumn("_slack", F.col("_share") * F.count(F.lit(1)).over(everyone) / 2 + 1.5)
    bounded = bounded.withColumn("_low", F.greatest(F.lit(0), F.ceil(F.col("_share") * F.col(seats) - F.col("_slack"))).cast("long"))
    bounded = bounded.withColumn("_high", F.when(F.col("_share") > 0, F.floor(F.col("_share") * F.col(seats) + F.col("_slack"))).otherwise(0).cast("long"))
    bounded = bounded.withColumn("_open", F.col(seats) - F.sum("_low").over(everyone))
    offers = bounded.withColumn("_seat", F.explode_outer(F.when(F.col("_high") > F.col("_low"), F.sequence("_low", F.col("_high") - 1))))
    nth = F.row_number().over(everyone.orderBy(F.desc_nulls_last(F.col(votes) / (2 * F.col("_seat") + 1)), F.asc_nulls_last(key)))
    won = offers.withColumn("_won", (F.col("_seat").isNotNull() & (nth <= F.col("_open"))).cast("long"))
    names = parties.columns
    return won.groupBy(*names).agg((F.first("_low") + F.sum("_won")).alias(out))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), total_share: float = 1.5, max_repeats: int = 2,
                block_words: int = 32, shard_rows: int = 4096, seed: int = 17) -> DataFrame:
    """How many words the mix takes from each document.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words in the text),
    ``source_size``, ``target`` (of the source) and ``taken`` (words, repeats counted; at most
    ``max_repeats`` times ``size``).  Null texts have no words.  A null source is a source of its
    own.  The same rows and ``seed`` give the same mix.  An empty table gives an empty result.
    """
    sizes = settle(docs.select("doc_id", "source", F.regexp_count(text_or_empty("text"), F.lit(WORD)).cast("long").alias("size")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count(F.lit(1)) / shard_rows).alias("shards"))
    sources = source_targets(sources, weights, total_share, max_repeats)
    sources = sources.withColumn("mix_blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long"))
    sources = settle(apportion(sources, [], "source", "target", "mix_blocks", "source_blocks").withColumnRenamed("source", "of_source"))

    shard = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("shards"))
    dealt = sizes.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("shard", shard)
    shards = dealt.groupBy("of_source", "shard", "source_blocks").agg(F.sum("size").alias("shard_size"))
    shards = apportion(shards, ["of_source"], "shard", "shard_size", "source_blocks", "blocks")
    shards = shards.select(F.col("of_source").alias("s_source"), F.col("shard").alias("s_shard"), "shard_size",
                           F.least(F.col("blocks") * block_words, F.col("shard_size") * max_repeats).alias("quota"))

    order = Window.partitionBy("of_source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), "doc_id", "size")
    laid = dealt.withColumn("before", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size"))
    chosen = laid.join(shards, F.col("of_source").eqNullSafe(F.col("s_source")) & (F.col("shard") == F.col("s_shard")))
    rounds = F.coalesce(F.expr("quota div nullif(shard_size, 0)"), F.lit(0))
    rest = F.col("quota") - rounds * F.col("shard_size")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return chosen.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix holds them: each document as often as it is taken, to the nearest whole.

    Columns stay as they are, whatever their names, and texts stay whole.  Documents without words are
    never taken.  Rows that share an id and a source are taken equally often: as often as the one taken most.
    """
    taken = mix_sources(docs, **options).where("size > 0").select(
        F.col("doc_id").alias("mix_doc"), F.col("source").alias("mix_source"), F.col("size").alias("mix_size"), F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    taken = taken.where("copies > 0").groupBy("mix_doc", "mix_source").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"))
    kept = rows.join(taken.hint("shuffle_hash"), F.col("row.doc_id").eqNullSafe(F.col("mix_doc")) & F.col("row.source").eqNullSafe(F.col("mix_source")))
    return kept.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
