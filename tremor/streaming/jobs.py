"""Structured Streaming jobs over the feed's tables.

Each job reads a table folder as a file stream, processes every micro-batch with
``foreachBatch`` into the table store, and keeps its progress in a checkpoint under the
store, so a stopped job restarts where it left off and never re-reads a processed file.
The default trigger is ``availableNow``: process everything that has arrived, then stop,
which is how a scheduled incremental load runs; pass ``trigger`` to run continuously.

Deduplication is against the stored tables, never a watermark: backfilled events arrive
years after their time, and a watermark would drop them.  Every batch function is
idempotent (anti-joins against the stored keys), so a batch replayed after a failure
appends nothing twice.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.columns import classify_significance, utc_date
from tremor.operators.filters import REPORT_START, _utc
from tremor.operators.flatten import flat_columns
from tremor.operators.geocode import attach_country_code
from tremor.operators import replies
from tremor.operators.merge import merge_insert_only
from tremor.operators.report import country_severity_summary
from tremor.operators.versions import latest_version
from tremor.plans.workspace import Workspace
from tremor.plans.loads import SILVER_QUARANTINE, enrich_into_gold, land_replies, set_aside
from tremor.schemas import GOLD, GOLD_COLUMNS, SILVER, SILVER_COLUMNS
from tremor.sources.landing import BronzeZone
from tremor.sources.tables import (
    FEED_FEATURES,
    FEED_REPLIES,
    GOLD_EVENTS,
    LANDED_FILES,
    PLACES,
    SILVER_EVENTS,
    is_directory,
    read_table,
    table_exists,
    table_path,
)

REPLY_HISTORY = "reply_history"
REPORT_TABLE = "country_severity_live"
#: Sketches of this size (a power of two) are off by about 0.8 %.
SKETCH_SIZE = 14


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over one table of a folder, with the table's own schema.

    A table written as a folder of Parquet files (a landing folder that keeps receiving
    files) is streamed file by file; a single-file table is streamed as that one file.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(root)


def _run(stream: DataFrame, lake: Workspace, name: str, batch_fn, trigger: dict | None, output_mode: str = "append"):
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{lake.store.root}/_checkpoints/{name}")
        .foreachBatch(batch_fn)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if not trigger or trigger.get("availableNow"):
        query.awaitTermination()
    return query


# -- report summaries ------------------------------------------------------------------------


def summary_folder(lake: Workspace, gold_folder: str) -> str:
    return f"gold_summary/{crc32(gold_folder.encode()):08x}"


def refresh_summaries(lake: Workspace) -> None:
    """Sum up the gold rows that no earlier refresh has seen, per day, country code and class.

    A file stream finds them, however many loads added them, and its checkpoint remembers them.  What
    it writes are partial results: counts, maxima and sketches of ids, which merge in any order.  A
    rewrite of gold lies in a new folder, for which summaries begin anew.
    """
    for folder in lake.folders(GOLD_EVENTS):
        name = summary_folder(lake, folder)

        def add(batch: DataFrame, batch_id: int, name: str = name) -> None:
            sums = batch.groupBy(utc_date("time").alias("day"), "country_code", "sig_class").agg(
                F.count("id").alias("n"), F.max("mag").alias("strongest"), F.hll_sketch_agg("id", F.lit(SKETCH_SIZE)).alias("ids"))
            # A batch that is run again adds the same rows once more, which the report counts once.
            sums.write.mode("append").parquet(f"{lake.store.root}/{name}/batch={batch_id}")

        reader = lake.spark.readStream.schema(lake.spark.read.parquet(folder).schema)
        if is_directory(lake.spark, folder):
            stream = reader.parquet(folder)
        else:
            parent, file = folder.rsplit("/", 1)
            stream = reader.option("pathGlobFilter", file).parquet(parent)
        _run(stream, lake, name, add, None)


def report_from_summaries(lake: Workspace, start=REPORT_START) -> DataFrame:
    """The report's map for all days from ``start`` on, without reading gold."""
    folders = [f"{lake.store.root}/{summary_folder(lake, folder)}" for folder in lake.folders(GOLD_EVENTS)]
    group = ["day", "country_code", "sig_class"]
    sums = lake.spark.read.parquet(*[f"{f}/batch=*" for f in folders if table_exists(lake.spark, f)])
    sums = sums.groupBy(F.regexp_extract("_metadata.file_path", r"^(.*)/[^/]*$", 1).alias("batch"), *group).agg(
        *[F.any_value(c).alias(c) for c in ("n", "strongest", "ids")])
    return sums.where(F.col("day") >= F.lit(_utc(start).date())).groupBy("country_code", "sig_class").agg(
        F.sum("n").alias("number_of_eq"), F.max("strongest").alias("strongest_eq"), F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_ids"))


def report_summary_refresh(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load what gold lacks, bring its daily summaries up to date, and answer the report from them.

    ``approx_ids`` estimates the distinct ids of each group, an id on several days counting once.
    """
    lake = Workspace(spark, root, store_root, "summaries")
    refresh_summaries(lake)
    enrich_into_gold(lake, lake.table(SILVER_EVENTS), lake.source(PLACES))
    refresh_summaries(lake)
    return report_from_summaries(lake)


# -- incremental ingest --------------------------------------------------------------------


def absorb(lake: Workspace, table: str, schema, batch: DataFrame, choose, prepare=lambda rows: rows) -> None:
    """Bring a batch into a table so that batches in any grouping give the same table.

    Ids stored before the stream began are left alone.  For all others the stream keeps every row
    that could decide (``<table>_streamed``), and ``choose`` picks one row per id from them.  New ids
    are appended; only a later batch with a better row for a streamed id rewrites the table.
    """
    streamed = f"{table}_streamed"
    new = merge_insert_only(batch, lake.store.read(table, schema=schema))
    if lake.store.exists(streamed):
        new = new.union(batch.join(lake.store.read(streamed).select("id").distinct(), "id", "left_semi").select(*new.columns)).distinct()
    new = lake.spark.read.parquet(lake.store.replace("_stream_batch", prepare(new)))
    lake.store.append(streamed, new)
    ids = new.select("id").distinct()
    stored = lake.store.read(table, schema=schema).select(*schema.names)
    right = choose(lake.store.read(streamed).join(ids, "id", "left_semi")).select(*schema.names)
    changed = lake.spark.read.parquet(lake.store.replace("_stream_changes", right.exceptAll(stored.join(ids, "id", "left_semi").select(*schema.names))))
    outdated = stored.join(changed.select("id"), "id", "left_semi")
    if outdated.isEmpty():
        lake.store.append(table, changed)
    else:
        lake.store.replace(table, stored.join(changed.select("id"), "id", "left_anti").select(*schema.names).union(changed))


def first_file_versions(rows: DataFrame) -> DataFrame:
    """Per id, its latest version among the rows of the earliest landed file holding it.

    Files are ordered by (modified, path).  Two partial aggregates: the latest version per
    (id, file), then the earliest file per id.
    """
    rest = [c for c in SILVER_COLUMNS if c not in ("id", "updated")]
    per_file = rows.groupBy("id", "modified", "source_file").agg(F.max(F.struct("updated", *rest)).alias("__v"))
    per_id = per_file.groupBy("id").agg(F.min(F.struct("modified", "source_file", "__v")).alias("__f"))
    return per_id.select(
        "id", *[F.col(f"__f.__v.{c}").alias(c) for c in SILVER_COLUMNS if c != "id"]
    ).select(*SILVER_COLUMNS)


def landed_json_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a landing folder of JSON-array files, one feature per row.

    Each row carries ``source_file`` and ``modified`` (the file's path and modification
    time) so batches can order the files they hold.
    """
    from tremor.schemas import RAW_FEATURE
    from tremor.sources.landing import LANDED_FILE_PATTERN

    reader = spark.readStream.schema(RAW_FEATURE).option("multiLine", True).option("pathGlobFilter", LANDED_FILE_PATTERN)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(folder).select(
        "*",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )


def incremental_ingest(
    spark: SparkSession,
    root: str,
    store_root: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    landing_folder: str | None = None,
) -> DataFrame:
    """Stream newly landed features into silver, insert-only; return silver afterwards.

    The stream is the ``feed_features`` table of ``root`` (files ordered by the
    ``landed_files`` listing), or, with ``landing_folder``, the landed JSON-array files
    themselves (ordered by modification time).  Each new id enters with its latest
    version from the earliest file holding it, so the result does not depend on how files
    are grouped into batches.  Rerunning with the same store resumes from the checkpoint
    and reloads nothing.
    """
    lake = Workspace(spark, root, store_root, "ingest")
    lake.adopt(SILVER_EVENTS)
    files = None if landing_folder else lake.source(LANDED_FILES)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        if files is not None:
            listing = files.select(F.col("path").alias("source_file"), "modified")
            batch = batch.join(listing, "source_file", "left")
        # A file missing from the listing sorts after every listed file.
        modified = F.coalesce("modified", F.lit("9999-12-31 00:00:00").cast("timestamp")).alias("modified")
        flat = batch.select("source_file", modified, *flat_columns())
        set_aside(lake, SILVER_QUARANTINE, flat.filter(F.col("id").isNull()).select(*SILVER_COLUMNS))
        absorb(lake, SILVER_EVENTS, SILVER, flat.filter(F.col("id").isNotNull()), first_file_versions)

    if landing_folder:
        stream = landed_json_stream(spark, landing_folder, max_files_per_trigger)
    else:
        stream = table_stream(spark, root, FEED_FEATURES, max_files_per_trigger)
    _run(stream, lake, "ingest", load_batch, trigger)
    return lake.store.read(SILVER_EVENTS, schema=SILVER)


# -- streaming enrichment ------------------------------------------------------------------


def stream_gold_enrich(
    spark: SparkSession, root: str, store_root: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """Enrich silver rows into gold as they arrive; return the rows appended to gold.

    Each batch geocodes only ids that gold lacked before the stream.  An id that arrives again
    with a later version takes it, so the result does not depend on batches or restarts.
    """
    lake = Workspace(spark, root, store_root, "gold-stream")
    lake.adopt(GOLD_EVENTS)
    places = read_table(spark, root, PLACES)

    def enrich(rows: DataFrame) -> DataFrame:
        latest = latest_version(rows, columns=SILVER_COLUMNS)
        return attach_country_code(latest, places).withColumn("sig_class", classify_significance("sig")).select(*GOLD_COLUMNS)

    def newest(rows: DataFrame) -> DataFrame:
        return latest_version(rows, columns=GOLD_COLUMNS)

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        absorb(lake, GOLD_EVENTS, GOLD, batch.filter(F.col("id").isNotNull()).select(*SILVER_COLUMNS), newest, enrich)

    _run(table_stream(spark, root, SILVER_EVENTS), lake, "gold", enrich_batch, trigger)
    return newest(lake.store.read(f"{GOLD_EVENTS}_streamed", schema=GOLD))


# -- live report ---------------------------------------------------------------------------


def stream_country_severity(
    spark: SparkSession, root: str, store_root: str | None = None, start=REPORT_START, trigger: dict | None = None
) -> DataFrame:
    """Keep the map's per-country, per-class measures current as gold grows.

    A streaming aggregation in complete mode: the state holds one row per group (a few
    hundred), and every batch rewrites the result table as a new version.
    """
    lake = Workspace(spark, root, store_root, "report-stream")
    gold = table_stream(spark, root, GOLD_EVENTS).filter(F.col("time") >= F.lit(_utc(start)))
    summary = country_severity_summary(gold)

    def publish(batch: DataFrame, batch_id: int) -> None:
        lake.store.replace(REPORT_TABLE, batch)

    _run(summary, lake, "report", publish, trigger, output_mode="complete")
    return lake.store.read(REPORT_TABLE)


# -- streaming landing ---------------------------------------------------------------------


def stream_reply_landing(
    spark: SparkSession,
    root: str,
    store_root: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land feed replies as they arrive; return each window's currently landed rows.

    A window moves to a newer reply only when that reply was requested later, so replies
    arriving out of order never roll a window back.
    """
    lake = Workspace(spark, root, store_root, "landing-stream")
    bronze = BronzeZone(lake.store)

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        # Keep the replies seen so far (without bodies) so failures span every batch.
        lake.store.append(REPLY_HISTORY, replies.parse_replies(batch).withColumn("body", F.lit(None).cast("string")))
        land_replies(lake, batch, bronze, history=lake.store.read(REPLY_HISTORY))

    _run(table_stream(spark, root, FEED_REPLIES, max_files_per_trigger), lake, "landing", land_batch, trigger)
    return bronze.read_current()
