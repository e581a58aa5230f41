"""Streaming jobs over feed files and staging loads.

* Auto-ingest: one stream per entity over feed-file notifications (JSON
  lines of ``path, written_at, body``); each micro-batch loads its correctly
  named files into that entity's staging table under one load batch.
* Star maintenance: a stream of load notifications (``batch_id`` values)
  drives merges of exactly those staging batches into the published star.
* Monthly additions: the same notifications grow the fact insert-only and
  add each micro-batch's new fact rows to running per-month counts, without
  reading old staging batches again.

Every micro-batch job is guarded by a ledger of what it already did, so a
replayed micro-batch (``foreachBatch`` is at-least-once) changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.merge import insert_new
from encore.plans import ingest
from encore.plans.star import FACT_COLUMNS, FACT_KEYS, fact_candidates
from encore.session import ensure_checkpoint_dir
from encore.plans.warehouse import TableStore, Warehouse
from encore.streaming.snapshots import _run

FEED_NOTIFICATION_SCHEMA = "path STRING, written_at TIMESTAMP, body STRING"
LOAD_NOTIFICATION_SCHEMA = "batch_id BIGINT"
ENTITY_TABLES = {"song": "staged_songs", "album": "staged_albums", "artist": "staged_artists"}


def _stream(spark: SparkSession, folder: str, schema: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.json(folder)


def stream_auto_ingest(
    spark: SparkSession,
    inbox: str | None,
    root: str,
    files_per_trigger: int | None = None,
    source=None,
) -> dict[str, DataFrame]:
    """Append each newly written, correctly named feed file to its staging
    table exactly once; one stream and one checkpoint per entity.

    A micro-batch's files share one load batch id, derived from the entity
    and the micro-batch number, so a replayed micro-batch resumes the same
    load instead of adding one. Returns the staged rows per entity, with
    ``source_file`` and ``file_row`` lineage. ``source``, a function of no
    arguments returning a stream of ``path, written_at, body`` rows (for
    example over real feed files), replaces the inbox of notification
    records; each entity stream gets its own source.
    """
    store = TableStore(spark, root)
    queries = []
    for index, entity in enumerate(ENTITY_TABLES):

        def each(batch: DataFrame, epoch: int, entity=entity, index=index) -> None:
            ingest.load_staging(
                spark, batch, root, batch_id=epoch * len(ENTITY_TABLES) + index, entities=(entity,)
            )

        stream = source() if source is not None else _stream(
            spark, inbox, FEED_NOTIFICATION_SCHEMA, files_per_trigger
        )
        writer = stream.writeStream.foreachBatch(each).option(
            "checkpointLocation", f"{store.root}/checkpoints/ingest_{entity}"
        )
        queries.append(writer.trigger(availableNow=True).start())
    # The three entity streams run side by side; each has its own checkpoint.
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return {e: store.parts(t) for e, t in ENTITY_TABLES.items()}


def _batch_rows(staged: DataFrame, batch: DataFrame) -> DataFrame:
    """The staged rows of the load batches named in a micro-batch. Their
    lowest and highest number reach the scan as a filter, so older staging
    is not read again."""
    ids = batch.select("batch_id").distinct()
    low, high = ids.agg(F.min("batch_id"), F.max("batch_id")).first()
    if low is None:
        return staged.limit(0)
    return staged.where(F.col("batch_id").between(low, high)).join(ids, "batch_id", "left_semi")


def stream_refresh_star(
    spark: SparkSession,
    loads: str,
    staging: dict[str, DataFrame],
    root: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the published star current as load notifications arrive.

    Each micro-batch merges the staging batches it names, dimensions before
    the fact. Dimension merges keep capture lineage, so a late batch with
    an older capture stamp never overwrites newer values, and a replayed
    file adds nothing. Returns the final fact.
    """
    ensure_checkpoint_dir(spark)
    warehouse = Warehouse(spark, f"{root.rstrip('/')}/star")
    store = TableStore(spark, root)

    def each(batch: DataFrame, epoch: int) -> None:
        # Merges are idempotent, so batches merged by an earlier attempt of
        # this micro-batch only need to be skipped to save work.
        ids = batch.select("batch_id").distinct()
        done = store.parts("merged_batches")
        if done is not None:
            ids = ids.join(done, "batch_id", "left_anti")
        warehouse.merge(
            _batch_rows(staging["staged_songs"], ids),
            _batch_rows(staging["staged_albums"], ids),
            _batch_rows(staging["staged_artists"], ids),
        )
        store.append("merged_batches", ids, epoch)

    stream = _stream(spark, loads, LOAD_NOTIFICATION_SCHEMA, files_per_trigger)
    _run(
        stream.writeStream.foreachBatch(each).option(
            "checkpointLocation", f"{store.root}/checkpoints/refresh_star"
        )
    )
    return warehouse.star().fact_songs


def stream_songs_added_per_month(
    spark: SparkSession,
    loads: str,
    staged_songs: DataFrame,
    root: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Monthly counts of fact songs by month added, kept current per batch.

    Each micro-batch inserts its new composite keys into the fact (first
    row in load order) and adds their per-month counts to the running
    totals; old staging batches are never read again, and counts only grow.
    """
    store = TableStore(spark, root)
    month = F.trunc(F.to_date("song_added"), "MM").cast("timestamp_ntz")

    def each(batch: DataFrame, epoch: int) -> None:
        # Fact part and count version are both numbered by the micro-batch,
        # so a replay finds what an earlier attempt committed and goes on.
        parts = store.committed_numbers("fact_songs")
        if epoch not in parts:
            ids = batch.select("batch_id").distinct()
            candidates = fact_candidates(_batch_rows(staged_songs, ids)).select(*FACT_COLUMNS)
            earlier = [folder for n, folder in sorted(parts.items()) if n < epoch]
            if earlier:
                candidates = insert_new(spark.read.parquet(*earlier), candidates, FACT_KEYS)
            store.append("fact_songs", candidates, epoch)
        counted = store.committed_numbers("monthly_counts")
        if epoch in counted:
            return
        added = spark.read.parquet(store.committed_numbers("fact_songs")[epoch])
        delta = added.groupBy(month.alias("month_added")).agg(F.count(F.lit(1)).alias("songs_added"))
        before = [n for n in counted if n < epoch]
        if before:
            previous = spark.read.parquet(counted[max(before)])
            delta = (
                previous.unionByName(delta)
                .groupBy("month_added")
                .agg(F.sum("songs_added").cast("bigint").alias("songs_added"))
            )
        store.publish("monthly_counts", delta, epoch)

    stream = _stream(spark, loads, LOAD_NOTIFICATION_SCHEMA, files_per_trigger)
    _run(
        stream.writeStream.foreachBatch(each).option(
            "checkpointLocation", f"{store.root}/checkpoints/songs_per_month"
        )
    )
    counts = store.current("monthly_counts")
    if counts is None:
        return spark.createDataFrame([], "month_added TIMESTAMP_NTZ, songs_added BIGINT")
    return counts.orderBy(F.asc_nulls_last("month_added"))
