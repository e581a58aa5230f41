"""Jobs that move data through the landing, feed and staging folders.

Every job follows the same pattern so that it can be stopped and rerun:

1. decide the batch: the paths not yet recorded as done, written with the
   run stamp to a batch log before anything else (write-ahead), so the
   batch does not change while the job writes and a failed run is resumed
   with the same paths and stamp;
2. write the outputs of the batch, each as a part numbered by the batch,
   so a resumed run skips parts that an earlier attempt committed;
3. record the batch as done last, so a rerun after that finds nothing new.

Folders are created below a root the caller passes; nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import paths
from encore.operators import normalize as norm
from encore.plans.staging import conform_songs
from encore.plans.star import Star, star_from_entries
from encore.plans.warehouse import TableStore, Warehouse
from encore.schemas import ALBUM_COLUMNS, ARTIST_COLUMNS, SONG_COLUMNS
from encore.session import ensure_checkpoint_dir
from encore.sources import feeds

STAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"


def run_stamp(when: dt.datetime | None = None) -> str:
    """A feed run stamp (UTC) for the given time, or now."""
    when = when or dt.datetime.now(dt.timezone.utc)
    return when.astimezone(dt.timezone.utc).strftime(STAMP_FORMAT)


@dataclass(frozen=True)
class Batch:
    """One batch of input files: its number, run stamp and paths."""

    key: int
    stamp: str
    paths: DataFrame

    def select(self, rows: DataFrame) -> DataFrame:
        """The input rows of this batch, however much has landed since."""
        return rows.join(self.paths, "path", "left_semi")


def open_batch(
    spark: SparkSession,
    store: TableStore,
    candidates: DataFrame,
    done: str,
    stamp: str,
    key: int | None = None,
    log: str = "batches",
) -> Batch:
    """Decide the files of a batch, write-ahead.

    The batch's paths and stamp are written to the ``batches`` log before
    any output; the ``done`` ledger gets its part under the same number
    last. A batch logged but not done (a run that failed midway) is resumed
    with its own paths and stamp, so a rerun completes it instead of
    writing its outputs a second time. With ``key`` (a micro-batch number)
    that batch is opened or resumed.
    """
    logged = store.committed_numbers(log)
    finished = store.committed_numbers(done)
    if key is None:
        pending = sorted(n for n in logged if n not in finished)
        key = pending[0] if pending else max([*logged, *finished, -1]) + 1
    if key not in logged:
        # Writing the log is what fixes the batch: later steps read the
        # logged paths, not the changing inbox.
        fresh = candidates.select("path").distinct()
        finished_paths = store.parts(done)
        if finished_paths is not None:
            fresh = fresh.join(finished_paths.select("path"), "path", "left_anti")
        written = store.append(log, fresh.withColumn("stamp", F.lit(stamp)), key)
        return Batch(key=key, stamp=stamp, paths=spark.read.parquet(written).select("path"))
    entry = spark.read.parquet(logged[key])
    first = entry.select("stamp").first()
    return Batch(key=key, stamp=first["stamp"] if first else stamp, paths=entry.select("path"))


@dataclass(frozen=True)
class NormalizeRun:
    """What one normalisation run wrote."""

    key: int
    stamp: str
    accepted: DataFrame
    feeds: norm.Feeds
    quarantine: DataFrame
    consumed: DataFrame


def _write_feed_once(store: TableStore, rows: DataFrame, entity: str, stamp: str) -> None:
    folder = f"{store.root}/{paths.FEED_FOLDERS[entity]}{stamp}.csv"
    if not store.exists(folder):
        feeds.write_feed(rows, store.root, entity, stamp)


class RejectedInput(ValueError):
    """Raised in strict mode when a batch holds rows the rules refuse."""


def normalize_snapshots(
    spark: SparkSession,
    notifications: DataFrame,
    root: str,
    stamp: str | None = None,
    key: int | None = None,
    strict: bool = False,
) -> NormalizeRun:
    """Normalise every raw file not consumed before, then archive it.

    See :func:`write_feeds`, which does the work; the files leave the inbox
    only after the feeds are complete.
    """
    run = write_feeds(spark, notifications, root, stamp, key, strict)
    consume(spark, notifications, root, run)
    return run


def consume(spark: SparkSession, notifications: DataFrame, root: str, run: NormalizeRun) -> None:
    """Copy the run's files to the archive, then record them as consumed.

    This is the last step of a run: until it is done, a rerun takes up the
    same batch again.
    """
    store = TableStore(spark, root)
    archive_files(store, notifications, run.consumed, run.key)
    store.append("consumed", run.consumed, run.key)


def archive_files(
    store: TableStore, notifications: DataFrame, consumed: DataFrame, key: int, table: str = "archive"
) -> None:
    """One archive row per consumed file: ``archived_path``, ``path`` and its body.

    ``key`` numbers the batch within ``table``, so a repeated batch adds nothing.
    Archived documents are seldom read again, so they are packed tightly.
    """
    bodies = notifications.join(consumed.select("path"), "path", "left_semi").groupBy("path").agg(F.first("body").alias("body"))
    rows = bodies.select(paths.archived_path("path").alias("archived_path"), "path", "body")
    store.append(table, rows, key, compression="zstd")


def write_feeds(
    spark: SparkSession,
    notifications: DataFrame,
    root: str,
    stamp: str | None = None,
    key: int | None = None,
    strict: bool = False,
) -> NormalizeRun:
    """Normalise every raw file not consumed before into three CSV feeds.

    Writes, below ``root``: the judged rows and the quarantine of rejected
    files and entries, the song, album and artist feeds of the batch
    (stamped file names under ``transformed_data/``). The caller records the
    batch as consumed when all that depends on it is written (see
    :func:`consume`); until then a rerun completes the same batch. With ``key`` (a micro-batch number) a replay of the
    same batch completes what an interrupted attempt left undone. With
    ``strict`` the run stops with :class:`RejectedInput` at the first
    rejected file or entry instead of quarantining it, before any feed is
    written.
    """
    store = TableStore(spark, root)
    opened = open_batch(spark, store, notifications, "consumed", stamp or run_stamp(), key)
    stamp, key, fresh_paths = opened.stamp, opened.key, opened.paths
    batch = opened.select(notifications)
    # Documents are parsed and judged once; the quarantine and the three
    # feeds are then read from the judged rows written for this run.
    judged = norm.judge(batch)
    written = store.append("judged", judged.rows.withColumn("run", F.lit(stamp)), key)
    judged = judged.persisted(spark.read.parquet(written).drop("run"))
    if strict:
        first = judged.quarantine().limit(1).collect()
        if first:
            raise RejectedInput(f"rejected: {first[0]['path']} {list(first[0]['reasons'])}")
    out = norm.normalize(judged.accepted)
    store.append("quarantine", judged.quarantine().withColumn("run", F.lit(stamp)), key)
    _write_feed_once(store, out.songs.select(*SONG_COLUMNS), "song", stamp)
    _write_feed_once(store, out.albums.select(*ALBUM_COLUMNS), "album", stamp)
    _write_feed_once(store, out.artists.select(*ARTIST_COLUMNS), "artist", stamp)
    consumed = fresh_paths.select(
        "path", paths.archived_path("path").alias("archived_path"), F.lit(stamp).alias("run")
    )
    return NormalizeRun(
        key=key,
        stamp=stamp,
        accepted=judged.accepted,
        feeds=out,
        quarantine=judged.quarantine(),
        consumed=consumed,
    )


def refresh_star_from_raw(
    spark: SparkSession, notifications: DataFrame, root: str, stamp: str | None = None
) -> Star:
    """Raw snapshot files to the published star in one run.

    Normalises the files not consumed before (quarantine, feeds, consumed
    ledger), appends the batch's song rows with their lineage (run stamp,
    path, position, capture time) to staging, then merges the batch into
    the star under ``<root>/star``: dimensions first, then new fact keys.
    The files count as consumed only after that, so a run that stops anywhere
    is completed by the next one. A rerun finds no new files and adds nothing.
    """
    run = write_feeds(spark, notifications, root, stamp)
    store = TableStore(spark, root)
    staged = norm.song_rows(run.accepted).withColumn("run", F.lit(run.stamp))
    store.append("staged_entries", staged, run.key)
    warehouse = Warehouse(spark, f"{root.rstrip('/')}/star")
    warehouse.merge_rows(star_from_entries(run.accepted))
    consume(spark, notifications, root, run)
    return warehouse.star()


def land_raw_snapshots(spark: SparkSession, notifications: DataFrame, root: str) -> DataFrame:
    """Land snapshot documents (exact inbox path shape) that are not landed
    yet, one document per capture, body unchanged; return all landed ones.

    Landed documents are JSON lines of ``path, playlist_id, captured_at,
    body`` in committed parts of ``<root>/landed``, which are also the record
    of what was landed: a path is landed once however often it is notified
    or the job is rerun, and a part that failed to commit is not counted.
    """
    store = TableStore(spark, root)
    shaped = notifications.where(paths.is_snapshot_path("path"))
    ensure_checkpoint_dir(spark)
    fresh = (
        shaped.select("path")
        .distinct()
        .join(read_landed(spark, root).select("path"), "path", "left_anti")
        .checkpoint()
    )
    # Copies are collapsed first (a partial aggregation in every task), so
    # a path notified many times never crowds one task of the join.
    docs = (
        shaped.dropDuplicates(["path"])
        .join(fresh, "path", "left_semi")
        .select(
            "path",
            paths.snapshot_playlist_id("path").alias("playlist_id"),
            paths.snapshot_captured_at("path").alias("captured_at"),
            "body",
        )
    )
    store.append("landed", docs, fmt="json")
    return read_landed(spark, root)


LANDED_SCHEMA = "path STRING, playlist_id STRING, captured_at TIMESTAMP, body STRING"


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, root)
    parts = store.committed("landed")
    if not parts:
        return spark.createDataFrame([], LANDED_SCHEMA)
    return spark.read.schema(LANDED_SCHEMA).json(parts)


def archive_consumed(
    spark: SparkSession, notifications: DataFrame, root: str, cutoff: dt.datetime
) -> DataFrame:
    """Copy every file landed at or before ``cutoff`` to the archive and
    record it as consumed; later files stay in the inbox.

    Files that are not snapshots or fail to parse are consumed too (they
    go to quarantine, not back to the inbox). Returns one row per distinct
    path: ``path, archived_path, consumed``.
    """
    store = TableStore(spark, root)
    due = notifications.where(F.col("landed_at") <= F.lit(cutoff))
    # Batches that an earlier run left between the copy and the record come first.
    stopped = store.committed_numbers("archive_log").keys() - store.committed_numbers("archived").keys()
    for _ in range(len(stopped) + 1):
        batch = open_batch(spark, store, due, "archived", run_stamp(), log="archive_log")
        archive_files(store, notifications, batch.paths, batch.key, table="archived_files")
        archived = paths.archived_path("path").alias("archived_path")
        store.append("archived", batch.paths.select("path", archived), batch.key)
    done = store.parts("archived").select("path", F.lit(True).alias("_done"))
    every = notifications.select("path").distinct()
    status = every.join(done, "path", "left")
    consumed = F.coalesce("_done", F.lit(False))
    return status.select(
        "path",
        F.when(consumed, paths.archived_path("path")).alias("archived_path"),
        consumed.alias("consumed"),
    )


def load_staging(
    spark: SparkSession,
    feed_files: DataFrame,
    root: str,
    batch_id: int | None = None,
    entities: tuple[str, ...] = ("song", "album", "artist"),
) -> dict[str, DataFrame]:
    """Load correctly named feed files not loaded before into the three
    staging tables under one load batch id; rejected records go to the feed
    rejects table. Returns the accepted rows of this batch per entity.

    The batch is logged write-ahead (see :func:`open_batch`) and every table
    part is keyed by the batch id, so a load that failed midway is completed
    by a rerun and a file is never loaded twice.
    """
    store = TableStore(spark, root)
    named = feed_files.where(paths.feed_entity("path").isin(*entities))
    opened = open_batch(spark, store, named, "loaded_files", run_stamp(), batch_id, log="load_log")
    batch_id = opened.key
    records = feeds.csv_feed_scan(opened.select(named))
    loaded_at = F.current_timestamp()
    out = {}
    tables = {"song": "staged_songs", "album": "staged_albums", "artist": "staged_artists"}
    for entity in entities:
        table = tables[entity]
        rows = feeds.load_rows(records, entity).select(
            *feeds.FEED_COLUMNS[entity],
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            "source_file",
            "file_row",
            loaded_at.alias("loaded_at"),
        )
        out[entity] = spark.read.parquet(store.append(table, rows, batch_id))
    rejects = feeds.reject_feed_rows(records).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    store.append("feed_rejects", rejects, batch_id)
    store.append("loaded_files", opened.paths.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)
    return out


def conform_staged_songs(
    spark: SparkSession, staged_songs: DataFrame, root: str, strict: bool = False
) -> DataFrame:
    """Split staged song rows into valid rows and rejects with reasons.

    Writes the valid rows and the rejects as parts of ``conformed_songs``
    and ``song_rejects`` below ``root`` and returns every input row with
    ``valid`` and ``reasons``. With ``strict`` it raises
    :class:`RejectedInput` on the first rejected row and writes nothing.
    """
    judged = conform_songs(staged_songs)
    if strict:
        first = judged.where(~F.col("valid")).limit(1).collect()
        if first:
            raise RejectedInput(f"rejected staged song {first[0]['song_id']}: {list(first[0]['reasons'])}")
    store = TableStore(spark, root)
    ensure_checkpoint_dir(spark)
    judged = judged.checkpoint()
    store.append("conformed_songs", judged.where(F.col("valid")).drop("valid", "reasons"))
    store.append("song_rejects", judged.where(~F.col("valid")).drop("valid"))
    return judged
