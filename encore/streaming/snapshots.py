"""Streaming jobs over raw snapshot notifications as files land.

The stream source is a folder of landed notification records (JSON lines of
``path, landed_at, body``), read with a fixed schema. Each micro-batch is
handed to the same batch job that a scheduled run uses (``foreachBatch``),
and every such job is idempotent against its own ledger, so a micro-batch
replayed after a failure writes nothing twice. Progress lives in the
stream's checkpoint; a restarted stream continues from the next file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import utc_hour
from encore.operators import normalize as norm
from encore.plans import history
from encore.plans import ingest
from encore.session import ensure_checkpoint_dir
from encore.plans.warehouse import TableStore
from encore.functions.paths import is_snapshot_path
from encore.schemas import raw_with_track
from encore.sources.snapshots import parse_notifications

NOTIFICATION_SCHEMA = "path STRING, landed_at TIMESTAMP, body STRING"


def read_notifications(spark: SparkSession, inbox: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of notification records from JSON-lines files in ``inbox``."""
    reader = spark.readStream.schema(NOTIFICATION_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.json(inbox)


def _run(writer, available_now: bool = True, timeout: float | None = None) -> None:
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()


def _unique_stamp(store: TableStore, folder_of) -> str:
    """A feed run stamp whose feed folders do not exist yet."""
    when = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    while store.exists(folder_of(ingest.run_stamp(when))):
        when += dt.timedelta(seconds=1)
    return ingest.run_stamp(when)


def stream_normalize(
    spark: SparkSession,
    inbox: str | None,
    root: str,
    files_per_trigger: int | None = None,
    archive: str | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Normalise landed snapshot files micro-batch by micro-batch.

    Every micro-batch runs :func:`encore.plans.ingest.normalize_snapshots`
    (quarantine, three feeds, consumed ledger; files already consumed are
    skipped). With ``archive`` set, the stream moves each source file there
    once its micro-batch has committed. ``source`` replaces the inbox of
    notification records with any stream of ``path, landed_at, body`` rows,
    for example :func:`encore.sources.snapshots.stream_inbox` over raw files.
    Returns the song rows of all micro-batches: ``path, item_pos`` and the
    song feed columns.
    """
    store = TableStore(spark, root)
    song_folder = f"{store.root}/transformed_data/songs_data/song_transformed_"

    def each(batch: DataFrame, epoch: int) -> None:
        stamp = _unique_stamp(store, lambda s: f"{song_folder}{s}.csv")
        ingest.normalize_snapshots(spark, batch, root, stamp, key=epoch)

    stream = source if source is not None else read_notifications(spark, inbox, files_per_trigger)
    writer = stream.writeStream.foreachBatch(each).option(
        "checkpointLocation", f"{store.root}/checkpoints/normalize"
    )
    if archive:
        writer = writer.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    _run(writer)
    judged = store.parts("judged")
    if judged is None:
        return spark.createDataFrame([], norm.SONG_FEED_SCHEMA)
    accepted = judged.where(F.col("item_pos").isNotNull() & (F.size("reasons") == 0))
    return norm.song_rows(accepted).select("path", "item_pos", *norm.SONG_FEED)


def stream_playlist_changes(
    spark: SparkSession, inbox: str, root: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Tracks entering and leaving playlists, kept exact as files land.

    State per playlist is its snapshots' track listings. A micro-batch numbers
    the snapshots of its own playlists only and works out the changes stamped
    with each new snapshot and with the one that follows it (a late file splits
    an existing pair in two). It appends them as a revision of those stamps;
    nothing written earlier is copied. Readers take each stamp's last revision.
    """
    ensure_checkpoint_dir(spark)
    store = TableStore(spark, root)

    def each(batch: DataFrame, epoch: int) -> None:
        # Every write is numbered by the micro-batch, so a replay reuses what
        # an earlier attempt committed and completes the rest.
        indexed = store.committed_numbers("snapshot_index")
        if epoch not in indexed:
            snaps = history.snapshots(batch, "id").select("path", "playlist_id", "captured_at", "items")
            earlier = [folder for n, folder in indexed.items() if n < epoch]
            if earlier:
                snaps = snaps.join(spark.read.parquet(*earlier).select("path"), "path", "left_anti")
            snaps = snaps.checkpoint()
            listed = history.entries(snaps).select("playlist_id", "captured_at", "track_id").distinct()
            store.append("listings", listed, epoch)
            store.append("snapshot_index", snaps.select("path", "playlist_id", "captured_at"), epoch)
        if epoch in store.committed_numbers("revisions"):
            return
        fresh = spark.read.parquet(store.committed_numbers("snapshot_index")[epoch])
        index = store.parts("snapshot_index").join(fresh.select("playlist_id").distinct(), "playlist_id", "left_semi")
        seqs = history.numbered(index).checkpoint()
        stamps = history.affected_stamps(seqs, fresh)
        changes = history.changes_at(seqs, store.parts("listings"), stamps)
        # A stamp without changes keeps a row too: it may have had some before.
        revised = stamps.join(changes, ["playlist_id", "captured_at"], "left")
        store.append("revisions", revised.withColumn("revision", F.lit(epoch).cast("bigint")), epoch)

    stream = read_notifications(spark, inbox, files_per_trigger)
    _run(
        stream.writeStream.foreachBatch(each).option(
            "checkpointLocation", f"{store.root}/checkpoints/playlist_changes"
        )
    )
    return read_playlist_changes(spark, root)


def read_playlist_changes(spark: SparkSession, root: str) -> DataFrame:
    """The changes that :func:`stream_playlist_changes` has published so far."""
    revisions = TableStore(spark, root).parts("revisions")
    if revisions is None:
        return spark.createDataFrame([], "playlist_id STRING, captured_at TIMESTAMP, track_id STRING, change STRING")
    stamp = ["playlist_id", "captured_at"]
    last = revisions.groupBy(*stamp).agg(F.max("revision").alias("revision"))
    return (
        revisions.where(F.col("change").isNotNull())
        .join(last, [*stamp, "revision"], "left_semi")
        .select(*stamp, "track_id", "change")
    )


def stream_hourly_top(
    spark: SparkSession,
    inbox: str,
    root: str,
    top: int = 10,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Per playlist and UTC capture hour, the first ``top`` entries of the
    latest snapshot captured in that hour.

    A micro-batch appends the latest snapshot that it holds of each playlist and
    hour; readers take the latest of all. So the stream keeps no state, and a
    file corrects its hour however late it lands. Repeated notifications and
    replayed micro-batches only offer the same snapshot again.
    """
    store = TableStore(spark, root)

    def each(batch: DataFrame, epoch: int) -> None:
        docs = parse_notifications(batch.where(is_snapshot_path("path")), raw_with_track("id"))
        offered = docs.where(F.col("items").isNotNull()).select(
            "playlist_id", "captured_at", F.slice("items.track.id", 1, top).alias("track_ids")
        )
        store.append("hourly_offers", _latest_of_hour(offered), epoch)

    stream = read_notifications(spark, inbox, files_per_trigger)
    _run(
        stream.writeStream.foreachBatch(each).option(
            "checkpointLocation", f"{store.root}/checkpoints/hourly_top"
        )
    )
    return read_hourly_top(spark, root)


def _latest_of_hour(offers: DataFrame) -> DataFrame:
    return offers.groupBy("playlist_id", utc_hour("captured_at").alias("hour")).agg(
        F.max_by("track_ids", "captured_at").alias("track_ids"), F.max("captured_at").alias("captured_at")
    )


def read_hourly_top(spark: SparkSession, root: str) -> DataFrame:
    """The board that :func:`stream_hourly_top` has published so far."""
    offers = TableStore(spark, root).parts("hourly_offers")
    if offers is None:
        return spark.createDataFrame(
            [], "playlist_id STRING, hour TIMESTAMP, item_pos INT, captured_at TIMESTAMP, track_id STRING"
        )
    return _latest_of_hour(offers.drop("hour")).select(
        "playlist_id", "hour", "captured_at", F.posexplode("track_ids").alias("item_pos", "track_id")
    ).select("playlist_id", "hour", F.col("item_pos").cast("int"), "captured_at", "track_id")
