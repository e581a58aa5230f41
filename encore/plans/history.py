"""Playlist history: how playlists change from one snapshot to the next.

A *snapshot* is a distinct inbox file whose body parses with an ``items``
array; its playlist and capture time come from the path, so files that land
late are placed by capture time, not arrival. An *entry* is an item with a
non-null track id.

Consecutive snapshots are compared through a per-playlist sequence number
(:func:`encore.operators.sequence.sequence_within`), and the comparisons are
equi-joins on ``(playlist_id, seq, track_id)``. Hash partitioning on that
key spreads even the hot chart playlist over every task; windows only ever
see one row per run boundary or per bucket, never a whole playlist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.paths import is_snapshot_path
from encore.functions.time import utc_date, utc_hour, utc_month, utc_week
from encore.operators.normalize import snapshot_items
from encore.operators.overlap import block_count, overlapping_sets
from encore.operators.sequence import sequence_within
from encore.operators.skew import join_evenly
from encore.schemas import RAW, raw_with_track
from encore.session import ensure_checkpoint_dir
from encore.sources.snapshots import parse_notifications, raw_json_scan, valid_snapshots

KEY = ["playlist_id", "seq", "track_id"]


def snapshots(notifications: DataFrame, *track_fields: str) -> DataFrame:
    """Distinct valid snapshots: ``path, playlist_id, captured_at, items,
    total, item_count``. With ``track_fields`` the items hold only those
    fields of their tracks, so no more of a document is shuffled."""
    schema = raw_with_track(*track_fields) if track_fields else RAW
    return valid_snapshots(notifications, schema).select(
        "path", "playlist_id", "captured_at", "items", "total", "item_count"
    )


def snapshot_sizes(notifications: DataFrame) -> DataFrame:
    """The same snapshots without their items, which never leave the scan."""
    return raw_json_scan(notifications).where(F.col("item_count").isNotNull())


def numbered(snaps: DataFrame) -> DataFrame:
    """``path, playlist_id, captured_at, seq``: each snapshot's position in
    its playlist's capture order, bucketed by UTC day."""
    light = snaps.select("path", "playlist_id", "captured_at")
    return sequence_within(light, ["playlist_id"], "captured_at", utc_date("captured_at"))


def entries(snaps: DataFrame) -> DataFrame:
    """Items with a non-null track id: ``path, playlist_id, captured_at,
    item_pos, track_id, item``."""
    items = snapshot_items(snaps)
    return items.withColumn("track_id", F.col("item.track.id")).where(
        F.col("track_id").isNotNull()
    )


# Item fields the light snapshot rows can carry, by the name they get.
ITEM_FIELDS = {
    "track_id": "item.track.id",
    "track_name": "item.track.name",
    "popularity": "item.track.popularity",
    "duration_ms": "item.track.duration_ms",
    "artist_ids": "item.track.artists.id",
}


def snapshot_rows(notifications: DataFrame, *fields: str) -> DataFrame:
    """Light rows of the valid snapshots, parsed once and checkpointed.

    One row per item (null track ids kept) and one row with a null
    ``item_pos`` per empty snapshot: ``path, playlist_id, captured_at,
    total, item_count, item_pos`` and the requested item ``fields``. Queries
    that use the snapshots along several branches read these rows from the
    shared checkpoint folder instead of parsing the documents again.
    """
    docs = snapshots(notifications, *[ITEM_FIELDS[f].split(".")[2] for f in fields])
    exploded = docs.select(
        "path",
        "playlist_id",
        "captured_at",
        "total",
        "item_count",
        F.posexplode_outer("items").alias("item_pos", "item"),
    )
    rows = exploded.select(
        "path",
        "playlist_id",
        "captured_at",
        "total",
        "item_count",
        F.col("item_pos").cast("int").alias("item_pos"),
        *[F.col(ITEM_FIELDS[f]).alias(f) for f in fields],
    )
    ensure_checkpoint_dir(notifications.sparkSession)
    return rows.checkpoint()


def _index(rows: DataFrame) -> DataFrame:
    """Numbered snapshots of light rows, checkpointed: every comparison of
    consecutive snapshots joins against it."""
    return numbered(rows.select("path", "playlist_id", "captured_at").distinct()).checkpoint()


def _listed(rows: DataFrame, seqs: DataFrame) -> DataFrame:
    """Distinct (playlist, seq, track) listings, checkpointed: run bounds
    compare them with themselves shifted by one snapshot."""
    return (
        rows.where(F.col("track_id").isNotNull())
        .select("path", "track_id")
        .distinct()
        .join(seqs, "path")
        .select("playlist_id", "seq", "captured_at", "track_id")
        .checkpoint()
    )


def _shift(listed: DataFrame, by: int) -> DataFrame:
    return listed.select("playlist_id", (F.col("seq") + by).alias("seq"), "track_id")


def _run_bounds(listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Listings that start a run (absent from the previous snapshot) and
    listings that end one (absent from the next snapshot)."""
    starts = listed.join(_shift(listed, 1), KEY, "left_anti")
    ends = listed.join(_shift(listed, -1), KEY, "left_anti")
    return starts, ends


def membership_intervals(notifications: DataFrame) -> DataFrame:
    """Runs of consecutive snapshots listing a track, per playlist.

    Run starts and ends alternate along a playlist's sequence, so the k-th
    start of a (playlist, track) pairs with its k-th end; only run
    boundaries are numbered.
    """
    rows = snapshot_rows(notifications, "track_id")
    listed = _listed(rows, _index(rows))
    starts, ends = _run_bounds(listed)
    # Numbering the boundaries of one (playlist, track) is itself done in
    # two levels, so a track that enters and leaves a hot playlist in every
    # snapshot is not numbered in a single task.
    group, day = ["playlist_id", "track_id"], utc_date("captured_at")
    s = sequence_within(starts, group, "seq", day, "k").select(
        "playlist_id",
        "track_id",
        F.col("seq").alias("start_seq"),
        F.col("captured_at").alias("first_seen"),
        "k",
    )
    e = sequence_within(ends, group, "seq", day, "k").select(
        "playlist_id",
        "track_id",
        F.col("seq").alias("end_seq"),
        F.col("captured_at").alias("last_seen"),
        "k",
    )
    return s.join(e, ["playlist_id", "track_id", "k"]).select(
        "playlist_id",
        "track_id",
        "first_seen",
        "last_seen",
        (F.col("end_seq") - F.col("start_seq") + 1).cast("bigint").alias("snapshots"),
    )


def stay_survival(notifications: DataFrame) -> DataFrame:
    """Per playlist, the share of tracks still listed after so many days.

    A stay is a membership run that begins after the playlist's first snapshot.
    It ended at the first snapshot without the track; a stay that lasts to the
    newest snapshot is open and counts as at risk up to there, so tracks that
    have not left yet do not make stays look short (the product-limit estimate).
    One row per length in days at which a stay ended: ``playlist_id, days,
    at_risk, ended, survival``.
    """
    rows = snapshot_rows(notifications, "track_id")
    seqs = _index(rows)
    starts, ends = _run_bounds(_listed(rows, seqs))
    # The k-th start of a track on a playlist belongs to its k-th end.
    group, day = ["playlist_id", "track_id"], utc_date("captured_at")
    s = sequence_within(starts, group, "seq", day, "k").select(*group, "k", F.col("seq").alias("first"), F.col("captured_at").alias("since"))
    e = sequence_within(ends, group, "seq", day, "k").select(*group, "k", "seq", F.col("captured_at").alias("last_seen"))
    following = seqs.select("playlist_id", (F.col("seq") - 1).alias("seq"), F.col("captured_at").alias("left_at"))
    stays = s.where(F.col("first") > 1).join(e, [*group, "k"]).join(following, ["playlist_id", "seq"], "left")
    until = F.coalesce("left_at", "last_seen")
    days = F.floor((F.unix_micros(until) - F.unix_micros("since")) / 86_400_000_000).cast("int")
    lengths = stays.groupBy("playlist_id", days.alias("days")).agg(
        F.count(F.lit(1)).alias("stays"), F.count("left_at").alias("ended")
    )
    # From here on a playlist has a row per length in days, not per stay.
    longer = Window.partitionBy("playlist_id").orderBy(F.desc("days"))
    up_to = Window.partitionBy("playlist_id").orderBy("days")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(up_to)
    return (
        lengths.withColumn("at_risk", F.sum("stays").over(longer))
        .where("ended > 0")
        .withColumn("survival", survival)
        .select("playlist_id", "days", "at_risk", "ended", "survival")
    )


def entries_and_exits(notifications: DataFrame) -> DataFrame:
    """Tracks entering or leaving each playlist between consecutive
    snapshots, stamped with the later snapshot's capture time."""
    rows = snapshot_rows(notifications, "track_id")
    seqs = _index(rows)
    listed = _listed(rows, seqs)
    starts, ends = _run_bounds(listed)
    entered = starts.where(F.col("seq") > 1).select(
        "playlist_id", "captured_at", "track_id", F.lit("entered").alias("change")
    )
    following = seqs.select(
        "playlist_id", (F.col("seq") - 1).alias("seq"), F.col("captured_at").alias("next_at")
    )
    exited = ends.join(following, ["playlist_id", "seq"]).select(
        "playlist_id",
        F.col("next_at").alias("captured_at"),
        "track_id",
        F.lit("exited").alias("change"),
    )
    return entered.unionByName(exited)


def position_moves(notifications: DataFrame) -> DataFrame:
    """Position changes of tracks listed in two consecutive snapshots; a
    track's position is its first (smallest) item position."""
    rows = snapshot_rows(notifications, "track_id")
    seqs = _index(rows)
    positions = (
        rows.where(F.col("track_id").isNotNull())
        .groupBy("path", "track_id")
        .agg(F.min("item_pos").alias("position"))
        .join(seqs, "path")
    )
    current = positions.select("playlist_id", "seq", "captured_at", "track_id", "position")
    previous = positions.select(
        "playlist_id",
        (F.col("seq") + 1).alias("seq"),
        "track_id",
        F.col("position").alias("previous_position"),
    )
    return current.join(previous, KEY).select(
        "playlist_id",
        "captured_at",
        "track_id",
        F.col("previous_position").cast("int"),
        F.col("position").cast("int"),
        (F.col("previous_position") - F.col("position")).cast("int").alias("move"),
    )


def unchanged_snapshots(notifications: DataFrame) -> DataFrame:
    """Per playlist: snapshots, and how many after the first list exactly
    the same track ids in the same order as the previous snapshot."""
    rows = snapshot_rows(notifications, "track_id")
    # A snapshot's list holds at most one page of items, so collecting it
    # per path is bounded; empty snapshots give an empty list.
    entry = F.when(F.col("item_pos").isNotNull(), F.struct("item_pos", "track_id"))
    lists = rows.groupBy("path").agg(F.sort_array(F.collect_list(entry)).alias("_entries")).select(
        "path", F.col("_entries.track_id").alias("track_list")
    )
    seqs = _index(rows).join(lists, "path")
    previous = seqs.select(
        "playlist_id", (F.col("seq") + 1).alias("seq"), F.col("track_list").alias("previous_list")
    )
    compared = seqs.join(previous, ["playlist_id", "seq"], "left")
    same = F.when(
        F.col("previous_list").isNotNull()
        & (F.size("track_list") == F.size("previous_list"))
        & F.forall(
            F.arrays_zip("track_list", "previous_list"),
            lambda z: z["track_list"].eqNullSafe(z["previous_list"]),
        ),
        1,
    )
    return compared.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count(same).alias("unchanged")
    )


def latest_snapshots(notifications: DataFrame, *track_fields: str) -> DataFrame:
    """``playlist_id, captured_at, items`` of each playlist's latest snapshot.

    Every task keeps its latest snapshot of each playlist before the shuffle, so
    the history before it is neither moved nor written. Repeated notifications
    offer the same snapshot again.
    """
    docs = parse_notifications(notifications.where(is_snapshot_path("path")), raw_with_track(*track_fields))
    return (
        docs.where(F.col("items").isNotNull())
        .groupBy("playlist_id")
        .agg(F.max_by("items", "captured_at").alias("items"), F.max("captured_at").alias("captured_at"))
    )


def latest_playlist_contents(notifications: DataFrame) -> DataFrame:
    """Entries of each playlist's latest snapshot, null tracks included."""
    latest = latest_snapshots(notifications, "id", "name", "popularity")
    return latest.select("playlist_id", "captured_at", F.posexplode("items").alias("item_pos", "item")).select(
        "playlist_id",
        "captured_at",
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("item.track.id").alias("track_id"),
        F.col("item.track.name").alias("track_name"),
        F.col("item.track.popularity").alias("popularity"),
    )


def _current_tracks(notifications: DataFrame) -> DataFrame:
    """Distinct ``playlist_id, track_id`` of the playlists' latest snapshots."""
    latest = latest_snapshots(notifications, "id")
    tracks = F.explode(F.array_distinct("items.track.id")).alias("track_id")
    return latest.select("playlist_id", tracks).where(F.col("track_id").isNotNull())


def playlist_overlap(notifications: DataFrame, min_shared: int = 5) -> DataFrame:
    """Pairs of playlists whose current track sets share ``min_shared`` or
    more tracks, with the union size and Jaccard similarity.

    Tracks are numbered, and each playlist's set is compared with all others as
    one array of numbers (:func:`encore.operators.overlap.overlapping_sets`), so
    a track listed by most playlists costs no row for every pair of them.
    """
    ensure_checkpoint_dir(notifications.sparkSession)
    current = _current_tracks(notifications).checkpoint()
    held = current.groupBy("track_id").agg(F.count(F.lit(1)).alias("playlists"))
    # Stored, so that a track keeps its number.
    tracks = held.withColumn("number", F.monotonically_increasing_id()).withColumn("rows", F.col("playlists")).checkpoint()
    # A track of one playlist counts for its size only.
    common = F.when(F.col("playlists") > 1, F.col("number"))
    sets = (
        join_evenly(current, tracks, "track_id", "rows")
        .groupBy(F.col("playlist_id").alias("id"))
        .agg(F.collect_list(common).alias("members"), F.count(F.lit(1)).alias("size"))
        .where(F.size("members") >= min_shared)
    )
    members = tracks.where(F.col("playlists") > 1).agg(F.sum("playlists")).first()[0] or 0
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    return overlapping_sets(sets, min_shared, block_count(members)).select(
        F.col("a").alias("playlist_a"),
        F.col("b").alias("playlist_b"),
        "shared",
        union.alias("union_size"),
        (F.col("shared") / union).alias("jaccard"),
    )


def related_tracks(notifications: DataFrame, min_shared: int = 2, k: int = 10) -> DataFrame:
    """Per track, the ``k`` tracks most similar to it by the playlists whose
    current contents hold them: ``track_id, rank, related_track_id, shared,
    similarity`` (playlists with both, over playlists with either).

    Pairs are formed within a playlist, whose snapshot is one page of entries, so
    a track that most playlists hold meets its partners in as many tasks as there
    are playlists. Tracks on fewer than ``min_shared`` playlists pair with none
    and go first. Ranking keeps ``k`` rows per track before it shuffles.
    """
    ensure_checkpoint_dir(notifications.sparkSession)
    current = _current_tracks(notifications).checkpoint()
    held = current.groupBy("track_id").agg(F.count(F.lit(1)).alias("playlists")).where(F.col("playlists") >= min_shared)
    known = current.join(held, "track_id").checkpoint()
    a = known.select("playlist_id", F.col("track_id").alias("a"), F.col("playlists").alias("of_a"))
    b = known.select("playlist_id", F.col("track_id").alias("b"), F.col("playlists").alias("of_b"))
    pairs = (
        a.join(b, "playlist_id")
        .where(F.col("a") < F.col("b"))
        .groupBy("a", "b", "of_a", "of_b")
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= min_shared)
        .withColumn("similarity", F.col("shared") / (F.col("of_a") + F.col("of_b") - F.col("shared")))
    )
    ways = F.array(
        F.struct(F.col("a").alias("track_id"), F.col("b").alias("related_track_id")),
        F.struct(F.col("b").alias("track_id"), F.col("a").alias("related_track_id")),
    )
    best = Window.partitionBy("track_id").orderBy(F.desc("similarity"), "related_track_id")
    return (
        pairs.select(F.inline(ways), "shared", "similarity")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("track_id", "rank", "related_track_id", "shared", "similarity")
    )


def track_daily_popularity(notifications: DataFrame) -> DataFrame:
    """Per track and UTC day: distinct snapshots listing it and the range
    and mean of its popularity over those entries."""
    e = entries(snapshots(notifications, "id", "popularity")).select(
        "track_id", "path", utc_date("captured_at").alias("day"),
        F.col("item.track.popularity").alias("popularity"),
    )
    return e.groupBy("track_id", "day").agg(
        F.countDistinct("path").alias("snapshots"),
        F.min("popularity").alias("min_popularity"),
        F.max("popularity").alias("max_popularity"),
        F.avg("popularity").cast("double").alias("avg_popularity"),
    )


def track_records(notifications: DataFrame) -> DataFrame:
    """Chart record of every track on every playlist: debut, peak, last
    listing and days listed. Positions count from 0 at the top; absences in
    between start no new record."""
    e = entries(snapshots(notifications, "id")).select("playlist_id", "track_id", "captured_at", "item_pos")
    records = e.groupBy("playlist_id", "track_id").agg(
        F.min(F.struct("captured_at", "item_pos")).alias("debut"),
        F.min(F.struct("item_pos", "captured_at")).alias("peak"),
        F.max("captured_at").alias("last_at"),
        F.countDistinct(utc_date("captured_at")).alias("days_listed"),
    )
    return records.select(
        "playlist_id",
        "track_id",
        F.col("debut.captured_at").alias("debut_at"),
        F.col("debut.item_pos").alias("debut_position"),
        F.col("peak.item_pos").alias("peak_position"),
        F.col("peak.captured_at").alias("peak_at"),
        "last_at",
        "days_listed",
    )


def growth_by_month(followers: DataFrame, notifications: DataFrame) -> DataFrame:
    """Per playlist and UTC month with a follower count: the first and last
    count, their difference, and how many tracks entered the playlist."""
    count = F.struct("counted_at", "follower_count")
    counts = (
        followers.where(F.col("follower_count").isNotNull())
        .groupBy("playlist_id", utc_month("counted_at").alias("month"))
        .agg(F.min(count)["follower_count"].alias("first_count"), F.max(count)["follower_count"].alias("last_count"))
    )
    entered = (
        entries_and_exits(notifications)
        .where(F.col("change") == "entered")
        .groupBy("playlist_id", utc_month("captured_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("entered"))
    )
    return counts.join(entered, ["playlist_id", "month"], "left").select(
        "playlist_id",
        "month",
        "first_count",
        "last_count",
        (F.col("last_count") - F.col("first_count")).alias("change"),
        F.coalesce("entered", F.lit(0)).cast("bigint").alias("tracks_entered"),
    )


def popularity_week_over_week(notifications: DataFrame) -> DataFrame:
    """Weekly mean popularity per track and its change from the track's
    previous listed week (gaps allowed)."""
    e = entries(snapshots(notifications, "id", "popularity")).select(
        "track_id", utc_week("captured_at").alias("week"),
        F.col("item.track.popularity").alias("popularity"),
    )
    weekly = (
        e.where(F.col("popularity").isNotNull())
        .groupBy("track_id", "week")
        .agg(F.avg("popularity").cast("double").alias("avg_popularity"))
    )
    w = Window.partitionBy("track_id").orderBy("week")
    return weekly.select(
        "track_id",
        "week",
        "avg_popularity",
        F.lag("week").over(w).alias("previous_week"),
        (F.col("avg_popularity") - F.lag("avg_popularity").over(w)).alias("change"),
    )


def monthly_track_rank(notifications: DataFrame, top: int = 20) -> DataFrame:
    """Tracks per UTC month with the ``top`` highest mean popularities,
    equal means sharing a dense rank."""
    e = entries(snapshots(notifications, "id", "popularity")).select(
        "track_id", utc_month("captured_at").alias("month"),
        F.col("item.track.popularity").alias("popularity"),
    )
    monthly = (
        e.where(F.col("popularity").isNotNull())
        .groupBy("month", "track_id")
        .agg(
            F.avg("popularity").cast("double").alias("avg_popularity"),
            F.count(F.lit(1)).alias("entries"),
        )
    )
    w = Window.partitionBy("month").orderBy(F.desc("avg_popularity"))
    return monthly.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= top)


def monthly_distinct_tracks(notifications: DataFrame) -> DataFrame:
    """Per UTC month: distinct snapshots, playlists, tracks and credited
    artists. Each distinct count is its own two-phase aggregation."""
    rows = snapshot_rows(notifications, "track_id", "artist_ids")
    month = utc_month("captured_at").alias("month")
    per_snap = rows.select(month, "path", "playlist_id").groupBy("month").agg(
        F.countDistinct("path").alias("snapshots"),
        F.countDistinct("playlist_id").alias("playlists"),
    )
    e = rows.where(F.col("track_id").isNotNull())
    tracks = e.select(month, "track_id").distinct().groupBy("month").agg(
        F.count(F.lit(1)).alias("tracks")
    )
    artists = (
        e.select(month, F.explode("artist_ids").alias("artist_id"))
        .where(F.col("artist_id").isNotNull())
        .distinct()
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("artists"))
    )
    return (
        per_snap.join(tracks, "month", "left")
        .join(artists, "month", "left")
        .select(
            "month",
            "snapshots",
            "playlists",
            F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks"),
            F.coalesce("artists", F.lit(0)).cast("bigint").alias("artists"),
        )
    )


def track_attribute_drift(notifications: DataFrame) -> DataFrame:
    """Tracks whose name or duration differs between entries, with the
    names of their first and last entry in capture order."""
    e = entries(snapshots(notifications, "id", "name", "duration_ms")).select(
        "track_id",
        F.col("item.track.name").alias("name"),
        F.col("item.track.duration_ms").alias("duration_ms"),
        F.struct("captured_at", "path", "item_pos").alias("_order"),
    )
    drift = e.groupBy("track_id").agg(
        F.countDistinct("name").alias("distinct_names"),
        F.countDistinct("duration_ms").alias("distinct_durations"),
        F.min_by("name", "_order").alias("first_name"),
        F.max_by("name", "_order").alias("last_name"),
    )
    return drift.where((F.col("distinct_names") >= 2) | (F.col("distinct_durations") >= 2))


def playlist_size_over_time(notifications: DataFrame) -> DataFrame:
    """Per playlist and UTC day: snapshots and the reported totals."""
    snaps = snapshot_sizes(notifications)
    return snaps.groupBy("playlist_id", utc_date("captured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        F.max_by("total", "captured_at").alias("last_total"),
    )


def truncated_first_pages(notifications: DataFrame) -> DataFrame:
    """Snapshots holding only the first page of a longer playlist."""
    snaps = snapshot_sizes(notifications)
    return snaps.where(F.col("total") > F.col("item_count")).select(
        "path",
        "playlist_id",
        "captured_at",
        "total",
        "item_count",
        (F.col("total") - F.col("item_count")).alias("missing"),
    )


def missing_hourly_snapshots(playlists: DataFrame, notifications: DataFrame) -> DataFrame:
    """Hours without a valid snapshot between the first and last capture of
    each hourly-polled playlist."""
    hourly = playlists.where(F.col("poll_minutes") == 60).select("playlist_id")
    ensure_checkpoint_dir(notifications.sparkSession)
    hours = (
        snapshot_sizes(notifications)
        .join(hourly, "playlist_id", "left_semi")
        .select("playlist_id", utc_hour("captured_at").alias("hour"))
        .distinct()
        .checkpoint()
    )
    spans = hours.groupBy("playlist_id").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"), F.count(F.lit(1)).alias("n")
    )
    every = spans.where(F.col("first") < F.col("last")).select(
        "playlist_id",
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour"),
    )
    return every.join(hours, ["playlist_id", "hour"], "left_anti")


def hourly_top_entries(snaps: DataFrame, top: int = 10) -> DataFrame:
    """Per playlist and UTC capture hour: the first ``top`` items of the
    latest snapshot captured in that hour."""
    hour = utc_hour("captured_at")
    latest = snaps.groupBy("playlist_id", hour.alias("hour")).agg(
        F.max_by("path", "captured_at").alias("path")
    )
    picked = snaps.join(latest.select("path", "hour"), "path").select(
        "playlist_id", "hour", "captured_at",
        F.slice("items", 1, top).alias("items"),
    )
    return picked.select(
        "playlist_id", "hour", "captured_at", F.posexplode("items").alias("item_pos", "item")
    ).select(
        "playlist_id",
        "hour",
        F.col("item_pos").cast("int"),
        "captured_at",
        F.col("item.track.id").alias("track_id"),
    )


def affected_stamps(seqs: DataFrame, fresh: DataFrame) -> DataFrame:
    """Capture stamps whose change rows a batch of new snapshots alters:
    each new snapshot and the snapshot that now follows it. ``seqs`` is the
    numbered snapshot index (:func:`numbered`)."""
    new = seqs.join(fresh.select("playlist_id", "captured_at"), ["playlist_id", "captured_at"], "left_semi")
    following = new.select("playlist_id", (F.col("seq") + 1).alias("seq")).join(
        seqs.select("playlist_id", "seq", "captured_at"), ["playlist_id", "seq"]
    )
    return (
        new.select("playlist_id", "captured_at")
        .unionByName(following.select("playlist_id", "captured_at"))
        .distinct()
    )


def changes_at(seqs: DataFrame, listings: DataFrame, stamps: DataFrame) -> DataFrame:
    """Entries and exits stamped with the given snapshots, each compared
    with the snapshot before it in its playlist."""
    wanted = seqs.join(stamps, ["playlist_id", "captured_at"], "left_semi").where(F.col("seq") > 1)
    by_seq = listings.join(seqs.select("playlist_id", "captured_at", "seq"), ["playlist_id", "captured_at"])
    here = by_seq.join(wanted.select("playlist_id", "seq"), ["playlist_id", "seq"], "left_semi")
    before = by_seq.join(
        wanted.select("playlist_id", (F.col("seq") - 1).alias("seq")), ["playlist_id", "seq"], "left_semi"
    )
    stamp_of = wanted.select("playlist_id", "seq", F.col("captured_at").alias("stamp"))
    entered = here.join(_shift(before, 1), KEY, "left_anti").join(stamp_of, ["playlist_id", "seq"])
    exited = (
        before.join(_shift(here, -1), KEY, "left_anti")
        .withColumn("seq", F.col("seq") + 1)
        .join(stamp_of, ["playlist_id", "seq"])
    )
    return entered.select(
        "playlist_id", F.col("stamp").alias("captured_at"), "track_id", F.lit("entered").alias("change")
    ).unionByName(
        exited.select(
            "playlist_id", F.col("stamp").alias("captured_at"), "track_id", F.lit("exited").alias("change")
        )
    )
