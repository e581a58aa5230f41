"""Reports on what the captured snapshots contain: artists, albums, reach.

These read the accepted playlist entries (the rows the normalisation job
turns into feeds) together with their snapshot's capture time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import paths
from encore.functions.text import parse_release_date
from encore.functions.time import utc_date, utc_month
from encore.operators import graph
from encore.operators.normalize import album_rows, judge, song_rows
from encore.plans.history import entries, snapshots
from encore.session import ensure_checkpoint_dir


def artist_monthly_slot_share(notifications: DataFrame) -> DataFrame:
    """Share of all playlist slots per UTC month held by each album artist.

    Slots are counted per (month, artist) in a two-phase aggregation; the
    month totals are summed from those counts and joined back. The totals
    hold one row per month, so the join never gathers a month's artists in
    one task the way a window over the month would.
    """
    songs = song_rows(judge(notifications).accepted)
    slots = songs.groupBy(utc_month("captured_at").alias("month"), "artist_id").agg(
        F.count(F.lit(1)).alias("slots")
    )
    totals = slots.groupBy("month").agg(F.sum("slots").alias("_total"))
    return slots.join(totals, "month").select(
        "month", "artist_id", "slots", (F.col("slots") / F.col("_total")).cast("double").alias("share")
    )


def release_to_playlist_delay(notifications: DataFrame) -> DataFrame:
    """Days from each album's release to its first captured listing."""
    albums = album_rows(judge(notifications).accepted)
    order = F.struct("captured_at", "path", "item_pos")
    per_album = albums.groupBy("album_id").agg(
        F.max_by("release_date", order).alias("release_date"),
        F.min("captured_at").alias("first_listed"),
    )
    return per_album.where(F.col("release_date").isNotNull()).select(
        "album_id",
        "release_date",
        "first_listed",
        F.datediff(utc_date("first_listed"), F.col("release_date")).cast("int").alias("delay_days"),
    )


def track_artist_sets(notifications: DataFrame) -> DataFrame:
    """Distinct (track, credited artist) pairs over all accepted entries."""
    accepted = judge(notifications).accepted
    credits = accepted.select(
        F.col("item.track.id").alias("track_id"),
        F.explode("item.track.artists.id").alias("artist_id"),
    )
    return credits.where(F.col("artist_id").isNotNull()).distinct()


def _co_credits(sets: DataFrame) -> DataFrame:
    a, b = sets.alias("a"), sets.alias("b")
    pairs = a.join(
        b,
        (F.col("a.track_id") == F.col("b.track_id")) & (F.col("a.artist_id") < F.col("b.artist_id")),
    )
    return pairs.groupBy(
        F.col("a.artist_id").alias("artist_a"), F.col("b.artist_id").alias("artist_b")
    ).agg(F.count(F.lit(1)).alias("tracks"))


def co_credited_artists(notifications: DataFrame) -> DataFrame:
    """Unordered artist pairs credited together on a track, with the number
    of distinct tracks they share.

    Pairs are formed inside one track's credit list, which is a handful of
    artists, never across a large group.
    """
    ensure_checkpoint_dir(notifications.sparkSession)
    return _co_credits(track_artist_sets(notifications).checkpoint())


def artist_collaboration_clusters(notifications: DataFrame) -> DataFrame:
    """Connected components of the co-credit graph: every credited artist
    with the smallest artist id of its component and the component size."""
    ensure_checkpoint_dir(notifications.sparkSession)
    sets = track_artist_sets(notifications).checkpoint()
    nodes = sets.select(F.col("artist_id").alias("id")).distinct()
    edges = _co_credits(sets).select(F.col("artist_a").alias("src"), F.col("artist_b").alias("dst"))
    labels = graph.connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("artist_id"),
        F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"),
    )


def track_reach_sketches(notifications: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per UTC month and track, a HyperLogLog sketch of the playlists that
    listed it (``month, track_id, sketch``).

    Sketches merge across tasks and can be stored and unioned later
    (``hll_union_agg``), so reach over any range of months is answered
    from the stored sketches without reading the snapshots again. Small
    groups keep a compact list of hashes, so a track listed by a handful of
    playlists costs a few bytes, not a full register array.
    """
    e = entries(snapshots(notifications, "id")).select(
        utc_month("captured_at").alias("month"), "track_id", "playlist_id"
    )
    return e.groupBy("month", "track_id").agg(
        F.hll_sketch_agg("playlist_id", lg_k).alias("sketch")
    )


def approx_track_reach_per_month(notifications: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct playlists listing each track per UTC month, from
    mergeable HyperLogLog sketches (relative error about ``1.04 / 2**(lg_k/2)``,
    1.6% for the default)."""
    sketches = track_reach_sketches(notifications, lg_k)
    return sketches.select(
        "month", "track_id", F.hll_sketch_estimate("sketch").cast("double").alias("reach_estimate")
    )


def snapshot_landing_lag(notifications: DataFrame) -> DataFrame:
    """Per UTC capture day: snapshot files landed, files more than an hour
    late, the worst and the (lower) median lag in seconds.

    A file's landing time is its first notification. The median is exact:
    lags are counted per (day, lag) and a window over the distinct lags of
    one day finds the lower middle, so no day's files gather in one buffer.
    """
    shaped = notifications.where(paths.is_snapshot_path("path"))
    landed = shaped.groupBy("path").agg(F.min("landed_at").alias("landed"))
    captured = paths.snapshot_captured_at("path")
    files = landed.select(
        utc_date(captured).alias("day"),
        (F.unix_seconds("landed") - F.unix_seconds(captured)).cast("bigint").alias("lag"),
    )
    per_lag = files.groupBy("day", "lag").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("day").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy("day")
    ranked = per_lag.select(
        "day",
        "lag",
        "n",
        F.sum("n").over(w).alias("cum"),
        F.sum("n").over(everything).alias("files"),
    )
    middle = F.floor((F.col("files") + 1) / 2)
    return ranked.groupBy("day").agg(
        F.first("files").cast("bigint").alias("files"),
        F.sum(F.when(F.col("lag") > 3600, F.col("n")).otherwise(0)).cast("bigint").alias("late_files"),
        F.max("lag").alias("max_lag_seconds"),
        F.min(F.when(F.col("cum") >= middle, F.col("lag"))).alias("median_lag_seconds"),
    )


def track_audience_reach(playlists: DataFrame, notifications: DataFrame) -> DataFrame:
    """Per UTC month and track: the distinct playlists whose snapshots
    listed it that month and their summed follower counts (current counts;
    playlists with an unknown count add nothing).

    Listings are reduced to distinct (month, track, playlist) before the
    join with the playlist table, so the join sees each playlist once per
    track and month however many snapshots listed it.
    """
    listed = (
        entries(snapshots(notifications, "id"))
        .select(utc_month("captured_at").alias("month"), "track_id", "playlist_id")
        .distinct()
    )
    followers = playlists.select("playlist_id", "follower_count")
    return (
        listed.join(followers, "playlist_id", "left")
        .groupBy("month", "track_id")
        .agg(
            F.count(F.lit(1)).alias("playlists"),
            F.sum("follower_count").cast("bigint").alias("followers"),
        )
    )


def playlist_release_freshness(notifications: DataFrame, days: int = 365) -> DataFrame:
    """Per playlist and UTC month of capture: accepted entries, entries with
    a known release date, entries whose album came out at most ``days - 1``
    days before the capture (not after it), and that share of the dated
    entries (null when none is dated). Shows how fresh each playlist keeps
    its contents.
    """
    accepted = judge(notifications).accepted
    released = parse_release_date(F.col("item.track.album.release_date"))
    age = F.datediff(utc_date("captured_at"), released)
    fresh = F.when((age >= 0) & (age < days), 1)
    counts = accepted.groupBy("playlist_id", utc_month("captured_at").alias("month")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(released).alias("dated_entries"),
        F.count(fresh).alias("fresh_entries"),
    )
    share = F.when(F.col("dated_entries") > 0, F.col("fresh_entries") / F.col("dated_entries"))
    return counts.withColumn("fresh_share", share.cast("double"))


def tastemakers(notifications: DataFrame) -> DataFrame:
    """Which playlists add songs before other playlists do, and how far ahead.

    A playlist added a song at the earliest time it shows for it; unknown times
    (null or the start of 1970) are left out. ``shared_songs`` are also on other
    playlists, ``added_first`` those it added before all of them, and
    ``median_lead_days`` the median time until the next playlist followed.
    """
    songs = song_rows(judge(notifications).accepted)
    known = songs.where(F.col("song_added") != F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    added = (
        known.withColumn("playlist_id", paths.snapshot_playlist_id("path"))
        .groupBy("song_id", "playlist_id")
        .agg(F.min("song_added").alias("added"))
    )
    # Two aggregates tell the first playlist of a song and the next one's time,
    # without bringing all playlists of a popular song together.
    first = added.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("playlists"), F.min(F.struct("added", "playlist_id")).alias("first")
    )
    followed = (
        added.join(first.where("playlists > 1"), "song_id")
        .where(F.col("playlist_id") != F.col("first.playlist_id"))
        .groupBy("song_id")
        .agg(F.min("added").alias("next"), F.first("first").alias("first"))
        .where(F.col("next") > F.col("first.added"))
    )
    lead = F.unix_micros(F.col("next").cast("timestamp")) - F.unix_micros(F.col("first.added").cast("timestamp"))
    ahead = followed.groupBy(F.col("first.playlist_id").alias("playlist_id")).agg(
        F.count(F.lit(1)).alias("added_first"), (F.percentile(lead, 0.5) / 86_400_000_000).alias("median_lead_days")
    )
    totals = (
        added.join(first.select("song_id", "playlists"), "song_id")
        .groupBy("playlist_id")
        .agg(F.count(F.lit(1)).alias("songs"), F.count(F.when(F.col("playlists") > 1, 1)).alias("shared_songs"))
    )
    return totals.join(ahead, "playlist_id", "left").select(
        "playlist_id", "songs", "shared_songs", F.coalesce("added_first", F.lit(0)).cast("bigint").alias("added_first"), "median_lead_days"
    )
