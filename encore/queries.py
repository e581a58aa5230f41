"""Named queries over a folder of tables, one function per query.

Each function takes a ``SparkSession`` and the folder holding the tables
(``<name>.parquet`` each) and returns a DataFrame; nothing is collected.
These are the entry points a scheduler or notebook calls; the logic lives
in :mod:`encore.operators`, :mod:`encore.plans` and :mod:`encore.sources`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import normalize
from encore.plans import (
    accounting,
    activity,
    changes,
    compaction,
    forecast,
    history,
    ingest,
    publishing,
    reports,
    song_groups,
    staging,
    versions,
)
from encore.plans.warehouse import TableStore, Warehouse
from encore.sources import feeds, snapshots
from encore.plans.star import Star, build_star, dimension_rows, fact_candidates
from encore.session import new_run_dir, read_table


def _star(spark: SparkSession, base: str) -> Star:
    return build_star(
        read_table(spark, base, "staged_songs"),
        read_table(spark, base, "staged_albums"),
        read_table(spark, base, "staged_artists"),
    )


# Reports on the star schema refreshed from all staged rows.


def top_songs_by_popularity(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_songs_by_popularity(_star(spark, base))


def average_song_duration(spark: SparkSession, base: str) -> DataFrame:
    return reports.average_song_duration(_star(spark, base))


def songs_per_artist(spark: SparkSession, base: str) -> DataFrame:
    return reports.songs_per_artist(_star(spark, base))


def songs_per_artist_id(spark: SparkSession, base: str) -> DataFrame:
    return reports.songs_per_artist_id(_star(spark, base))


def album_popularity_distribution(spark: SparkSession, base: str) -> DataFrame:
    return reports.album_popularity_distribution(_star(spark, base))


def most_popular_artists(spark: SparkSession, base: str) -> DataFrame:
    return reports.most_popular_artists(_star(spark, base))


def popularity_by_release_year(spark: SparkSession, base: str) -> DataFrame:
    return reports.popularity_by_release_year(_star(spark, base))


def artists_by_total_duration(spark: SparkSession, base: str) -> DataFrame:
    return reports.artists_by_total_duration(_star(spark, base))


def songs_added_over_time(spark: SparkSession, base: str) -> DataFrame:
    return reports.songs_added_over_time(_star(spark, base))


def longest_album(spark: SparkSession, base: str) -> DataFrame:
    return reports.longest_album(_star(spark, base))


def albums_by_total_duration(spark: SparkSession, base: str) -> DataFrame:
    return reports.albums_by_total_duration(_star(spark, base))


def album_completeness(spark: SparkSession, base: str) -> DataFrame:
    return reports.album_completeness(_star(spark, base))


def album_release_year_histogram(spark: SparkSession, base: str) -> DataFrame:
    return reports.album_release_year_histogram(_star(spark, base))


def featured_only_artists(spark: SparkSession, base: str) -> DataFrame:
    return reports.featured_only_artists(_star(spark, base))


def compilation_fact_orphans(spark: SparkSession, base: str) -> DataFrame:
    return reports.compilation_fact_orphans(_star(spark, base))


def namesake_artists(spark: SparkSession, base: str) -> DataFrame:
    return reports.namesake_artists(_star(spark, base))


def approx_popularity_quantiles_by_year(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_popularity_quantiles_by_year(_star(spark, base))


# Staging tables.


def _staged(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in ("staged_songs", "staged_albums", "staged_artists")}


def dedup_albums_per_batch(spark: SparkSession, base: str) -> DataFrame:
    return staging.dedup_albums_per_batch(read_table(spark, base, "staged_albums"))


def dedup_artists_per_batch(spark: SparkSession, base: str) -> DataFrame:
    return staging.dedup_artists_per_batch(read_table(spark, base, "staged_artists"))


def latest_staged_song(spark: SparkSession, base: str) -> DataFrame:
    return staging.latest_staged_song(read_table(spark, base, "staged_songs"))


def first_staged_fact(spark: SparkSession, base: str) -> DataFrame:
    return staging.first_staged_fact(read_table(spark, base, "staged_songs"))


def forecast_song_popularity(spark: SparkSession, base: str) -> DataFrame:
    return forecast.popularity_forecast(read_table(spark, base, "staged_songs"))


def _merged_dimension(spark: SparkSession, base: str, name: str, staged: str) -> DataFrame:
    """Merge staged rows into a newly published dimension, read back."""
    warehouse = Warehouse(spark, new_run_dir(spark, f"merge_{name}"))
    return warehouse.merge_dimension(name, dimension_rows(name, read_table(spark, base, staged)))


def merge_dim_albums(spark: SparkSession, base: str) -> DataFrame:
    return _merged_dimension(spark, base, "dim_albums", "staged_albums")


def merge_dim_artists(spark: SparkSession, base: str) -> DataFrame:
    return _merged_dimension(spark, base, "dim_artists", "staged_artists")


def merge_dim_songs(spark: SparkSession, base: str) -> DataFrame:
    return _merged_dimension(spark, base, "dim_songs", "staged_songs")


def merge_fact_songs(spark: SparkSession, base: str) -> DataFrame:
    warehouse = Warehouse(spark, new_run_dir(spark, "merge_fact_songs"))
    return warehouse.merge_fact(fact_candidates(read_table(spark, base, "staged_songs")))


def publish_star_tables(spark: SparkSession, base: str) -> DataFrame:
    return publishing.publish_tables(spark, _staged(spark, base), new_run_dir(spark, "publish_star_tables"))


def publish_star_changes(spark: SparkSession, base: str) -> DataFrame:
    staged = {name.removeprefix("staged_"): rows for name, rows in _staged(spark, base).items()}
    return changes.publish_changes(spark, staged, new_run_dir(spark, "publish_star_changes"))


def retract_load_batch(spark: SparkSession, base: str, batch_id: int | None = None) -> DataFrame:
    """Publish all tables, then take ``batch_id`` back out (by default the first)."""
    root = new_run_dir(spark, "retract_load_batch")
    staged = _staged(spark, base)
    publishing.publish_tables(spark, staged, root)
    if batch_id is None:
        batch_id = staged["staged_songs"].agg(F.min("batch_id")).first()[0]
    return changes.retract_batch(spark, root, batch_id)


def publish_reports(spark: SparkSession, base: str) -> DataFrame:
    root = new_run_dir(spark, "publish_reports")
    t = _staged(spark, base)
    star = Warehouse(spark, f"{root}/star").refresh(t["staged_songs"], t["staged_albums"], t["staged_artists"])
    return publishing.report_lines(publishing.publish_reports(spark, star, root).tables())


def build_dimension_history(spark: SparkSession, base: str) -> DataFrame:
    t = _staged(spark, base)
    history = versions.History(spark, new_run_dir(spark, "build_dimension_history"))
    history.add({f"dim_{name}": t[f"staged_{name}"] for name in ("songs", "albums", "artists")})
    return history.periods()


def compact_staging(spark: SparkSession, base: str) -> DataFrame:
    """Load the staging tables into a new staging area and compact it there."""
    root = new_run_dir(spark, "compact_staging")
    for name, rows in _staged(spark, base).items():
        TableStore(spark, root).append(name, rows)
    return compaction.compact_staging(spark, root)["staged_songs"]


def conform_staged_songs(spark: SparkSession, base: str) -> DataFrame:
    root = new_run_dir(spark, "conform_staged_songs")
    judged = ingest.conform_staged_songs(spark, read_table(spark, base, "staged_songs"), root)
    return judged.select("batch_id", "file_row", "song_id", "valid", "reasons")


def staging_replayed_files(spark: SparkSession, base: str) -> DataFrame:
    return staging.replayed_files(_staged(spark, base))


def staging_batch_audit(spark: SparkSession, base: str) -> DataFrame:
    t = _staged(spark, base)
    return staging.batch_audit(t["staged_songs"], t["staged_albums"], t["staged_artists"])


def staging_changes_since(spark: SparkSession, base: str, batch_id: int | None = None) -> DataFrame:
    """Changes after ``batch_id``; by default after the median load batch,
    which is the state a consumer halfway through the history holds."""
    songs = read_table(spark, base, "staged_songs")
    if batch_id is None:
        batch_id = staging.median_batch(songs)
    return staging.changes_since(songs, batch_id)


def audit_star_keys(spark: SparkSession, base: str) -> DataFrame:
    t = _staged(spark, base)
    star = build_star(t["staged_songs"], t["staged_albums"], t["staged_artists"])
    tables = {n: star.public(n) for n in ("dim_albums", "dim_artists", "dim_songs", "fact_songs")}
    return staging.audit_keys(t, tables)


# Raw snapshot files.


def _snapshot_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "snapshot_files")


def raw_json_scan(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.raw_json_scan(_snapshot_files(spark, base))


def snapshot_stamp_from_path(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.snapshot_stamp_from_path(_snapshot_files(spark, base))


def duplicate_notifications(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.duplicate_notifications(_snapshot_files(spark, base))


def quarantine_bad_snapshots(spark: SparkSession, base: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "quarantine_bad_snapshots"))
    store.append("quarantine", normalize.judge(_snapshot_files(spark, base)).quarantine())
    return store.parts("quarantine")


def explode_items(spark: SparkSession, base: str) -> DataFrame:
    return normalize.explode_items(_snapshot_files(spark, base))


def extract_songs(spark: SparkSession, base: str) -> DataFrame:
    accepted = normalize.judge(_snapshot_files(spark, base)).accepted
    return normalize.song_rows(accepted).drop("captured_at")


def extract_albums(spark: SparkSession, base: str) -> DataFrame:
    accepted = normalize.judge(_snapshot_files(spark, base)).accepted
    return normalize.album_rows(accepted).drop("captured_at")


def extract_artists(spark: SparkSession, base: str) -> DataFrame:
    accepted = normalize.judge(_snapshot_files(spark, base)).accepted
    return normalize.artist_rows(accepted).drop("captured_at")


def group_song_releases(spark: SparkSession, base: str) -> DataFrame:
    return song_groups.song_releases(_snapshot_files(spark, base))


def parse_release_date(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.release_date_texts(_snapshot_files(spark, base))


def parse_added_at(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.added_at_texts(_snapshot_files(spark, base))


# Playlist history.


def playlist_membership_intervals(spark: SparkSession, base: str) -> DataFrame:
    return history.membership_intervals(_snapshot_files(spark, base))


def playlist_stay_survival(spark: SparkSession, base: str) -> DataFrame:
    return history.stay_survival(_snapshot_files(spark, base))


def tastemaker_playlists(spark: SparkSession, base: str) -> DataFrame:
    return activity.tastemakers(_snapshot_files(spark, base))


def playlist_entries_and_exits(spark: SparkSession, base: str) -> DataFrame:
    return history.entries_and_exits(_snapshot_files(spark, base))


def chart_position_moves(spark: SparkSession, base: str) -> DataFrame:
    return history.position_moves(_snapshot_files(spark, base))


def unchanged_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return history.unchanged_snapshots(_snapshot_files(spark, base))


def latest_playlist_contents(spark: SparkSession, base: str) -> DataFrame:
    return history.latest_playlist_contents(_snapshot_files(spark, base))


def playlist_overlap(spark: SparkSession, base: str) -> DataFrame:
    return history.playlist_overlap(_snapshot_files(spark, base))


def related_tracks(spark: SparkSession, base: str) -> DataFrame:
    return history.related_tracks(_snapshot_files(spark, base))


def track_daily_popularity(spark: SparkSession, base: str) -> DataFrame:
    return history.track_daily_popularity(_snapshot_files(spark, base))


def chart_track_records(spark: SparkSession, base: str) -> DataFrame:
    return history.track_records(_snapshot_files(spark, base))


def playlist_growth_by_month(spark: SparkSession, base: str) -> DataFrame:
    return history.growth_by_month(read_table(spark, base, "playlist_followers"), _snapshot_files(spark, base))


def popularity_week_over_week(spark: SparkSession, base: str) -> DataFrame:
    return history.popularity_week_over_week(_snapshot_files(spark, base))


def monthly_track_rank(spark: SparkSession, base: str) -> DataFrame:
    return history.monthly_track_rank(_snapshot_files(spark, base))


def monthly_distinct_tracks(spark: SparkSession, base: str) -> DataFrame:
    return history.monthly_distinct_tracks(_snapshot_files(spark, base))


def track_attribute_drift(spark: SparkSession, base: str) -> DataFrame:
    return history.track_attribute_drift(_snapshot_files(spark, base))


def playlist_size_over_time(spark: SparkSession, base: str) -> DataFrame:
    return history.playlist_size_over_time(_snapshot_files(spark, base))


def truncated_first_pages(spark: SparkSession, base: str) -> DataFrame:
    return history.truncated_first_pages(_snapshot_files(spark, base))


def missing_hourly_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return history.missing_hourly_snapshots(
        read_table(spark, base, "playlists"), _snapshot_files(spark, base)
    )


def snapshot_landing_lag(spark: SparkSession, base: str) -> DataFrame:
    return activity.snapshot_landing_lag(_snapshot_files(spark, base))


def release_to_playlist_delay(spark: SparkSession, base: str) -> DataFrame:
    return activity.release_to_playlist_delay(_snapshot_files(spark, base))


def artist_monthly_slot_share(spark: SparkSession, base: str) -> DataFrame:
    return activity.artist_monthly_slot_share(_snapshot_files(spark, base))


def co_credited_artists(spark: SparkSession, base: str) -> DataFrame:
    return activity.co_credited_artists(_snapshot_files(spark, base))


def artist_collaboration_clusters(spark: SparkSession, base: str) -> DataFrame:
    return activity.artist_collaboration_clusters(_snapshot_files(spark, base))


def approx_track_reach_per_month(spark: SparkSession, base: str) -> DataFrame:
    return activity.approx_track_reach_per_month(_snapshot_files(spark, base))


# CSV feed files.


def _feed_records(spark: SparkSession, base: str) -> DataFrame:
    return feeds.csv_feed_scan(read_table(spark, base, "feed_files"))


def pattern_file_scan(spark: SparkSession, base: str) -> DataFrame:
    return feeds.pattern_file_scan(read_table(spark, base, "feed_files"))


def csv_feed_scan(spark: SparkSession, base: str) -> DataFrame:
    return _feed_records(spark, base).drop("entity")


def _loaded(spark: SparkSession, base: str, entity: str) -> DataFrame:
    """Load the feed files of one entity into a new staging area; the
    accepted rows read back."""
    files = read_table(spark, base, "feed_files")
    root = new_run_dir(spark, f"load_staging_{entity}")
    loaded = ingest.load_staging(spark, files, root, entities=(entity,))[entity]
    return loaded.select("source_file", "file_row", *feeds.FEED_COLUMNS[entity])


def load_staging_songs(spark: SparkSession, base: str) -> DataFrame:
    return _loaded(spark, base, "song")


def load_staging_albums(spark: SparkSession, base: str) -> DataFrame:
    return _loaded(spark, base, "album")


def load_staging_artists(spark: SparkSession, base: str) -> DataFrame:
    return _loaded(spark, base, "artist")


def reject_feed_rows(spark: SparkSession, base: str) -> DataFrame:
    return feeds.reject_feed_rows(_feed_records(spark, base))


# Jobs that write: each run gets a fresh folder below the checkpoint folder
# and returns what it published, read back.


def refresh_star(spark: SparkSession, base: str) -> DataFrame:
    t = _staged(spark, base)
    root = new_run_dir(spark, "refresh_star")
    star = Warehouse(spark, root).refresh(t["staged_songs"], t["staged_albums"], t["staged_artists"])
    return star.fact_songs


def refresh_star_from_raw(spark: SparkSession, base: str) -> DataFrame:
    root = new_run_dir(spark, "refresh_star_from_raw")
    return ingest.refresh_star_from_raw(spark, _snapshot_files(spark, base), root).fact_songs


def reconcile_snapshots_to_star(spark: SparkSession, base: str) -> DataFrame:
    root = new_run_dir(spark, "reconcile_snapshots_to_star")
    files = _snapshot_files(spark, base)
    ingest.refresh_star_from_raw(spark, files, root)
    return accounting.daily_account(spark, files, root)


def normalize_snapshots(spark: SparkSession, base: str) -> DataFrame:
    root = new_run_dir(spark, "normalize_snapshots")
    return ingest.normalize_snapshots(spark, _snapshot_files(spark, base), root).feeds.songs


def land_raw_snapshots(spark: SparkSession, base: str) -> DataFrame:
    root = new_run_dir(spark, "land_raw_snapshots")
    return ingest.land_raw_snapshots(spark, _snapshot_files(spark, base), root)


def archive_consumed_snapshots(spark: SparkSession, base: str, cutoff=None) -> DataFrame:
    """Archive run with cut-off ``cutoff``; by default the median landing
    time, so the inbox holds both consumed files and files that came later."""
    files = _snapshot_files(spark, base)
    if cutoff is None:
        cutoff = files.agg(F.percentile_approx("landed_at", 0.5, 100000).alias("t")).first()["t"]
    root = new_run_dir(spark, "archive_consumed_snapshots")
    return ingest.archive_consumed(spark, files, root, cutoff)


def csv_feed_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    root = new_run_dir(spark, "csv_feed_roundtrip")
    songs = read_table(spark, base, "staged_songs")
    return feeds.csv_roundtrip(songs, root, ingest.run_stamp())


def track_audience_reach(spark: SparkSession, base: str) -> DataFrame:
    return activity.track_audience_reach(read_table(spark, base, "playlists"), _snapshot_files(spark, base))


def playlist_release_freshness(spark: SparkSession, base: str) -> DataFrame:
    return activity.playlist_release_freshness(_snapshot_files(spark, base))
