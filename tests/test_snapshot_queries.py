"""Snapshot, history and feed queries against plain-Python versions."""

from __future__ import annotations

import pytest

import brute
from compare import diff, rows_of_spark, same_multiset
from compare import data_dir
from encore import queries as Q

# query name -> brute-force function of the table folder
CASES = {
    "raw_json_scan": brute.raw_json_scan,
    "quarantine_bad_snapshots": brute.quarantine,
    "explode_items": brute.explode_items,
    "extract_songs": brute.extract_songs,
    "extract_albums": brute.extract_albums,
    "extract_artists": brute.extract_artists,
    "parse_release_date": brute.parse_release_date,
    "parse_added_at": brute.parse_added_at,
    "playlist_membership_intervals": brute.membership_intervals,
    "playlist_entries_and_exits": brute.entries_and_exits,
    "chart_position_moves": brute.position_moves,
    "unchanged_snapshots": brute.unchanged_snapshots,
    "latest_playlist_contents": brute.latest_playlist_contents,
    "playlist_overlap": brute.playlist_overlap,
    "track_daily_popularity": brute.track_daily_popularity,
    "monthly_distinct_tracks": brute.monthly_distinct_tracks,
    "track_attribute_drift": brute.track_attribute_drift,
    "playlist_size_over_time": brute.playlist_size_over_time,
    "truncated_first_pages": brute.truncated_first_pages,
    "missing_hourly_snapshots": brute.missing_hourly_snapshots,
    "snapshot_landing_lag": brute.snapshot_landing_lag,
    "release_to_playlist_delay": brute.release_to_playlist_delay,
    "artist_monthly_slot_share": brute.artist_monthly_slot_share,
    "co_credited_artists": brute.co_credited_artists,
    "artist_collaboration_clusters": brute.artist_collaboration_clusters,
    "pattern_file_scan": brute.pattern_file_scan,
    "csv_feed_scan": brute.csv_feed_scan,
    "load_staging_songs": lambda base: brute.load_staging(base, "song"),
    "load_staging_albums": lambda base: brute.load_staging(base, "album"),
    "load_staging_artists": lambda base: brute.load_staging(base, "artist"),
    "reject_feed_rows": brute.reject_feed_rows,
    "snapshot_stamp_from_path": brute.snapshot_stamp_from_path,
    "duplicate_notifications": brute.duplicate_notifications,
    "monthly_track_rank": brute.monthly_track_rank,
    "popularity_week_over_week": brute.popularity_week_over_week,
    "track_audience_reach": brute.track_audience_reach,
    "playlist_release_freshness": brute.playlist_release_freshness,
}


def _norm(rows):
    from compare import _norm as n

    return [tuple(n(x) for x in r) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_plain_python(spark, folder, name):
    base = data_dir(folder)
    got = rows_of_spark(getattr(Q, name)(spark, base))
    want = _norm(CASES[name](base))
    assert same_multiset(got, want), diff(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_top_entries(spark, folder):
    from encore.plans import history
    from encore.session import read_table

    base = data_dir(folder)
    got = rows_of_spark(history.hourly_top_entries(history.snapshots(read_table(spark, base, "snapshot_files"))))
    want = _norm(brute.hourly_chart_top10(base))
    assert same_multiset(got, want), diff(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_track_reach_within_bounds(spark, folder):
    base = data_dir(folder)
    exact = {}
    for d, _, t in brute._entries(base):
        exact.setdefault((d["captured_at"].date().replace(day=1), t["id"]), set()).add(d["playlist_id"])
    got = {(r[0], r[1]): r[2] for r in Q.approx_track_reach_per_month(spark, base).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - len(v)) / len(v) for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_one_percent_of_rank(spark, folder):
    import math

    from encore.session import read_table
    from encore.plans.star import build_star

    base = data_dir(folder)
    star = build_star(*[read_table(spark, base, n) for n in ("staged_songs", "staged_albums", "staged_artists")])
    years = {r["album_id"]: (r["release_date"].year if r["release_date"] else None) for r in star.dim_albums.collect()}
    groups = {}
    for r in star.fact_songs.collect():
        if r["popularity"] is not None and r["album_id"] in years:
            groups.setdefault(years[r["album_id"]], []).append(r["popularity"])
    got = {r["release_year"]: r for r in Q.approx_popularity_quantiles_by_year(spark, base).collect()}
    assert set(got) == set(groups)
    for year, values in groups.items():
        values.sort()
        n = len(values)
        assert got[year]["rows"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, column in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            value = got[year][column]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (year, column)


def test_reach_sketches_merge_across_months(spark):
    from pyspark.sql import functions as F

    from encore.plans import activity
    from encore.session import read_table

    base = data_dir("sf0.01")
    sketches = activity.track_reach_sketches(read_table(spark, base, "snapshot_files"))
    merged = sketches.groupBy("track_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate")
    )
    exact = {}
    for d, _, t in brute._entries(base):
        exact.setdefault(t["id"], set()).add(d["playlist_id"])
    got = {r["track_id"]: r["estimate"] for r in merged.collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - len(v)) / len(v) for k, v in exact.items()]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
