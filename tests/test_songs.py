"""Groups of song releases against plain Python, and forecasts against held-out weeks."""

from __future__ import annotations

import datetime as dt
import json
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from encore import queries
from encore.plans import forecast, song_groups
from encore.session import read_table


def groups_of(names, artists):
    """Song -> (smallest id of its group, size), by joining groups pair by pair."""
    group = {song: {song} for song in names}
    seen = {}
    for song, name in names.items():
        name = unicodedata.normalize("NFC", (name or "").lower()).strip()
        for artist in artists[song] if name else ():
            both = group[song] | group[seen.setdefault((artist, name), song)]
            for member in both:
                group[member] = both
    return {song: (min(members), len(members)) for song, members in group.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_song_releases_of_the_tables(spark, name):
    base = data_dir(name)
    entries = queries.extract_songs(spark, base).join(queries.snapshot_stamp_from_path(spark, base), "path")
    in_order = entries.orderBy("captured_at", "path", "item_pos").collect()
    names = {r.song_id: r.song_name for r in in_order}
    songs = queries.extract_songs(spark, base).select("path", "item_pos", "song_id")
    artists = defaultdict(set)
    for r in queries.extract_artists(spark, base).join(songs, ["path", "item_pos"]).collect():
        if r.artist_id is not None:
            artists[r.song_id].add(r.artist_id)
    got = {r.song_id: (r.group_id, r.releases) for r in queries.group_song_releases(spark, base).collect()}
    assert got == groups_of(names, artists)


def test_song_releases_of_odd_names(spark):
    """Made up for the test: names that differ in case, accents, space and additions."""
    songs = [
        ("s1", "Café", ["a"]), ("s2", " CAFÉ ", ["a", "b"]), ("s3", "café　", ["b"]), ("s4", "Cafe", ["a"]),
        ("s5", "Café - Live", ["a"]), ("s6", " ", ["a"]), ("s7", "", ["a"]), ("s8", None, ["a"]), ("s9", None, ["a"]),
        ("t1", "Café", []), ("t2", "Café", ["c", None]),
    ]
    album = {"id": "x", "name": "x", "artists": [{"id": "x", "name": "x"}]}
    items = [
        {"added_at": "2024-01-01T00:00:00Z", "track": {"id": i, "name": n, "album": album, "artists": [{"id": a} for a in who]}}
        for i, n, who in songs
    ]
    path = "raw_data/to_processed/{}/snapshot_data_2024-01-01_00:00:00.json"
    files = [(path.format("p" * 22), dt.datetime(2024, 1, 2), json.dumps({"items": part})) for part in (items, items)]
    table = spark.createDataFrame(files, "path STRING, landed_at TIMESTAMP, body STRING")
    got = {r.song_id: (r.group_id, r.releases) for r in song_groups.song_releases(table).collect()}
    assert got == groups_of({i: n for i, n, _ in songs}, {i: set(who) - {None} for i, _, who in songs})
    assert got["s3"] == ("s1", 3) and got["s4"] == ("s4", 1)
    assert song_groups.song_releases(table.limit(0)).isEmpty()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_forecasts_beat_the_last_value(spark, name):
    staged = read_table(spark, data_dir(name), "staged_songs")
    rows = {}
    for r in sorted(staged.where("popularity IS NOT NULL").collect(), key=lambda r: -r.batch_id):
        at = dt.datetime.strptime(r.source_file[-23:-4], "%Y-%m-%d_%H-%M-%S")
        rows[r.source_file, r.file_row] = (at, r.batch_id, r.file_row, r.song_id, r.popularity)
    cut = max(rows.values())[0] - dt.timedelta(days=28)
    last, since = {}, defaultdict(list)
    for at, _, _, song, popularity in sorted(rows.values()):
        if at <= cut:
            last[song] = popularity
        else:
            since[song].append(popularity)
    got = {r.song_id: r for r in forecast.popularity_forecast(staged).collect()}
    assert set(got) == set(last) | set(since)
    for song, r in got.items():
        assert r.last_popularity == last.get(song) and 0 <= r.forecast <= 100
        assert r.actual == (pytest.approx(sum(since[song]) / len(since[song])) if song in since else None)
        assert (r.backtest is None) == (song not in last)
    both = [got[song] for song in last if song in since]
    error = sum(abs(r.backtest - r.actual) for r in both)
    assert len(both) >= 200 and error <= 0.5 * sum(abs(r.last_popularity - r.actual) for r in both)


def test_backtests_see_no_later_rows(spark):
    staged = read_table(spark, data_dir("odd"), "staged_songs")
    newest = staged.agg(F.max(F.substring("source_file", -23, 10))).first()[0]
    since = (dt.date.fromisoformat(newest) - dt.timedelta(days=27)).isoformat()
    changed = F.when(F.substring("source_file", -23, 10) >= since, 100 - F.col("popularity")).otherwise(F.col("popularity"))
    backtests = [
        {r.song_id: r.backtest and round(r.backtest, 6) for r in forecast.popularity_forecast(t).collect()}
        for t in (staged, staged.withColumn("popularity", changed))
    ]
    assert backtests[0] == backtests[1]


def test_forecasts_of_few_rows(spark):
    """Made up for the test: one song seen twice, one without a capture time, and no rows."""
    staged = read_table(spark, data_dir("odd"), "staged_songs").limit(0)
    made = [("s", 40, "song_transformed_2024-01-01_00-00-00.csv", 1), ("s", 60, "song_transformed_2024-01-02_00-00-00.csv", 1), ("t", 10, "other.csv", 1)]
    few = spark.createDataFrame(made, "song_id STRING, popularity BIGINT, source_file STRING, file_row INT").withColumn("batch_id", F.lit(1).cast("bigint"))
    got = {r.song_id: tuple(r)[1:] for r in forecast.popularity_forecast(few).collect()}
    assert got == {"s": (None, 50.0, None, 50.0), "t": (None, None, None, 10.0)}
    assert forecast.popularity_forecast(staged).isEmpty()
