"""Chart records and follower growth over three made-up snapshots."""

from __future__ import annotations

import datetime as dt
import json

from encore.plans import history

UTC = dt.timezone.utc
PLAYLIST = "p" * 22


def _files(spark):
    rows = []
    for day, tracks in ((1, "ab"), (2, "bca"), (3, "cab")):
        path = f"raw_data/to_processed/{PLAYLIST}/snapshot_data_2024-05-0{day}_00:00:00.json"
        rows.append((path, None, json.dumps({"items": [{"track": {"id": t}} for t in tracks]})))
    return spark.createDataFrame(rows[::-1] + rows[:1], "path string, landed_at timestamp, body string")


def test_records_keep_debut_peak_and_days(spark):
    day = {i: dt.datetime(2024, 5, i, tzinfo=UTC).timestamp() for i in (1, 2, 3)}
    got = {
        (r.track_id, r.debut_at.timestamp(), r.debut_position, r.peak_position, r.peak_at.timestamp(), r.last_at.timestamp(), r.days_listed)
        for r in history.track_records(_files(spark)).collect()
    }
    assert got == {
        ("a", day[1], 0, 0, day[1], day[3], 3),
        ("b", day[1], 1, 0, day[2], day[3], 3),
        ("c", day[2], 1, 0, day[3], day[3], 2),
    }


def test_growth_counts_entries_of_the_month(spark):
    at = lambda month, d: dt.datetime(2024, month, d, tzinfo=UTC)
    counts = [(PLAYLIST, at(5, 20), 7), (PLAYLIST, at(5, 2), 10), (PLAYLIST, at(5, 1), None), (PLAYLIST, at(6, 1), 0), ("other", at(5, 3), 4)]
    followers = spark.createDataFrame(counts + counts[:1], "playlist_id string, counted_at timestamp, follower_count long")
    got = {tuple(r) for r in history.growth_by_month(followers, _files(spark)).collect()}
    assert got == {
        (PLAYLIST, dt.date(2024, 5, 1), 10, 7, -3, 1),
        (PLAYLIST, dt.date(2024, 6, 1), 0, 0, 0, 0),
        ("other", dt.date(2024, 5, 1), 4, 4, 0, 0),
    }
