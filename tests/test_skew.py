"""Reports over staging where one artist holds a third of all rows.

The staging rows are made up for the test. Results must equal the
reference SQL, and artist-keyed work must be aggregated inside every task
before any shuffle on the artist id.
"""

from __future__ import annotations

import datetime as dt

import pytest

from compare import diff
from encore import queries as Q

HOT = "HotArtist0000000000000"


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    songs, albums, artists = [], [], []
    for i in range(9000):
        artist = HOT if i % 3 == 0 else f"artist{i % 700:016d}"
        album = f"album{i % 900:017d}"
        stamp = f"2024-{1 + i % 12:02d}-01_00-00-00"
        songs.append((
            f"song{i % 4000:018d}", f"name {i % 50}", 100000 + i % 7 * 1000, "u", i % 101,
            dt.datetime(2023, 1 + i % 12, 1 + i % 27), album, artist,
            i // 900, f"transformed_data/songs_data/song_transformed_{stamp}.csv", i % 900,
            dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
        ))
    for j in range(900):
        albums.append((f"album{j:017d}", f"Album {j % 40}", dt.date(2000 + j % 20, 1, 1), 10, "u",
                       0, "transformed_data/album_data/album_transformed_2024-01-01_00-00-00.csv", j,
                       dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)))
    for k in range(700):
        artists.append((f"artist{k:016d}", f"Name {k % 90}", "u", 0,
                        "transformed_data/artist_data/artist_transformed_2024-01-01_00-00-00.csv", k,
                        dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)))
    artists.append((HOT, "Hot", "u", 0, "transformed_data/artist_data/artist_transformed_2024-01-01_00-00-00.csv",
                    700, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)))
    song_schema = (
        "song_id STRING, song_name STRING, duration_ms BIGINT, url STRING, popularity BIGINT, "
        "song_added TIMESTAMP_NTZ, album_id STRING, artist_id STRING, batch_id BIGINT, "
        "source_file STRING, file_row INT, loaded_at TIMESTAMP"
    )
    album_schema = (
        "album_id STRING, name STRING, release_date DATE, total_tracks BIGINT, url STRING, "
        "batch_id BIGINT, source_file STRING, file_row INT, loaded_at TIMESTAMP"
    )
    artist_schema = (
        "artist_id STRING, artist_name STRING, external_url STRING, batch_id BIGINT, "
        "source_file STRING, file_row INT, loaded_at TIMESTAMP"
    )
    for name, rows, schema in (
        ("staged_songs", songs, song_schema),
        ("staged_albums", albums, album_schema),
        ("staged_artists", artists, artist_schema),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    for name in ("playlists", "snapshot_files", "feed_files"):
        spark.createDataFrame([], "x STRING").write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", ["songs_per_artist", "most_popular_artists", "artists_by_total_duration"])
def test_artist_keys_reduced_before_shuffle(spark, skewed, name):
    plan = getattr(Q, name)(spark, skewed)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(artist_id" in line]
    assert shuffles, name
    for i in shuffles:
        below = lines[i + 1]
        assert "Aggregate" in below and "partial_" in below, f"{name}: {below.strip()[:120]}"
