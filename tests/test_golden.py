"""End to end over two made-up playlist snapshots.

The snapshots (invented for the test) go through normalisation, the CSV
feeds, the staging loads and a star refresh after each batch; the star and
all nine reports are then checked row by row, in order.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from encore.plans import ingest, reports
from encore.plans.warehouse import Warehouse
from encore.sources import feeds

PLAYLIST = "GoldenPlaylist00000001"
NAMES = {"r1": "Ann", "r2": "Bo", "r3": "Cy", "r4": "Ann", "r9": "Nine"}


def item(song, name, ms, pop, added, album, album_name, released, tracks, album_artist, artists):
    return {
        "added_at": added,
        "added_by": {"id": "u1"},
        "is_local": False,
        "track": {
            "id": song,
            "name": name,
            "duration_ms": ms,
            "popularity": pop,
            "explicit": False,
            "external_urls": {"web": f"https://example.com/{song}"},
            "artists": [
                {"id": a, "name": NAMES[a], "href": f"https://api.example.com/{a}"} for a in artists
            ],
            "album": {
                "id": album,
                "name": album_name,
                "release_date": released,
                "total_tracks": tracks,
                "external_urls": {"web": f"https://example.com/{album}"},
                "artists": [{"id": album_artist, "name": NAMES[album_artist], "href": "x"}],
            },
        },
    }


SNAPSHOTS = {
    "2024-01-31_23:00:00": [
        item("s1", "Alpha", 200000, 90, "2024-01-10T08:00:00Z", "a1", "First", "2020-05-17", 10, "r1", ["r1", "r2"]),
        item("s2", 'Beta, "Live"', 100000, 80, "2024-01-31T22:30:00Z", "a1", "First", "2020-05-17", 10, "r1", ["r1"]),
        item("s3", "Gamma", 300000, 70, "2024-01-20T00:00:00Z", "a2", "Mix", "1999", 20, "r9", ["r3"]),
    ],
    "2024-02-01_00:00:00": [
        item("s1", "Alpha II", 210000, 95, "2024-02-01T00:00:00Z", "a1", "First", "2020-05-17", 12, "r1", ["r1", "r2"]),
        item("s4", "Delta", 150000, 80, "2024-02-01T00:00:00Z", "a3", "First", "2020-11", 1, "r4", ["r4"]),
        item("s3", "Gamma", 300000, 60, "2024-02-01T00:00:00Z", "a4", "Solo", "2021-03-05", 8, "r3", ["r3"]),
    ],
}


def notification(spark, stamp, items):
    path = f"raw_data/to_processed/{PLAYLIST}/snapshot_data_{stamp}.json"
    body = json.dumps({"href": "h", "items": items, "limit": 100, "offset": 0, "total": len(items)})
    landed = dt.datetime.strptime(stamp, "%Y-%m-%d_%H:%M:%S").replace(tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(path, landed, body)], "path STRING, landed_at TIMESTAMP, body STRING")


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    warehouse = Warehouse(spark, f"{root}/star")
    staged_counts = {}
    for batch_id, (stamp, items) in enumerate(SNAPSHOTS.items(), start=1):
        run_root = f"{root}/run{batch_id}"
        ingest.normalize_snapshots(spark, notification(spark, stamp, items), run_root, stamp.replace(":", "-"))
        loaded = ingest.load_staging(spark, feeds.feed_file_rows(spark, run_root), f"{root}/staging", batch_id)
        for entity, rows in loaded.items():
            staged_counts[entity] = staged_counts.get(entity, 0) + rows.count()
        warehouse.merge(loaded["song"], loaded["album"], loaded["artist"])
    return warehouse.star(), staged_counts


@pytest.fixture(scope="module")
def star(built):
    return built[0]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_staging_and_star_sizes(built):
    star, staged_counts = built
    assert staged_counts == {"album": 5, "artist": 7, "song": 6}
    assert star.dim_albums.count() == star.dim_artists.count() == star.dim_songs.count() == 4
    assert star.fact_songs.count() == 5


def test_dimension_values(star):
    albums = {r["album_id"]: r for r in star.dim_albums.collect()}
    assert albums["a1"]["total_tracks"] == 12
    assert albums["a2"]["release_date"] == dt.date(1999, 1, 1)
    assert albums["a3"]["release_date"] == dt.date(2020, 11, 1)
    songs = {r["song_id"]: r for r in star.dim_songs.collect()}
    assert (songs["s1"]["song_name"], songs["s1"]["duration_ms"]) == ("Alpha II", 210000)
    assert "s2" in songs


def test_fact_keeps_first_rows(star):
    fact = {(r["song_id"], r["album_id"]): r for r in star.fact_songs.collect()}
    s1 = fact[("s1", "a1")]
    assert (s1["popularity"], s1["duration_ms"]) == (90, 200000)
    assert s1["song_added"] == dt.datetime(2024, 1, 10, 8, 0)
    assert sum(1 for k in fact if k[0] == "s3") == 2


def test_nine_reports(star):
    assert rows(reports.top_songs_by_popularity(star)) == [
        ("Alpha II", 90), ('Beta, "Live"', 80), ("Delta", 80), ("Gamma", 70), ("Gamma", 60)
    ]
    assert rows(reports.average_song_duration(star)) == [(210000.0,)]
    assert rows(reports.songs_per_artist(star)) == [("Ann", 3), ("Cy", 1), ("Bo", 0)]
    assert rows(reports.album_popularity_distribution(star)) == [
        ("First", 90), ("First", 80), ("First", 80), ("Mix", 70), ("Solo", 60)
    ]
    assert rows(reports.most_popular_artists(star)) == [("Ann", 250), ("Cy", 60)]
    years = [(y, round(a, 6)) for y, a in rows(reports.popularity_by_release_year(star))]
    assert years == [(1999, 70.0), (2020, 83.333333), (2021, 60.0)]
    assert rows(reports.artists_by_total_duration(star)) == [("Ann", 460000), ("Cy", 300000)]
    assert rows(reports.songs_added_over_time(star)) == [
        (dt.datetime(2024, 1, 1), 3), (dt.datetime(2024, 2, 1), 2)
    ]
    assert rows(reports.longest_album(star)) == [("First", 460000)]
