"""Laws of the publishing jobs: repeatable, resumable, order-independent."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from compare import diff, rows_of_spark, same_multiset
from compare import data_dir
from encore.plans import compaction, ingest
from encore.plans.star import build_star, dimension_rows
from encore.plans.warehouse import TableStore, Warehouse
from encore.schemas import SONG_COLUMNS
from encore.session import read_table
from encore.sources import feeds


def _staged(spark, folder):
    base = data_dir(folder)
    return [read_table(spark, base, n) for n in ("staged_songs", "staged_albums", "staged_artists")]


def _public(star, name):
    return rows_of_spark(star.public(name))


def test_refresh_twice_equals_once(spark, scratch_dir):
    songs, albums, artists = _staged(spark, "odd")
    warehouse = Warehouse(spark, scratch_dir)
    first = warehouse.refresh(songs, albums, artists)
    snapshot = {n: _public(first, n) for n in ("dim_albums", "dim_artists", "dim_songs", "fact_songs")}
    again = warehouse.refresh(songs, albums, artists)
    for name, rows in snapshot.items():
        assert same_multiset(_public(again, name), rows), name


def test_refresh_per_batch_equals_full_refresh(spark, scratch_dir):
    songs, albums, artists = _staged(spark, "odd")
    full = build_star(songs, albums, artists)
    ids = sorted(r["batch_id"] for r in songs.select("batch_id").union(albums.select("batch_id")).distinct().collect())
    groups = [ids[i : i + max(1, len(ids) // 4)] for i in range(0, len(ids), max(1, len(ids) // 4))]
    warehouse = Warehouse(spark, scratch_dir)
    for group in groups:
        pick = F.col("batch_id").isin(group)
        warehouse.merge(songs.where(pick), albums.where(pick), artists.where(pick))
    star = warehouse.star()
    for name in ("dim_albums", "dim_artists", "dim_songs", "fact_songs"):
        got, want = _public(star, name), rows_of_spark(full.public(name))
        assert same_multiset(got, want), f"{name}: {diff(got, want)}"


def test_dimension_merge_ignores_batch_order(spark, scratch_dir):
    """Late batches never overwrite newer captures, whatever the order."""
    songs, albums, artists = _staged(spark, "odd")
    full = build_star(songs, albums, artists)
    ids = sorted(r["batch_id"] for r in albums.select("batch_id").distinct().collect())
    random.Random(7).shuffle(ids)
    warehouse = Warehouse(spark, scratch_dir)
    for chunk in (ids[: len(ids) // 2], ids[len(ids) // 2 :]):
        pick = F.col("batch_id").isin(chunk)
        warehouse.merge(songs.where(pick), albums.where(pick), artists.where(pick))
    star = warehouse.star()
    for name in ("dim_albums", "dim_artists", "dim_songs"):
        assert same_multiset(_public(star, name), rows_of_spark(full.public(name))), name


def test_incremental_refresh_since_watermark(spark, scratch_dir):
    songs, albums, artists = _staged(spark, "sf0.001")
    full = build_star(songs, albums, artists)
    median = sorted(r["batch_id"] for r in songs.select("batch_id").distinct().collect())
    cut = median[len(median) // 2]
    warehouse = Warehouse(spark, scratch_dir)
    early = F.col("batch_id") <= cut
    warehouse.refresh_since(songs.where(early), albums.where(early), artists.where(early))
    star = warehouse.refresh_since(songs, albums, artists)
    for name in ("dim_albums", "dim_artists", "dim_songs", "fact_songs"):
        assert same_multiset(_public(star, name), rows_of_spark(full.public(name))), name


def test_normalize_rerun_writes_nothing_new(spark, scratch_dir):
    files = read_table(spark, data_dir("odd"), "snapshot_files")
    first = ingest.normalize_snapshots(spark, files, scratch_dir, "2024-06-01_00-00-00")
    assert first.feeds.songs.count() > 0
    second = ingest.normalize_snapshots(spark, files, scratch_dir, "2024-06-01_01-00-00")
    assert second.feeds.songs.count() == 0
    assert second.consumed.count() == 0


def test_normalize_resumes_an_interrupted_batch(spark, scratch_dir):
    """A batch logged but never finished is completed by the next run with
    its own stamp, not duplicated under a new one."""
    files = read_table(spark, data_dir("sf0.001"), "snapshot_files")
    store = TableStore(spark, scratch_dir)
    opened = ingest.open_batch(spark, store, files, "consumed", "2024-06-01_00-00-00")
    run = ingest.normalize_snapshots(spark, files, scratch_dir, "2024-06-01_05-00-00")
    assert run.stamp == opened.stamp == "2024-06-01_00-00-00"
    assert run.consumed.count() == files.select("path").distinct().count()


def test_landing_twice_keeps_one_document_per_path(spark, scratch_dir):
    files = read_table(spark, data_dir("odd"), "snapshot_files")
    ingest.land_raw_snapshots(spark, files, scratch_dir)
    landed = ingest.land_raw_snapshots(spark, files, scratch_dir)
    paths = [r["path"] for r in landed.select("path").collect()]
    assert len(paths) == len(set(paths))
    original = {r["path"]: r["body"] for r in files.collect()}
    assert all(original[r["path"]] == r["body"] for r in landed.collect())


def test_archived_documents_are_packed_tightly(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    files = read_table(spark, data_dir("sf0.01"), "snapshot_files")
    ingest.archive_files(store, files, files.select("path").distinct(), 0)
    plain = store.append("plain", store.parts("archive"))
    assert store.size(f"{scratch_dir}/archive") < 0.8 * store.size(plain)


def test_archive_keeps_later_files_in_the_inbox(spark, scratch_dir):
    files = read_table(spark, data_dir("odd"), "snapshot_files")
    cutoff = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    status = {r["path"]: r for r in ingest.archive_consumed(spark, files, scratch_dir, cutoff).collect()}
    landed_first = {}
    for r in files.collect():
        landed_first[r["path"]] = min(landed_first.get(r["path"], r["landed_at"]), r["landed_at"])
    assert set(status) == set(landed_first)
    for path, first in landed_first.items():
        assert status[path]["consumed"] == (first <= cutoff.replace(tzinfo=None))
        if status[path]["consumed"] and path.startswith("raw_data/to_processed/"):
            assert status[path]["archived_path"] == "raw_data/processed/" + path[len("raw_data/to_processed/") :]


def test_staging_load_is_once_per_file(spark, scratch_dir):
    feed_files = read_table(spark, data_dir("odd"), "feed_files")
    first = ingest.load_staging(spark, feed_files, scratch_dir, batch_id=1)
    again = ingest.load_staging(spark, feed_files, scratch_dir, batch_id=2)
    assert first["song"].count() > 0
    assert all(df.count() == 0 for df in again.values())
    staged = compaction.staging_tables(spark, scratch_dir)["staged_songs"]
    assert staged.count() == first["song"].count()


def test_csv_roundtrip_keeps_every_value(spark, scratch_dir):
    songs = read_table(spark, data_dir("odd"), "staged_songs").select(*SONG_COLUMNS)
    # Made-up rows with the characters the feed dialect must carry.
    tricky = spark.createDataFrame(
        [
            ("t" * 22, 'a,b "q" \\ back\nline\r\n  edge  ', 1, "", 2, dt.datetime(2024, 1, 1, 1, 2, 3, 456789), None, "é✨"),
            ("u1", "", None, None, None, None, "a", "b"),
        ],
        songs.schema,
    )
    src = songs.unionByName(tricky)
    back = feeds.csv_roundtrip(src, scratch_dir, "2024-01-01_00-00-00")

    def blank_as_null(rows):
        return [tuple(None if v == "" else v for v in r) for r in rows]

    got, want = blank_as_null(rows_of_spark(back)), blank_as_null(rows_of_spark(src))
    assert same_multiset(got, want), diff(got, want)


def test_strict_runs_stop_at_the_first_reject(spark, scratch_dir):
    import pytest

    files = read_table(spark, data_dir("odd"), "snapshot_files")
    with pytest.raises(ingest.RejectedInput):
        ingest.normalize_snapshots(spark, files, f"{scratch_dir}/n", "2024-06-01_00-00-00", strict=True)
    songs = read_table(spark, data_dir("odd"), "staged_songs")
    with pytest.raises(ingest.RejectedInput):
        ingest.conform_staged_songs(spark, songs, f"{scratch_dir}/c", strict=True)


def test_conform_writes_valid_rows_and_rejects(spark, scratch_dir):
    from encore.plans.warehouse import TableStore

    songs = read_table(spark, data_dir("odd"), "staged_songs")
    judged = ingest.conform_staged_songs(spark, songs, scratch_dir)
    store = TableStore(spark, scratch_dir)
    valid, rejects = store.parts("conformed_songs").count(), store.parts("song_rejects").count()
    assert valid + rejects == songs.count() == judged.count()
    assert rejects == judged.where(~F.col("valid")).count() > 0


def test_published_star_answers_sql(spark, scratch_dir):
    from encore.plans import reports

    songs, albums, artists = _staged(spark, "sf0.001")
    warehouse = Warehouse(spark, scratch_dir)
    star = warehouse.refresh(songs, albums, artists)
    warehouse.register_views("published_")
    by_sql = spark.sql(
        """
        SELECT a.artist_name, SUM(f.popularity) AS total_popularity
        FROM published_fact_songs f
        JOIN published_dim_artists a ON f.artist_id = a.artist_id
        GROUP BY a.artist_name
        """
    )
    assert same_multiset(rows_of_spark(by_sql), rows_of_spark(reports.most_popular_artists(star)))


def test_star_from_raw_keeps_first_rows_in_arrival_order(spark, scratch_dir):
    import brute

    files = read_table(spark, data_dir("odd"), "snapshot_files")
    star = ingest.refresh_star_from_raw(spark, files, scratch_dir, "2024-06-01_00-00-00")
    got = rows_of_spark(star.fact_songs)
    want = [tuple(r) for r in brute.fact_from_raw(data_dir("odd"))]
    assert same_multiset(got, want), diff(got, want)
    again = ingest.refresh_star_from_raw(spark, files, scratch_dir, "2024-06-01_01-00-00")
    assert same_multiset(rows_of_spark(again.fact_songs), want)


def test_normalized_feeds_keep_first_album_and_artist(spark, scratch_dir):
    import brute
    from encore.schemas import ALBUM_COLUMNS, ARTIST_COLUMNS

    files = read_table(spark, data_dir("odd"), "snapshot_files")
    run = ingest.normalize_snapshots(spark, files, scratch_dir, "2024-06-01_00-00-00")
    albums = rows_of_spark(run.feeds.albums.select(*ALBUM_COLUMNS))
    artists = rows_of_spark(run.feeds.artists.select(*ARTIST_COLUMNS))
    assert same_multiset(albums, [tuple(r) for r in brute.album_feed(data_dir("odd"))])
    assert same_multiset(artists, [tuple(r) for r in brute.artist_feed(data_dir("odd"))])


def _store_with_raw_files(spark, folder, store):
    """Write each distinct snapshot file of a table set as a real file."""
    import os

    seen = set()
    for r in read_table(spark, data_dir(folder), "snapshot_files").collect():
        if r["path"] in seen:
            continue
        seen.add(r["path"])
        target = os.path.join(store, r["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as handle:
            handle.write(r["body"])
    return seen


def test_inbox_of_real_files_reads_like_the_table(spark, scratch_dir):
    from encore.operators import normalize as norm
    from encore.sources.snapshots import read_inbox

    paths = _store_with_raw_files(spark, "odd", scratch_dir)
    files = read_inbox(spark, scratch_dir)
    got = {r["path"]: r["body"] for r in files.collect()}
    table = {r["path"]: r["body"] for r in read_table(spark, data_dir("odd"), "snapshot_files").collect()}
    assert set(got) == paths and all(got[p] == table[p] for p in paths)
    from_files = rows_of_spark(norm.song_rows(norm.judge(files).accepted).drop("captured_at"))
    from_table = rows_of_spark(
        norm.song_rows(norm.judge(read_table(spark, data_dir("odd"), "snapshot_files")).accepted).drop("captured_at")
    )
    assert same_multiset(from_files, from_table)


def test_inbox_stream_normalizes_real_files(spark, scratch_dir):
    from encore.operators import normalize as norm
    from encore.sources.snapshots import stream_inbox
    from encore.streaming.snapshots import stream_normalize

    _store_with_raw_files(spark, "sf0.001", f"{scratch_dir}/store")
    # A made-up pretty-printed copy of one document, so that a reader that
    # split files into lines would fail this test.
    first = read_table(spark, data_dir("sf0.001"), "snapshot_files").where(F.col("path").endswith(".json")).first()
    import json
    import os

    folder = first["path"].rsplit("/", 1)[0]
    pretty_path = os.path.join(scratch_dir, "store", folder, "snapshot_data_2030-01-01_00:00:00.json")
    with open(pretty_path, "w", encoding="utf-8") as handle:
        handle.write(json.dumps(json.loads(first["body"]), indent=2))
    source = stream_inbox(spark, f"{scratch_dir}/store", files_per_trigger=5)
    got = rows_of_spark(stream_normalize(spark, None, f"{scratch_dir}/out", source=source).drop("path", "item_pos"))
    table = read_table(spark, data_dir("sf0.001"), "snapshot_files")
    with_copy = table.unionByName(
        spark.createDataFrame(
            [(pretty_path.split("/store/", 1)[1], first["landed_at"], json.dumps(json.loads(first["body"]), indent=2))],
            table.schema,
        )
    )
    want = rows_of_spark(
        norm.song_rows(norm.judge(with_copy).accepted).drop("captured_at", "path", "item_pos")
    )
    assert same_multiset(got, want), diff(got, want)


def test_feed_files_in_a_store_load_like_the_table(spark, scratch_dir):
    import os

    from encore.sources.feeds import csv_feed_scan, feed_file_rows, load_rows

    table = read_table(spark, data_dir("odd"), "feed_files")
    for r in table.collect():
        target = os.path.join(scratch_dir, r["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as handle:
            handle.write(r["body"])
    files = feed_file_rows(spark, scratch_dir)
    assert sorted(r["path"] for r in files.collect()) == sorted(r["path"] for r in table.collect())
    got = rows_of_spark(load_rows(csv_feed_scan(files), "song"))
    want = rows_of_spark(load_rows(csv_feed_scan(table), "song"))
    assert same_multiset(got, want), diff(got, want)


def test_feed_file_stream_loads_each_file_once(spark, scratch_dir):
    import os

    from encore.sources.feeds import csv_feed_scan, load_rows, stream_feed_files
    from encore.streaming.staging import stream_auto_ingest

    table = read_table(spark, data_dir("odd"), "feed_files")
    for r in table.collect():
        target = os.path.join(scratch_dir, "store", r["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as handle:
            handle.write(r["body"])
    staged = stream_auto_ingest(
        spark, None, f"{scratch_dir}/out", source=lambda: stream_feed_files(spark, f"{scratch_dir}/store", 10)
    )
    cols = ["source_file", "file_row", *SONG_COLUMNS]
    got = rows_of_spark(staged["song"].select(*cols))
    want = rows_of_spark(load_rows(csv_feed_scan(table), "song").select(*cols))
    assert same_multiset(got, want), diff(got, want)


def test_command_line_writes_a_query_result(spark, scratch_dir):
    from encore import queries
    from encore.__main__ import available, main

    assert "songs_per_artist" in available() and "refresh_star" in available()
    out = f"{scratch_dir}/songs_per_artist"
    main(["songs_per_artist", data_dir("sf0.001"), "--output", out])
    got = rows_of_spark(spark.read.parquet(out))
    assert same_multiset(got, rows_of_spark(queries.songs_per_artist(spark, data_dir("sf0.001"))))


def test_small_merges_write_little_and_large_ones_a_new_version(spark, scratch_dir):
    staged = read_table(spark, data_dir("sf0.1"), "staged_songs")
    warehouse = Warehouse(spark, scratch_dir)
    store = warehouse.store
    rows = dimension_rows("dim_songs", staged)
    warehouse.merge_dimension("dim_songs", rows)
    (first,) = store.committed("dim_songs")
    # Made up for the test: a few songs get new names, and one song is new.
    later = F.struct(F.lit("2099-01-01_00-00-00").alias("stamp"), "_order.batch_id", "_order.file_row")
    few = rows.orderBy("song_id").limit(5).withColumn("song_name", F.lit("renamed")).withColumn("_order", later)
    few = few.unionByName(few.limit(1).withColumn("song_id", F.lit("new song"))).coalesce(1).checkpoint()
    names = {r.song_id: r.song_name for r in rows.collect()} | {r.song_id: r.song_name for r in few.collect()}
    for _ in range(2):
        merged = warehouse.merge_dimension("dim_songs", few)
        assert {r.song_id: r.song_name for r in merged.collect()} == names and merged.count() == len(names)
    assert store.committed("dim_songs") == [first]
    written = [store.size(folder) for folder in store.committed("dim_songs_merges")]
    assert len(written) == 2 and max(written) < store.size(first) / 10
    # Merging everything again changes no value, and folds the parts into a version.
    merged = warehouse.merge_dimension("dim_songs", rows)
    assert {r.song_id: r.song_name for r in merged.collect()} == names and merged.count() == len(names)
    assert len(store.committed("dim_songs")) == 2
    assert warehouse.merge_dimension("dim_songs", few.limit(1)).count() == len(names)
