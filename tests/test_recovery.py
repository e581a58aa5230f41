"""Jobs that stop midway, and texts that only nearly have the right shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import data_dir, rows_of_spark, same_multiset
from encore.functions import paths, text
from encore.plans import ingest
from encore.plans.warehouse import TableStore, Warehouse
from encore.session import read_table
from encore.sources import feeds, snapshots


class Stopped(Exception):
    """Stands for a lost driver."""


def stop(*_, **__):
    raise Stopped


@pytest.mark.parametrize("where", ["while an album feed is written", "before the star is merged"])
def test_interrupted_refresh_is_completed_by_the_next(spark, scratch_dir, monkeypatch, where):
    files = read_table(spark, data_dir("sf0.001"), "snapshot_files")
    whole = ingest.refresh_star_from_raw(spark, files, f"{scratch_dir}/whole")
    root = f"{scratch_dir}/stopped"
    with monkeypatch.context() as patch:
        if "feed" in where:
            write = feeds.write_feed
            patch.setattr(feeds, "write_feed", lambda r, f, e, s: stop() if e == "album" else write(r, f, e, s))
        else:
            patch.setattr(Warehouse, "merge_rows", stop)
        with pytest.raises(Stopped):
            ingest.refresh_star_from_raw(spark, files, root)
    for _ in range(2):
        star = ingest.refresh_star_from_raw(spark, files, root)
        for name in ("fact_songs", "dim_albums", "dim_artists", "dim_songs"):
            assert same_multiset(rows_of_spark(star.public(name)), rows_of_spark(whole.public(name))), name
    staged = [TableStore(spark, r).parts("staged_entries").count() for r in (root, f"{scratch_dir}/whole")]
    assert staged[0] == staged[1]
    archived = TableStore(spark, root).parts("archive")
    assert archived.count() == files.select("path").distinct().count()
    assert archived.where(~F.col("archived_path").startswith(paths.ARCHIVE_PREFIX)).isEmpty()


def test_refreshing_twice_keeps_fact_rejects(spark, scratch_dir):
    base = data_dir("odd")
    staged = [read_table(spark, base, t) for t in ("staged_songs", "staged_albums", "staged_artists")]
    warehouse = Warehouse(spark, scratch_dir)
    warehouse.refresh(*staged)
    first = warehouse.store.parts("fact_rejects").count()
    warehouse.refresh(*staged)
    assert first > 0 and warehouse.store.parts("fact_rejects").count() == first


# Made up for the test: whole bodies, and bodies with something around them.
@pytest.mark.parametrize(
    "body, complete",
    [
        ('{"items": [], "total": 0}', True),
        (' {"items": []}\n', True),
        ('{"items": []} xyz', False),
        ('{"items": []}{"items": []}', False),
        ("{'items': []}", False),
        ('{"items": []', False),
        ("[]", False),
        (None, False),
    ],
)
def test_only_one_complete_object_counts_as_parsed(spark, body, complete):
    path = "raw_data/to_processed/" + "a" * 22 + "/snapshot_data_2024-01-01_00:00:00.json"
    row = spark.createDataFrame([(path, None, body)], "path string, landed_at timestamp, body string")
    assert snapshots.raw_json_scan(row).first()["parsed"] is complete


def test_nothing_may_follow_a_text(spark):
    texts = ["2020", "2020\n", "2020-01-01T00:00:00Z", "2020-01-01T00:00:00Z\n", "2020-01-01T00:00:00+99:99"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select(F.coalesce(text.release_date_valid("t"), F.lit(False)), text.iso_instant_valid("t")).collect()
    assert [tuple(r) for r in got] == [(True, False), (False, False), (False, True), (False, False), (False, False)]
    named = "transformed_data/songs_data/song_transformed_2024-01-01_00-00-00.csv"
    row = spark.createDataFrame([(named,), (named + "\n",)], "path string")
    assert [r[0] for r in row.select(paths.feed_entity("path")).collect()] == ["song", None]
