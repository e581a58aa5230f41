"""Physical plan checks for the batch queries.

Every query must stay on Spark's JVM operators (no Python evaluation), must
not pair rows without a join key (no Cartesian product or nested-loop join)
and must not run a window over the whole input as one partition.
"""

from __future__ import annotations

import inspect

import pytest

from compare import data_dir
from encore import queries as Q
from encore.operators.normalize import judge
from encore.plans import changes, compaction, history, versions
from encore.plans.star import build_star
from encore.session import read_table
from encore.sources import feeds

WRITING = {
    "refresh_star",
    "refresh_star_from_raw",
    "normalize_snapshots",
    "land_raw_snapshots",
    "archive_consumed_snapshots",
    "csv_feed_roundtrip",
    "conform_staged_songs",
    "artist_collaboration_clusters",
    "publish_star_tables",
    "publish_reports",
    "publish_star_changes",
    "retract_load_batch",
    "build_dimension_history",
    "compact_staging",
    "reconcile_snapshots_to_star",
    "merge_dim_albums",
    "merge_dim_artists",
    "merge_dim_songs",
    "merge_fact_songs",
    "load_staging_songs",
    "load_staging_albums",
    "load_staging_artists",
    "quarantine_bad_snapshots",
}
BATCH = sorted(
    name
    for name, fn in inspect.getmembers(Q, inspect.isfunction)
    if fn.__module__ == "encore.queries" and not name.startswith("_") and name not in WRITING
)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_plan_shape(spark, name):
    check_shape(name, physical_plan(getattr(Q, name)(spark, data_dir("sf0.001"))))


def test_written_tables(spark):
    """Jobs return what they read back, so the plans that they write are built here."""
    base = data_dir("sf0.001")
    staged = {t: read_table(spark, base, f"staged_{t}") for t in ("songs", "albums", "artists")}
    star = build_star(*staged.values())
    written = {name: star.public(name) for name in changes.SOURCES}
    for table, source in changes.SOURCES.items():
        written[f"changes_{table}"] = changes.batch_changes(table, staged[source])
        if table != "fact_songs":
            written[f"history_{table}"] = versions.versions(table, versions.states(table, staged[source]))
    records = feeds.csv_feed_scan(read_table(spark, base, "feed_files"))
    written |= {entity: feeds.load_rows(records, entity) for entity in ("song", "album", "artist")}
    written["quarantine"] = judge(read_table(spark, base, "snapshot_files")).quarantine()
    for name, df in written.items():
        check_shape(name, physical_plan(df))
    plan = physical_plan(staged["songs"].repartitionByRange(*compaction.PLACE).dropDuplicates(compaction.PLACE))
    assert plan.count("Exchange") == 1


def check_shape(name: str, plan: str) -> None:
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, f"{name}: {banned}"
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            spec = line.split("windowspecdefinition(", 1)[1]
            assert not spec.startswith(("specifiedwindowframe", "unspecifiedframe")), f"{name}: {line[:160]}"


def test_scans_read_only_needed_columns(spark):
    plan = physical_plan(Q.average_song_duration(spark, data_dir("sf0.001")))
    schemas = [part.split("]")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and all("song_name" not in s and "url" not in s for s in schemas), schemas


def test_snapshots_carry_only_the_fields_asked_for(spark):
    files = read_table(spark, data_dir("sf0.001"), "snapshot_files")
    items = history.snapshots(files, "id", "popularity").schema["items"].dataType.simpleString()
    assert items == "array<struct<track:struct<id:string,popularity:bigint>>>"
