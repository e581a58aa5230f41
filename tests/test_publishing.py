"""Publishing, compaction, history and accounts: their laws, and stopped runs."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import data_dir, rows_of_spark, same_multiset
from encore import queries
from encore.plans import accounting, compaction, ingest, publishing, reports
from encore.plans.releases import Releases
from encore.plans.star import DIMENSIONS, build_star
from encore.plans.versions import History
from encore.plans.warehouse import TableStore, Warehouse
from encore.session import read_table

STAGED = ("staged_songs", "staged_albums", "staged_artists")
SETS = ["sf0.01", "odd"]


class Stopped(Exception):
    """Stands for a run that is killed."""


def staged_tables(spark, name):
    return {t: read_table(spark, data_dir(name), t) for t in STAGED}


def stop_at(monkeypatch, owner, method, part):
    """Stop the run when ``method`` is about to write the table named ``part``."""
    real = getattr(owner, method)

    def stopping(self, name, *args, **kwargs):
        if name.endswith(part):
            raise Stopped(name)
        return real(self, name, *args, **kwargs)

    monkeypatch.setattr(owner, method, stopping)


def test_tables_are_read_by_name_from_another_session(spark, scratch_dir):
    staged = staged_tables(spark, "odd")
    filled = publishing.publish_tables(spark, staged, scratch_dir).collect()
    other = spark.newSession()
    star = build_star(*(staged[t] for t in STAGED))
    for name, columns in publishing.TABLES.items():
        database, table = name.split(".")
        want = staged[f"staged_{table}"].select(*columns) if database == "staging" else star.public(table)
        got = other.table(name)
        assert got.select(*columns).dtypes == want.dtypes
        assert same_multiset(rows_of_spark(got.select(*columns)), rows_of_spark(want)), name
        rows = [r for r in filled if r.table_name == name]
        assert [r.column_name for r in sorted(rows, key=lambda r: r.position)] == columns
        counts = want.agg(F.count(F.lit(1)), *(F.count(c) for c in columns)).first()
        assert {r.column_name: (r["rows"], r.filled) for r in rows} == {c: (counts[0], n) for c, n in zip(columns, counts[1:])}


def test_publishing_the_same_rows_again_changes_nothing(spark, scratch_dir):
    staged = staged_tables(spark, "sf0.001")
    def state():
        publishing.publish_tables(spark, staged, scratch_dir)
        releases = Releases(spark, scratch_dir, "tables")
        return releases.store.committed("tables/releases"), {n: sorted(t.inputFiles()) for n, t in releases.tables().items()}
    assert state() == state()
    staged["staged_albums"] = staged["staged_albums"].limit(5)
    assert state()[0] != [] and spark.table("staging.albums").count() == 5


def test_reports_change_together_or_not_at_all(spark, scratch_dir, monkeypatch):
    staged = staged_tables(spark, "sf0.001")
    warehouse = Warehouse(spark, f"{scratch_dir}/star")
    half = {t: rows.where("batch_id % 2 = 0") for t, rows in staged.items()}
    first = publishing.publish_reports(spark, warehouse.refresh(*half.values()), scratch_dir)
    before = {name: rows_of_spark(df) for name, df in first.tables().items()}
    held = first.tables()
    star = warehouse.refresh(*staged.values())
    with monkeypatch.context() as patch:
        stop_at(patch, TableStore, "publish", "songs_added_over_time")
        with pytest.raises(Stopped):
            publishing.publish_reports(spark, star, scratch_dir)
    assert {name: rows_of_spark(df) for name, df in first.tables().items()} == before
    after = publishing.publish_reports(spark, star, scratch_dir).tables()
    assert sorted(after) == sorted(publishing.REPORTS)
    for name, df in after.items():
        assert same_multiset(rows_of_spark(df), rows_of_spark(getattr(reports, name)(star))), name
    # Whoever opened the earlier reports can still read them.
    assert {name: rows_of_spark(df) for name, df in held.items()} == before


def test_compaction_keeps_every_row_once(spark, scratch_dir, monkeypatch):
    staged = staged_tables(spark, "odd")
    store = TableStore(spark, scratch_dir)
    loads = [0, 1, 2, 3]
    for load in loads[:3]:
        for name, rows in staged.items():
            store.append(name, rows.where(F.pmod("batch_id", F.lit(4)) == load), load)
    with monkeypatch.context() as patch:
        stop_at(patch, TableStore, "publish", "compacted/staged_albums")
        with pytest.raises(Stopped):
            compaction.compact_staging(spark, scratch_dir)
    seen = compaction.staging_tables(spark, scratch_dir)
    assert seen["staged_songs"].count() == staged["staged_songs"].where("batch_id % 4 < 3").count()
    compaction.compact_staging(spark, scratch_dir)
    for name, rows in staged.items():
        store.append(name, rows.where(F.pmod("batch_id", F.lit(4)) == 3), 3)
    key = compaction.PLACE
    for _ in range(2):
        whole = compaction.staging_tables(spark, scratch_dir)
        for name, rows in staged.items():
            assert whole[name].dropDuplicates(key).count() == rows.dropDuplicates(key).count()
        compact = compaction.compact_staging(spark, scratch_dir)
    releases = store.committed("compacted/releases")
    compaction.compact_staging(spark, scratch_dir)
    assert store.committed("compacted/releases") == releases
    for name, rows in staged.items():
        assert same_multiset(rows_of_spark(compact[name].select(*rows.columns)), rows_of_spark(rows.dropDuplicates(key))), name
        assert len(compact[name].inputFiles()) < len(loads)
    old, new = build_star(*staged.values()), build_star(*(compact[t] for t in STAGED))
    for name in (*DIMENSIONS, "fact_songs"):
        assert same_multiset(rows_of_spark(old.public(name)), rows_of_spark(new.public(name))), name


def plain_history(rows, key, values):
    """Versions by walking through each id's stamps in order."""
    found = defaultdict(dict)
    for r in rows:
        stamp = re.search(r"\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d", r.source_file).group()
        order = (r.batch_id, r.file_row)
        state = found[r[key]].get(stamp)
        if state is None or order > state[0]:
            found[r[key]][stamp] = order, tuple(r[v] for v in values)
    out = Counter()
    for id_, stamps in found.items():
        periods = []
        for stamp in sorted(stamps):
            if not periods or periods[-1][1] != stamps[stamp][1]:
                periods.append((dt.datetime.strptime(stamp, "%Y-%m-%d_%H-%M-%S"), stamps[stamp][1]))
        ends = [start for start, _ in periods[1:]] + [None]
        out.update((id_, i, start, end, *state) for i, ((start, state), end) in enumerate(zip(periods, ends), 1))
    return out


@pytest.mark.parametrize("name", SETS)
def test_history_is_the_same_in_any_batch_order(spark, scratch_dir, name):
    staged = {t.replace("staged", "dim"): rows for t, rows in staged_tables(spark, name).items()}
    whole, pieces = History(spark, f"{scratch_dir}/whole"), History(spark, f"{scratch_dir}/pieces")
    whole.add(staged)
    for part in (2, 0, 2, 1):
        pieces.add({d: rows.where(F.pmod(F.hash("batch_id"), F.lit(3)) == part) for d, rows in staged.items()})
    star = build_star(*staged_tables(spark, name).values())
    for dimension, rows in staged.items():
        (key,), values = DIMENSIONS[dimension]
        got = Counter(map(tuple, whole.table(dimension).collect()))
        assert got == plain_history(rows.collect(), key, values), dimension
        assert got == Counter(map(tuple, pieces.table(dimension).select(*whole.table(dimension).columns).collect()))
        last = whole.table(dimension).where("valid_to is null").select(key, *values)
        assert same_multiset(rows_of_spark(last), rows_of_spark(star.public(dimension))), dimension
        assert same_multiset(rows_of_spark(whole.as_of(dimension, "2999-01-01 00:00:00")), rows_of_spark(last))
    assert queries.build_dimension_history(spark, data_dir(name)).count() == sum(whole.table(d).count() for d in staged)


@pytest.mark.parametrize("name", SETS)
def test_related_tracks_equal_a_comparison_of_all_sets(spark, name):
    base = data_dir(name)
    on = defaultdict(set)
    for r in queries.latest_playlist_contents(spark, base).collect():
        if r.track_id is not None:
            on[r.track_id].add(r.playlist_id)
    want = Counter()
    for track, own in on.items():
        partners = [(-len(own & other) / len(own | other), t, len(own & other)) for t, other in on.items() if t != track]
        best = sorted(p for p in partners if p[2] >= 2)[:10]
        want.update((track, i, t, n, -s) for i, (s, t, n) in enumerate(best, 1))
    assert Counter(map(tuple, queries.related_tracks(spark, base).collect())) == want and want


@pytest.mark.parametrize("name", SETS)
def test_every_landed_entry_is_accounted_for(spark, scratch_dir, name):
    files = read_table(spark, data_dir(name), "snapshot_files")
    star = ingest.refresh_star_from_raw(spark, files, scratch_dir)
    days = accounting.daily_account(spark, files.unionAll(files), scratch_dir).collect()
    assert all(d["items"] == d.accepted_items + d.rejected_items for d in days)
    assert sum(d.new_facts for d in days) == star.fact_songs.count()
    base = data_dir(name)
    count = Counter(r.path[-24:-14] for r in queries.raw_json_scan(spark, base).collect())
    bad = [r for r in queries.quarantine_bad_snapshots(spark, base).collect() if r.reasons != ["not_snapshot_file"]]
    assert {str(d.day): d.files for d in days} == count
    assert sum(d.rejected_files for d in days) == sum(r.item_pos is None for r in bad)
    assert sum(d.rejected_items for d in days) == sum(r.item_pos is not None for r in bad)
    # Made up for the test: files that the run never saw are items without a fate.
    late = files.withColumn("path", F.regexp_replace("path", "data_2024", "data_2031"))
    lost = accounting.daily_account(spark, files.unionAll(late), scratch_dir).where("day >= '2031-01-01'").collect()
    assert sum(d["items"] for d in lost) > 0 == sum(d.accepted_items + d.rejected_items for d in lost)


def test_a_stopped_archive_run_archives_each_file_once(spark, scratch_dir, monkeypatch):
    files = read_table(spark, data_dir("odd"), "snapshot_files")
    times = sorted(r.landed_at for r in files.select("landed_at").collect())
    with monkeypatch.context() as patch:
        stop_at(patch, TableStore, "append", "archived")
        with pytest.raises(Stopped):
            ingest.archive_consumed(spark, files, scratch_dir, times[20])
    done = ingest.archive_consumed(spark, files, scratch_dir, times[60]).where("consumed").count()
    kept = TableStore(spark, scratch_dir).parts("archived_files")
    due = files.where(F.col("landed_at") <= F.lit(times[60])).select("path").distinct().count()
    assert kept.count() == kept.select("path").distinct().count() == done == due
