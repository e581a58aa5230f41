"""Changes by load batch, retraction, stays and tastemakers against plain Python."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

import brute
from compare import data_dir, rows_of_spark, same_multiset
from encore import queries
from encore.plans import changes, publishing
from encore.plans.releases import Releases
from encore.plans.star import FACT_KEYS, build_star
from encore.session import read_table

SOURCES = ("songs", "albums", "artists")


@pytest.fixture(scope="module")
def staged(spark):
    return {s: read_table(spark, data_dir("odd"), f"staged_{s}") for s in SOURCES}


def star_rows(staged):
    """Each star table as key -> values."""
    star = build_star(*(staged[s] for s in SOURCES))
    out = {}
    for table, keys in changes.KEYS.items():
        out[table] = {tuple(r[k] for k in keys): tuple(r) for r in star.public(table).collect()}
    return out


def keyed(table, key):
    ids = dict(zip(changes.KEYS[table], key))
    return tuple(ids.get(k) for k in FACT_KEYS)


def test_changes_lead_from_star_to_star(spark, scratch_dir, staged):
    batches = sorted({r[0] for s in SOURCES for r in staged[s].select("batch_id").distinct().collect()})
    halfway = batches[len(batches) // 2]
    early = {s: rows.where(rows.batch_id <= halfway) for s, rows in staged.items()}
    changes.publish_changes(spark, early, scratch_dir)
    for _ in range(2):
        listed = Counter(map(tuple, changes.publish_changes(spark, staged, scratch_dir).collect()))
    assert max(listed.values()) == 1
    whole = Counter(map(tuple, queries.publish_star_changes(spark, data_dir("odd")).collect()))
    assert listed == whole
    # Stars after a batch and after the one before it differ in the listed rows.
    for at in (0, 1, len(batches) // 2, len(batches) - 1):
        now = star_rows({s: rows.where(rows.batch_id <= batches[at]) for s, rows in staged.items()})
        before = star_rows({s: rows.where(rows.batch_id < batches[at]) for s, rows in staged.items()})
        want = {
            (batches[at], table, *keyed(table, key), "updated" if key in before[table] else "inserted")
            for table, rows in now.items() for key, row in rows.items() if before[table].get(key) != row
        }
        assert {c for c in listed if c[0] == batches[at]} == want


def test_a_retracted_batch_leaves_no_trace(spark, scratch_dir, staged):
    publishing.publish_tables(spark, {f"staged_{s}": rows for s, rows in staged.items()}, scratch_dir)
    batch = staged["songs"].agg({"batch_id": "min"}).first()[0]
    old = star_rows(staged)
    gone = Counter(map(tuple, changes.retract_batch(spark, scratch_dir, batch).collect()))
    left = {s: rows.where(rows.batch_id != batch) for s, rows in staged.items()}
    new = star_rows(left)
    want = Counter(
        (table, *keyed(table, key), "changed" if key in new[table] else "removed")
        for table, rows in old.items() for key, row in rows.items() if new[table].get(key) != row
    )
    assert gone == want and want
    tables = Releases(spark, scratch_dir, "tables").tables()
    star = build_star(*(left[s] for s in SOURCES))
    for table in changes.KEYS:
        assert same_multiset(rows_of_spark(tables[f"analytics.{table}"]), rows_of_spark(star.public(table))), table
        assert spark.table(f"analytics.{table}").count() == len(new[table])
    assert changes.retract_batch(spark, scratch_dir, batch).isEmpty()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stay_survival(spark, name):
    base = data_dir(name)
    snaps = {p: sorted(d["captured_at"] for d in docs) for p, docs in brute.by_playlist(base).items()}
    stays = defaultdict(list)
    for playlist, _, first, last, _ in brute.membership_intervals(base):
        times = snaps[playlist]
        if first != times[0]:
            after = [t for t in times if t > last]
            stays[playlist].append((((after[0] if after else last) - first) // dt.timedelta(days=1), bool(after)))
    want = {}
    for playlist, own in stays.items():
        share = Fraction(1)
        for days in sorted({d for d, ended in own if ended}):
            risk, ended = sum(d >= days for d, _ in own), sum(d == days and e for d, e in own)
            share *= 1 - Fraction(ended, risk)
            want[playlist, days] = risk, ended, pytest.approx(float(share))
    got = {(r[0], r[1]): tuple(r)[2:] for r in queries.playlist_stay_survival(spark, base).collect()}
    assert got == want and want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_tastemakers(spark, name):
    base = data_dir(name)
    added = defaultdict(dict)
    for r in queries.extract_songs(spark, base).collect():
        if r.song_added and r.song_added != dt.datetime(1970, 1, 1):
            playlist = r.path.split("/")[2]
            added[r.song_id][playlist] = min(r.song_added, added[r.song_id].get(playlist, r.song_added))
    leads, songs, shared = defaultdict(list), Counter(), Counter()
    for on in added.values():
        songs.update(list(on))
        shared.update(list(on) if len(on) > 1 else [])
        times = sorted((t, p) for p, t in on.items())
        if len(times) > 1 and times[0][0] < times[1][0]:
            leads[times[0][1]].append((times[1][0] - times[0][0]) / dt.timedelta(days=1))
    want = {p: (n, shared[p], len(leads[p]), pytest.approx(statistics.median(leads[p])) if leads[p] else None) for p, n in songs.items()}
    got = {r[0]: tuple(r)[1:] for r in queries.tastemaker_playlists(spark, base).collect()}
    assert got == want and any(leads.values())
