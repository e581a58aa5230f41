"""The star and staging queries against their reference SQL (DuckDB)."""

from __future__ import annotations

import pytest

from encore import queries as Q

from compare import diff, rows_of_spark, same_multiset
from compare import data_dir


def test_changes_since_compose(spark):
    """Changes since B1 equal changes since B2 plus the batches between."""
    from encore.plans.staging import changes_since
    from encore.session import read_table

    songs = read_table(spark, data_dir("odd"), "staged_songs")
    ids = sorted(r[0] for r in songs.select("batch_id").distinct().collect())
    b1, b2 = ids[len(ids) // 4], ids[3 * len(ids) // 4]
    between = songs.where((songs.batch_id > b1) & (songs.batch_id <= b2))
    got = rows_of_spark(changes_since(songs, b1))
    want = rows_of_spark(changes_since(songs, b2).unionByName(between))
    assert same_multiset(got, want)
    assert len(got) == songs.where(songs.batch_id > b1).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_songs_and_average_duration(spark, folder):
    base = data_dir(folder)
    fact = Q.merge_fact_songs(spark, base).collect()
    names = {r.song_id: r.song_name for r in Q.merge_dim_songs(spark, base).collect()}
    by_rank = lambda r: (r[1] is not None, -(r[1] or 0), r[0] is None, r[0] or "")
    want = sorted(((names[f.song_id], f.popularity) for f in fact if f.song_id in names), key=by_rank)[:10]
    assert [tuple(r) for r in Q.top_songs_by_popularity(spark, base).collect()] == want
    known = [f.duration_ms for f in fact if f.duration_ms is not None]
    average = Q.average_song_duration(spark, base).first()[0]
    assert average == pytest.approx(sum(known) / len(known))
