"""Comparing many sets with each other. All sets and snapshots here are made up for the test."""

from __future__ import annotations

import json
import random
import re

import numpy as np

from encore.operators import overlap
from encore.plans import history


def _sets(n: int) -> dict[str, list[int]]:
    deal = random.Random(5)
    return {f"p{k:03d}": [0, *deal.sample(range(1, 60), deal.randrange(0, 20))] for k in range(n)}


def _brute(sets: dict[str, list[int]], least: int) -> set[tuple]:
    return {
        (a, b, n, len(sets[a]), len(sets[b]))
        for a in sets
        for b in sets
        if a < b and (n := len({*sets[a]} & {*sets[b]})) >= least
    }


def test_overlapping_sets_equal_a_comparison_of_all_pairs(spark):
    sets = _sets(80)
    rows = spark.createDataFrame([(k, v, len(v)) for k, v in sets.items()], "id string, members array<bigint>, size bigint")
    for blocks in (1, 4):
        got = [tuple(r) for r in overlap.overlapping_sets(rows, 5, blocks).collect()]
        assert len(got) == len({*got}) and {*got} == _brute(sets, 5)


def test_sets_compared_a_few_at_a_time_give_the_same_pairs(monkeypatch):
    sets = [*_sets(40).values()]
    lists = np.array([len(s) for s in sets]), np.concatenate(sets)
    want = [tuple(map(int, x)) for part in overlap._shared(lists, lists, 3) for x in zip(*part)]
    monkeypatch.setattr(overlap, "CHUNK", 100)
    parts = [*overlap._shared(lists, lists, 3)]
    assert len(parts) > 5 and [tuple(map(int, x)) for part in parts for x in zip(*part)] == want
    assert len(want) == 2 * len(_brute(_sets(40), 3)) + sum(len(s) >= 3 for s in sets)


def test_playlists_are_not_joined_pair_by_pair(spark):
    tracks = [{"track": {"id": f"t{k}"}} for k in range(6)]
    rows = [
        (f"raw_data/to_processed/{p:022d}/snapshot_data_2024-01-0{day}_00:00:00.json", json.dumps({"items": tracks[: 4 + day]}))
        for p in range(4)
        for day in (1, 2)
    ]
    files = spark.createDataFrame(rows, "path string, body string").selectExpr("path", "timestamp'2024-01-03' AS landed_at", "body")
    found = history.playlist_overlap(files)
    assert sorted((r.playlist_a, r.shared, r.jaccard) for r in found.collect()) == [
        (f"{p:022d}", 6, 1.0) for p in (0, 0, 0, 1, 1, 2)
    ]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and not re.search(r"Join [^\n]*playlist", plan)
