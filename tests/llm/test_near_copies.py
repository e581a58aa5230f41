"""MinHash near copies against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from encore.llm import minhash
from encore.llm.components import components


def shingle_set(text, length=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def brute_components(rows, percent=85):
    """Smallest id reachable over links, by trying every pair until nothing changes."""
    sets = [shingle_set(t) for _, t in rows]
    label = [i for i, _ in rows]
    linked = [
        [j for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= percent * len(a | b)] for a in sets
    ]
    while True:
        lower = [min([label[i]] + [label[j] for j in own]) for i, own in enumerate(linked)]
        if lower == label:
            return [(i, len(s), c) for (i, _), s, c in zip(rows, sets, label)]
        label = lower


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    base = [str(w) for w in random.choice(words, 120)]
    out = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one  TWO"), (6, "one"), (7, "é " * 9), (8, "É " * 9)]
    # Drifting copies: each changes one word of the copy before it.
    for i in range(60):
        base[int(random.integers(len(base)))] = f"new{i}"
        out.append((100 - i, " ".join(base)))
    # Copies of one text with some words changed: near its original, less near each other.
    start = [str(w) for w in random.choice(words, 150)]
    for i in range(80):
        own = list(start)
        for place in random.integers(0, 150, int(random.integers(1, 7))):
            own[int(place)] = "other"
        out.append((200 + i, " ".join(own)))
    out += [(300, " ".join(start)), (301, " ".join(start).upper()), (302, "x" * 100000), (303, "long text " * 20000)]
    return out


def test_components_equal_a_comparison_of_all_pairs(spark, rows):
    df = spark.createDataFrame([(i, t, "a", 1, "b") for i, t in rows], "doc_id long, text string, member string, n int, id string")
    got = minhash.near_copies(df.repartition(5)).collect()
    assert Counter(map(tuple, got)) == Counter(brute_components(rows))


def test_split_buckets_lose_no_link(spark, rows, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_MEMBERS", 4)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, minhash.near_copies(df).collect())) == Counter(brute_components(rows))


def test_repeated_rows_and_null_ids(spark):
    text = "a b c d e f g"
    df = spark.createDataFrame([(None, text), (4, text), (4, text), (None, "z"), (9, None)], "doc_id long, text string")
    got = Counter(map(tuple, minhash.near_copies(df).collect()))
    assert got == Counter([(None, 3, 4), (4, 3, 4), (4, 3, 4), (None, 1, None), (9, 0, 9)])
    assert minhash.near_copies(df.limit(0)).count() == 0


def test_stars_reach_the_ends_of_long_paths(spark):
    path = [(i, i + 1) for i in range(1, 40)]
    links = path + [(100, 101), (101, 100), (102, 102), (103, 101), (7, 7)] + [(200, 200 + i) for i in range(1, 50)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "src long, dst long")).collect()))
    want = {i: 1 for i in range(1, 41)} | {100: 100, 101: 100, 103: 100} | {200 + i: 200 for i in range(50)}
    assert found == want
    assert components(spark.createDataFrame([], "src long, dst long")).count() == 0
