"""Pairs of sets that share members, counted without a row per shared member.

Joining sets on their members makes a row for every pair of sets and every
member they share, which grows with the square of a member's popularity. Here
the sets are dealt into blocks and each two blocks meet in one group, which
counts with arrays: only the sets themselves are shuffled, once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counters and shared members that are worked on at a time.
CHUNK = 1_000_000
# A group holds two blocks of about so many members each.
BLOCK = 500_000


def block_count(members: int) -> int:
    """Blocks for sets of so many members in all: enough to occupy a cluster
    (12 blocks make 78 groups), and more only to keep each block small."""
    return max(1, min(12, members // 20_000), -(-members // BLOCK))


def overlapping_sets(sets: DataFrame, min_shared: int, blocks: int) -> DataFrame:
    """Every two sets with ``min_shared`` or more common members.

    ``sets`` has one row per set: ``id`` (string), ``members`` (distinct
    numbers, array of bigint) and ``size``. Returns each pair once: ``a, b``
    (``a < b``), ``shared``, ``size_a`` and ``size_b``.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches).combine_chunks()
        block = group["block"].to_numpy()
        left = group.filter(pa.array(block == group["i"][0].as_py()))
        same = group["i"][0] == group["j"][0]
        right = left if same else group.filter(pa.array(block == group["j"][0].as_py()))
        for a, b, shared in _shared(_lists(left), _lists(right), min_shared):
            if same:
                once = a < b
                a, b, shared = a[once], b[once], shared[once]
            one, other = left.select(["id", "size"]).take(a), right.select(["id", "size"]).take(b)
            found = [one["id"], other["id"], pa.array(shared), one["size"], other["size"]]
            yield from pa.table(found, ["a", "b", "shared", "size_a", "size_b"]).to_batches()

    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    dealt = sets.select("id", "members", F.col("size").cast("bigint"), block.alias("block")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    met = dealt.select("id", "members", "size", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    found = (
        met.repartition(blocks * (blocks + 1) // 2, "i", "j")
        .groupBy("i", "j")
        .applyInArrow(pairs, "a string, b string, shared bigint, size_a bigint, size_b bigint")
    )
    ordered = F.col("a") < F.col("b")
    return found.select(
        F.least("a", "b").alias("a"),
        F.greatest("a", "b").alias("b"),
        "shared",
        F.when(ordered, F.col("size_a")).otherwise(F.col("size_b")).alias("size_a"),
        F.when(ordered, F.col("size_b")).otherwise(F.col("size_a")).alias("size_b"),
    )


def _lists(sets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the member lists, and all members in one array."""
    members = sets["members"].combine_chunks()
    lengths = members.value_lengths().to_numpy(zero_copy_only=False)
    return lengths.astype(np.int64), members.flatten().to_numpy(zero_copy_only=False)


def _shared(left: tuple, right: tuple, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of left and right sets with ``least`` or more common members,
    and how many, for a few left sets at a time."""
    (lengths, members), (right_lengths, right_members) = left, right
    n = len(right_lengths)
    order = np.argsort(right_members, kind="stable")
    held, holders = right_members[order], np.repeat(np.arange(n), right_lengths)[order]
    first = np.searchsorted(held, members, "left")
    times = np.searchsorted(held, members, "right") - first
    ends = np.cumsum(lengths)
    hits = np.concatenate(([0], np.cumsum(times)))
    # Each left set needs a counter per right set and a place per common member.
    work = np.cumsum(np.diff(hits[np.concatenate(([0], ends))]) + n) // CHUNK
    cuts = [0, *(np.flatnonzero(np.diff(work)) + 1), len(lengths)]
    for start, end in zip(cuts, cuts[1:]):
        part = slice(ends[start - 1] if start else 0, ends[end - 1] if end else 0)
        seen = times[part]
        total = int(seen.sum())
        if not total:
            continue
        skipped = np.repeat(first[part] - (np.cumsum(seen) - seen), seen)
        owner = np.repeat(np.repeat(np.arange(end - start), lengths[start:end]), seen)
        counts = np.bincount(owner * n + holders[skipped + np.arange(total)], minlength=1)
        found = np.flatnonzero(counts >= least)
        yield found // n + start, found % n, counts[found]
