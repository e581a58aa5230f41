"""Hard negatives for contrastive training, found through segment summaries.

An anchor's positives are its best matches of the same label. Its hard negatives
are rows of other labels that score almost as well as a positive, but not so
well that they may be positives with a wrong label.

Few rows need a full score. A vector is cut into segments, and each segment's
mean and standard deviation are stored. The product of two segments is that of
their means, plus or minus that of their deviations (each times the segment's
length), so summaries bound the score from both sides. Pairs whose bounds leave
them in play are bounded again by shorter segments, and what remains is scored
exactly.

Components become integers (256 per unit, rounded down), so scores are exact and
ties are real. Anchors are taken in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.columns import written
from encore.session import checkpoint_dir

SCALE = 256
ROWS_AT_ONCE = 1024
#: Segments at each level, coarse to fine.
SEGMENTS = (4, 16)
#: Share of pairs in play from which a whole block is multiplied at once.
DENSE = 0.05


@dataclass(frozen=True)
class Margin:
    """Which negatives are hard: a score between these shares of the positive's,
    in hundredths."""

    least: int = 50
    most: int = 95


def _summaries(x: np.ndarray, segments: int) -> np.ndarray:
    """Means, then deviations, of each row's segments, times the root of their
    lengths, so that a product of rows sums over segments."""
    edges = np.unique(np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int))
    sizes = np.diff(edges)
    means = np.add.reduceat(x, edges[:-1], axis=1) / sizes
    away = x - np.repeat(means, sizes, axis=1)
    deviations = np.sqrt(np.add.reduceat(away * away, edges[:-1], axis=1) / sizes)
    return np.concatenate([means, deviations], axis=1) * np.tile(np.sqrt(sizes), 2)


def _lists(rows: np.ndarray) -> pa.Array:
    bounds = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
    return pa.ListArray.from_arrays(bounds, pa.array(rows.ravel()))


LEVELS = [f"summary_{s}" for s in SEGMENTS]


def summarised(vectors: DataFrame) -> DataFrame:
    """``id, label, width, vector`` with integer components and the summaries of
    every level; ``vectors`` has usable rows only."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                x = np.floor(SCALE * part.column("vector").flatten().to_numpy().reshape(-1, width))
                columns = [part.column(c) for c in ("id", "label", "width")]
                columns += [_lists(x), *(_lists(_summaries(x, s)) for s in SEGMENTS)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "label", "width", "vector", *LEVELS])

    lists = ", ".join(f"{name} array<double>" for name in ("vector", *LEVELS))
    return vectors.mapInArrow(task, f"id bigint, label bigint, width int, {lists}")


@dataclass
class _Rows:
    """Rows of one length as arrays: the levels end with the vectors themselves."""

    ids: np.ndarray
    labels: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> _Rows:
        n = batch.num_rows
        flat = lambda column: column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
        levels = [flat(batch.column(c)).to_numpy().reshape(n, -1) for c in (*LEVELS, "vector")]
        return cls(batch.column("id").to_numpy(), batch.column("label").to_numpy(), levels)


def _products(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the pairs ``left[a], right[b]``."""
    if len(a) > DENSE * len(left) * len(right):
        return (left @ right.T)[a, b]
    parts = [np.einsum("ij,ij->i", left[a[i : i + 65536]], right[b[i : i + 65536]]) for i in range(0, len(a), 65536)]
    return np.concatenate(parts) if parts else np.empty(0)


def _scored(
    anchors: _Rows, rows: _Rows, a: np.ndarray, b: np.ndarray, in_play: Callable[..., np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs that stay in play at every level, with their exact scores.

    ``in_play(a, low, high)`` says which pairs may still matter, given bounds
    on their scores.
    """
    for left, right in zip(anchors.levels[:-1], rows.levels[:-1]):
        half = left.shape[1] // 2
        means = _products(left[:, :half], right[:, :half], a, b)
        spread = _products(left[:, half:], right[:, half:], a, b)
        slack = 0.5  # scores are whole numbers, and rounding errors far smaller
        keep = in_play(a, means - spread - slack, means + spread + slack)
        a, b = a[keep], b[keep]
    return a, b, _products(anchors.levels[-1], rows.levels[-1], a, b)


class _Best:
    """The ``k`` best ``(group, id, score)`` seen; ties go to smaller ids."""

    def __init__(self, groups: int, k: int):
        self.k, self.rows = k, np.empty((0, 3), dtype=np.int64)
        #: The score that a new row must reach, per group.
        self.least = np.full(groups, -np.inf)

    def add(self, group: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([group, ids, scores.astype(np.int64)], axis=1)])
        rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
        place = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.rows = rows[place < self.k]
        last = rows[place == self.k - 1]
        self.least[last[:, 0]] = last[:, 2]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in self.rows.T], ["place", "id", "score"])


def _search(table: DataFrame, task: Callable) -> DataFrame:
    """What ``task`` finds in all rows of one length, as ``place, id, score``."""
    return table.select("id", "label", *LEVELS, "vector").mapInArrow(task, "place bigint, id bigint, score bigint")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Rows]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield _Rows.of(batch.slice(at, ROWS_AT_ONCE))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _positives(table: DataFrame, anchors: _Rows, k: int) -> DataFrame:
    """Each anchor's ``k`` best other rows of its label."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(anchors.ids), k)
        for rows in _chunks(batches):
            same = (anchors.labels[:, None] == rows.labels[None, :]) & (anchors.ids[:, None] != rows.ids[None, :])
            a, b, scores = _scored(anchors, rows, *np.nonzero(same), lambda a, low, high: high >= best.least[a])
            keep = scores >= best.least[a]
            best.add(a[keep], rows.ids[b[keep]], scores[keep])
        yield best.batch()

    return _ranked(_search(table, task), k)


def _negatives(table: DataFrame, anchors: _Rows, positives: np.ndarray, k: int, margin: Margin) -> DataFrame:
    """For each of ``positives`` (anchor's place, id, score), the ``k`` best rows
    of other labels whose scores lie within the margin."""
    score = positives[:, 2]
    low = -(-margin.least * score // 100)
    high = margin.most * score // 100
    # Positives of an anchor stand together, so a pass over their places at
    # most as deep as the longest list meets each once.
    depth = np.arange(len(positives)) - np.searchsorted(positives[:, 0], positives[:, 0])
    lists = [np.flatnonzero(depth == i) for i in range(int(depth.max(initial=-1)) + 1)]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(positives), k)

        def windows() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            """Per list, each anchor's positive and the scores it still takes."""
            for own in lists:
                which = np.full(len(anchors.ids), -1)
                which[positives[own, 0]] = own
                least, most = np.full(len(which), np.inf), np.full(len(which), -np.inf)
                least[positives[own, 0]] = np.maximum(low[own], best.least[own])
                most[positives[own, 0]] = high[own]
                yield which, least, most

        for rows in _chunks(batches):
            taken = list(windows())

            def in_play(a: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
                keep = np.zeros(len(a), dtype=bool)
                for _, least, most in taken:
                    keep |= (highest >= least[a]) & (lowest <= most[a])
                return keep

            other = anchors.labels[:, None] != rows.labels[None, :]
            a, b, scores = _scored(anchors, rows, *np.nonzero(other), in_play)
            for which, least, most in taken:
                keep = (scores >= least[a]) & (scores <= most[a])
                best.add(which[a[keep]], rows.ids[b[keep]], scores[keep])
        yield best.batch()

    return _ranked(_search(table, task), k)


def mine(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    margin: Margin = Margin(),
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    anchors_at_once: int = 1024,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``positives`` is how many of an anchor's best other rows of its label are
    taken, ``negatives`` how many hard negatives for each. Higher scores come
    first, ties by smaller id; whoever has fewer gives all. Rows whose id, label
    or vector is null, or whose vector is empty or has a null or non-finite
    component, take no part, nor do vectors of another length than the anchor's.
    Of repeated anchor rows one is searched; repeated rows are candidates as often as
    they occur. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    values = F.col(vector).cast("array<double>")
    usable = (
        F.col(id_column).isNotNull() & F.col(label).isNotNull() & (F.size(values) > 0)
        & ~F.exists(values, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    )
    shape = [F.col(id_column).cast("bigint").alias("id"), F.xxhash64(label).alias("label")]
    shape += [F.size(values).alias("width"), values.alias("vector")]
    table = written(summarised(vectors.where(F.coalesce(usable, F.lit(False))).select(*shape)), "segment-summaries")
    asked = summarised(anchors.where(F.coalesce(usable, F.lit(False))).select(*shape).dropDuplicates(["id"]))
    asked = written(asked, "anchor-summaries")
    norm = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    if (table.agg(F.max(norm)).first()[0] or 0) >= 2**52:
        raise ValueError("vectors are too long for exact scores")
    path = f"{checkpoint_dir(spark)}/hard-negatives/{uuid4().hex}"
    result = (
        "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    )
    spark.createDataFrame([], result).write.parquet(path)
    for width, count in asked.groupBy("width").count().collect():
        blocks = -(-count // anchors_at_once)
        of_width = table.where(F.col("width") == width)
        for number in range(blocks):
            chosen = asked.where((F.col("width") == width) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == number))
            block = _Rows.of(chosen.toArrow())
            if not len(block.ids):
                continue
            found = _positives(of_width, block, positives).select("place", "id", "score").collect()
            if not found:
                continue
            pairs = np.array(sorted(map(tuple, found), key=lambda r: (r[0], -r[2], r[1])), dtype=np.int64)
            names = spark.createDataFrame(
                [(i, int(block.ids[p]), int(q), int(s)) for i, (p, q, s) in enumerate(pairs)],
                "place bigint, anchor_id bigint, positive_id bigint, positive_score bigint",
            )
            hard = _negatives(of_width, block, pairs, negatives, margin)
            hard.join(F.broadcast(names), "place").select(
                "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score"),
            ).write.mode("append").parquet(path)
    return spark.read.schema(result).parquet(path)
