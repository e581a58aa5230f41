"""Whitening of embeddings whose vectors repeat.

Identical vectors are grouped first, so everything after that handles each
different vector once: the covariance is a matrix product over them, weighted by
how often each occurs (or by one), and so is the change to uncorrelated
components of unit variance. Rows get their vector's result back by a join.

Vectors hold integers (embeddings on a fixed grid), so equal ones are truly
equal, and sums are exact however far all vectors lie from zero. Values are
centred before they are multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.columns import written
from encore.operators.skew import join_evenly

ROWS_AT_ONCE = 4096


@dataclass(frozen=True)
class Fit:
    """What whitening learns: ``n`` fitted vectors with ``sums`` by dimension,
    the ``variances`` of the components (falling), their unit ``axes`` (columns)
    and the ``total`` variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total: float


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _sums(table: DataFrame, column: str, width: int) -> tuple[int, np.ndarray]:
    """The sum of the weights, and by dimension the weighted sum of ``column``."""
    kind = table.schema[column].dataType.elementType.simpleString()
    exact = kind == "bigint"

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, dtype=np.int64 if exact else np.float64)
        for batch in _slices(batches):
            total += batch.column("weight").to_numpy() @ _matrix(batch, column)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["place", "total"])

    rows = table.select("weight", column).mapInArrow(task, f"place bigint, total {kind}")
    found = {r["place"]: r["total"] for r in rows.groupBy("place").agg(F.sum("total").alias("total")).collect()}
    n = table.agg(F.sum("weight")).first()[0]
    return int(n), np.array([found[i] for i in range(width)])


def _centred(values: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``values - sums / n``; the difference is exact for integers."""
    return (n * values - sums) / n


def _covariance(table: DataFrame, column: str, n: int, sums: np.ndarray) -> np.ndarray:
    """The weighted covariance of ``column``; a task sends one matrix at most."""
    width = len(sums)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in _slices(batches):
            x = _centred(_matrix(batch, column), n, sums)
            total += (x * batch.column("weight").to_numpy()[:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["place", "total"])

    rows = table.select("weight", column).mapInArrow(task, "place bigint, total double")
    out = np.zeros(width * width)
    for row in rows.groupBy("place").agg(F.sum("total").alias("total")).collect():
        out[row["place"]] = row["total"] / n
    return out.reshape(width, width)


def fit(distinct: DataFrame, width: int, components: int) -> Fit:
    """Learn from ``distinct`` vectors ``x`` with their ``weight``."""
    n, sums = _sums(distinct, "x", width)
    covariance = _covariance(distinct, "x", n, sums)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1]
    total = float(np.trace(covariance))
    # Directions in which nothing varies have no unit variance to give.
    real = int((variances > total * width * np.finfo(float).eps).sum())
    kept = min(components, real)
    return Fit(n, sums, variances[:kept], axes[:, :kept], total)


def _squares(x: np.ndarray, model: Fit) -> pa.Array:
    """``sum((n * x - sums) ** 2)`` of every row, exactly."""
    away = model.n * x - model.sums
    if float(np.abs(away).max(initial=0)) ** 2 * x.shape[1] < 2**62:
        return pa.array((away * away).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([sum(int(v) ** 2 for v in row) for row in away], pa.decimal128(38, 0))


def _project(distinct: DataFrame, model: Fit) -> DataFrame:
    """``key, copies, weight, deviation, whitened`` of every different vector."""
    turn = model.axes / np.sqrt(model.variances)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            x = _matrix(batch, "x")
            found = _centred(x, model.n, model.sums) @ turn
            bounds = pa.array(np.arange(len(x) + 1) * found.shape[1], pa.int32())
            columns = [batch.column(c) for c in ("key", "copies", "weight")]
            columns += [_squares(x, model), pa.ListArray.from_arrays(bounds, pa.array(found.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "copies", "weight", "deviation", "whitened"])

    return distinct.select("key", "copies", "weight", "x").mapInArrow(
        task, "key string, copies bigint, weight bigint, deviation decimal(38,0), whitened array<double>"
    )


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda v: v.isNull())


def whiten(
    vectors: DataFrame,
    components: int = 32,
    weights: str = "counts",
    id_column: str = "vec_id",
    vector: str = "vector",
) -> DataFrame:
    """Every usable row with its vector in whitened components.

    ``vector`` holds integers. Columns: ``id_column``; ``whitened``, up to
    ``components`` values by falling variance; ``explained``, each component's
    share of the total variance; ``n``, the number of fitted vectors;
    ``deviation``, the squared distance from the mean times ``n * n``, exact; and
    ``identity_error``, the largest entry by which the covariance of the whitened
    values misses the identity, measured over all of them.

    ``weights`` is ``counts`` (repeated vectors count as often as they occur) or
    ``one`` (each different vector counts once). Rows whose vector is null or
    empty, has a null in it, or has another length than most (of equally common
    lengths, the longest) are left out; repeated rows and null ids stay.
    Directions without variance give no component, so vectors that are all
    equal get empty lists. An empty table gives an empty result.
    """
    if weights not in ("counts", "one"):
        raise ValueError(f"weights must be 'counts' or 'one', not {weights!r}")
    x = F.col(vector).cast("array<bigint>")
    rows = vectors.where(_usable(x)).select(F.col(id_column).alias("id"), x.alias("x"))
    common = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 0
    # Two hashes of different kinds, 96 bits together, stand for a vector.
    key = F.concat_ws(" ", F.xxhash64("x"), F.hash("x"))
    rows = rows.where(F.size("x") == width).withColumn("key", key)
    distinct = rows.groupBy("key", "x").agg(F.count(F.lit(1)).alias("copies"))
    distinct = written(
        distinct.withColumn("weight", F.col("copies") if weights == "counts" else F.lit(1).cast("bigint")), "distinct-vectors"
    )
    if not common:
        doubles = F.array().cast("array<double>")
        return rows.select(
            F.col("id").alias(id_column), doubles.alias("whitened"), doubles.alias("explained"), F.lit(0).cast("bigint").alias("n"),
            F.lit(0).cast("decimal(38,0)").alias("deviation"), F.lit(0.0).alias("identity_error"),
        )
    model = fit(distinct, width, components)
    done = written(_project(distinct, model), "whitened-vectors")
    kept = len(model.variances)
    error = 0.0
    if kept:
        off = _covariance(done, "whitened", *_sums(done, "whitened", kept)) - np.eye(kept)
        error = float(np.abs(off).max())
    shares = F.array(*(F.lit(float(v) / model.total) for v in model.variances)).cast("array<double>")
    return join_evenly(rows.select("id", "key"), done.drop("weight"), "key", "copies").select(
        F.col("id").alias(id_column),
        "whitened",
        shares.alias("explained"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        F.lit(error).alias("identity_error"),
    )
