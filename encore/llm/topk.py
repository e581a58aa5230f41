"""Exact top-k inner-product search by distributed histogram selection.

Every vector is scored against every query, but no score leaves its task
until it is known to matter. Tasks count scores in histograms; their sum
shows which bucket holds each query's k-th best score; the next pass splits
that bucket, until it is one integer wide. A last pass keeps the scores that
reach it.

Components become integers (256 per unit, rounded down), so scores are exact
and ties are real. Queries are taken in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.session import checkpoint_dir, read_table

SCALE = 256
ROWS_AT_ONCE = 2048


#: Whole numbers from here on are not all exact in double precision.
EXACT = float(1 << 53)


def _sizes(batch: pa.RecordBatch) -> np.ndarray:
    """Length of each vector; zero where id or vector is null."""
    sizes = pc.if_else(batch.column("id").is_valid(), pc.list_value_length(batch.column("vector")), 0)
    return sizes.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def _vectors(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer vectors (rows of a matrix) of the usable rows of one width."""
    batch = batch.filter(pa.array(_sizes(batch) == width))
    # Null components become NaN.
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.floor(SCALE * values).reshape(batch.num_rows, width)
    usable = np.isfinite(rows).all(axis=1)
    return batch.column("id").to_numpy(zero_copy_only=False).astype(np.int64)[usable], rows[usable]


def _widths(batch: pa.RecordBatch) -> list[int]:
    return [int(w) for w in np.unique(_sizes(batch)) if w]


class _Block:
    """A block of queries and the score range that holds each k-th best."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, k: int):
        self.ids, self.matrix, self.k = ids, matrix, k
        self.low = np.zeros(len(ids))
        self.width = np.ones(len(ids))

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Vector ids and their scores, a row per query; -inf for a query's own row."""
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids, vectors = _vectors(batch.slice(at, ROWS_AT_ONCE), self.matrix.shape[1])
                if len(ids):
                    found = self.matrix @ vectors.T
                    found[self.ids[:, None] == ids[None, :]] = -np.inf
                    yield ids, found


def _locate(candidates: DataFrame, block: _Block, buckets: int) -> None:
    """Narrow each query's range to the bucket with its k-th best score.

    A task reports a query's buckets from the top until they hold k scores;
    lower ones cannot matter, since the k-th best of all is no worse than the
    task's own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(block.ids)
        table = np.zeros(n * buckets, dtype=np.int64)
        base = (np.arange(n) * buckets)[:, None]
        for _, found in block.scores(batches):
            place = np.floor((found - block.low[:, None]) / block.width[:, None])
            inside = place >= 0
            place = np.minimum(np.where(inside, place, 0), buckets - 1).astype(np.int64) + base
            table += np.bincount(place[inside], minlength=len(table))
        table = table.reshape(n, buckets)
        above = np.cumsum(table[:, ::-1], axis=1)[:, ::-1] - table
        query, bucket = np.nonzero((table > 0) & (above < block.k))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(bucket), pa.array(table[query, bucket])], ["query", "bucket", "n"]
        )

    counts = candidates.mapInArrow(count, "query bigint, bucket bigint, n bigint")
    down = Window.partitionBy("query").orderBy(F.desc("bucket"))
    located = (
        counts.groupBy("query", "bucket")
        .agg(F.sum("n").alias("n"))
        .withColumn("reached", F.sum("n").over(down))
        .groupBy("query")
        .agg(F.coalesce(F.max(F.when(F.col("reached") >= block.k, F.col("bucket"))), F.lit(0)).alias("bucket"))
        .collect()
    )
    for row in located:
        block.low[row["query"]] += row["bucket"] * block.width[row["query"]]


def _reaching(candidates: DataFrame, block: _Block) -> DataFrame:
    """Each query's scores from its k-th best up; of equal scores at the
    limit, a task passes on its k smallest ids."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((0, 3), dtype=np.int64)
        for ids, found in block.scores(batches):
            query, column = np.nonzero((found >= block.low[:, None]) & np.isfinite(found))
            new = np.stack([query, ids[column], found[query, column].astype(np.int64)], axis=1)
            kept = np.concatenate([kept, new])
            kept = kept[np.lexsort((kept[:, 1], -kept[:, 2], kept[:, 0]))]
            first = np.searchsorted(kept[:, 0], kept[:, 0])
            kept = kept[np.arange(len(kept)) - first < block.k]
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.ids[kept[:, 0]]), pa.array(kept[:, 1]), pa.array(kept[:, 2])],
            ["query_id", "vec_id", "score"],
        )

    return candidates.mapInArrow(select, "query_id bigint, vec_id bigint, score bigint")


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector: str = "embedding",
    queries_at_once: int = 2048,
    buckets: int = 512,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best vectors.

    Score is the integer inner product; equal scores go to the smaller id.
    Rows with a query's own id are no candidates for it, and of repeated
    query rows one is searched. Rows whose id or vector is null, or whose
    vector is empty, of another length than the query's or has a null or
    non-finite component, take no part. Fewer than ``k`` candidates all come
    out; an empty table gives an empty result. Vectors so long that scores
    could reach 2**53 raise ``OverflowError``, since they would not be exact.
    """
    shape = [F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")]
    candidates = vectors.select(*shape)
    asked = queries.select(*shape).where(F.col("id").isNotNull() & F.col("vector").isNotNull())
    blocks = max(1, -(-asked.count() // queries_at_once))
    path = f"{checkpoint_dir(vectors.sparkSession)}/top-k/{uuid4().hex}"

    def longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = [
            float(np.linalg.norm(_vectors(b, width)[1], axis=1).max(initial=0)) for b in batches for width in _widths(b)
        ]
        yield pa.RecordBatch.from_arrays([pa.array([max(sizes, default=0.0)])], ["size"])

    reach = candidates.mapInArrow(longest, "size double").agg(F.max("size")).first()[0] or 0.0
    for number in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).dropDuplicates(["id"])
        of_width: dict[int, list] = {}
        for batch in part.toArrow().to_batches():
            for width in _widths(batch):
                of_width.setdefault(width, []).extend(zip(*_vectors(batch, width)))
        for members in filter(None, of_width.values()):
            block = _Block(np.array([i for i, _ in members]), np.array([v for _, v in members]), k)
            bound = np.ceil(np.linalg.norm(block.matrix, axis=1) * reach) + 1
            if not bound.max() < EXACT:
                raise OverflowError("scores of these vectors are too large to be exact")
            block.low = -bound
            span = float(2 * bound.max() + 1)
            while span > 1:
                width = float(np.ceil(span / buckets))
                block.width = np.full(len(block.ids), width)
                _locate(candidates, block, buckets)
                span = width
            _reaching(candidates, block).write.mode("append").parquet(path)
    result = "query_id bigint, vec_id bigint, score bigint"
    spark = vectors.sparkSession
    found = spark.read.schema(result).parquet(path) if _exists(spark, path) else spark.createDataFrame([], result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, base_dir, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
