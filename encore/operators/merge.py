"""Upserts and insert-only merges over plain Parquet tables.

Plain Parquet has no ``MERGE``; these operators compute the merged table as
a DataFrame, and :mod:`encore.plans.warehouse` publishes it as a new version.

Dimensions keep their capture lineage (hidden ``_order`` struct) per key, so
merging is "keep the row that is last in capture order" over the union of
the current table and the staged rows. That one rule makes a merge
idempotent, independent of how batches are split or ordered, and safe
against late files: an older capture can never replace a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.paths import source_file_stamp

ORDER = "_order"


def capture_order(stamp: Column | None = None) -> Column:
    """Capture order of a staged row: the run stamp of its source file, then
    its load batch, then its line in the file."""
    stamp = source_file_stamp("source_file") if stamp is None else stamp
    return F.struct(
        stamp.alias("stamp"),
        F.col("batch_id").alias("batch_id"),
        F.col("file_row").alias("file_row"),
    )


def load_order() -> Column:
    """Load order of a staged row: load batch, then line in the file."""
    return F.struct(F.col("batch_id").alias("batch_id"), F.col("file_row").alias("file_row"))


def latest_per_key(df: DataFrame, keys: list[str], values: list[str], order: Column) -> DataFrame:
    """Per key, the values of the row that is last by ``order``, nulls kept.

    Runs as a partial aggregation in every task followed by a final one per
    key, so a key with very many rows is reduced before the shuffle. The
    winning order is kept in the ``_order`` column as lineage.
    """
    staged = df.select(*keys, F.struct(*values).alias("_v"), order.alias(ORDER))
    picked = staged.groupBy(*keys).agg(
        F.max_by("_v", ORDER).alias("_v"), F.max(ORDER).alias(ORDER)
    )
    return picked.select(*keys, *[F.col("_v")[v].alias(v) for v in values], ORDER)


def first_per_key(df: DataFrame, keys: list[str], values: list[str], order: Column) -> DataFrame:
    """Per key, the values of the row that is first by ``order``."""
    staged = df.select(*keys, F.struct(*values).alias("_v"), order.alias(ORDER))
    picked = staged.groupBy(*keys).agg(
        F.min_by("_v", ORDER).alias("_v"), F.min(ORDER).alias(ORDER)
    )
    return picked.select(*keys, *[F.col("_v")[v].alias(v) for v in values], ORDER)


def upsert_latest(target: DataFrame, source: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Merge ``source`` into ``target``: both carry ``_order``; per key the
    row last in capture order wins, keys only in the target stay.

    Equivalent to ``MERGE ... WHEN MATCHED UPDATE WHEN NOT MATCHED INSERT``
    guarded by capture lineage.
    """
    cols = [*keys, *values, ORDER]
    both = target.select(*cols).unionByName(source.select(*cols))
    return latest_per_key(both, keys, values, F.col(ORDER))


def insert_new(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``source`` whose key is not in ``target`` (insert-only merge).

    Existing target rows are never touched; appending the result to the
    target is ``MERGE ... WHEN NOT MATCHED THEN INSERT``.
    """
    return source.join(target.select(*keys), on=keys, how="left_anti")
