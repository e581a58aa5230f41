"""Ordinal numbers within very large ordered groups.

A window ``row_number() OVER (PARTITION BY g ORDER BY t)`` sends every row
of a group to one task. When one group holds a large share of the data (a
chart playlist polled hourly), that task becomes the job. ``sequence_within``
computes the same numbers in two levels: row numbers inside small buckets
of the order key (for example a UTC day), plus the count of rows in all
earlier buckets of the group, which comes from a window over one row per
bucket. Every window then sorts a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_within(
    df: DataFrame, group: list[str], order: str, bucket: Column, name: str = "seq"
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group ordered by
    ``order`` (unique within the group). ``bucket`` must never decrease as
    ``order`` grows."""
    keyed = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*group, "_bucket").orderBy(order)
    numbered = keyed.withColumn("_rn", F.row_number().over(inner))
    sizes = keyed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (
        numbered.join(offsets, [*group, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_bucket", "_rn", "_offset")
    )
