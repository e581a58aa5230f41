"""Dimension history: every version of an entity with its validity period.

A staged row describes its entity at the capture stamp of its file. Per id and
stamp one row counts, the last by load; a version begins where a value differs
from the stamp before. A late batch can put a stamp between known ones, or
replace what stood at one, so the values at every stamp are kept beside the
versions, and the ids that a batch mentions get their versions anew from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.paths import FEED_STAMP_FORMAT, source_file_stamp, stamp_to_utc
from encore.operators.merge import ORDER, latest_per_key, load_order
from encore.plans.releases import Releases
from encore.plans.star import DIMENSIONS

#: Each dimension's entity and the column with its name.
ENTITIES = {"dim_songs": ("song", "song_name"), "dim_albums": ("album", "name"), "dim_artists": ("artist", "artist_name")}


def states(dimension: str, staged: DataFrame) -> DataFrame:
    """One row per id and ``stamp``: the values of the row loaded last."""
    keys, values = DIMENSIONS[dimension]
    stamped = staged.withColumn("stamp", stamp_to_utc(source_file_stamp("source_file"), FEED_STAMP_FORMAT))
    return latest_per_key(stamped, [*keys, "stamp"], values, load_order())


def versions(dimension: str, known: DataFrame) -> DataFrame:
    """``id, version, valid_from, valid_to`` and the tracked values, from states.

    Null equals null and text compares exactly; a value that returns starts a
    new version. An id has one state per capture at most, so its window is short.
    """
    (key,), values = DIMENSIONS[dimension]
    by_time = Window.partitionBy(key).orderBy("stamp")
    now = F.struct(*values)
    begins = known.withColumn("before", F.lag(now).over(by_time)).withColumn("place", F.row_number().over(by_time))
    begins = begins.where((F.col("place") == 1) | ~now.eqNullSafe(F.col("before")))
    return begins.select(
        key,
        F.row_number().over(by_time).alias("version"),
        F.col("stamp").alias("valid_from"),
        F.lead("stamp").over(by_time).alias("valid_to"),
        *values,
    )


class History:
    """Published histories of the three dimensions, below ``root``.

    Of each dimension, its states and its versions are released together.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _releases(self, dimension: str) -> Releases:
        return Releases(self.spark, self.root, f"{dimension}_history")

    def add(self, staged: dict[str, DataFrame]) -> None:
        """Take in staged rows (by dimension), in any order and any number of times."""
        for dimension, rows in staged.items():
            (key,), values = DIMENSIONS[dimension]
            releases = self._releases(dimension)
            before = releases.tables()
            known = states(dimension, rows)
            if not before:
                releases.publish({"states": known, "versions": lambda done: versions(dimension, done["states"])})
                continue
            columns = [key, "stamp", *values, ORDER]
            both = before["states"].select(*columns).unionByName(known.select(*columns))
            touched = rows.select(key).distinct()
            untouched = before["versions"].join(touched, key, "left_anti")
            releases.publish(
                {
                    "states": latest_per_key(both, [key, "stamp"], values, F.col(ORDER)),
                    "versions": lambda done: untouched.unionByName(
                        versions(dimension, done["states"].join(touched, key, "left_semi"))
                    ),
                }
            )

    def table(self, dimension: str) -> DataFrame:
        """The versions of one dimension with all tracked values."""
        return self._releases(dimension).tables()["versions"]

    def as_of(self, dimension: str, when: str) -> DataFrame:
        """The dimension as it was at a UTC time (``yyyy-MM-dd HH:mm:ss``)."""
        at = F.to_timestamp(F.lit(when + "Z"), "yyyy-MM-dd HH:mm:ssX")
        valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
        return self.table(dimension).where(valid).drop("version", "valid_from", "valid_to")

    def periods(self) -> DataFrame:
        """Every version of every entity: ``entity, id, version, valid_from,
        valid_to, name``."""
        out = None
        for dimension, (entity, name) in ENTITIES.items():
            (key,), _ = DIMENSIONS[dimension]
            rows = self.table(dimension).select(
                F.lit(entity).alias("entity"), F.col(key).alias("id"), "version", "valid_from", "valid_to", F.col(name).alias("name")
            )
            out = rows if out is None else out.unionAll(rows)
        return out
