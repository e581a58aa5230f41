"""Fewer, larger files for staging tables that grow by small loads.

Loads append a part each. A compaction writes what all parts hold, without exact
repeats, sorted by load so that a reader of recent batches skips most of it,
together with a list of the parts it took in. Both become visible at once:
readers add the parts that are not on the list, so they see each staged row
through the old files or through the new ones, never through both or neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.plans.releases import Releases
from encore.plans.warehouse import TableStore

STAGING = ("staged_songs", "staged_albums", "staged_artists")
#: What tells staged rows apart; rows equal in these are copies.
PLACE = ["batch_id", "source_file", "file_row"]


Parts = dict[str, list[str]]


def _taken(compacted: dict[str, DataFrame]) -> set[tuple[str, str]]:
    """Parts that a compaction holds: one line per table and load."""
    return {tuple(r) for r in compacted["parts"].collect()} if compacted else set()


def _part(folder: str) -> str:
    return folder.rsplit("/", 1)[1]


def _rows(spark: SparkSession, parts: Parts, compacted: dict[str, DataFrame]) -> dict[str, DataFrame | None]:
    taken = _taken(compacted)
    out: dict[str, DataFrame | None] = {}
    for name in STAGING:
        new = [folder for folder in parts[name] if (name, _part(folder)) not in taken]
        rows = compacted.get(name)
        if new:
            loaded = spark.read.parquet(*new)
            rows = loaded if rows is None else rows.unionByName(loaded)
        out[name] = rows
    return out


def staging_tables(spark: SparkSession, root: str) -> dict[str, DataFrame | None]:
    """The three staging tables below ``root``, None where nothing was loaded."""
    # Parts are listed first: a compaction that ends after that lists every part
    # it holds, and a part that is committed after that is simply not seen yet.
    store = TableStore(spark, root)
    parts = {name: store.committed(name) for name in STAGING}
    return _rows(spark, parts, Releases(spark, root, "compacted").tables())


def compact_staging(spark: SparkSession, root: str) -> dict[str, DataFrame | None]:
    """Compact the staging tables below ``root``; returns them as readers see them.

    What a stopped run has written is never seen, and the parts it read stay.
    Compacting again without new loads changes nothing.
    """
    store = TableStore(spark, root)
    parts = {name: store.committed(name) for name in STAGING}
    releases = Releases(spark, root, "compacted")
    before = releases.tables()
    listed = {(name, _part(folder)) for name in STAGING for folder in parts[name]}
    if listed - _taken(before):
        tables = {}
        for name, rows in _rows(spark, parts, before).items():
            if rows is not None:
                # Copies land in one range, so removing them needs no second shuffle.
                tables[name] = rows.repartitionByRange(*PLACE).dropDuplicates(PLACE).sortWithinPartitions(*PLACE)
        lines = sorted(listed | _taken(before))
        tables["parts"] = spark.createDataFrame(lines, "table_name string, part string").coalesce(1)
        releases.publish(tables)
    return staging_tables(spark, root)
