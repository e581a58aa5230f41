"""Published tables on plain Parquet: versioned dimensions, an append-only fact.

Plain Parquet offers no transactions, so publishing follows these rules:

* a new table version is written to its own folder ``<table>/v=<n>``, never
  over the folder being read; the version counts once Spark's job commit
  has written ``_SUCCESS`` into it, so a reader never sees half a table
  and a failed write is simply superseded by the next one;
* a merge into a dimension writes its own rows as a numbered part, and a full
  version only once such parts have grown to half of the last one;
* the fact grows by committed parts ``fact_songs/part=<n>``, each the rows
  of keys the fact did not hold, so a rerun appends nothing twice.

The star refresh publishes the three dimensions before the fact, and every
step is idempotent, so a refresh that stopped midway is completed by running
it again. Listing the versions of a table is a metadata call on the table
folder; no data passes through the driver.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.merge import ORDER, insert_new, latest_per_key
from encore.plans import star as star_plan
from encore.plans.star import DIMENSIONS, FACT_COLUMNS, FACT_KEYS, Star
from encore.plans.staging import changes_since

# Version and part folders: ``v=<n>.<attempt>`` and ``part=<n>.<attempt>``.
# Each write attempt gets its own folder, so a failed attempt is never
# overwritten or removed; the first committed attempt of a number counts.
_VERSION = re.compile(r"^(?:v|part)=(\d+)(?:\.([0-9a-f]+))?$")


class TableStore:
    """Versioned Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # File system access goes through Hadoop's FileSystem API, which is the
    # one every Spark deployment already configures for its storage.
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return self._path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return self._fs(path).exists(self._path(path))

    def size(self, path: str) -> int:
        """Bytes below a folder."""
        return self._fs(path).getContentSummary(self._path(path)).getLength()

    def _numbered(self, name: str) -> list[tuple[int, str]]:
        folder = f"{self.root}/{name}"
        fs = self._fs(folder)
        if not fs.exists(self._path(folder)):
            return []
        found = []
        for status in fs.listStatus(self._path(folder)):
            child = status.getPath().getName()
            m = _VERSION.match(child)
            if status.isDirectory() and m:
                found.append((int(m.group(1)), f"{folder}/{child}"))
        return sorted(found)

    def committed_numbers(self, name: str) -> dict[int, str]:
        """Number -> folder of the first committed attempt of each number."""
        out: dict[int, str] = {}
        for n, folder in self._numbered(name):
            if n not in out and self.exists(f"{folder}/_SUCCESS"):
                out[n] = folder
        return out

    def committed(self, name: str) -> list[str]:
        """Folders of committed versions (or parts) of a table, oldest first."""
        return [folder for _, folder in sorted(self.committed_numbers(name).items())]

    def _next(self, name: str) -> int:
        numbered = self._numbered(name)
        return numbered[-1][0] + 1 if numbered else 0

    def current_number(self, name: str) -> int | None:
        committed = self.committed_numbers(name)
        return max(committed) if committed else None

    def current(self, name: str) -> DataFrame | None:
        """The latest committed version of a versioned table, or None."""
        versions = self.committed(name)
        return self.spark.read.parquet(versions[-1]) if versions else None

    def _write(
        self, name: str, prefix: str, number: int | None, df: DataFrame, fmt: str = "parquet", **options: str
    ) -> str:
        number = self._next(name) if number is None else number
        existing = self.committed_numbers(name).get(number)
        if existing is not None:
            return existing
        target = f"{self.root}/{name}/{prefix}={number}.{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").format(fmt).options(**options).save(target)
        return target

    def publish(self, name: str, df: DataFrame, version: int | None = None) -> str:
        """Write ``df`` as the next version of ``name`` (or as ``version``,
        unless that version is already committed)."""
        return self._write(name, "v", version, df)

    def parts(self, name: str) -> DataFrame | None:
        """All committed parts of an append-only table, or None."""
        found = self.committed(name)
        return self.spark.read.parquet(*found) if found else None

    def append(
        self, name: str, df: DataFrame, key: int | None = None, fmt: str = "parquet", **options: str
    ) -> str:
        """Append ``df`` as a new part; with ``key``, at most one part per key
        is ever committed, so a replayed append adds nothing. ``options`` go
        to the writer."""
        return self._write(name, "part", key, df, fmt, **options)

    def write_value(self, name: str, df: DataFrame) -> str:
        """Publish a small state table (for example a watermark)."""
        return self.publish(name, df)


class Warehouse:
    """The star schema published in a :class:`TableStore`."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)
        self.spark = spark

    def dimension(self, name: str) -> DataFrame | None:
        """A published dimension with its ``_order`` lineage, or None."""
        keys, values = DIMENSIONS[name]
        version, merged = self._dimension_files(name)
        if version is None:
            return None
        rows = self.spark.read.parquet(version, *merged.values())
        return latest_per_key(rows, keys, values, F.col(ORDER)) if merged else rows

    def _dimension_files(self, name: str) -> tuple[str | None, dict[int, str]]:
        """The last full version, and what was merged since by number: version
        ``n`` holds all merges up to ``n``."""
        versions = self.store.committed_numbers(name)
        if not versions:
            return None, {}
        last = max(versions)
        merges = self.store.committed_numbers(f"{name}_merges")
        return versions[last], {n: folder for n, folder in sorted(merges.items()) if n > last}

    def merge_dimension(self, name: str, rows: DataFrame) -> DataFrame:
        """Merge rows that carry ``_order`` lineage, one per key, into one
        dimension; returns its declared columns.

        Only the given rows are written, beside the last full version; readers
        take the latest row of each key. Once the merged rows take half as much
        space as that version, a new one is written, so each row is rewritten
        only a few times however often small batches come.
        """
        keys, values = DIMENSIONS[name]
        version, merged = self._dimension_files(name)
        if version is None:
            self.store.publish(name, rows, 0)
        else:
            number = max([*self.store.committed_numbers(name), *merged]) + 1
            merged[number] = self.store.append(f"{name}_merges", rows, number)
            if 2 * sum(map(self.store.size, merged.values())) >= self.store.size(version):
                self.store.publish(name, self.dimension(name), number)
        return self.dimension(name).select(*keys, *values)

    def merge_fact(self, rows: DataFrame) -> DataFrame:
        """Append candidate rows, one per key, whose keys the fact lacks."""
        fact = self.store.parts("fact_songs")
        candidates = rows.select(*FACT_COLUMNS)
        fresh = candidates if fact is None else insert_new(fact, candidates, FACT_KEYS)
        self.store.append("fact_songs", fresh.select(*FACT_COLUMNS))
        return self.store.parts("fact_songs").select(*FACT_COLUMNS)

    def merge_rows(self, delta: Star) -> None:
        """Merge the prepared rows of all four tables: dimensions first
        (albums, artists, songs), then new fact keys."""
        for name in ("dim_albums", "dim_artists", "dim_songs"):
            self.merge_dimension(name, delta.table(name))
        self.merge_fact(delta.fact_songs)

    def merge(self, staged_songs: DataFrame, staged_albums: DataFrame, staged_artists: DataFrame) -> None:
        """Merge staged rows into the published star; staged songs the fact
        refuses (a null song, album or artist id) go to ``fact_rejects``
        with their reason."""
        self.merge_rows(star_plan.build_star(staged_songs, staged_albums, staged_artists))
        rejects = star_plan.fact_rejects(staged_songs)
        known = self.store.parts("fact_rejects")
        if known is not None:
            place = ["batch_id", "source_file", "file_row"]
            rejects = rejects.join(known.select(*place), place, "left_anti")
        self.store.append("fact_rejects", rejects)

    def refresh(
        self, staged_songs: DataFrame, staged_albums: DataFrame, staged_artists: DataFrame
    ) -> Star:
        """A full refresh over all staged rows (merging them again is a no-op
        for what is already published)."""
        self.merge(staged_songs, staged_albums, staged_artists)
        return self.star()

    def refresh_since(
        self, staged_songs: DataFrame, staged_albums: DataFrame, staged_artists: DataFrame
    ) -> Star:
        """Merge only staging batches newer than the last merged batch.

        The watermark is published after the star, so a refresh that fails
        midway re-reads the same batches next time; merges are idempotent,
        so that repeats no work twice in the result.
        """
        state = self.store.current("watermark_state")
        since = int(state.first()["batch_id"]) if state is not None else -(2**62)
        changed = [changes_since(t, since) for t in (staged_songs, staged_albums, staged_artists)]
        self.merge(*changed)
        top = (
            changed[0].select("batch_id")
            .unionByName(changed[1].select("batch_id"))
            .unionByName(changed[2].select("batch_id"))
            .agg(F.max("batch_id").alias("batch_id"))
        )
        top = top.select(F.coalesce("batch_id", F.lit(since)).cast("bigint").alias("batch_id"))
        self.store.write_value("watermark_state", top.coalesce(1))
        return self.star()

    def register_views(self, prefix: str = "") -> list[str]:
        """Register the published star as temporary views (``dim_albums``,
        ``dim_artists``, ``dim_songs``, ``fact_songs``, each with its
        declared columns), so reports can also be written as Spark SQL."""
        star = self.star()
        names = []
        for name in ("dim_albums", "dim_artists", "dim_songs", "fact_songs"):
            star.public(name).createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        return names

    def star(self) -> Star:
        """The published star; dimensions keep their ``_order`` lineage."""
        tables = {}
        for name in DIMENSIONS:
            current = self.dimension(name)
            if current is None:
                raise ValueError(f"{name} has not been published")
            tables[name] = current
        fact = self.store.parts("fact_songs")
        if fact is None:
            raise ValueError("fact_songs has not been published")
        return Star(fact_songs=fact.select(*FACT_COLUMNS), **tables)
