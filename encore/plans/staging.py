"""Jobs over the append-only staging tables.

Staged rows carry their lineage: ``batch_id`` (load batch, increasing with
load time), ``source_file`` (the feed file, whose name holds the capture run
stamp), ``file_row`` (line in that file) and ``loaded_at``. Loads can replay
a file under a later batch and can land long after the capture, so every
job here orders by lineage, never by arrival in the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.paths import FEED_STAMP_FORMAT, source_file_stamp, stamp_to_utc
from encore.functions.text import ID_LENGTH, TEXT_LENGTH, too_long
from encore.operators.merge import ORDER, capture_order, first_per_key, latest_per_key, load_order
from encore.schemas import ALBUM_COLUMNS, ARTIST_COLUMNS, SONG_COLUMNS, STAGING_LINEAGE
from encore.plans.star import FACT_KEYS, FACT_VALUES


def first_in_file_per_batch(staged: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Per (batch, key), the row with the smallest ``file_row``: the
    normalisation step's per-batch de-duplication, applied to staged rows."""
    picked = staged.groupBy("batch_id", key).agg(
        F.min_by(F.struct(*values, "file_row"), F.struct("file_row", *values)).alias("_v")
    )
    return picked.select("batch_id", key, *[F.col("_v")[v].alias(v) for v in values], "_v.file_row")


def dedup_albums_per_batch(staged_albums: DataFrame) -> DataFrame:
    return first_in_file_per_batch(staged_albums, "album_id", ALBUM_COLUMNS[1:])


def dedup_artists_per_batch(staged_artists: DataFrame) -> DataFrame:
    return first_in_file_per_batch(staged_artists, "artist_id", ARTIST_COLUMNS[1:])


def latest_staged_song(staged_songs: DataFrame) -> DataFrame:
    """Per song id, every column of the staged row last in capture order."""
    values = [c for c in SONG_COLUMNS if c != "song_id"] + STAGING_LINEAGE
    return latest_per_key(staged_songs, ["song_id"], values, capture_order()).select(
        "song_id", *values
    )


def first_staged_fact(staged_songs: DataFrame) -> DataFrame:
    """Per (song, album, artist), null ids grouping together, the first
    staged row in load order."""
    values = [*FACT_VALUES, "batch_id", "file_row"]
    return first_per_key(staged_songs, FACT_KEYS, values, load_order()).drop(ORDER)


def conform_songs(staged_songs: DataFrame) -> DataFrame:
    """Every staged song row with ``valid`` and its sorted ``reasons``.

    ``null_key``: a fact key (song, album or artist id) is null;
    ``too_long``: an id over 22 characters, or a name or page address over
    100 characters (counted in characters, not bytes).
    """
    null_key = (
        F.col("song_id").isNull() | F.col("album_id").isNull() | F.col("artist_id").isNull()
    )
    long_value = (
        too_long("song_id", ID_LENGTH)
        | too_long("album_id", ID_LENGTH)
        | too_long("artist_id", ID_LENGTH)
        | too_long("song_name", TEXT_LENGTH)
        | too_long("url", TEXT_LENGTH)
    )
    reasons = F.array_compact(
        F.array(F.when(null_key, F.lit("null_key")), F.when(long_value, F.lit("too_long")))
    )
    return staged_songs.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def replayed_files(tables: dict[str, DataFrame]) -> DataFrame:
    """Feed files staged under two or more batch ids, per staging table."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.groupBy("source_file")
            .agg(
                F.countDistinct("batch_id").alias("loads"),
                F.min("batch_id").alias("first_batch_id"),
                F.max("batch_id").alias("last_batch_id"),
                F.count(F.lit(1)).alias("rows"),
            )
            .where(F.col("loads") >= 2)
            .select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_audit(songs: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per load batch across the three staging tables: row counts,
    capture stamp, earliest load time, load lag and stamp agreement."""

    def per_batch(df: DataFrame, tag: str) -> DataFrame:
        stamp = source_file_stamp("source_file")
        return df.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias(f"{tag}_rows"),
            F.min("loaded_at").alias(f"{tag}_loaded"),
            F.min(stamp).alias(f"{tag}_stamp_min"),
            F.max(stamp).alias(f"{tag}_stamp_max"),
            F.count(F.when(stamp.isNull(), 1)).alias(f"{tag}_no_stamp"),
        )

    s, a, r = per_batch(songs, "song"), per_batch(albums, "album"), per_batch(artists, "artist")
    joined = s.join(a, "batch_id", "full").join(r, "batch_id", "full")
    stamp_text = F.coalesce("song_stamp_min", "album_stamp_min", "artist_stamp_min")
    capture = stamp_to_utc(stamp_text, FEED_STAMP_FORMAT)
    loaded = F.least("song_loaded", "album_loaded", "artist_loaded")
    lows = F.array_compact(F.array("song_stamp_min", "album_stamp_min", "artist_stamp_min"))
    highs = F.array_compact(F.array("song_stamp_max", "album_stamp_max", "artist_stamp_max"))
    missing = (
        F.coalesce("song_no_stamp", F.lit(0))
        + F.coalesce("album_no_stamp", F.lit(0))
        + F.coalesce("artist_no_stamp", F.lit(0))
    )
    agree = (F.array_min(lows) == F.array_max(highs)) & (missing == 0)
    return joined.select(
        "batch_id",
        F.coalesce("song_rows", F.lit(0)).cast("bigint").alias("song_rows"),
        F.coalesce("album_rows", F.lit(0)).cast("bigint").alias("album_rows"),
        F.coalesce("artist_rows", F.lit(0)).cast("bigint").alias("artist_rows"),
        capture.alias("capture_stamp"),
        loaded.alias("loaded_at"),
        (F.unix_seconds(loaded) - F.unix_seconds(capture)).cast("bigint").alias("lag_seconds"),
        F.coalesce(agree, F.lit(False)).alias("stamps_agree"),
    )


def changes_since(staged: DataFrame, batch_id: int) -> DataFrame:
    """Staged rows appended after load batch ``batch_id``.

    Staging is append-only, so this is the full change set since that
    batch; when staging is partitioned by ``batch_id`` the filter prunes
    whole partitions, otherwise it is pushed into the Parquet scan.
    """
    return staged.where(F.col("batch_id") > F.lit(batch_id))


def audit_keys(staging: dict[str, DataFrame], star: dict[str, DataFrame]) -> DataFrame:
    """Declared primary and foreign key violations, reported, never fixed.

    Primary key: distinct non-null values occurring in two or more rows.
    Foreign key: child rows whose non-null value has no parent row.
    """
    tables = {**staging, **star}
    primary = [
        ("staged_albums", "album_id"),
        ("staged_artists", "artist_id"),
        ("staged_songs", "song_id"),
        ("dim_albums", "album_id"),
        ("dim_artists", "artist_id"),
        ("dim_songs", "song_id"),
        ("fact_songs", "song_id"),
    ]
    foreign = [
        ("staged_songs", "album_id", "staged_albums"),
        ("staged_songs", "artist_id", "staged_artists"),
        ("fact_songs", "album_id", "dim_albums"),
        ("fact_songs", "artist_id", "dim_artists"),
    ]
    rows = []
    for table, column in primary:
        dupes = (
            tables[table]
            .where(F.col(column).isNotNull())
            .groupBy(column)
            .count()
            .where(F.col("count") >= 2)
            .agg(F.count(F.lit(1)).alias("violations"))
        )
        rows.append(
            dupes.select(
                F.lit(table).alias("table_name"),
                F.lit("primary_key").alias("kind"),
                F.lit(column).alias("column_name"),
                F.col("violations").cast("bigint"),
            )
        )
    for child, column, parent in foreign:
        parents = tables[parent].select(column).where(F.col(column).isNotNull()).distinct()
        # Children are counted per value first, so a value held by a large
        # share of the rows reaches the anti-join as one row.
        orphans = (
            tables[child]
            .where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("_rows"))
            .join(parents, column, "left_anti")
            .agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("violations"))
        )
        rows.append(
            orphans.select(
                F.lit(child).alias("table_name"),
                F.lit("foreign_key").alias("kind"),
                F.lit(column).alias("column_name"),
                F.col("violations").cast("bigint"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def median_batch(staged: DataFrame) -> int:
    """The lower median of the distinct load batch ids (one small scalar)."""
    ids = staged.select("batch_id").distinct()
    value = ids.agg(F.percentile_approx("batch_id", 0.5, 100000).alias("b")).first()
    return int(value["b"]) if value and value["b"] is not None else 0
