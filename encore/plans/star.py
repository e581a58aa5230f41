"""The star schema: three dimensions and the song fact, built from staging.

``build_star`` is the whole refresh as one DataFrame plan per table (what
the reports read); :class:`encore.plans.warehouse.Warehouse` runs the same
merges against published tables so the star can be refreshed batch by
batch and rerun after a failure.

Semantics of the four merges:

* dimensions are upserts keyed by their natural id; the staged row last in
  capture order (run stamp of the source file, load batch, file line) wins,
  nulls included, and ids that are no longer staged stay;
* the fact is insert-only at (song, album, artist) grain; a key enters once
  with its first row in load order (batch, file line) and never changes;
  rows with a null id are not inserted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators import normalize as norm
from encore.operators.merge import (
    ORDER,
    capture_order,
    first_per_key,
    insert_new,
    latest_per_key,
    load_order,
    upsert_latest,
)

DIMENSIONS = {
    "dim_albums": (["album_id"], ["name", "release_date", "total_tracks", "url"]),
    "dim_artists": (["artist_id"], ["artist_name", "external_url"]),
    "dim_songs": (["song_id"], ["song_name", "duration_ms", "url"]),
}
FACT_KEYS = ["song_id", "album_id", "artist_id"]
FACT_VALUES = ["popularity", "duration_ms", "song_added"]
FACT_COLUMNS = [*FACT_KEYS, *FACT_VALUES]


@dataclass(frozen=True)
class Star:
    """The four star tables. Dimensions carry their ``_order`` lineage."""

    dim_albums: DataFrame
    dim_artists: DataFrame
    dim_songs: DataFrame
    fact_songs: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def public(self, name: str) -> DataFrame:
        """A table with its declared columns only."""
        if name == "fact_songs":
            return self.fact_songs.select(*FACT_COLUMNS)
        keys, values = DIMENSIONS[name]
        return self.table(name).select(*keys, *values)


def dimension_rows(name: str, staged: DataFrame) -> DataFrame:
    """One dimension computed from staged rows (latest capture per id)."""
    keys, values = DIMENSIONS[name]
    return latest_per_key(staged, keys, values, capture_order())


def fact_candidates(staged_songs: DataFrame) -> DataFrame:
    """First staged row in load order per (song, album, artist), all three
    ids non-null; the version a fact row keeps forever."""
    keyed = staged_songs.where(
        F.col("song_id").isNotNull() & F.col("album_id").isNotNull() & F.col("artist_id").isNotNull()
    )
    return first_per_key(keyed, FACT_KEYS, FACT_VALUES, load_order()).drop(ORDER)


def build_star(staged_songs: DataFrame, staged_albums: DataFrame, staged_artists: DataFrame) -> Star:
    """A full refresh over all staged rows into an empty star."""
    return Star(
        dim_albums=dimension_rows("dim_albums", staged_albums),
        dim_artists=dimension_rows("dim_artists", staged_artists),
        dim_songs=dimension_rows("dim_songs", staged_songs),
        fact_songs=fact_candidates(staged_songs),
    )


def merge_dimension(name: str, current: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert staged rows into the current version of a dimension."""
    keys, values = DIMENSIONS[name]
    return upsert_latest(current, dimension_rows(name, staged), keys, values)


def new_facts(current_fact: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Fact rows to append: first rows of keys the fact does not hold yet."""
    return insert_new(current_fact, fact_candidates(staged_songs), FACT_KEYS).select(*FACT_COLUMNS)


def fact_rejects(staged_songs: DataFrame) -> DataFrame:
    """Staged song rows the fact merge refuses, with the reason."""
    return staged_songs.where(
        F.col("song_id").isNull() | F.col("album_id").isNull() | F.col("artist_id").isNull()
    ).withColumn("reasons", F.array(F.lit("null_key")))


def star_from_entries(accepted: DataFrame) -> Star:
    """The star built straight from accepted snapshot entries.

    Arrival order is (capture time, path, item position); dimensions keep the
    last row in that order per id, the fact the first row per (song, album,
    artist). ``_order`` carries the arrival order as lineage.
    """
    order = F.struct("captured_at", "path", "item_pos")
    songs = norm.song_rows(accepted)
    albums = norm.album_rows(accepted)
    artists = norm.artist_rows(accepted).where(F.col("artist_id").isNotNull())
    dims = {}
    for name, rows, ordering in (
        ("dim_albums", albums, order),
        ("dim_artists", artists, F.struct("captured_at", "path", "item_pos", "artist_pos")),
        ("dim_songs", songs, order),
    ):
        keys, values = DIMENSIONS[name]
        dims[name] = latest_per_key(rows, keys, values, ordering)
    keyed = songs.where(
        F.col("song_id").isNotNull() & F.col("album_id").isNotNull() & F.col("artist_id").isNotNull()
    )
    fact = first_per_key(keyed, FACT_KEYS, FACT_VALUES, order).drop(ORDER)
    return Star(fact_songs=fact, **dims)
