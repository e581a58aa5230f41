"""Flatten raw playlist snapshots into song, album and artist rows.

The flow mirrors the hourly normalisation job: explode each document's
``items`` into one row per playlist entry, judge every file and entry
(quarantine instead of failing the run), then project the accepted entries
into the three feeds. Albums and artists are de-duplicated per batch in
arrival order; songs never are, since each entry is one fact candidate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import paths
from encore.functions.text import (
    ID_LENGTH,
    TEXT_LENGTH,
    parse_iso_instant,
    parse_release_date,
    release_date_valid,
    too_long,
)
from encore.sources.snapshots import snapshot_documents

# Rejection reasons, in the sorted order they are reported in.
FILE_REASONS = ("malformed_json", "no_items", "not_snapshot_file")
ITEM_REASONS = ("bad_date", "bad_timestamp", "null_key", "null_track", "too_long")


def snapshot_items(docs: DataFrame) -> DataFrame:
    """One row per element of ``items`` of parsed documents.

    Columns: ``path, playlist_id, captured_at, item_pos, item``. Null tracks
    are kept; an empty array gives no rows.
    """
    return docs.where(F.col("items").isNotNull()).select(
        "path",
        "playlist_id",
        "captured_at",
        F.posexplode("items").alias("item_pos", "item"),
    )


def _first_album_artist_id(track: Column) -> Column:
    return F.get(track["album"]["artists"], 0)["id"]


def item_reasons(item: Column) -> Column:
    """Sorted rejection reasons of one playlist entry; empty when accepted."""
    track = item["track"]
    album = track["album"]
    album_artist = _first_album_artist_id(track)
    present = track.isNotNull()
    null_key = present & (
        track["id"].isNull() | album["id"].isNull() | album_artist.isNull()
    )
    artist_too_long = F.coalesce(
        F.exists(
            track["artists"],
            lambda a: too_long(a["id"], ID_LENGTH)
            | too_long(a["name"], TEXT_LENGTH)
            | too_long(a["href"], TEXT_LENGTH),
        ),
        F.lit(False),
    )
    long_value = present & (
        too_long(track["id"], ID_LENGTH)
        | too_long(album["id"], ID_LENGTH)
        | too_long(album_artist, ID_LENGTH)
        | too_long(track["name"], TEXT_LENGTH)
        | too_long(album["name"], TEXT_LENGTH)
        | too_long(track["external_urls"]["web"], TEXT_LENGTH)
        | too_long(album["external_urls"]["web"], TEXT_LENGTH)
        | artist_too_long
    )
    release = album["release_date"]
    bad_date = present & release.isNotNull() & ~F.coalesce(release_date_valid(release), F.lit(False))
    added = item["added_at"]
    bad_timestamp = added.isNotNull() & parse_iso_instant(added).isNull()
    flags = {
        "bad_date": bad_date,
        "bad_timestamp": bad_timestamp,
        "null_key": null_key,
        "null_track": ~present,
        "too_long": long_value,
    }
    return F.array_compact(F.array(*[F.when(flags[r], F.lit(r)) for r in ITEM_REASONS]))


@dataclass(frozen=True)
class Judged:
    """Files and entries judged by the quarantine rules.

    ``rows`` holds one row per entry of a usable document and one row
    (``item_pos`` null) per unusable snapshot document, each with its
    ``reasons``; ``other_files`` lists paths that are not inbox snapshots.
    """

    rows: DataFrame
    other_files: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.where(F.col("item_pos").isNotNull() & (F.size("reasons") == 0)).drop(
            "reasons"
        )

    @property
    def rejected_items(self) -> DataFrame:
        return self.rows.where(F.col("item_pos").isNotNull() & (F.size("reasons") > 0)).select(
            "path", "item_pos", "reasons"
        )

    @property
    def rejected_files(self) -> DataFrame:
        bad_docs = self.rows.where(F.col("item_pos").isNull()).select("path", "item_pos", "reasons")
        return self.other_files.unionByName(bad_docs)

    def quarantine(self) -> DataFrame:
        """Rejected files (``item_pos`` null) and entries with their reasons."""
        return self.rows.where(F.size("reasons") > 0).select(
            "path", "item_pos", "reasons"
        ).unionByName(self.other_files)

    def persisted(self, rows: DataFrame) -> "Judged":
        """The same judgement over rows already written elsewhere."""
        return Judged(rows=rows, other_files=self.other_files)


def judge(notifications: DataFrame) -> Judged:
    """Apply the quarantine rules to every distinct file and entry.

    A file that is not an inbox snapshot, does not parse as one complete
    JSON object or has no ``items`` array is rejected whole; inside usable
    documents each entry is judged on its own, so one bad entry or document
    never stops the run. Documents are parsed once: a document without items
    yields a single row with a null position, an empty one yields none.
    """
    other_files = (
        notifications.where(~F.coalesce(paths.is_snapshot_path("path"), F.lit(False)))
        .select("path")
        .distinct()
        .select(
            "path",
            F.lit(None).cast("int").alias("item_pos"),
            F.array(F.lit("not_snapshot_file")).alias("reasons"),
        )
    )
    docs = snapshot_documents(notifications)
    exploded = docs.select(
        "path",
        "playlist_id",
        "captured_at",
        "parsed",
        F.col("items").isNotNull().alias("_usable"),
        F.posexplode_outer("items").alias("item_pos", "item"),
    ).where(F.col("item_pos").isNotNull() | ~F.col("_usable"))
    file_reason = F.array(
        F.when(F.col("parsed"), F.lit("no_items")).otherwise(F.lit("malformed_json"))
    )
    rows = exploded.select(
        "path",
        "playlist_id",
        "captured_at",
        F.col("item_pos").cast("int").alias("item_pos"),
        "item",
        F.when(F.col("_usable"), item_reasons(F.col("item"))).otherwise(file_reason).alias("reasons"),
    )
    return Judged(rows=rows, other_files=other_files)


def explode_items(notifications: DataFrame) -> DataFrame:
    """One row per playlist entry of every usable snapshot, null tracks
    included, with the fields the later steps read."""
    items = snapshot_items(snapshot_documents(notifications))
    track = F.col("item.track")
    return items.select(
        "path",
        "captured_at",
        "item_pos",
        F.col("item.added_at").alias("added_at"),
        track["id"].alias("track_id"),
        track["name"].alias("track_name"),
        track["duration_ms"].alias("duration_ms"),
        track["popularity"].alias("popularity"),
        track["album"]["id"].alias("album_id"),
        _first_album_artist_id(track).alias("album_artist_id"),
        F.when(track["artists"].isNull(), 0).otherwise(F.size(track["artists"])).cast("int").alias("n_artists"),
    )


def song_rows(accepted: DataFrame) -> DataFrame:
    """Song feed rows of accepted entries, crediting the album's first
    artist. Keeps ``captured_at`` for ordering."""
    track = F.col("item.track")
    return accepted.select(
        "path",
        "item_pos",
        track["id"].alias("song_id"),
        track["name"].alias("song_name"),
        track["duration_ms"].alias("duration_ms"),
        track["external_urls"]["web"].alias("url"),
        track["popularity"].alias("popularity"),
        parse_iso_instant(F.col("item.added_at")).alias("song_added"),
        track["album"]["id"].alias("album_id"),
        _first_album_artist_id(track).alias("artist_id"),
        "captured_at",
    )


def album_rows(accepted: DataFrame) -> DataFrame:
    """Album rows of accepted entries, one per entry, dates parsed."""
    album = F.col("item.track.album")
    return accepted.select(
        "path",
        "item_pos",
        album["id"].alias("album_id"),
        album["name"].alias("name"),
        parse_release_date(album["release_date"]).alias("release_date"),
        album["total_tracks"].alias("total_tracks"),
        album["external_urls"]["web"].alias("url"),
        "captured_at",
    )


def artist_rows(accepted: DataFrame) -> DataFrame:
    """One row per credited track artist of accepted entries."""
    exploded = accepted.select(
        "path",
        "item_pos",
        "captured_at",
        F.posexplode("item.track.artists").alias("artist_pos", "artist"),
    )
    return exploded.select(
        "path",
        "item_pos",
        F.col("artist_pos").cast("int").alias("artist_pos"),
        F.col("artist.id").alias("artist_id"),
        F.col("artist.name").alias("artist_name"),
        F.col("artist.href").alias("external_url"),
        "captured_at",
    )


def first_by_arrival(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """Per ``key``, the values of the row first in ``order``.

    A two-phase aggregation (partial per task, final per key), so a key that
    holds many rows is reduced before the shuffle instead of gathered in one
    task.
    """
    picked = df.groupBy(key).agg(
        F.min_by(F.struct(*values), F.struct(*order)).alias("_first")
    )
    return picked.select(key, *[F.col("_first")[v].alias(v) for v in values])


@dataclass(frozen=True)
class Feeds:
    """The three outputs of one normalisation batch."""

    songs: DataFrame
    albums: DataFrame
    artists: DataFrame


SONG_FEED_SCHEMA = (
    "path STRING, item_pos INT, song_id STRING, song_name STRING, duration_ms BIGINT, url STRING, "
    "popularity BIGINT, song_added TIMESTAMP_NTZ, album_id STRING, artist_id STRING"
)
SONG_FEED = [
    "song_id",
    "song_name",
    "duration_ms",
    "url",
    "popularity",
    "song_added",
    "album_id",
    "artist_id",
]


def normalize(accepted: DataFrame) -> Feeds:
    """Song, album and artist feeds of one batch of accepted entries.

    Songs are every entry; albums keep per ``album_id`` the first row in
    arrival order (capture time, path, position); artists per non-null
    ``artist_id`` the first credit in that order, then credit position.
    """
    songs = song_rows(accepted).select("path", "item_pos", *SONG_FEED)
    albums = first_by_arrival(
        album_rows(accepted),
        "album_id",
        ["captured_at", "path", "item_pos"],
        ["path", "item_pos", "name", "release_date", "total_tracks", "url"],
    )
    artists = first_by_arrival(
        artist_rows(accepted).where(F.col("artist_id").isNotNull()),
        "artist_id",
        ["captured_at", "path", "item_pos", "artist_pos"],
        ["path", "item_pos", "artist_pos", "artist_name", "external_url"],
    )
    return Feeds(songs=songs, albums=albums, artists=artists)
