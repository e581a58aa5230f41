"""Schemas of the raw snapshot documents and of the staging and star tables."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()

ARTIST = T.StructType(
    [T.StructField("id", _S), T.StructField("name", _S), T.StructField("href", _S)]
)
WEB_URLS = T.StructType([T.StructField("web", _S)])

ALBUM = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("name", _S),
        T.StructField("release_date", _S),
        T.StructField("total_tracks", _L),
        T.StructField("external_urls", WEB_URLS),
        T.StructField("artists", T.ArrayType(ARTIST)),
    ]
)

TRACK = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("name", _S),
        T.StructField("duration_ms", _L),
        T.StructField("popularity", _L),
        T.StructField("external_urls", WEB_URLS),
        T.StructField("artists", T.ArrayType(ARTIST)),
        T.StructField("album", ALBUM),
    ]
)

ITEM = T.StructType([T.StructField("added_at", _S), T.StructField("track", TRACK)])

# Name of the field that holds the text of a body the JSON reader could not
# parse against RAW.
CORRUPT_FIELD = "_corrupt_record"

# The fields of a playlist-tracks response page that the jobs read. Keys
# that are not listed are skipped by the parser, so only these are built.
RAW = T.StructType(
    [
        T.StructField("items", T.ArrayType(ITEM)),
        T.StructField("total", _L),
        T.StructField(CORRUPT_FIELD, _S),
    ]
)


def raw_with_track(*fields: str) -> T.StructType:
    """RAW with only the named fields of each entry's track."""
    track = T.StructType([TRACK[f] for f in fields])
    items = T.ArrayType(T.StructType([T.StructField("track", track)]))
    return T.StructType([T.StructField("items", items), RAW["total"], RAW[CORRUPT_FIELD]])


# Staging columns in feed order; CSV feeds bind their fields by position.
SONG_COLUMNS = [
    "song_id",
    "song_name",
    "duration_ms",
    "url",
    "popularity",
    "song_added",
    "album_id",
    "artist_id",
]
ALBUM_COLUMNS = ["album_id", "name", "release_date", "total_tracks", "url"]
ARTIST_COLUMNS = ["artist_id", "artist_name", "external_url"]

FEED_COLUMNS = {"song": SONG_COLUMNS, "album": ALBUM_COLUMNS, "artist": ARTIST_COLUMNS}

SONG_TYPES = T.StructType(
    [
        T.StructField("song_id", _S),
        T.StructField("song_name", _S),
        T.StructField("duration_ms", _L),
        T.StructField("url", _S),
        T.StructField("popularity", _L),
        T.StructField("song_added", T.TimestampNTZType()),
        T.StructField("album_id", _S),
        T.StructField("artist_id", _S),
    ]
)

# Lineage columns every staging row carries.
STAGING_LINEAGE = ["batch_id", "source_file", "file_row", "loaded_at"]
