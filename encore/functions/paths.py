"""Lineage recovered from storage paths.

Raw snapshot files carry their capture time and playlist only in their
name; feed files carry the run stamp and the entity. These expressions read
them back as columns, so file pruning and lineage work the same on a table
of notifications, a directory listing (``_metadata.file_path``) or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder of raw snapshots waiting to be normalised, and the archive they are
# moved to once consumed.
INBOX_PREFIX = "raw_data/to_processed/"
ARCHIVE_PREFIX = "raw_data/processed/"

# A raw snapshot file: inbox folder, a 22-character base62 playlist id, then
# snapshot_data_<yyyy-MM-dd_HH:mm:ss>.json with nothing after .json.
SNAPSHOT_PATH_PATTERN = (
    r"^raw_data/to_processed/([0-9A-Za-z]{22})/"
    r"snapshot_data_(\d{4}-\d{2}-\d{2}_\d{2}:\d{2}:\d{2})\.json\z"
)
# Capture stamp format inside raw snapshot file names.
SNAPSHOT_STAMP_FORMAT = "yyyy-MM-dd_HH:mm:ss"

# A CSV feed file: transformed_data/<entity folder>/<entity>_transformed_
# <yyyy-MM-dd_HH-mm-ss>.csv for the song, album and artist feeds.
FEED_PATH_PATTERN = (
    r"^transformed_data/(?:songs_data/(song)|album_data/(album)|artist_data/(artist))"
    r"_transformed_(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})\.csv\z"
)
# Run stamp format inside feed file names.
FEED_STAMP_FORMAT = "yyyy-MM-dd_HH-mm-ss"
# The run stamp anywhere in a staged row's source file name.
FEED_STAMP_PATTERN = r"(\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2})"

# Feed folders and file name prefixes per entity.
FEED_FOLDERS = {
    "song": "transformed_data/songs_data/song_transformed_",
    "album": "transformed_data/album_data/album_transformed_",
    "artist": "transformed_data/artist_data/artist_transformed_",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stamp_to_utc(text: str | Column, fmt: str) -> Column:
    """A zone-less stamp read as a UTC instant (TIMESTAMP).

    The stamp is parsed with an explicit ``Z`` zone, so the instant does not
    depend on the session time zone. Impossible calendar times give null.
    """
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit(fmt + "X"))


def snapshot_playlist_id(path: str | Column) -> Column:
    """The inbox folder of a raw file when it is a 22-character base62 id."""
    segment = F.regexp_extract(_col(path), r"^raw_data/to_processed/([^/]*)/", 1)
    return F.when(segment.rlike(r"^[0-9A-Za-z]{22}\z"), segment)


def snapshot_file_name(path: str | Column) -> Column:
    return F.regexp_extract(_col(path), r"([^/]*)\z", 1)


def snapshot_captured_at(path: str | Column) -> Column:
    """Capture time from the stamp that follows ``snapshot_data_`` in the file
    name, read as UTC; null when absent or not a real calendar time."""
    stamp = F.regexp_extract(
        snapshot_file_name(path), r"^snapshot_data_(\d{4}-\d{2}-\d{2}_\d{2}:\d{2}:\d{2})", 1
    )
    return F.when(stamp != "", stamp_to_utc(stamp, SNAPSHOT_STAMP_FORMAT))


def is_snapshot_path(path: str | Column) -> Column:
    """True when the path is an inbox snapshot file with a valid stamp."""
    p = _col(path)
    return p.rlike(SNAPSHOT_PATH_PATTERN) & snapshot_captured_at(p).isNotNull()


def archived_path(path: str | Column) -> Column:
    """The archive location of an inbox file."""
    p = _col(path)
    return F.when(
        p.startswith(INBOX_PREFIX),
        F.concat(F.lit(ARCHIVE_PREFIX), F.substring(p, len(INBOX_PREFIX) + 1, 1 << 20)),
    )


def feed_entity(path: str | Column) -> Column:
    """``song``, ``album`` or ``artist`` when the path is a correctly named
    feed file with a valid run stamp, else null."""
    p = _col(path)
    entity = F.coalesce(
        *[F.nullif(F.regexp_extract(p, FEED_PATH_PATTERN, i), F.lit("")) for i in (1, 2, 3)]
    )
    return F.when(p.rlike(FEED_PATH_PATTERN) & feed_stamp(p).isNotNull(), entity)


def feed_stamp(path: str | Column) -> Column:
    """The run stamp of a correctly named feed file, read as UTC."""
    p = _col(path)
    return F.when(
        p.rlike(FEED_PATH_PATTERN),
        stamp_to_utc(F.regexp_extract(p, FEED_PATH_PATTERN, 4), FEED_STAMP_FORMAT),
    )


def source_file_stamp(source_file: str | Column) -> Column:
    """The ``yyyy-MM-dd_HH-mm-ss`` run stamp inside a staged row's source file
    name, as text. Fixed-width stamps sort in time order, so the text is the
    capture-order key; null when the name carries no stamp."""
    stamp = F.regexp_extract(_col(source_file), FEED_STAMP_PATTERN, 1)
    return F.nullif(stamp, F.lit(""))
