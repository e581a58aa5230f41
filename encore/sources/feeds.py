"""CSV feed files: naming, the feed dialect, typed staging loads.

A feed file row is ``(path, written_at, body)`` with the file's whole text.
The dialect: comma separated; a field may be enclosed in double quotes,
inside which commas, line breaks and doubled quotes (one literal quote) are
text; records end at LF or CRLF outside quotes; the first record is a
header; an empty field, quoted or not, is null.

Records and fields are split with Java regular expressions inside the JVM
(``regexp_extract_all``, higher-order ``transform``), so a whole file's
text is processed in one task without Python, and the per-record checks of
the staging loads are plain column expressions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import paths
from encore.functions.text import (
    ID_LENGTH,
    TEXT_LENGTH,
    parse_feed_timestamp,
    parse_release_date,
    parse_whole_number,
    release_date_valid,
    too_long,
)
from encore.schemas import ARTIST_COLUMNS, FEED_COLUMNS, SONG_COLUMNS
from encore.sources.snapshots import LOCAL_NAME_OPTIONS

# One record: a run of quoted sections (doubled quotes inside) and unquoted
# characters other than LF, ended by LF. A stray quote that never closes is
# taken as text. Possessive quantifiers keep the match linear.
RECORD_PATTERN = r'((?:"(?:[^"]++|"")*+"|[^"\n]++|")*+)\n'
# One field, preceded by the comma that starts it: a quoted section that
# runs to the next comma or the end, else unquoted text up to the next comma.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def feed_records(body: Column) -> Column:
    """The records of a file's text, header first, CR of CRLF removed."""
    text = F.concat(F.regexp_replace(body, r"\r?\n\z", ""), F.lit("\n"))
    records = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    return F.transform(records, lambda r: F.regexp_replace(r, r"\r\z", ""))


def record_fields(record: Column) -> Column:
    """The fields of one record: quotes removed, doubled quotes undone,
    empty fields null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.rlike(r'(?s)^".*"$') & (F.length(f) >= 2)
        inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        value = F.when(quoted, inner).otherwise(f)
        return F.nullif(value, F.lit(""))

    return F.transform(raw, unquote)


def pattern_file_scan(feed_files: DataFrame) -> DataFrame:
    """Every feed path with its entity and run stamp when correctly named."""
    entity = paths.feed_entity("path")
    return feed_files.select(
        "path",
        entity.alias("entity"),
        F.when(entity.isNotNull(), paths.feed_stamp("path")).alias("stamp"),
        entity.isNotNull().alias("matches"),
    )


def csv_feed_scan(feed_files: DataFrame) -> DataFrame:
    """Data records of correctly named feed files as untyped fields.

    Columns: ``source_file, entity, file_row, n_fields, fields``; the header
    record is dropped and ``file_row`` counts data records from 0.
    """
    matching = feed_files.select(
        F.col("path").alias("source_file"),
        paths.feed_entity("path").alias("entity"),
        "body",
    ).where(F.col("entity").isNotNull())
    records = matching.select(
        "source_file", "entity", F.posexplode(feed_records(F.col("body"))).alias("pos", "record")
    ).where(F.col("pos") > 0)
    fields = record_fields(F.col("record"))
    return records.select(
        "source_file",
        "entity",
        (F.col("pos") - 1).cast("int").alias("file_row"),
        F.size(fields).cast("int").alias("n_fields"),
        fields.alias("fields"),
    )


def _reasons(flags: list[tuple[str, Column]]) -> Column:
    ordered = sorted(flags, key=lambda f: f[0])
    return F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in ordered]))


def _typed(records: DataFrame, entity: str) -> tuple[DataFrame, Column]:
    """Records of one entity with positional columns bound, plus reasons."""
    cols = FEED_COLUMNS[entity]
    rows = records.where(F.col("entity") == entity).select(
        "source_file",
        "file_row",
        "n_fields",
        *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(cols)],
    )
    return rows, F.col("n_fields") == len(cols)


def _release_text(c: Column) -> Column:
    """Feed release dates may carry a ' 00:00:00' time suffix."""
    return F.regexp_replace(c, r" 00:00:00\z", "")


def judge_songs(records: DataFrame) -> DataFrame:
    rows, fits = _typed(records, "song")
    flags = [
        ("null_key", F.col("song_id").isNull()),
        (
            "too_long",
            too_long("song_id", ID_LENGTH)
            | too_long("album_id", ID_LENGTH)
            | too_long("artist_id", ID_LENGTH)
            | too_long("song_name", TEXT_LENGTH)
            | too_long("url", TEXT_LENGTH),
        ),
        (
            "bad_number",
            (F.col("duration_ms").isNotNull() & parse_whole_number("duration_ms").isNull())
            | (F.col("popularity").isNotNull() & parse_whole_number("popularity").isNull()),
        ),
        (
            "bad_timestamp",
            F.col("song_added").isNotNull() & parse_feed_timestamp("song_added").isNull(),
        ),
    ]
    reasons = F.when(fits, _reasons(flags)).otherwise(F.array(F.lit("wrong_field_count")))
    return rows.select(
        "source_file",
        "file_row",
        reasons.alias("reasons"),
        "song_id",
        "song_name",
        parse_whole_number("duration_ms").alias("duration_ms"),
        "url",
        parse_whole_number("popularity").alias("popularity"),
        parse_feed_timestamp("song_added").alias("song_added"),
        "album_id",
        "artist_id",
    )


def judge_albums(records: DataFrame) -> DataFrame:
    rows, fits = _typed(records, "album")
    release = _release_text(F.col("release_date"))
    flags = [
        ("null_key", F.col("album_id").isNull()),
        (
            "too_long",
            too_long("album_id", ID_LENGTH) | too_long("name", TEXT_LENGTH) | too_long("url", TEXT_LENGTH),
        ),
        ("bad_number", F.col("total_tracks").isNotNull() & parse_whole_number("total_tracks").isNull()),
        ("bad_date", release.isNotNull() & ~F.coalesce(release_date_valid(release), F.lit(False))),
    ]
    reasons = F.when(fits, _reasons(flags)).otherwise(F.array(F.lit("wrong_field_count")))
    return rows.select(
        "source_file",
        "file_row",
        reasons.alias("reasons"),
        "album_id",
        "name",
        parse_release_date(release).alias("release_date"),
        parse_whole_number("total_tracks").alias("total_tracks"),
        "url",
    )


def judge_artists(records: DataFrame) -> DataFrame:
    rows, fits = _typed(records, "artist")
    flags = [
        ("null_key", F.col("artist_id").isNull()),
        (
            "too_long",
            too_long("artist_id", ID_LENGTH)
            | too_long("artist_name", TEXT_LENGTH)
            | too_long("external_url", TEXT_LENGTH),
        ),
    ]
    reasons = F.when(fits, _reasons(flags)).otherwise(F.array(F.lit("wrong_field_count")))
    return rows.select("source_file", "file_row", reasons.alias("reasons"), *ARTIST_COLUMNS)


JUDGES = {"song": judge_songs, "album": judge_albums, "artist": judge_artists}


def accepted_rows(judged: DataFrame, entity: str) -> DataFrame:
    """Records that fit the staging table, typed, with file lineage."""
    return judged.where(F.size("reasons") == 0).select(
        "source_file", "file_row", *FEED_COLUMNS[entity]
    )


def load_rows(records: DataFrame, entity: str) -> DataFrame:
    return accepted_rows(JUDGES[entity](records), entity)


def reject_feed_rows(records: DataFrame) -> DataFrame:
    """Every record a staging load refuses, with all of its reasons."""
    parts = [
        JUDGES[e](records)
        .where(F.size("reasons") > 0)
        .select("source_file", "file_row", F.lit(e).alias("entity"), "reasons")
        for e in ("song", "album", "artist")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Writer and reader options of the feed dialect for Spark's CSV source:
# quote with '"', escape a quote by doubling it, keep edge spaces, and
# write empty strings as "" so they are not confused with missing fields.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "encoding": "UTF-8",
}


def write_feed(rows: DataFrame, folder: str, entity: str, stamp: str) -> str:
    """Write rows as one stamped feed of ``entity`` below ``folder``: a
    directory named like the feed file, holding CSV part files with a
    header each. Returns the feed's path.

    The feed is written aside and takes its name once it is complete, so a
    run that stops midway leaves no half-written feed in the way of the next.
    """
    root = folder.rstrip("/")
    target = f"{root}/{paths.FEED_FOLDERS[entity]}{stamp}.csv"
    attempt = f"{root}/feed_attempts/{uuid.uuid4().hex}"
    rows.select(*FEED_COLUMNS[entity]).write.options(**CSV_WRITE_OPTIONS).csv(attempt)
    spark = rows.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(attempt).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path(target).getParent())
    if files.exists(path(target)) or not files.rename(path(attempt), path(target)):
        raise FileExistsError(target)
    return target


def read_song_feeds(spark, folder: str) -> DataFrame:
    """Read every correctly named song feed below ``folder`` with the typed
    song schema (never inferred), keeping the feed path as lineage."""
    from encore.schemas import SONG_TYPES

    df = (
        spark.read.schema(SONG_TYPES)
        .options(**CSV_READ_OPTIONS)
        .option("recursiveFileLookup", "true")
        .csv(f"{folder.rstrip('/')}/transformed_data/songs_data")
    )
    source = F.col("_metadata.file_path")
    stamped = r"/song_transformed_\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2}\.csv/"
    return df.where(source.rlike(stamped)).withColumn("source_file", source)


def csv_roundtrip(staged_songs: DataFrame, folder: str, stamp: str) -> DataFrame:
    """Write staged song rows as a song feed and read them back typed."""
    write_feed(staged_songs, folder, "song", stamp)
    return read_song_feeds(staged_songs.sparkSession, folder).select(*SONG_COLUMNS)


def feed_file_rows(spark, folder: str) -> DataFrame:
    """Feed files below ``<folder>/transformed_data`` as ``path, written_at,
    body`` rows, the shape a staging load reads.

    A plain feed file becomes one row named by its path relative to
    ``folder``. A feed written by Spark is a directory named like the feed
    file holding part files that each start with the header; each part
    becomes one row, named after its feed directory when the feed has a
    single part and after the part file otherwise (so record positions stay
    unique per file). Every file is listed, whatever its name, so the
    pattern check decides what is loaded.
    """
    text = (
        spark.read.option("recursiveFileLookup", "true")
        .options(**LOCAL_NAME_OPTIONS)
        .text(f"{folder.rstrip('/')}/transformed_data", wholetext=True)
    )
    full = F.col("_metadata.file_path")
    relative = F.regexp_extract(full, r"(transformed_data/.*)$", 1)
    feed_dir = F.regexp_extract(full, r"(transformed_data/[^/]+/[^/]+\.csv)/part-[^/]+$", 1)
    rows = text.select(
        relative.alias("file"),
        feed_dir.alias("feed"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("body"),
    )
    # Only names are counted, and only of feeds written in parts; plain files
    # stay where they were read.
    plain = rows.where(F.col("feed") == "").select(F.col("file").alias("path"), "written_at", "body")
    parts = rows.where(F.col("feed") != "").groupBy("feed").agg(F.count(F.lit(1)).alias("parts"))
    named = rows.join(parts, "feed").select(
        F.when(F.col("parts") == 1, F.col("feed")).otherwise(F.col("file")).alias("path"), "written_at", "body"
    )
    return plain.unionByName(named)


def stream_feed_files(spark, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Plain feed files landing below ``<folder>/transformed_data`` as a
    stream of ``path, written_at, body`` rows (path relative to ``folder``)."""
    reader = spark.readStream.options(recursiveFileLookup="true", **LOCAL_NAME_OPTIONS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    text = reader.text(f"{folder.rstrip('/')}/transformed_data", wholetext=True)
    return text.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"(transformed_data/.*)$", 1).alias("path"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("body"),
    )
