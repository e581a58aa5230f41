"""Raw playlist snapshots: notifications of landed files, parsed documents.

A notification row is ``(path, landed_at, body)``: the store path of a raw
file, when it landed, and the file's text. Bodies are parsed with the fixed
nested schema :data:`encore.schemas.RAW` (never inferred), so the JSON reader
builds only the fields later steps use and skips the rest of each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.functions import paths, text
from encore.schemas import CORRUPT_FIELD, RAW


def _complete_object(body: Column, doc: Column) -> Column:
    """True when the body is one complete JSON object and nothing else.

    The reader stops at the end of the first object, so the body is also
    counted as the content of an array: text after the object makes that
    array malformed or longer than one.

    The reader marks a body it cannot bind to the schema in the corrupt
    record field. That happens for cut-short text and non-objects, but also
    for a complete object whose fields have unexpected types; only those rare
    marked bodies are re-checked with a schema-free parse.
    """
    variant = F.try_parse_json(body)
    is_object = F.schema_of_variant(variant).startswith("OBJECT")
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))
    return (
        F.when(body.isNull() | doc.isNull() | ~alone, F.lit(False))
        .when(doc[CORRUPT_FIELD].isNull(), F.lit(True))
        .otherwise(F.coalesce(is_object, F.lit(False)))
    )


def parse_notifications(notifications: DataFrame, schema: StructType = RAW) -> DataFrame:
    """One row per notification, with path lineage and the parsed document.

    Columns: ``path, landed_at, playlist_id, captured_at, is_snapshot,
    parsed, items, total, item_count``. ``items`` is null when the body does
    not parse or has no ``items`` array; ``item_count`` is its length. A
    smaller ``schema`` than RAW builds only the fields a report reads.
    """
    doc = F.from_json(
        F.col("body"),
        schema,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, "allowSingleQuotes": "false"},
    )
    parsed = notifications.select(
        "path",
        "landed_at",
        F.col("body"),
        doc.alias("_doc"),
    )
    is_snapshot = paths.is_snapshot_path("path")
    ok = _complete_object(F.col("body"), F.col("_doc"))
    items = F.when(ok, F.col("_doc.items"))
    return parsed.select(
        "path",
        "landed_at",
        F.when(is_snapshot, paths.snapshot_playlist_id("path")).alias("playlist_id"),
        F.when(is_snapshot, paths.snapshot_captured_at("path")).alias("captured_at"),
        is_snapshot.alias("is_snapshot"),
        ok.alias("parsed"),
        items.alias("items"),
        F.when(ok, F.col("_doc.total")).alias("total"),
        F.when(items.isNotNull(), F.size(items)).cast("int").alias("item_count"),
    )


def snapshot_documents(notifications: DataFrame, schema: StructType = RAW) -> DataFrame:
    """Distinct snapshot files (exact inbox path shape), one row per path.

    Repeated notifications of one path are copies of the same file, so one
    of them is kept. Validity of the body is reported, not required:
    ``parsed`` and ``items`` tell whether the document is usable.
    """
    docs = parse_notifications(notifications.where(paths.is_snapshot_path("path")), schema)
    return docs.drop("landed_at").dropDuplicates(["path"])


def valid_snapshots(notifications: DataFrame, schema: StructType = RAW) -> DataFrame:
    """Snapshots whose body parses with an ``items`` array, one row per path.

    These are the snapshots the history reports work on: a playlist's
    contents at its capture time. Empty snapshots (``items: []``) are kept.
    """
    return snapshot_documents(notifications, schema).where(F.col("items").isNotNull())


def raw_json_scan(notifications: DataFrame) -> DataFrame:
    """Per snapshot file: whether the body parsed, its item count and total.

    Columns: ``path, playlist_id, captured_at, parsed, item_count, total``.
    Only per-file facts travel through the de-duplicating shuffle, not the
    documents themselves.
    """
    docs = parse_notifications(notifications.where(paths.is_snapshot_path("path")))
    return docs.groupBy("path").agg(
        F.first("playlist_id").alias("playlist_id"),
        F.first("captured_at").alias("captured_at"),
        F.bool_or("parsed").alias("parsed"),
        F.max("item_count").alias("item_count"),
        F.max("total").alias("total"),
    )


def snapshot_stamp_from_path(notifications: DataFrame) -> DataFrame:
    """Capture time and playlist recovered from every distinct path.

    Columns: ``path, playlist_id, captured_at, is_snapshot``. Names with
    colons are handled as text, so no file system ever resolves them.
    """
    distinct_paths = notifications.select("path").distinct()
    playlist = paths.snapshot_playlist_id("path")
    captured = paths.snapshot_captured_at("path")
    named = paths.snapshot_file_name("path").rlike(
        r"^snapshot_data_\d{4}-\d{2}-\d{2}_\d{2}:\d{2}:\d{2}\.json\z"
    )
    return distinct_paths.select(
        "path",
        playlist.alias("playlist_id"),
        captured.alias("captured_at"),
        (named & playlist.isNotNull() & captured.isNotNull()).alias("is_snapshot"),
    )


def duplicate_notifications(notifications: DataFrame) -> DataFrame:
    """Paths notified more than once, with first and last landing and
    whether all notified bodies are identical.

    One aggregation per path, partial in every task, so even a path
    notified a great many times is reduced before the shuffle. Bodies are
    compared by their SHA-256 digests (equal digests mean equal text; a
    missing body only matches another missing body).
    """
    digest = F.sha2("body", 256)
    per_path = notifications.groupBy("path").agg(
        F.count(F.lit(1)).alias("notifications"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.min(digest).alias("_low"),
        F.max(digest).alias("_high"),
        F.count("body").alias("_bodies"),
    )
    present = F.col("_bodies") == F.col("notifications")
    same = F.when(F.col("_bodies") == 0, F.lit(True)).otherwise(
        present & (F.col("_low") == F.col("_high"))
    )
    return per_path.where(F.col("notifications") >= 2).select(
        "path", "notifications", "first_landed", "last_landed", same.alias("same_body")
    )


def release_date_texts(notifications: DataFrame) -> DataFrame:
    """Every distinct album release date text with its parsed date and
    whether its shape is valid."""
    docs = snapshot_documents(notifications).where(F.col("items").isNotNull())
    texts = docs.select(F.explode("items.track.album.release_date").alias("release_text"))
    texts = texts.where(F.col("release_text").isNotNull()).distinct()
    return texts.select(
        "release_text",
        text.parse_release_date("release_text").alias("release_date"),
        F.coalesce(text.release_date_valid("release_text"), F.lit(False)).alias("valid"),
    )


def added_at_texts(notifications: DataFrame) -> DataFrame:
    """Every distinct entry ``added_at`` text with its UTC time and whether
    it is a valid ISO-8601 instant."""
    docs = snapshot_documents(notifications).where(F.col("items").isNotNull())
    texts = docs.select(F.explode("items.added_at").alias("added_text"))
    texts = texts.where(F.col("added_text").isNotNull()).distinct()
    parsed = text.parse_iso_instant("added_text")
    return texts.select("added_text", parsed.alias("added_utc"), parsed.isNotNull().alias("valid"))


# Reader options for raw file names with colons: the checksum layer of
# Hadoop's default local file system rejects such names, its raw local file
# system reads them. Other file systems ignore these options.
LOCAL_NAME_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _inbox_rows(df: DataFrame, inbox: str) -> DataFrame:
    relative = F.regexp_extract(F.col("_metadata.file_path"), f"({inbox.rstrip('/')}/.*)$", 1)
    return df.select(
        relative.alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def read_inbox(spark, store_root: str, inbox: str = paths.INBOX_PREFIX) -> DataFrame:
    """Raw files below ``<store_root>/<inbox>`` as notification rows.

    ``path`` is the file's path relative to the store root (the inbox
    layout the jobs expect), ``landed_at`` its modification time and
    ``body`` its whole text, one row per file, read without inferring
    anything; every file is listed, whatever its name, so the quarantine
    sees stray files too.
    """
    folder = f"{store_root.rstrip('/')}/{inbox.rstrip('/')}"
    df = spark.read.options(recursiveFileLookup="true", **LOCAL_NAME_OPTIONS).text(folder, wholetext=True)
    return _inbox_rows(df, inbox)


def stream_inbox(spark, store_root: str, inbox: str = paths.INBOX_PREFIX, files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as :func:`read_inbox`, as a stream of newly landed files."""
    folder = f"{store_root.rstrip('/')}/{inbox.rstrip('/')}"
    reader = spark.readStream.options(recursiveFileLookup="true", **LOCAL_NAME_OPTIONS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return _inbox_rows(reader.text(folder, wholetext=True), inbox)
