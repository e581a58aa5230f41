"""What the warehouse publishes for others: its tables and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans import reports
from encore.plans.releases import Releases, filled_columns
from encore.plans.star import DIMENSIONS, FACT_COLUMNS, Star, build_star
from encore.schemas import ALBUM_COLUMNS, ARTIST_COLUMNS, SONG_COLUMNS

#: Declared columns of the published tables, in order.
TABLES = {
    "staging.albums": ALBUM_COLUMNS,
    "staging.artists": ARTIST_COLUMNS,
    "staging.songs": SONG_COLUMNS,
    **{f"analytics.{name}": [*keys, *values] for name, (keys, values) in DIMENSIONS.items()},
    "analytics.fact_songs": FACT_COLUMNS,
}

#: Reports by name, with the column that labels a row and the one it measures.
REPORTS = {
    "top_songs_by_popularity": ("song_name", "popularity"),
    "average_song_duration": (None, "average_duration_ms"),
    "songs_per_artist": ("artist_name", "total_songs"),
    "album_popularity_distribution": ("name", "popularity"),
    "most_popular_artists": ("artist_name", "total_popularity"),
    "popularity_by_release_year": ("release_year", "average_popularity"),
    "artists_by_total_duration": ("artist_name", "total_duration_ms"),
    "songs_added_over_time": ("month_added", "songs_added"),
    "longest_album": ("album_name", "total_duration_ms"),
}


def publish_tables(spark: SparkSession, staged: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish the staging tables and the star refreshed from them by name.

    ``staged`` has ``staged_songs``, ``staged_albums`` and ``staged_artists``;
    their lineage columns follow the declared ones. The seven tables are
    released together, then named in the databases ``staging`` and
    ``analytics``. Returns how far each declared column is filled, read back by
    name. Publishing the same rows again leaves files and names as they are.
    """
    star = build_star(*(staged[f"staged_{t}"] for t in ("songs", "albums", "artists")))
    tables = {}
    for name, declared in TABLES.items():
        database, table = name.split(".")
        if database == "staging":
            rows = staged[f"staged_{table}"]
            tables[name] = rows.select(*declared, *(c for c in rows.columns if c not in declared))
        else:
            tables[name] = star.public(table)
    releases = Releases(spark, root, "tables")
    releases.publish(tables)
    return filled_columns({name: spark.table(name) for name in releases.register()}, TABLES)


def publish_reports(spark: SparkSession, star: Star, root: str) -> Releases:
    """Compute every report from one published star and release them together.

    A published star reads fixed files, so what is staged meanwhile changes
    none of the reports, and until all are written readers keep the last ones.
    """
    releases = Releases(spark, root, "reports")
    releases.publish({name: getattr(reports, name)(star) for name in REPORTS})
    return releases


def report_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of released reports in one shape: ``report, label, value``."""
    out = None
    for name, (label, value) in REPORTS.items():
        text = F.lit(None).cast("string") if label is None else F.col(label)
        if label == "month_added":
            text = F.date_format(text, "yyyy-MM")
        rows = tables[name].select(
            F.lit(name).alias("report"), text.cast("string").alias("label"), F.col(value).cast("double").alias("value")
        )
        out = rows if out is None else out.unionAll(rows)
    return out
