"""Analytical reports over the star schema.

Reports that group the fact by an artist or album attribute first reduce
the fact to one row per dimension key (a partial aggregation in every task)
and join that small result to the dimension. A prolific artist therefore
never funnels its fact rows through one join task: the skewed key is
collapsed before any exchange, and the grouping by name afterwards works on
one row per dimension id.

Sort orders follow the warehouse convention: null measures sort as the
highest value, ties break on the other output columns ascending with nulls
last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.plans.star import Star


def _per_artist(fact: DataFrame) -> DataFrame:
    return fact.groupBy("artist_id").agg(
        F.count("song_id").alias("fact_rows"),
        F.sum("popularity").alias("popularity_sum"),
    )


def top_songs_by_popularity(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` fact rows with the highest popularity, with the song's
    current name. A song with two fact rows can appear twice."""
    joined = star.fact_songs.select("song_id", "popularity").join(
        star.dim_songs.select("song_id", "song_name"), "song_id"
    )
    return (
        joined.orderBy(F.desc_nulls_first("popularity"), F.asc_nulls_last("song_name"))
        .limit(k)
        .select("song_name", "popularity")
    )


def average_song_duration(star: Star) -> DataFrame:
    """Mean of the fact's frozen durations; one row, null on an empty fact."""
    return star.fact_songs.agg(F.avg("duration_ms").cast("double").alias("average_duration_ms"))


def _artist_song_counts(star: Star) -> DataFrame:
    counts = _per_artist(star.fact_songs).select("artist_id", "fact_rows")
    return star.dim_artists.select("artist_id", "artist_name").join(counts, "artist_id", "left").select(
        "artist_id",
        "artist_name",
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("total_songs"),
    )


def songs_per_artist(star: Star) -> DataFrame:
    """Fact songs per artist name, artists without songs counted as 0.

    Namesake artists are pooled under their shared name; facts whose artist
    has no dimension row are not counted."""
    return (
        _artist_song_counts(star)
        .groupBy("artist_name")
        .agg(F.sum("total_songs").cast("bigint").alias("total_songs"))
        .orderBy(F.desc("total_songs"), F.asc_nulls_last("artist_name"))
    )


def songs_per_artist_id(star: Star) -> DataFrame:
    """Fact songs per artist id, namesakes kept apart, zeros included."""
    return _artist_song_counts(star).orderBy(F.desc("total_songs"), F.asc("artist_id"))


def album_popularity_distribution(star: Star) -> DataFrame:
    """Every fact row's popularity with its album's current name, highest
    first. A listing, not a histogram."""
    joined = star.fact_songs.select("album_id", "popularity").join(
        star.dim_albums.select("album_id", "name"), "album_id"
    )
    return joined.select("name", "popularity").orderBy(
        F.desc_nulls_first("popularity"), F.asc_nulls_last("name")
    )


def most_popular_artists(star: Star) -> DataFrame:
    """Total fact popularity per artist name, highest first."""
    per_id = _per_artist(star.fact_songs).select("artist_id", "popularity_sum")
    joined = star.dim_artists.select("artist_id", "artist_name").join(per_id, "artist_id")
    return (
        joined.groupBy("artist_name")
        .agg(F.sum("popularity_sum").cast("bigint").alias("total_popularity"))
        .orderBy(F.desc_nulls_first("total_popularity"), F.asc_nulls_last("artist_name"))
    )


def _per_album_popularity(star: Star) -> DataFrame:
    per_album = star.fact_songs.groupBy("album_id").agg(
        F.sum("popularity").alias("popularity_sum"),
        F.count("popularity").alias("popularity_n"),
    )
    return per_album.join(star.dim_albums.select("album_id", "release_date"), "album_id")


def popularity_by_release_year(star: Star) -> DataFrame:
    """Mean fact popularity per album release year, each fact row counted
    once; null dates form one group with a null year."""
    joined = _per_album_popularity(star)
    return (
        joined.groupBy(F.year("release_date").alias("release_year"))
        .agg(
            (F.sum("popularity_sum") / F.sum("popularity_n")).cast("double").alias(
                "average_popularity"
            )
        )
        .orderBy(F.asc_nulls_last("release_year"))
    )


def _fact_with_song_duration(star: Star) -> DataFrame:
    """Fact rows joined to the song dimension's current duration."""
    return star.fact_songs.select("song_id", "album_id", "artist_id").join(
        star.dim_songs.select("song_id", F.col("duration_ms").alias("song_duration_ms")), "song_id"
    )


def artists_by_total_duration(star: Star) -> DataFrame:
    """Total current song duration per artist name over fact rows."""
    per_id = _fact_with_song_duration(star).groupBy("artist_id").agg(
        F.sum("song_duration_ms").alias("duration_sum")
    )
    joined = star.dim_artists.select("artist_id", "artist_name").join(per_id, "artist_id")
    return (
        joined.groupBy("artist_name")
        .agg(F.sum("duration_sum").cast("bigint").alias("total_duration_ms"))
        .orderBy(F.desc_nulls_first("total_duration_ms"), F.asc_nulls_last("artist_name"))
    )


def songs_added_over_time(star: Star) -> DataFrame:
    """Fact rows per calendar month of ``song_added`` (UTC, zone-less)."""
    month = F.trunc(F.to_date("song_added"), "MM").cast("timestamp_ntz")
    return (
        star.fact_songs.groupBy(month.alias("month_added"))
        .agg(F.count(F.lit(1)).alias("songs_added"))
        .orderBy(F.asc_nulls_last("month_added"))
    )


def _per_album_duration(star: Star) -> DataFrame:
    return _fact_with_song_duration(star).groupBy("album_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("song_id").alias("distinct_songs"),
        F.sum("song_duration_ms").alias("duration_sum"),
    )


def longest_album(star: Star) -> DataFrame:
    """The album name with the largest total current duration over its
    playlisted fact songs; namesake albums are pooled."""
    joined = star.dim_albums.select("album_id", F.col("name").alias("album_name")).join(
        _per_album_duration(star), "album_id"
    )
    return (
        joined.groupBy("album_name")
        .agg(F.sum("duration_sum").cast("bigint").alias("total_duration_ms"))
        .orderBy(F.desc_nulls_first("total_duration_ms"), F.asc_nulls_last("album_name"))
        .limit(1)
    )


def albums_by_total_duration(star: Star) -> DataFrame:
    """Per album id in the fact: name, fact rows, distinct songs and total
    current duration, longest first."""
    joined = star.dim_albums.select("album_id", F.col("name").alias("album_name")).join(
        _per_album_duration(star), "album_id"
    )
    return joined.select(
        "album_id",
        "album_name",
        F.col("fact_rows").cast("bigint").alias("fact_rows"),
        F.col("distinct_songs").cast("bigint").alias("distinct_songs"),
        F.col("duration_sum").cast("bigint").alias("total_duration_ms"),
    ).orderBy(F.desc_nulls_first("total_duration_ms"), F.asc("album_id"))


def album_completeness(star: Star) -> DataFrame:
    """Per album: playlisted distinct songs against its declared track
    count."""
    playlisted = star.fact_songs.groupBy("album_id").agg(
        F.countDistinct("song_id").alias("playlisted_songs")
    )
    joined = star.dim_albums.select("album_id", "total_tracks").join(playlisted, "album_id", "left")
    songs = F.coalesce("playlisted_songs", F.lit(0)).cast("bigint")
    return joined.select(
        "album_id",
        "total_tracks",
        songs.alias("playlisted_songs"),
        F.when(F.col("total_tracks") > 0, songs / F.col("total_tracks"))
        .cast("double")
        .alias("completeness"),
    )


def album_release_year_histogram(star: Star) -> DataFrame:
    """Albums of the album dimension per release year."""
    return (
        star.dim_albums.groupBy(F.year("release_date").alias("release_year"))
        .agg(F.count(F.lit(1)).alias("albums"))
        .orderBy(F.asc_nulls_last("release_year"))
    )


def featured_only_artists(star: Star) -> DataFrame:
    """Dimension artists with no fact rows: credited on tracks, but never an
    album's first artist."""
    return star.dim_artists.select("artist_id", "artist_name").join(
        star.fact_songs.select("artist_id").distinct(), "artist_id", "left_anti"
    )


def compilation_fact_orphans(star: Star) -> DataFrame:
    """Album artists referenced by fact rows but absent from the artist
    dimension, with their fact, album and song counts."""
    per_artist = star.fact_songs.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("album_id").alias("albums"),
        F.countDistinct("song_id").alias("songs"),
    )
    return per_artist.join(star.dim_artists.select("artist_id"), "artist_id", "left_anti")


def namesake_artists(star: Star) -> DataFrame:
    """Artist names held by two or more artist ids, with the sorted ids.

    Names are counted first and only shared names collect their ids."""
    named = star.dim_artists.where(F.col("artist_name").isNotNull()).select(
        "artist_name", "artist_id"
    )
    shared = (
        named.groupBy("artist_name")
        .agg(F.count(F.lit(1)).alias("ids"))
        .where(F.col("ids") >= 2)
    )
    return (
        named.join(shared, "artist_name", "left_semi")
        .groupBy("artist_name")
        .agg(
            F.count(F.lit(1)).alias("ids"),
            F.sort_array(F.collect_list("artist_id")).alias("artist_ids"),
        )
    )


def approx_popularity_quantiles_by_year(star: Star, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of fact popularity per album
    release year, from mergeable quantile sketches (rank error about
    ``1 / accuracy`` of the group size)."""
    joined = star.fact_songs.where(F.col("popularity").isNotNull()).select(
        "album_id", "popularity"
    ).join(star.dim_albums.select("album_id", "release_date"), "album_id")
    quantiles = F.percentile_approx("popularity", [0.5, 0.9], accuracy)
    return (
        joined.groupBy(F.year("release_date").alias("release_year"))
        .agg(F.count(F.lit(1)).alias("rows"), quantiles.alias("_q"))
        .select(
            "release_year",
            "rows",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )
