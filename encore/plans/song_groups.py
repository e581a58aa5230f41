"""Song ids that are releases of the same song: single, album, compilation."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from encore.operators.graph import connected_components
from encore.operators.normalize import judge
from encore.session import ensure_checkpoint_dir


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Lower case, composed accents (NFC), no white space at either end."""
    return names.str.lower().str.normalize("NFC").str.strip()


def song_releases(notifications: DataFrame) -> DataFrame:
    """``song_id, group_id, releases`` of every song in accepted entries.

    Songs that share an artist and a name belong together, directly or through
    others; ``group_id`` is the smallest song id among them and ``releases`` their
    number. A song's name is the one captured last, its artists are all it was
    ever credited to. Songs without a name or an artist stand alone.

    Songs are linked to the first of their artist and name, never to each other,
    so a name that one artist used a thousand times gives a thousand links.
    """
    ensure_checkpoint_dir(notifications.sparkSession)
    track = F.col("item.track")
    entries = judge(notifications).accepted.select(
        track["id"].alias("song_id"),
        track["name"].alias("name"),
        track["artists"]["id"].alias("artist_ids"),
        F.struct("captured_at", "path", "item_pos").alias("place"),
    ).checkpoint()
    last_name = F.max_by(F.struct("name"), "place")["name"]
    songs = entries.groupBy("song_id").agg(last_name.alias("name")).select("song_id", plain_name("name").alias("name"))
    credits = entries.select("song_id", F.explode("artist_ids").alias("artist_id")).dropna().distinct()
    named = credits.join(songs.where("name <> ''"), "song_id").checkpoint()
    firsts = named.groupBy("artist_id", "name").agg(F.min("song_id").alias("dst"), F.count(F.lit(1)).alias("songs"))
    links = named.join(firsts.where("songs > 1"), ["artist_id", "name"]).select(F.col("song_id").alias("src"), "dst")
    groups = connected_components(songs.select(F.col("song_id").alias("id")), links.where("src <> dst"))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("releases"))
    return groups.join(sizes, "component").select(
        F.col("id").alias("song_id"), F.col("component").alias("group_id"), "releases"
    )
