"""Forecasts of song popularity over the next four weeks.

Songs rise and fall in waves of a common length. That length is learned from
all songs: for each candidate, every song gets a level and a wave by least
squares, and the length that explains most over all songs wins. Only sums per
song and candidate are shuffled, made from one row per song and day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.paths import source_file_stamp
from encore.operators.merge import capture_order
from encore.session import ensure_checkpoint_dir

WEEKS = range(4, 54)
DAY = 86400
AHEAD = 28
# Added to the squares of a wave's sums: a song with few rows stays near its level.
RIDGE = 1.0


def popularity_forecast(staged_songs: DataFrame) -> DataFrame:
    """Per song: ``song_id, last_popularity, actual, backtest, forecast``.

    ``forecast`` is the expected average popularity over the 28 days after the
    newest capture. The backtest makes the same forecast 28 days earlier, from
    what was known by then, to be held against ``actual``, the average since, and
    ``last_popularity``, the last value known by then. Values that a song has no
    rows for are null. Rows without popularity don't count, nor do repeated loads
    of a file row. A song whose files name no capture time is forecast its average.
    """
    spark = staged_songs.sparkSession
    ensure_checkpoint_dir(spark)
    known = staged_songs.where(F.col("popularity").isNotNull()).select(
        "source_file",
        "file_row",
        "batch_id",
        F.struct("song_id", "popularity", capture_order().alias("place")).alias("row"),
        F.unix_seconds(F.try_to_timestamp(source_file_stamp("source_file"), F.lit("yyyy-MM-dd_HH-mm-ss"))).alias("at"),
    )
    rows = (
        known.groupBy("source_file", "file_row", "at")
        .agg(F.min_by("row", "batch_id").alias("row"))
        .select("row.*", "at")
        .checkpoint()
    )
    newest = rows.agg(F.max("at")).first()[0] or 0
    cut = newest - AHEAD * DAY
    before, after = F.col("at") <= cut, F.col("at") > cut
    songs = rows.groupBy("song_id").agg(
        F.max_by(F.when(before, F.col("popularity")), F.when(before, F.col("place"))).alias("last_popularity"),
        F.avg(F.when(after, F.col("popularity"))).alias("actual"),
        F.avg("popularity").alias("average"),
    )
    backtest = _expected(rows.where(before), cut).withColumnRenamed("expected", "backtest")
    forecast = _expected(rows, newest).withColumnRenamed("expected", "forecast")
    return (
        songs.join(backtest, "song_id", "left")
        .join(forecast, "song_id", "left")
        .select(
            "song_id",
            "last_popularity",
            "actual",
            "backtest",
            _in_range(F.coalesce("forecast", "average")).alias("forecast"),
        )
    )


def _in_range(value: Column) -> Column:
    return F.when(value.isNotNull(), F.least(F.greatest(value, F.lit(0.0)), F.lit(100.0)))


def _expected(rows: DataFrame, now: int) -> DataFrame:
    """``song_id, expected``: the average over the days after ``now``."""
    day = F.floor((F.col("at") - now) / DAY)
    daily = (
        rows.where(F.col("at").isNotNull())
        .groupBy("song_id", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("popularity").alias("y"))
        .checkpoint()
    )
    # Only a wave that has come round twice can be told from a trend.
    span = -(daily.agg(F.min("day")).first()[0] or 0)
    weeks = [w for w in WEEKS if 14 * w <= span]
    if not weeks:
        return daily.groupBy("song_id").agg(_in_range(F.sum("y") / F.sum("n")).alias("expected"))
    explained = F.sum(F.col("b") * F.col("cy") + F.col("d") * F.col("sy"))
    best = _waves(daily, weeks).groupBy("weeks").agg(explained.alias("explained"))
    length = best.orderBy(F.desc("explained"), "weeks").first()["weeks"]
    turn = 2 * math.pi * AHEAD / (7 * length)
    ahead = F.col("b") * (math.sin(turn) / turn) + F.col("d") * ((1 - math.cos(turn)) / turn)
    return _waves(daily, [length]).select("song_id", _in_range(F.col("level") + ahead).alias("expected"))


def _waves(daily: DataFrame, weeks: list[int]) -> DataFrame:
    """Per song and wave length: the level, the cosine part ``b`` and the sine
    part ``d`` of its popularity, and their sums with it (``cy``, ``sy``)."""
    at = daily.select("*", F.explode(F.array(*map(F.lit, weeks))).alias("weeks"))
    angle = 2 * math.pi * F.col("day") / (7 * F.col("weeks"))
    sums = (
        at.select("song_id", "weeks", "n", "y", F.cos(angle).alias("c"), F.sin(angle).alias("s"))
        .groupBy("song_id", "weeks")
        .agg(
            F.sum("n").alias("n"),
            F.sum("y").alias("y"),
            *[F.sum(F.expr(product)).alias(name) for name, product in {
                "c": "n * c", "s": "n * s", "cc": "n * c * c", "ss": "n * s * s", "cs": "n * c * s",
                "yc": "y * c", "ys": "y * s",
            }.items()],
        )
    )
    centred = sums.select(
        "song_id", "weeks", "n", "y", "c", "s",
        (F.expr("cc - c * c / n") + RIDGE).alias("cc"),
        (F.expr("ss - s * s / n") + RIDGE).alias("ss"),
        F.expr("cs - c * s / n").alias("cs"),
        F.expr("yc - y * c / n").alias("cy"),
        F.expr("ys - y * s / n").alias("sy"),
    )
    solved = centred.withColumns({
        "b": F.expr("(ss * cy - cs * sy) / (cc * ss - cs * cs)"),
        "d": F.expr("(cc * sy - cs * cy) / (cc * ss - cs * cs)"),
    })
    return solved.select("song_id", "weeks", "b", "d", "cy", "sy", F.expr("(y - b * c - d * s) / n").alias("level"))
