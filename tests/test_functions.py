"""Column functions and small operators on rows built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.functions import paths, text
from encore.functions.time import utc_date, utc_hour, utc_month, utc_week
from encore.operators.graph import connected_components
from encore.operators.sequence import sequence_within
from encore.operators.skew import join_evenly
from encore.sources import feeds


def test_release_dates(spark):
    cases = [
        ("1999", dt.date(1999, 1, 1), True),
        ("1999-07", dt.date(1999, 7, 1), True),
        ("2000-02-29", dt.date(2000, 2, 29), True),
        ("0000", None, True),
        ("0000-00-00", None, True),
        ("1999-13", None, False),
        ("1999-02-29", None, False),
        ("1999-07-04 junk", None, False),
        (" 1999", None, False),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t STRING")
    got = {
        r["t"]: (r["d"], r["v"])
        for r in df.select(
            "t", text.parse_release_date("t").alias("d"), text.release_date_valid("t").alias("v")
        ).collect()
    }
    assert got == {t: (d, v) for t, d, v in cases}


def test_iso_instants_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [("2020-03-01T01:00:00+02:00",), ("1970-01-01T00:00:00Z",), ("2024-02-30T00:00:00Z",), ("2024-01-01 00:00:00Z",)],
            "t STRING",
        )
        got = [r[0] for r in df.select(text.parse_iso_instant("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2020, 2, 29, 23), dt.datetime(1970, 1, 1), None, None]


def test_feed_numbers_and_times(spark):
    df = spark.createDataFrame(
        [("80", "2024-01-01 10:00:00"), ("80.0", "2024-01-01 10:00:00+00:00"), ("80.5", "2024-01-01 10:00:00.5-05:00"), ("n/a", "x")],
        "n STRING, t STRING",
    )
    got = [tuple(r) for r in df.select(text.parse_whole_number("n"), text.parse_feed_timestamp("t")).collect()]
    assert got == [
        (80, dt.datetime(2024, 1, 1, 10)),
        (80, dt.datetime(2024, 1, 1, 10)),
        (None, dt.datetime(2024, 1, 1, 15, 0, 0, 500000)),
        (None, None),
    ]


def test_snapshot_paths(spark):
    good = "raw_data/to_processed/" + "A" * 22 + "/snapshot_data_2024-01-15_18:00:51.json"
    rows = [(good,), (good + ".tmp",), ("raw_data/to_processed/" + "A" * 21 + "/snapshot_data_2024-01-15_18:00:51.json",),
            ("raw_data/to_processed/" + "A" * 22 + "/snapshot_data_2024-02-30_18:00:51.json",), ("notes_1.txt",)]
    df = spark.createDataFrame(rows, "path STRING")
    got = [
        (r[0], r[1]) for r in df.select(paths.is_snapshot_path("path"), paths.snapshot_captured_at("path").isNotNull()).collect()
    ]
    assert got == [(True, True), (False, True), (False, True), (False, False), (False, False)]


def test_feed_paths(spark):
    rows = [
        ("transformed_data/songs_data/song_transformed_2024-01-01_03-22-08.csv", "song"),
        ("transformed_data/album_data/album_transformed_2024-01-01_03-22-08.csv", "album"),
        ("transformed_data/artist_data/artist_transformed_2024-01-01_03-22-08.csv", "artist"),
        ("transformed_data/songs_data/song_transformed_latest_2024-01-01_03-22-08.csv", None),
        ("transformed_data/songs_data/song_transformed_2024-01-01_03-22-08.csv.tmp", None),
        ("transformed_data/songs_data/Song_transformed_2024-01-01_03-22-08.csv", None),
        ("transformed_data/songs_data/song_transformed_2024-13-01_03-22-08.csv", None),
    ]
    df = spark.createDataFrame([(p,) for p, _ in rows], "path STRING")
    assert [r[0] for r in df.select(paths.feed_entity("path")).collect()] == [e for _, e in rows]


def test_csv_records_and_fields(spark):
    # Made-up feed text with the dialect's hard cases.
    body = 'a,b,c\r\n1,"x, ""y""\nz",\r\n"",plain, edge \n\n4,5\n'
    df = spark.createDataFrame([(body,)], "body STRING")
    records = df.select(F.posexplode(feeds.feed_records(F.col("body"))).alias("pos", "rec"))
    fields = [r[0] for r in records.where("pos > 0").orderBy("pos").select(feeds.record_fields(F.col("rec"))).collect()]
    assert fields == [["1", 'x, "y"\nz', None], [None, "plain", " edge "], [None], ["4", "5"]]


def test_utc_buckets(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 23, 30, tzinfo=dt.timezone.utc),)], "ts TIMESTAMP")
        r = df.select(utc_date("ts"), utc_month("ts"), utc_week("ts"), F.unix_seconds(utc_hour("ts"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r[0], r[1], r[2]) == (dt.date(2024, 3, 31), dt.date(2024, 3, 1), dt.date(2024, 3, 25))
    assert r[3] == int(dt.datetime(2024, 3, 31, 23, tzinfo=dt.timezone.utc).timestamp())


def test_sequence_within_equals_row_number(spark):
    rows = [("hot", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=37 * i)) for i in range(500)]
    rows += [("cold", dt.datetime(2024, 1, 1) + dt.timedelta(days=3 * i)) for i in range(20)]
    df = spark.createDataFrame(rows, "g STRING, t TIMESTAMP")
    got = sequence_within(df, ["g"], "t", F.to_date("t"))
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("t")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_connected_components(spark):
    chain = [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(30)]
    star = [("h", f"s{i}") for i in range(10)]
    edges = spark.createDataFrame(chain + star + [("x2", "x1")], "src STRING, dst STRING")
    ids = sorted({v for e in chain + star + [("x2", "x1")] for v in e} | {"alone"})
    nodes = spark.createDataFrame([(i,) for i in ids], "id STRING")
    got = {r["id"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert all(got[f"c{i:02d}"] == "c00" for i in range(31))
    assert all(got[f"s{i}"] == "h" for i in range(10)) and got["h"] == "h"
    assert got["x1"] == got["x2"] == "x1"
    assert got["alone"] == "alone"


def test_join_evenly_equals_a_join(spark):
    rows = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, -1, id % 2000) AS key").withColumn(
        "key", F.when(F.col("id") != 5, F.col("key"))
    )
    table = rows.where("key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least"))
    got = join_evenly(rows, table, "key", "n")
    want = rows.join(table.drop("n"), "key")
    assert got.columns == want.columns and got.count() == want.count() == 8999
    assert got.exceptAll(want).isEmpty()
