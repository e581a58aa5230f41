"""What single load batches changed in the star, and how to take one back out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.merge import ORDER, capture_order, latest_per_key, load_order
from encore.plans.releases import Releases
from encore.plans.star import DIMENSIONS, FACT_KEYS, FACT_VALUES, dimension_rows, fact_candidates
from encore.plans.warehouse import TableStore

#: The staging table behind each star table.
SOURCES = {"dim_albums": "albums", "dim_artists": "artists", "dim_songs": "songs", "fact_songs": "songs"}
KEYS = {**{name: keys for name, (keys, _) in DIMENSIONS.items()}, "fact_songs": FACT_KEYS}


def batch_changes(table: str, staged: DataFrame) -> DataFrame:
    """Rows of a star table that each load batch inserted or updated.

    ``batch_id``, ``change`` and the new values of the row. A dimension row
    changes when a batch brings a later capture with other values; a fact row is
    inserted by the first batch that holds its key, and never changes.
    """
    keys = KEYS[table]
    if table == "fact_songs":
        keyed = staged.dropna(subset=keys)
        first = keyed.groupBy(*keys).agg(F.min_by(F.struct("batch_id", *FACT_VALUES), load_order()).alias("row"))
        return first.select("row.batch_id", F.lit("inserted").alias("change"), *keys, *(f"row.{v}" for v in FACT_VALUES))
    values = DIMENSIONS[table][1]
    # One row per id and batch: as many as there are batches at most.
    brought = latest_per_key(staged, [*keys, "batch_id"], values, capture_order())
    so_far = Window.partitionBy(*keys).orderBy("batch_id")
    held = F.max_by(F.struct(*values), ORDER).over(so_far)
    states = brought.select("batch_id", *keys, held.alias("now"), F.row_number().over(so_far).alias("place"))
    before = F.lag("now").over(so_far)
    change = F.when(F.col("place") == 1, "inserted").when(~F.col("now").eqNullSafe(before), "updated")
    return states.withColumn("change", change).where("change is not null").select("batch_id", "change", *keys, "now.*")


def _listed(table: str, rows: DataFrame, *first: str) -> DataFrame:
    """Changes of any table in one shape; keys that it lacks are null."""
    ids = (F.col(k) if k in KEYS[table] else F.lit(None).cast("string").alias(k) for k in FACT_KEYS)
    return rows.select(*first, F.lit(table).alias("table_name"), *ids, "change")


def publish_changes(spark: SparkSession, staged: dict[str, DataFrame], root: str) -> DataFrame:
    """Append the changes of batches not published yet; lists all published ones.

    ``staged`` holds ``songs``, ``albums`` and ``artists``. Each star table has a
    table of changes, which grows by a part numbered by the last batch in it. A
    run that stops leaves some of them behind, and the next one takes each up
    where it ends, so no batch appears in one twice.
    """
    store = TableStore(spark, root)
    last = max((rows.agg(F.max("batch_id")).first()[0] or 0) for rows in staged.values())
    out = None
    for table, source in SOURCES.items():
        name = f"changes_{table}"
        since = store.current_number(name)
        if since is None or since < last:
            rows = batch_changes(table, staged[source])
            store.append(name, rows if since is None else rows.where(F.col("batch_id") > since), last)
        listed = _listed(table, store.parts(name), "batch_id")
        out = listed if out is None else out.unionAll(listed)
    return out


def retract_batch(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Take a load batch out of the published staging and star tables.

    Works on the release that :func:`encore.plans.publishing.publish_tables`
    made below ``root``. Only star rows whose keys the batch mentions are built
    again, from what remains in staging. All seven tables change together, so a
    run that stops changes none and can be repeated. Returns the rows of the old
    star that are ``removed`` or ``changed``; retracting again returns none.
    """
    releases = Releases(spark, root, "tables")
    old = releases.tables()
    new, out = {}, None
    for source in ("albums", "artists", "songs"):
        new[f"staging.{source}"] = old[f"staging.{source}"].where(F.col("batch_id") != batch_id)
    for table, source in SOURCES.items():
        keys, before = KEYS[table], old[f"analytics.{table}"]
        touched = old[f"staging.{source}"].where(F.col("batch_id") == batch_id).select(*keys).distinct()
        left = new[f"staging.{source}"].join(touched, keys, "left_semi")
        again = fact_candidates(left) if table == "fact_songs" else dimension_rows(table, left)
        again = again.select(*before.columns)
        new[f"analytics.{table}"] = before.join(touched, keys, "left_anti").unionByName(again)
        values = F.struct(*(c for c in before.columns if c not in keys))
        pairs = before.join(touched, keys, "left_semi").select(*keys, values.alias("was")).join(
            again.select(*keys, values.alias("now")), keys, "left"
        )
        change = F.when(F.col("now").isNull(), "removed").when(~F.col("now").eqNullSafe(F.col("was")), "changed")
        listed = _listed(table, pairs.withColumn("change", change).where("change is not null"))
        out = listed if out is None else out.unionAll(listed)
    releases.publish(new)
    releases.register()
    return out
