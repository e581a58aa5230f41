"""Row accounts of the job that brings raw snapshots into the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.paths import is_snapshot_path, snapshot_captured_at
from encore.functions.time import utc_date
from encore.operators.merge import first_per_key
from encore.plans.star import FACT_KEYS
from encore.plans.warehouse import TableStore, Warehouse
from encore.sources.snapshots import raw_json_scan


def daily_account(spark: SparkSession, notifications: DataFrame, root: str) -> DataFrame:
    """Per UTC day of capture, what became of the snapshots that
    :func:`encore.plans.ingest.refresh_star_from_raw` took in below ``root``.

    Each number comes from where its stage keeps its rows: ``files`` and ``items``
    from the landed documents, ``rejected_files`` and ``rejected_items`` from the
    quarantine, ``accepted_items`` from staging and ``new_facts`` from the fact.
    Nothing is derived from another number, so a stage that loses rows shows as
    ``items`` that are neither accepted nor rejected.
    """
    store = TableStore(spark, root)
    day = utc_date("captured_at").alias("day")
    landed = raw_json_scan(notifications).select(day, F.coalesce("item_count", F.lit(0)).alias("items"))
    files = landed.groupBy("day").agg(F.count(F.lit(1)).alias("files"), F.sum("items").alias("items"))
    quarantine = store.parts("quarantine").where(is_snapshot_path("path"))
    rejected = (
        quarantine.withColumn("captured_at", snapshot_captured_at("path"))
        .groupBy(day)
        .agg(
            F.count(F.when(F.col("item_pos").isNull(), 1)).alias("rejected_files"),
            F.count("item_pos").alias("rejected_items"),
        )
    )
    staged = store.parts("staged_entries")
    accepted = staged.groupBy(day).agg(F.count(F.lit(1)).alias("accepted_items"))
    first = first_per_key(staged, FACT_KEYS, ["captured_at"], F.struct("captured_at", "path", "item_pos"))
    facts = Warehouse(spark, f"{root}/star").star().fact_songs.select(*FACT_KEYS)
    new = facts.join(first, FACT_KEYS).groupBy(day).agg(F.count(F.lit(1)).alias("new_facts"))
    joined = files.join(rejected, "day", "left").join(accepted, "day", "left").join(new, "day", "left")
    names = ["files", "rejected_files", "items", "rejected_items", "accepted_items", "new_facts"]
    return joined.select("day", *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names))
