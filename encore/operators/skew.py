"""Joins on keys of which a few hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_evenly(rows: DataFrame, table: DataFrame, key: str, count: str, heavy: int = 1000) -> DataFrame:
    """``rows`` joined to ``table`` (one row per ``key``) where some keys hold
    a large share of the rows.

    ``count`` is the column of ``table`` with each key's number of rows; it is
    left out of the result. Keys with more than one in ``heavy`` of all rows
    number fewer than ``heavy``, so they are broadcast; the others are shuffled.
    ``table`` is read several times, so it should be stored.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    often = F.col(count) > total / heavy
    few, many = table.where(often).drop(count), table.where(~often).drop(count)
    spread = rows.join(F.broadcast(few), key)
    return spread.unionByName(rows.join(F.broadcast(few.select(key)), key, "left_anti").join(many, key))
