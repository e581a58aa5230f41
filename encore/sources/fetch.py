"""Snapshot extraction: one playlist API call per playlist id, on executors.

The API client is supplied by the caller as ``fetch(playlist_id) -> str``,
returning the response text of the first page of the playlist's tracks
(paging, authentication and retries are the client's business). Calls run
inside ``mapInPandas`` tasks, so extraction spreads over the cluster; an id
whose call fails yields a row with the error text instead of stopping the
run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from encore.functions.paths import INBOX_PREFIX

FETCHED_SCHEMA = "playlist_id STRING, path STRING, landed_at TIMESTAMP, body STRING, error STRING"


def snapshot_path(playlist_id: str, captured_at: dt.datetime) -> str:
    """Inbox path of a snapshot captured at ``captured_at`` (UTC)."""
    stamp = captured_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%d_%H:%M:%S")
    return f"{INBOX_PREFIX}{playlist_id}/snapshot_data_{stamp}.json"


def fetch_snapshots(
    playlists: DataFrame,
    fetch: Callable[[str], str],
    captured_at: dt.datetime,
    partitions: int | None = None,
) -> DataFrame:
    """One row per playlist id: its inbox path, landing time, response body
    and, when the call failed, the error (body null).

    ``partitions`` spreads the ids over that many tasks (the concurrency of
    API calls); by default the input partitioning is kept.
    """
    ids = playlists.select("playlist_id").distinct()
    if partitions:
        ids = ids.repartition(partitions, "playlist_id")

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for pid in batch["playlist_id"]:
                try:
                    body, error = fetch(pid), None
                except Exception as exc:  # one failed id must not stop the run
                    body, error = None, f"{type(exc).__name__}: {exc}"
                rows.append(
                    {
                        "playlist_id": pid,
                        "path": snapshot_path(pid, captured_at),
                        "landed_at": dt.datetime.now(dt.timezone.utc),
                        "body": body,
                        "error": error,
                    }
                )
            yield pd.DataFrame(rows, columns=["playlist_id", "path", "landed_at", "body", "error"])

    return ids.mapInPandas(call, FETCHED_SCHEMA)
