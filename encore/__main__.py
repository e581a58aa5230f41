"""Run one named query from the command line.

    python -m encore top_songs_by_popularity /data/playlists
    python -m encore playlist_overlap /data/playlists --output /data/out/overlap

Without ``--output`` the first rows are printed; with it the result is
written as Parquet. The session comes from ``spark-submit`` settings (or a
local one when run directly); jobs that publish tables need
``spark.checkpoint.dir`` to name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from encore import queries


def available() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m encore", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=available(), metavar="query")
    parser.add_argument("tables", help="folder holding <table>.parquet for each input table")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"encore {args.query}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = getattr(queries, args.query)(spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
