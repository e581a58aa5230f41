"""Sets of tables that become visible together, and tables by qualified name.

A release writes each of its tables to a new folder and, last, one small list of
those folders. That list is the switch: readers take the latest complete list,
so they see all tables of one release or all of the one before. A release that
stops midway leaves no list, and the earlier one stays in force. Folders of
earlier releases are kept for readers that still use them.

The catalog functions put tables under ``database.table`` names with declared
column types, over the files of a release.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.warehouse import TableStore

LIST_SCHEMA = "table_name string, folder string, rows bigint, content decimal(38,0)"


def _content(df: DataFrame) -> tuple:
    """Row count and a sum of row hashes: equal for equal rows in any order."""
    row = F.xxhash64(*df.columns).cast("decimal(20,0)")
    return tuple(df.agg(F.count(F.lit(1)), F.coalesce(F.sum(row), F.lit(0)).cast("decimal(38,0)")).first())


class Releases:
    """Releases of one set of tables, below ``root``. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.name = spark, name
        self.store = TableStore(spark, root)

    def publish(self, tables: dict[str, DataFrame | Callable[[dict], DataFrame]]) -> dict[str, DataFrame]:
        """Write ``tables`` and make them visible together; returns them read back.

        A table may be a function of those written before it in the same release.
        One that has the columns and rows of the release before keeps its files,
        and if that is so for all of them, no new release is made.
        """
        before = self._list()
        done, lines = {}, []
        for table, df in tables.items():
            folder = self.store.publish(f"{self.name}/{table}", df(done) if callable(df) else df)
            done[table] = written = self.spark.read.parquet(folder)
            line = (table, folder, *_content(written))
            old = before.get(table)
            if old and tuple(old)[2:] == line[2:] and self.spark.read.parquet(old["folder"]).dtypes == written.dtypes:
                line = tuple(old)
            lines.append(line)
        if {tuple(line) for line in before.values()} != set(lines):
            self.store.publish(f"{self.name}/releases", self.spark.createDataFrame(lines, LIST_SCHEMA).coalesce(1))
        return self.tables()

    def _list(self) -> dict:
        """The lines of the latest complete list by table name."""
        current = self.store.current(f"{self.name}/releases")
        return {line["table_name"]: line for line in current.collect()} if current else {}

    def tables(self) -> dict[str, DataFrame]:
        """The tables of the latest release; empty before the first one."""
        return {name: self.spark.read.parquet(line["folder"]) for name, line in self._list().items()}

    def register(self, names: dict[str, str] | None = None) -> list[str]:
        """Put the latest release into the catalog under qualified names.

        ``names`` maps tables to ``database.table`` names; by default a table's
        own name is taken. Missing databases are created below the root. Tables
        get the column types of their files and can be read from any session
        that shares the catalog.
        """
        out = []
        for table, line in self._list().items():
            name = (names or {}).get(table, table)
            _declare(self.spark, name, line["folder"], f"{self.store.root}/databases")
            out.append(name)
        return out


def _declare(spark: SparkSession, name: str, folder: str, databases: str) -> None:
    """Let ``name`` stand for the Parquet files in ``folder``."""
    database = name.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{databases}/{database}.db'")
    schema = spark.read.parquet(folder).schema
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    if spark.catalog.tableExists(name):
        if spark.table(name).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
            return
        # The files of a table with a location of its own outlive its name.
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{folder}'")


def filled_columns(tables: dict[str, DataFrame], columns: dict[str, list[str]]) -> DataFrame:
    """One row per table and listed column: ``table_name, position, column_name,
    rows, filled`` (rows in which the column is not null)."""
    out = None
    for name, df in tables.items():
        listed = columns[name]
        counts = df.agg(F.count(F.lit(1)).alias("rows"), *(F.count(c).alias(c) for c in listed))
        each = F.array(
            *(
                F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), "rows", F.col(c).alias("filled"))
                for i, c in enumerate(listed, 1)
            )
        )
        rows = counts.select(F.lit(name).alias("table_name"), F.inline(each))
        out = rows if out is None else out.unionAll(rows)
    return out
