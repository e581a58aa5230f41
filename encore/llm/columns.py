"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import checkpoint_dir

#: Bits in one bitmap of Spark's bitmap functions.
BUCKET_BITS = 32768


def utf8(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A text column as UTF-8 bytes; null becomes empty."""
    column = batch.column(name)
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


def free_name(name: str, df: DataFrame) -> str:
    """``name``, made longer until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read
    back: computed once, and safe from lost executors."""
    path = f"{checkpoint_dir(df.sparkSession)}/{job}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


#: Where :func:`written` put the tables that are still in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`written` made, once nothing reads them any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def membership(df: DataFrame, key: Column, bits: int = 1 << 25) -> np.ndarray:
    """A fixed-size filter over a 64-bit key: bit ``key mod bits`` is set for
    each key present.

    It takes ``bits / 8`` bytes however many keys there are. A key that is
    present always tests true; an absent one sometimes does, so whoever uses
    the filter still joins on the key itself.
    """
    place = F.pmod(key, F.lit(bits))
    parts = (
        df.select(place.alias("place"))
        .groupBy(F.expr(f"place div {BUCKET_BITS}").alias("bucket"))
        .agg(F.expr(f"bitmap_construct_agg(place % {BUCKET_BITS})").alias("bitmap"))
        .collect()
    )
    table = np.zeros((bits // BUCKET_BITS, BUCKET_BITS // 8), dtype=np.uint8)
    for row in parts:
        table[row["bucket"]] = np.frombuffer(bytes(row["bitmap"]), dtype=np.uint8)
    return table.reshape(-1)


def is_member(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which 64-bit ``keys`` test true in a :func:`membership` filter."""
    place = keys.astype(np.int64) & (len(table) * 8 - 1)
    return (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
