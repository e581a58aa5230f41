"""Removal of long byte strings that stand more than once in a corpus.

The search follows prefix doubling: strings are ranked by the pair of ranks of
their halves, at growing lengths, and positions drop out once their string is
unique or the full length is reached. Two things differ from a suffix array.
Only some positions are ranked, since neighbouring windows share the place of
a minimiser, and a rank is a 64-bit hash rather than a place in sorted order,
which is enough to tell equal strings (see :mod:`encore.llm.repeats`).
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.repeats import Passage, byte_values, without_repeats
from encore.session import read_table


def _cut(texts: list[bytes], runs: list[list[tuple[int, int]]]) -> Iterator[tuple[int, list[tuple[int, int]], bytes]]:
    for text, removed in zip(texts, runs):
        kept, at = [], 0
        for start, stop in removed:
            kept.append(text[at:start])
            at = stop
        yield len(text), removed, b"".join(kept) + text[at:]


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every row without the bytes of strings of ``length`` bytes that start
    anywhere else too.

    Columns: ``id_column``, ``n_units`` (bytes of the text), ``removed``
    (maximal runs, ``start`` to ``stop``) and ``kept`` (the other bytes, which
    may cut a character). Overlapping occurrences count, and all copies go,
    the first included. Null texts count as empty; repeated rows are copies
    of each other; an empty table gives an empty result.
    """
    return without_repeats(docs, Passage(byte_values, length, max(1, length // 4)), _cut, id_column, text)


def documents_without_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without its 200-byte strings that stand elsewhere too."""
    found = remove_repeated_bytes(read_table(spark, base_dir, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["stop"] - r["start"])
    return found.select(
        "doc_id",
        F.col("n_units").alias("n_bytes"),
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
