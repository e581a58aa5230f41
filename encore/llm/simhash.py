"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has a bit set where more than half of the hashed shingles have
it, so texts that share most shingles differ in few bits. To find all pairs
within ``max_bits`` of each other, a fingerprint is cut into so many parts
that at least one part of such a pair differs in one bit or none. Each
fingerprint looks up every value of that small Hamming ball, part by part, in
a table of all fingerprints' parts; what it meets is checked in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from encore.llm.columns import discard, free_name, utf8, written
from encore.llm.components import components, smallest_in_component
from encore.operators.skew import join_evenly
from encore.session import read_table

#: Shingles hashed at a time, for steady memory.
SHINGLES_AT_ONCE = 1 << 18
LOWEST_BITS = np.uint64(0x0101010101010101)


def _hashes(text: bytes, length: int, seed: int) -> np.ndarray:
    words = text.lower().split()
    if len(words) > length:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(length))))
        return np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), dtype=np.uint64)
    return np.array([xxh64_intdigest(b" ".join(words), seed)] if words else [], dtype=np.uint64)


def _majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per group of ``sizes`` neighbouring hashes, the bits set in over half of them."""
    out = np.zeros(len(sizes), dtype=np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    # Bits are counted eight at a time, one per byte, over runs of at most
    # 255 hashes so that no byte overflows.
    starts = np.concatenate([[0], np.cumsum(sizes[full])])
    runs = [np.arange(a, b, 255) for a, b in zip(starts[:-1], starts[1:])]
    first = np.concatenate([[0], np.cumsum([len(r) for r in runs])])[:-1]
    runs = np.concatenate(runs)
    counts = np.empty((len(full), 8, 8), dtype=np.int64)
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & LOWEST_BITS, runs)
        counts[:, :, shift] = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first)
    bits = 2 * counts.reshape(-1, 64) > sizes[full, None]
    out[full] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64).reshape(-1)
    return out


def fingerprints(texts: list[bytes], shingle: int = 3, seed: int = 42) -> np.ndarray:
    """64-bit SimHash of each text.

    A-Z are lower-cased and ASCII white space separates words. A text of
    fewer words than a shingle is one shingle; without words it is zero.
    """
    out, group, size = [], [], 0
    for i, text in enumerate(texts):
        group.append(_hashes(text, shingle, seed))
        size += len(group[-1])
        if size >= SHINGLES_AT_ONCE or i == len(texts) - 1:
            out.append(_majority(np.concatenate(group), np.array([len(g) for g in group])))
            group, size = [], 0
    return np.concatenate(out) if out else np.empty(0, dtype=np.uint64)


def with_fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed 64-bit integer) of every row."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fingerprints(utf8(batch, "text"), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found)], ["id", "fingerprint"])

    return rows.mapInArrow(task, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``src, dst`` of different fingerprints at most ``max_bits`` apart.

    ``prints`` has one row per ``fingerprint``. With ``max_bits // 2 + 1``
    parts, one part of a close pair differs in one bit at most. Only unset
    bits are flipped: of two parts that differ in one bit, one has it unset.
    """
    parts = max_bits // 2 + 1
    width = -(-64 // parts)
    table, probes = [], []
    for k in range(parts):
        bits = min(width, 64 - k * width)
        part = F.shiftrightunsigned("fingerprint", k * width)
        part = part.bitwiseAND(F.lit((1 << bits) - 1)) if bits < 64 else part
        table.append(F.struct(F.lit(k).alias("part"), part.alias("value")))
        probes.append(F.struct(F.lit(k).alias("part"), part.alias("value")))
        for b in range(bits):
            flag = F.lit(1 << b if b < 63 else -(1 << 63))
            flipped = F.when(part.bitwiseAND(flag) == 0, part.bitwiseOR(flag))
            probes.append(F.struct(F.lit(k).alias("part"), flipped.alias("value")))
    of = lambda entries, name: prints.select(
        F.col("fingerprint").alias(name), F.explode(F.array(*entries)).alias("entry")
    ).select(name, "entry.part", "entry.value").where(F.col("value").isNotNull())
    close = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits
    return (
        of(probes, "src")
        .join(of(table, "dst"), ["part", "value"])
        .where(close & (F.col("src") != F.col("dst")))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are
    linked; ``component_id`` is the smallest id reachable over links. Null and
    empty texts have fingerprint zero and are linked like any other.
    Repeated rows stay; null ids never name a component unless all its ids
    are null. An empty table gives an empty result.
    """
    rows = written(with_fingerprints(docs, shingle, id_column, text), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    pairs = written(links(prints.select("fingerprint"), max_bits), "fingerprint-links")
    named = smallest_in_component(prints, components(pairs), "fingerprint")
    discard(pairs)
    return join_evenly(rows, named, "fingerprint", "copies").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, same columns, with one document of each group of near copies.

    The one with the smallest id stays; null ids come first. Rows that repeat
    both id and text are one document.
    """
    key = free_name("key", docs)
    rows = docs.withColumn(key, F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash")))
    groups = near_duplicates(rows.select(F.col(key).alias("key"), F.col(text).alias("text")), shingle, max_bits, "key", "text")
    stay = groups.where(F.col("key") == F.col("component_id")).select(F.col("key").alias(key)).distinct()
    return rows.join(stay, key, "left_semi").dropDuplicates([key]).drop(key)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
