"""Near-duplicate documents by MinHash signatures, banding and exact checks.

A document is the set of its distinct word shingles. Its signature holds the
smallest value of the set under many universal hash functions; two sets agree
in about as many places as they are similar. Signatures are cut into bands, and
documents that agree in a whole band meet in a bucket. In the bucket signatures
are compared first, then the full sets.

Copies of one set count once until the end, and buckets with the same members
are looked at once. A bucket is split into blocks of bounded size, each with the
bucket's hub in it, so a large group of near copies finds its common hub without
comparing everyone with everyone. Only where that leaves a split bucket in
several components are its blocks compared with each other, and then only
across components.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from encore.llm.columns import discard, is_member, membership, utf8, written
from encore.llm.components import components, smallest_in_component
from encore.llm.spans import mix
from encore.operators.skew import join_evenly
from encore.session import read_table

U64 = np.uint64
SPACE = re.compile(rb"[\x09-\x0d ]")
#: Bytes of a text split into words at a time, and shingles hashed at a time.
BYTES_AT_ONCE = 1 << 22
SHINGLES_AT_ONCE = 1 << 15
#: Shingles and documents that are compared in one block of a bucket.
BLOCK_SHINGLES = 1 << 20
BLOCK_MEMBERS = 1 << 10


@dataclass(frozen=True)
class Likeness:
    """What counts as a near copy, and how carefully to look for it.

    With these bands a pair right at the threshold is missed once in 10**8
    times, and more similar ones less often. ``margin`` is how far signatures
    may fall below the threshold before the full sets are not looked at.
    """

    shingle: int = 5
    percent: int = 85
    bands: int = 40
    rows: int = 6
    margin: int = 20

    @property
    def hashes(self) -> int:
        return self.bands * self.rows


def _words(text: bytes) -> np.ndarray:
    """A hash of every word, A-Z lower-cased; ASCII white space separates."""
    parts, start = [], 0
    while start < len(text):
        gap = SPACE.search(text, start + BYTES_AT_ONCE)
        stop = gap.start() if gap else len(text)
        words = text[start:stop].lower().split()
        parts.append(np.fromiter(map(xxh64_intdigest, words), dtype=U64, count=len(words)))
        start = stop
    return np.concatenate(parts) if parts else np.empty(0, dtype=U64)


def shingles(text: bytes, length: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    A text of fewer words than a shingle is one shingle; without words it has none.
    """
    words = _words(text)
    if not len(words):
        return words
    length = min(length, len(words))
    n = len(words) - length + 1
    runs = np.full(n, length, dtype=U64)
    for i in range(length):
        runs = mix(runs * U64(0x9E3779B97F4A7C15) + words[i : i + n])
    return np.unique(runs)


def signatures(sets: list[np.ndarray], hashes: int) -> np.ndarray:
    """The low byte of each set's minimum under ``hashes`` universal functions."""
    random = np.random.default_rng(20240229)
    factor = random.integers(0, 1 << 31, hashes, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shift = random.integers(0, 1 << 32, hashes, dtype=np.uint32)
    out = np.zeros((len(sets), hashes), dtype=np.uint8)
    full = [i for i, s in enumerate(sets) if len(s)]
    if not full:
        return out
    values = (np.concatenate([sets[i] for i in full]) >> U64(32)).astype(np.uint32)
    bounds = np.cumsum([0] + [len(sets[i]) for i in full])
    edges = np.unique(np.concatenate([bounds, np.arange(0, len(values), SHINGLES_AT_ONCE)]))
    least = np.empty((len(edges) - 1, hashes), dtype=np.uint32)
    for at in range(0, len(values), SHINGLES_AT_ONCE):
        part = values[at : at + SHINGLES_AT_ONCE]
        first, last = np.searchsorted(edges, [at, at + len(part)])
        starts = edges[first:last] - at
        for h in range(hashes):
            least[first:last, h] = np.minimum.reduceat(part * factor[h] + shift[h], starts)
    out[full] = np.minimum.reduceat(least, np.searchsorted(edges, bounds[:-1]), axis=0).astype(np.uint8)
    return out


def _sketches(texts: list[bytes], like: Likeness) -> Iterator[tuple[list[int], list[np.ndarray], np.ndarray]]:
    """Places, shingle sets and signatures of texts, some at a time."""
    places, sets, size = [], [], 0
    for i, text in enumerate(texts):
        places.append(i)
        sets.append(shingles(text, like.shingle))
        size += len(sets[-1])
        if size >= 1 << 20 or i == len(texts) - 1:
            yield places, sets, signatures(sets, like.hashes)
            places, sets, size = [], [], 0


def _digest(found: np.ndarray) -> bytes:
    return blake2b(found.tobytes(), digest_size=16).digest()


def sketched(docs: DataFrame, like: Likeness, id_column: str, text: str) -> DataFrame:
    """``id, n, set, signature`` of every row: the size of its shingle set, a
    128-bit digest of the set, and its signature."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, sets, signs in _sketches(utf8(batch, "text"), like):
                columns = [
                    batch.column("id").take(pa.array(places)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_digest(s) for s in sets], pa.binary()),
                    pa.array([s.tobytes() for s in signs], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "set", "signature"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(task, f"id {kind}, n bigint, set binary, signature binary")


def _buckets(sets: DataFrame, like: Likeness) -> DataFrame:
    """``bucket, member, n, blocks, hub``: the members of buckets worth a look.

    Buckets with one member, or with the same members as another, are left out.
    """
    bands = F.explode(F.sequence(F.lit(0), F.lit(like.bands - 1)))
    rows = sets.select("member", "n", "signature", bands.alias("band")).select(
        F.xxhash64("band", F.expr(f"substring(signature, band * {like.rows} + 1, {like.rows})")).alias("bucket"),
        "member",
        "n",
    )
    blocks = F.greatest(F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("n") / BLOCK_MEMBERS)).cast("int")
    met = rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("members"),
        F.bit_xor("member").alias("mixed"),
        F.bit_xor(F.xxhash64("member")).alias("mixed_too"),
        blocks.alias("blocks"),
        F.min("member").alias("hub"),
    )
    kept = (
        met.where("members > 1")
        .groupBy("members", "mixed", "mixed_too", "hub", "blocks")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "blocks", "hub")
    )
    return rows.join(kept, "bucket")


def _linked(sets: list[np.ndarray], signs: np.ndarray, parts: np.ndarray, like: Likeness) -> np.ndarray:
    """For each set of a block, the place of the first one it is linked with,
    directly or through others. ``parts`` are the components known so far;
    only links between different ones are looked for."""
    n = len(sets)
    label = np.arange(n)
    apart = parts[:, None] != parts[None, :]
    cut = (like.percent - like.margin) * like.hashes
    alike = np.zeros((n, n), dtype=bool)
    for i in range(n):
        alike[i] = 100 * np.count_nonzero(signs == signs[i], axis=1) >= cut
    alike &= apart
    some = np.flatnonzero(alike.any(axis=1))
    if not len(some):
        return label
    sizes = np.array([len(sets[i]) for i in some])
    owner = np.repeat(np.arange(len(some)), sizes)
    _, place, times = np.unique(np.concatenate([sets[i] for i in some]), return_inverse=True, return_counts=True)
    shared = times[place] > 1
    owner, place = owner[shared], (np.cumsum(times > 1) - 1)[place[shared]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((len(some), len(some)), dtype=np.float64)
    width = max(1, (1 << 22) // len(some))
    for at in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        a, b = np.searchsorted(place, [at, at + width])
        held = np.zeros((len(some), width), dtype=np.float32)
        held[owner[a:b], place[a:b] - at] = 1
        common += held @ held.T
    union = sizes[:, None] + sizes[None, :] - common
    close = (100 * common >= like.percent * union) & alike[np.ix_(some, some)]
    np.fill_diagonal(close, True)
    found = np.arange(len(some))
    while True:
        lower = np.where(close, found[None, :], len(some)).min(axis=1)
        if (lower == found).all():
            break
        found = lower
    label[some] = some[found]
    return label


def _links(blocks: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """``src, dst`` between members of the same block, enough to connect all
    that are linked there. ``blocks`` has ``bucket, block, member, part``."""
    rows = blocks.join(sets, "member").select("bucket", "block", "member", "part", "shingles", "signature")
    rows = rows.repartition("bucket", "block").sortWithinPartitions("bucket", "block")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def compare() -> tuple[np.ndarray, np.ndarray]:
            members, parts, found, signs = (list(x) for x in zip(*held))
            signs = np.frombuffer(b"".join(signs), dtype=np.uint8).reshape(len(held), -1)
            members = np.array(members)
            first = members[_linked([np.frombuffer(s, dtype=U64) for s in found], signs, np.array(parts), like)]
            new = first != members
            return members[new], first[new]

        def result(pairs: list) -> pa.RecordBatch:
            src, dst = (np.concatenate(x) for x in zip(*pairs))
            return pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

        at, pairs = None, []
        for batch in batches:
            for bucket, block, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (bucket, block) != at and held:
                    pairs.append(compare())
                    held = []
                at = bucket, block
                held.append(tuple(row))
            if pairs:
                yield result(pairs)
                pairs = []
        if held:
            yield result([compare()])

    return rows.mapInArrow(task, "src bigint, dst bigint")


def _block(blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("bucket", "member"), blocks).cast("int")


def _across(buckets: DataFrame, parts: DataFrame) -> DataFrame:
    """Blocks that bring together what the hubs of split buckets left apart.

    In each bucket the component of the hub is its core. Members outside it
    meet each other and the core, in pairs of blocks; members of the core do
    not meet each other, so a group that is all but one component costs a row
    per member.
    """
    wide = buckets.where("blocks > 1").join(parts.withColumnRenamed("id", "member"), "member", "left")
    wide = wide.withColumn("part", F.coalesce("component", "member"))
    hubs = wide.where("member = hub").select("bucket", F.col("part").alias("core"))
    wide = wide.join(hubs, "bucket").withColumn("inside", F.col("part") == F.col("core"))
    sizes = wide.groupBy("bucket").agg(
        *(
            F.greatest(
                F.ceil(F.sum(F.when(side, F.col("n"))) * 2 / BLOCK_SHINGLES),
                F.ceil(F.count(F.when(side, 1)) * 2 / BLOCK_MEMBERS),
            ).cast("int").alias(name)
            for name, side in (("inner", F.col("inside")), ("outer", ~F.col("inside")))
        )
    )
    rows = wide.join(sizes.where("outer > 0"), "bucket")
    own = F.when(F.col("inside"), _block(F.col("inner"))).otherwise(F.col("inner") + _block(F.col("outer")))
    every = F.sequence(F.lit(0), F.col("inner") + F.col("outer") - 1)
    partners = F.when(F.col("inside"), F.slice(every, F.col("inner") + 1, F.col("outer"))).otherwise(every)
    return (
        rows.withColumn("own", own)
        .select("bucket", "member", "part", "own", F.explode(partners).alias("other"))
        .select("bucket", "member", "part", F.concat_ws("-", F.least("own", "other"), F.greatest("own", "other")).alias("block"))
    )


def near_copies(docs: DataFrame, like: Likeness = Likeness(), id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    Documents are linked if their sets of distinct word shingles have at least
    ``like.percent`` hundredths of their union in common; ``component_id`` is
    the smallest id reachable over links, itself included. A-Z are lower-cased
    and ASCII white space separates words. Null texts and texts without words
    have no shingles and are linked with nothing. Repeated rows stay and are
    copies of each other; null ids name no component unless all its ids are
    null. Other columns are not looked at; an empty table gives an empty result.
    """
    rows = written(
        sketched(docs, like, id_column, text).withColumn("member", F.xxhash64("set")), "minhash-signatures"
    )
    sets = written(
        rows.where("n > 0")
        .groupBy("set", "member", "n")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("signature").alias("signature")),
        "minhash-sets",
    )
    buckets = written(_buckets(sets, like), "minhash-buckets")
    full = written(_full_sets(docs, sets, buckets, like, id_column, text), "minhash-full-sets")
    split = F.when(
        (F.col("member") == F.col("hub")) & (F.col("blocks") > 1), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array(_block(F.col("blocks"))))
    blocks = buckets.select("bucket", "member", F.col("member").alias("part"), F.explode(split).alias("block"))
    links = written(_links(blocks, full, like), "minhash-links")
    parts = components(links)
    if not buckets.where("blocks > 1").isEmpty():
        more = written(_links(_across(buckets, parts), full, like), "minhash-links")
        parts = components(links.unionAll(more))
        discard(more)
    discard(links, buckets, full)
    named = smallest_in_component(sets.select("set", "member", "first", "copies"), parts, "member")
    some = join_evenly(rows.where("n > 0").select("id", "n", "set"), named.drop("member"), "set", "copies")
    alone = rows.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return some.select("id", "n", "component_id").unionAll(alone).select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id"
    )


def _full_sets(docs: DataFrame, sets: DataFrame, buckets: DataFrame, like: Likeness, id_column: str, text: str) -> DataFrame:
    """``member, shingles, signature`` of the sets in ``buckets``.

    They are found again in one document each. A filter over the ids of these
    documents keeps the texts of all others in the tasks that read them.
    """
    asked = sets.join(buckets.select("member").distinct(), "member", "left_semi")
    table = membership(asked, F.xxhash64("first"))
    rows = docs.select(F.xxhash64(F.col(id_column)).alias("place"), F.col(text).cast("string").alias("text"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(is_member(table, batch.column("place").to_numpy())))
            for _, found, signs in _sketches(utf8(batch, "text"), like):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([_digest(s) for s in found], pa.binary()),
                        pa.array([s.tobytes() for s in found], pa.binary()),
                        pa.array([s.tobytes() for s in signs], pa.binary()),
                    ],
                    ["set", "shingles", "signature"],
                )

    found = rows.mapInArrow(task, "set binary, shingles binary, signature binary")
    return (
        found.withColumn("member", F.xxhash64("set"))
        .join(asked.select("set"), "set", "left_semi")
        .dropDuplicates(["set"])
        .select("member", "shingles", "signature")
    )


def near_copies_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all documents; the smallest id of each is kept."""
    found = near_copies(read_table(spark, base_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
