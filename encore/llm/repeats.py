"""Every passage of a given length that stands more than once in a corpus.

Passages are windows of ``window`` units (bytes or words). Comparing all of
them would take a row per unit, so strings are compared at growing lengths,
and whatever is unique at one length drops out before the next:

1. Each window is filed under its minimiser, a string of ``gram`` units.
   Neighbouring windows mostly share one, so a document sends a row per group
   of windows. Groups whose minimiser is unique in the corpus are done.
2. Groups with equal content repeat as a whole. Each different content is
   followed up only once, and only where its minimiser also stands in others.
3. There, blocks of neighbouring windows are ranked by the string common to
   them and by the string they cover. Blocks in which the first is unique, or
   the second is not, are done; the others are cut into smaller blocks, whose
   common string is longer, down to single windows.

No step gathers a group: counts are partial sums, and filters have a fixed
size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from encore.llm.columns import discard, is_member, membership, utf8, written
from encore.llm.spans import BYTE_VALUES, U64, Grams, chunks, mix, segments
from encore.operators.skew import join_evenly

UNITS_AT_ONCE = 1 << 16
BYTES_AT_ONCE = 1 << 22
#: Rolling hashes can take patterned words of 1024 bytes or more for the same.
LONG_WORD = 256
KEY = ["k1", "k2"]
SPANS = "array<struct<start:int,stop:int>>"
RUNS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
PARTS = "array<struct<low:int,high:int>>"
#: A group of windows: see :func:`encore.llm.spans.segments`.
GROUP = {"start": "int", "windows": "int", "offset": "int", "anchor": "bigint", "span_a": "bigint", "span_b": "bigint"}
#: An odd factor that spreads the places of one text over a filter.
PLACE = 1640531527


def byte_values(text: bytes) -> np.ndarray:
    return BYTE_VALUES[np.frombuffer(text, dtype=np.uint8)]


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and stop; ASCII white space separates."""
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    return edge[::2], edge[1::2]


def word_values(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word."""
    first, last = word_bounds(text)
    if not len(first):
        return np.empty(0, dtype=U64)
    values = _rolled(text, first, last)
    for i in np.flatnonzero(last - first > LONG_WORD):
        values[i] = xxh64_intdigest(text[first[i] : last[i]])
    return values


def _rolled(text: bytes, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    if len(text) <= BYTES_AT_ONCE:
        return Grams(byte_values(text)).at(first, last)
    parts, at = [], 0
    while at < len(first):
        stop = max(at + 1, int(np.searchsorted(last, first[at] + BYTES_AT_ONCE)))
        start = first[at]
        sums = Grams(byte_values(text[start : last[stop - 1]]))
        parts.append(sums.at(first[at:stop] - start, last[at:stop] - start))
        at = stop
    return np.concatenate(parts)


@dataclass(frozen=True)
class Passage:
    """What counts as a repeated passage."""

    values: Callable[[bytes], np.ndarray]
    window: int
    gram: int

    @property
    def blocks(self) -> list[int]:
        """How many neighbouring windows are ranked together, down to one."""
        sizes = [1]
        while sizes[0] * 30 <= self.window:
            sizes.insert(0, sizes[0] * 6)
        return sizes


def keyed(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """``id, text`` and a 96-bit key of the text; null texts count as empty."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.select(F.col(id_column).alias("id"), body.alias("text")).withColumns(
        {"k1": F.xxhash64("text"), "k2": F.hash("text")}
    )


def _segments(texts: list[bytes], passage: Passage) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """Groups of windows with a common minimiser, beside the number of the
    text each stands in. The groups of a text do not depend on its neighbours."""
    group, owners, size = [], [], 0
    for i, text in enumerate(texts):
        own = passage.values(text)
        if len(own) >= passage.window:
            group.append(own)
            owners.append(i)
            size += len(own)
        if not group or (size < UNITS_AT_ONCE and i < len(texts) - 1):
            continue
        lengths = np.array([len(v) for v in group])
        for pieces in chunks(lengths, passage.window, UNITS_AT_ONCE):
            joined = np.concatenate([group[g][a:b] for g, a, b in pieces])
            bounds = np.cumsum([0] + [b - a for _, a, b in pieces])
            found = segments(joined, bounds, passage.window, passage.gram)
            found["start"] = found["start"] + np.array([a for _, a, _ in pieces])[found["piece"]]
            yield np.array([owners[g] for g, _, _ in pieces])[found["piece"]], found
        group, owners, size = [], [], 0


def _groups(rows: DataFrame, passage: Passage) -> DataFrame:
    """Step 1: groups of windows with a common minimiser, of every text."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k1, k2 = (batch.column(c).to_numpy() for c in KEY)
            for text, found in _segments(utf8(batch, "text"), passage):
                yield pa.RecordBatch.from_arrays([pa.array(k1[text]), pa.array(k2[text]), *_arrays(found)], [*KEY, *GROUP])

    fields = ", ".join(f"{name} {kind}" for name, kind in GROUP.items())
    return rows.select("text", *KEY).mapInArrow(task, f"k1 bigint, k2 int, {fields}")


def _arrays(found: dict[str, np.ndarray]) -> list[pa.Array]:
    return [pa.array(found[n].astype(np.int32 if kind == "int" else np.int64)) for n, kind in GROUP.items()]


def _questions(rows: DataFrame, passage: Passage, anchors: np.ndarray, places: np.ndarray) -> DataFrame:
    """``text, groups``: texts with the groups to follow up, which two filters name.

    The task that reads a text finds its groups again, which costs less than
    sending texts and groups to a common place.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k1 = batch.column("k1").to_numpy()
            owners, asked = [], []
            for text, found in _segments(utf8(batch, "text"), passage):
                keep = is_member(anchors, found["anchor"]) & is_member(places, k1[text] ^ (found["start"] * PLACE))
                owners.append(text[keep])
                asked.append({n: found[n][keep] for n in GROUP})
            if not owners:
                continue
            which, sizes = np.unique(np.concatenate(owners), return_counts=True)
            groups = pa.StructArray.from_arrays(
                _arrays({n: np.concatenate([a[n] for a in asked]) for n in GROUP}), list(GROUP)
            )
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), groups)
            yield pa.RecordBatch.from_arrays([batch.column("text").take(pa.array(which)), lists], ["text", "groups"])

    fields = ", ".join(f"{name}: {kind}" for name, kind in GROUP.items())
    return rows.select("text", "k1").mapInArrow(task, f"text string, groups array<struct<{fields}>>")


def _having(rows: DataFrame, column: str, table: np.ndarray, present: bool = True) -> DataFrame:
    """Rows whose 64-bit ``column`` tests true (or false) in a membership filter."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(is_member(table, batch.column(column).to_numpy()) == present))

    return rows.mapInArrow(task, rows.schema)


def _halves(grams: Grams, start: np.ndarray, stop: np.ndarray, salt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the two halves of the strings from ``start`` to ``stop``."""
    middle = start + (stop - start) // 2
    return (grams.at(start, middle) ^ salt).view(np.int64), (grams.at(middle, stop) + salt).view(np.int64)


def _blocks(texts: DataFrame, passage: Passage, opened: list[np.ndarray]) -> DataFrame:
    """Step 3: ranks of blocks of neighbouring windows of the asked groups.

    ``opened`` has a filter for each larger block size done before; only
    blocks inside those it names are ranked. ``low`` and ``high`` bound a
    block's windows by their distance to the minimiser. ``core`` ranks the
    string common to them, ``hull_a`` and ``hull_b`` the string they cover.
    """
    names = ["core", "hull_a", "hull_b", "content", "low", "high", "span_a", "span_b"]
    sizes, window = passage.blocks[: len(opened) + 1], passage.window

    def of_text(text: bytes, found: dict[str, np.ndarray]) -> list[np.ndarray]:
        grams = Grams(passage.values(text))
        content = mix(found["span_a"].view(U64) * U64(3) + found["span_b"].view(U64)).view(np.int64)
        group, high = np.arange(len(content)), found["offset"].astype(np.int64)
        low = high - found["windows"] + 1
        for level, size in enumerate(sizes):
            first, n = low // size, high // size - low // size + 1
            which = np.repeat(np.arange(len(n)), n)
            block = first[which] + np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
            group, low = group[which], np.maximum(low[which], block * size)
            high = np.minimum(high[which], block * size + size - 1)
            if level < len(opened):
                keep = is_member(opened[level], content[group] ^ low)
                group, low, high = group[keep], low[keep], high[keep]
        anchor, salt = (found["start"] + found["offset"])[group], found["anchor"][group].view(U64)
        start = anchor - block * size
        core = grams.at(start, start + window - size + 1) ^ mix(salt + block.astype(U64))
        hull = _halves(grams, anchor - high, anchor - low + window, mix(salt + (low * window + high).astype(U64)))
        spans = found["span_a"][group], found["span_b"][group]
        return [core.view(np.int64), *hull, content[group], low.astype(np.int32), high.astype(np.int32), *spans]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("groups")
            fields = lists.flatten()
            columns = {f.name: fields.field(i).to_numpy() for i, f in enumerate(fields.type)}
            bounds = np.cumsum([0, *(len(x) for x in lists)])
            found, size = [], 0
            for i, text in enumerate(utf8(batch, "text")):
                found.append(of_text(text, {n: c[bounds[i] : bounds[i + 1]] for n, c in columns.items()}))
                size += len(found[-1][0])
                if size >= 1 << 18 or i == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)
                    found, size = [], 0

    kinds = ["int" if n in ("low", "high") else "bigint" for n in names]
    return texts.mapInArrow(task, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


def _partly_repeated(texts: DataFrame, passage: Passage, unique: np.ndarray) -> DataFrame:
    """``span_a, span_b, parts``: repeated windows of groups whose content is
    unique as a whole, as ranges of distances to the minimiser.

    A block whose hull also stands in another content repeats in full, and
    one whose core is unique has no repeated window. Only the others are cut
    into smaller blocks, along with one block of each different hull that
    shares their core. ``unique`` is a filter over ``span_a`` of the groups
    to report; the others only bear witness.
    """
    hull, opened, found, tables = ["hull_a", "hull_b"], [], [], []
    for size in passage.blocks:
        blocks = written(_blocks(texts, passage, opened), "window-blocks")
        tables.append(blocks)
        hulls = blocks.groupBy(*hull).agg(
            *(F.min(c).alias(c) for c in ("core", "low", "content")),
            (F.min("content") != F.max("content")).alias("repeated"),
        )
        if size > 1:
            hulls = written(hulls, "window-hulls")
            tables.append(hulls)
            cores = hulls.groupBy("core").agg(F.count(F.lit(1)).alias("hulls"), F.min("repeated").alias("decided"))
            cores = written(cores.where("hulls > 1 and not decided").select("core", "hulls"), "window-cores")
            tables.append(cores)
            undecided = join_evenly(hulls.select("core", "content", "low"), cores, "core", "hulls")
            opened.append(membership(undecided, F.col("content").bitwiseXOR(F.col("low"))))
        reported = _having(blocks.select(*hull, "span_a", "span_b", "low", "high"), "span_a", unique)
        found.append(reported.join(hulls.where("repeated").select(*hull), hull, "left_semi"))
    parts = written(
        reduce(DataFrame.unionByName, found)
        .groupBy("span_a", "span_b")
        .agg(F.collect_set(F.struct("low", "high")).alias("parts")),
        "window-parts",
    )
    discard(*tables)
    return parts


def repeated_spans(rows: DataFrame, passage: Passage) -> DataFrame:
    """``k1, k2, spans``: the maximal runs of units that each text's repeated
    windows cover, in order.

    ``rows`` come from :func:`keyed`. Texts without any are left out.
    """
    groups = written(_groups(rows, passage), "window-groups")
    common = groups.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    anchors = membership(common, F.col("anchor"))
    # One number stands for the place of a group.
    candidates = written(
        _having(groups, "anchor", anchors).withColumn(
            "place", F.col("k1").bitwiseXOR(F.col("start").cast("bigint") * F.lit(PLACE))
        ),
        "window-candidates",
    )
    discard(groups)
    content = ["anchor", "span_a", "span_b"]
    contents = written(
        candidates.groupBy(*content).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("place")),
        "window-contents",
    )
    open_anchors = (
        contents.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("contents"), F.min("n").alias("least"))
        .where("contents > 1 and least = 1")
        .select("anchor", "contents")
    )
    open_anchors = written(open_anchors, "window-anchors")
    places = membership(join_evenly(contents.select("anchor", "place"), open_anchors, "anchor", "contents"), F.col("place"))
    discard(open_anchors)
    asked = membership(_having(candidates, "place", places), F.col("k1"))
    texts = written(_questions(_having(rows.select("text", *KEY), "k1", asked), passage, anchors, places), "window-texts")
    partly = _partly_repeated(texts, passage, membership(contents.where("n = 1"), F.col("span_a")))
    discard(texts)
    wholly = contents.where("n > 1").select("span_a", "span_b", F.lit(None).cast(PARTS).alias("parts"))
    single = contents.where("n = 1").select("span_a", "span_b").join(partly, ["span_a", "span_b"])
    window = passage.window
    first = F.col("start") + F.col("offset")
    spans = F.when(
        F.col("parts").isNull(),
        F.array(F.struct(F.col("start"), (F.col("start") + F.col("windows") + window - 1).alias("stop"))),
    ).otherwise(
        F.transform(
            "parts", lambda p: F.struct((first - p["high"]).alias("start"), (first - p["low"] + window).alias("stop"))
        )
    )
    covered = (
        candidates.join(wholly.unionByName(single), ["span_a", "span_b"])
        .select(*KEY, spans.cast(SPANS).alias("spans"))
        .groupBy(*KEY)
        .agg(F.flatten(F.collect_set("spans")).alias("spans"))
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [[{"start": a, "stop": b} for a, b in merged(s)] for s in batch.column("spans").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("k1"), batch.column("k2"), pa.array(runs, RUNS)], [*KEY, "spans"])

    spans = written(covered.mapInArrow(task, f"k1 bigint, k2 int, spans {SPANS}"), "repeated-spans")
    discard(candidates, contents, partly)
    return spans


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Overlapping or touching spans as maximal runs, in order."""
    runs: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], stop))
        else:
            runs.append((start, stop))
    return runs


def without_repeats(
    docs: DataFrame,
    passage: Passage,
    clean: Callable[[list[bytes], list[list[tuple[int, int]]]], Iterator[tuple[int, list[tuple[int, int]], bytes]]],
    id_column: str,
    text: str,
) -> DataFrame:
    """``id_column, n_units, removed, kept`` of every row of ``docs``.

    ``clean`` takes texts and their repeated runs, and yields per text its
    number of units, the removed runs and what is kept. Texts without a
    repeat never leave the task that reads them.
    """
    rows = keyed(docs, id_column, text)
    spans = repeated_spans(rows, passage)
    table = membership(spans, F.col("k1"))
    kind = rows.schema["id"].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch, "text")
            found = [[(r["start"], r["stop"]) for r in s or []] for s in batch.column("spans").to_pylist()]
            n, removed, kept = zip(*clean(texts, found)) if texts else ((), (), ())
            removed = [[{"start": a, "stop": b} for a, b in r] for r in removed]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(removed, RUNS), pa.array(kept, pa.binary())],
                ["id", "n_units", "removed", "kept"],
            )

    untouched = _having(rows, "k1", table, present=False).withColumn("spans", F.lit(None).cast(SPANS))
    touched = _having(rows, "k1", table).join(spans, KEY, "left")
    result = f"id {kind}, n_units bigint, removed {SPANS}, kept binary"
    both = [df.select("id", "text", "spans").mapInArrow(task, result) for df in (untouched, touched)]
    return both[0].unionByName(both[1]).withColumnRenamed("id", id_column)
