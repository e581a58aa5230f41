"""Benchmark passages in documents, found by winnowing.

A window is a run of words. Its fingerprint is the smallest hash of the
shorter word grams inside it, so any passage as long as a window that a
document shares with a benchmark item has a fingerprint in common. Documents
and items meet on fingerprints; a hit is extended to its whole window and
counts only if every word agrees.

A filter of fixed size over the benchmark's fingerprints spares documents
from sending the others; it never drops a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.columns import free_name, is_member, membership, utf8, written
from encore.llm.spans import BYTE_VALUES, U64, Grams, mix, sliding_min
from encore.session import read_table

WINDOW = "struct<start:int,length:int,print:bigint,words:string>"
BYTES_AT_ONCE = 1 << 20
#: 0-9, a-z and everything beyond ASCII make up words.
IN_WORD = np.array([48 <= b < 58 or 97 <= b < 123 or b > 127 for b in range(256)])


def _windows(texts: list[bytes], lengths: list[int] | None, window: int, gram: int, known: np.ndarray | None):
    """Per text, its number of words and its windows ``(start, length, print, words)``.

    ``lengths`` are the window lengths to look for; None takes the text's own
    length where it is shorter than ``window``. With ``known``, only windows
    whose fingerprint tests true there are listed.
    """
    joined = b" ".join(texts).lower() + b" "
    data = np.frombuffer(joined, dtype=np.uint8)
    inside = np.concatenate([[False], IN_WORD[data]])
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    first, last = edge[::2], edge[1::2]
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    of_text = np.searchsorted(bounds, first, side="right") - 1
    n_words = np.bincount(of_text, minlength=len(texts))
    starts = np.cumsum(n_words) - n_words
    found: list[list[tuple]] = [[] for _ in texts]
    if not len(first):
        return n_words, found
    words = Grams(BYTE_VALUES[data]).at(first, last)
    grams = Grams(words)
    for length in lengths if lengths is not None else sorted({min(int(n), window) for n in n_words if n}):
        if length > len(words):
            continue
        size = min(gram, length)
        prints = mix(sliding_min(grams.all(size), length - size + 1) + U64(length)).view(np.int64)
        fits = of_text[: len(prints)] == of_text[length - 1 :]
        if lengths is None:
            fits &= np.minimum(n_words, window)[of_text[: len(prints)]] == length
        if known is not None:
            fits &= is_member(known, prints)
        for i in np.flatnonzero(fits):
            text = b" ".join(joined[a:b] for a, b in zip(first[i : i + length], last[i : i + length]))
            t = of_text[i]
            found[t].append((int(i - starts[t]), length, int(prints[i]), text.decode()))
    return n_words, found


def winnow(
    rows: DataFrame, window: int, gram: int, lengths: list[int] | None = None, known: np.ndarray | None = None
) -> DataFrame:
    """``id, text_hash, n_words, windows`` of each row of ``id, text, text_hash``."""
    schema = f"id {rows.schema['id'].dataType.simpleString()}, text_hash bigint, n_words bigint, windows array<{WINDOW}>"
    shape = pa.list_(
        pa.struct([("start", pa.int32()), ("length", pa.int32()), ("print", pa.int64()), ("words", pa.string())])
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch, "text")
            size, at = 0, 0
            for i, text in enumerate(texts):
                size += len(text)
                if size < BYTES_AT_ONCE and i < len(texts) - 1:
                    continue
                n_words, found = _windows(texts[at : i + 1], lengths, window, gram, known)
                part = batch.slice(at, i + 1 - at)
                listed = [[dict(zip(("start", "length", "print", "words"), w)) for w in ws] for ws in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_hash"), pa.array(n_words, pa.int64()), pa.array(listed, shape)],
                    ["id", "text_hash", "n_words", "windows"],
                )
                size, at = 0, i + 1

    return rows.mapInArrow(task, schema)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Per row of ``docs``: its id, ``text_hash``, ``n_words``, ``hits`` and ``items``.

    ``hits`` are the ``start`` and ``length`` (in words) of windows that also
    stand in an item, ``items`` the ids of those items, as sorted text. A-Z
    are lower-cased; words are runs of digits, letters and non-ASCII
    characters. An item shorter than ``window`` words is one window; an item
    or document without words, or null, has none. Repeated rows each come
    out; an empty table gives an empty result.
    """
    shape = lambda df, key: df.select(
        F.col(key).alias("id"), F.col(text).cast("string").alias("text"), F.xxhash64(text).alias("text_hash")
    )
    items = written(
        winnow(shape(benchmark, item_column), window, gram)
        .select(F.col("id").cast("string").alias("item"), F.explode("windows").alias("w"))
        .select("item", "w.length", "w.print", "w.words")
        .distinct(),
        "benchmark-windows",
    )
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())
    known = membership(items, F.col("print"))
    read = written(
        winnow(shape(docs, id_column), window, gram, lengths, known).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "document-windows",
    )
    met = (
        read.select("row", F.explode("windows").alias("w"))
        .select("row", "w.*")
        .join(items, ["print", "length", "words"])
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_set(F.struct("start", "length"))).alias("hits"),
            F.array_sort(F.collect_set("item")).alias("items"),
        )
    )
    return read.drop("windows").join(met, "row", "left").select(
        F.col("id").alias(id_column),
        "text_hash",
        "n_words",
        F.coalesce("hits", F.array().cast("array<struct<start:int,length:int>>")).alias("hits"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", **how
) -> DataFrame:
    """``docs``, same columns, without those that share a window with an item."""
    key, text_hash = free_name("key", docs), free_name("text_hash", docs)
    hit = (
        find_contamination(docs, benchmark, id_column=id_column, text=text, **how)
        .where(F.size("hits") > 0)
        .select(F.col(id_column).alias(key), F.col("text_hash").alias(text_hash))
        .distinct()
    )
    same = docs[id_column].eqNullSafe(F.col(key)) & (F.xxhash64(docs[text]) == F.col(text_hash))
    return docs.join(hit, same, "left_anti")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    words = F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))
    n_hit = F.size(F.array_distinct(F.flatten(words))).cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
