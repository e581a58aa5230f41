"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit weighs
hashed character n-grams: the log of how much likelier a gram is in the
languages whose bit is set than in the others. A text's margins are compared
with each codeword, each bit weighted by how well it tells that language
apart in training; the nearest codeword wins, and a close second marks the
text as ambiguous.

The classifiers come from one pass that sums n-gram counts per language over
all labelled text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.columns import utf8
from encore.session import read_table

BUCKETS = 1 << 14
GRAMS = (2, 3, 4)
#: Digits, punctuation, symbols and white space all count as a space.
LETTERS = np.array([b if 97 <= b < 123 or b > 127 else 32 for b in range(256)], dtype=np.uint32)
BYTES_AT_ONCE = 1 << 20
UNKNOWN = "und"


def gram_counts(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Counts of hashed n-grams of each lower-case text."""
    at = 0
    while at < len(texts):
        stop, size = at, 0
        while stop < len(texts) and size < BYTES_AT_ONCE:
            size += len(texts[stop]) + 2
            stop += 1
        group = [b" " + t + b" " for t in texts[at:stop]]
        data = LETTERS[np.frombuffer(b"".join(group), dtype=np.uint8)]
        hashed, code = [], data
        for n in range(2, max(GRAMS) + 1):
            code = (code[:-1] << np.uint32(8)) | data[n - 1 :]
            if n in GRAMS:
                mixed = (code ^ np.uint32(n * 0x1B873593)) * np.uint32(0x9E3779B1)
                hashed.append(((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(18))
        start = 0
        for text in group:
            end = start + len(text)
            grams = [h[start : max(start, end - n + 1)] for n, h in zip(GRAMS, hashed)]
            yield np.bincount(np.concatenate(grams), minlength=BUCKETS)
            start = end
        at = stop


def codewords(classes: int, most_bits: int = 15) -> np.ndarray:
    """A row of +1 and -1 per class.

    Few classes get every way to split them in two; more get as many random
    splits as ``most_bits`` or four times the bits that tell them apart.
    """
    if classes < 2:
        return np.ones((classes, 1))
    if 2 ** (classes - 1) - 1 <= most_bits:
        splits = np.arange(1, 2 ** (classes - 1))
        return np.where((splits[None, :] >> np.arange(classes)[:, None]) & 1, 1.0, -1.0)
    random = np.random.default_rng(0)
    bits = max(most_bits, 4 * int(np.ceil(np.log2(classes))))
    while True:
        code = np.where(random.random((classes, bits)) < 0.5, 1.0, -1.0)
        if (abs(code.sum(axis=0)) < classes).all() and len(np.unique(code, axis=0)) == classes:
            return code


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    #: Per n-gram bucket and bit, and per language and bit.
    weights: np.ndarray
    trust: np.ndarray
    sharpness: float = 12.0

    def decode(self, counts: np.ndarray) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether another is almost as near."""
        margins = self.sharpness * (counts @ self.weights) / max(1, counts.sum())
        loss = (self.trust * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        best = int(share.argmax())
        return self.languages[best], float(share[best]), bool(share[best] < 0.6)


def train(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """A model from all rows whose text and language are given."""
    rows = docs.select(F.lower(text).alias("text"), F.col(language).cast("string").alias("language")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, counts in zip(batch.column("language").to_pylist(), gram_counts(utf8(batch, "text"))):
                sums[name] = sums.get(name, 0) + counts
        for name, counts in sums.items():
            bucket = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(bucket)), pa.array(bucket), pa.array(counts[bucket])], ["language", "bucket", "n"]
            )

    sums = (
        rows.mapInArrow(count, "language string, bucket bigint, n bigint")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(sums["language"].unique())
    if not languages:
        return LanguageModel([], np.ones((0, 1)), np.zeros((BUCKETS, 1)), np.ones((0, 1)))
    table = np.full((len(languages), BUCKETS), 0.5)
    table[np.searchsorted(languages, sums["language"]), sums["bucket"]] += sums["n"]
    share = table / table.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    one, other = (np.maximum((np.where(code == s, 1.0, 0.0).T @ share), 1e-12) for s in (1, -1))
    per_side = lambda s: np.maximum((code == s).sum(axis=0), 1)[:, None]
    weights = (np.log(one / per_side(1)) - np.log(other / per_side(-1))).T
    # How far a bit's classifier pulls typical text of a language to its side.
    trust = np.maximum(code * (share @ weights), 1e-3)
    return LanguageModel(languages, code, weights, trust / trust.sum(axis=1, keepdims=True))


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id, ``lang_pred``, ``score`` and ``ambiguous``.

    A text that is null or has no letters is ``und`` with score 0, and so is
    any text if the model knows no language. Repeated rows each come out.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.lower(text).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double, ambiguous boolean"

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = pc.match_substring_regex(batch.column("text"), r"\p{L}").to_pylist()
            found = [
                model.decode(counts) if has and model.languages else (UNKNOWN, 0.0, False)
                for has, counts in zip(lettered, gram_counts(utf8(batch, "text")))
            ]
            columns = [pa.array(c) for c in zip(*found)] if found else [pa.array([])] * 3
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "lang_pred", "score", "ambiguous"])

    return rows.mapInArrow(task, schema).withColumnRenamed("id", id_column)


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` folds by its id's checksum."""
    return F.crc32(F.col(id_column).cast("string")) % folds == fold


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned on three of four folds."""
    docs = read_table(spark, base_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = train(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
