"""A text quality classifier on learned subword vectors.

Words, repeated words and character n-grams are hashed into buckets, each
with a learned vector. A document is the average of its vectors; a softmax
over a linear layer gives the probability of each label. Training is
stochastic gradient descent in numpy on a bounded sample of labelled
documents. To score, vectors and output layer fold into one number per
bucket, so a pass over the corpus only looks numbers up and averages them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.columns import utf8
from encore.llm.language import in_fold
from encore.llm.spans import BYTE_VALUES, U64, Grams
from encore.session import read_table

WORD_BUCKETS = 1 << 13
GRAM_BUCKETS = 1 << 14
BUCKETS = WORD_BUCKETS + GRAM_BUCKETS
GRAMS = (3, 4)
#: A word that stood up to so many words earlier counts as repeated.
REPEAT_WITHIN = 8
BYTES_AT_ONCE = 1 << 19


def features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For groups of neighbouring texts, the bucket of every feature and how
    many features each text has. Every text has at least one."""
    at = 0
    while at < len(texts):
        stop, size = at, 0
        while stop < len(texts) and size < BYTES_AT_ONCE:
            size += len(texts[stop]) + 1
            stop += 1
        group = [b"\n" + t for t in texts[at:stop]]
        data = np.frombuffer(b"".join(group) + b"\n", dtype=np.uint8)
        bounds = np.cumsum([0] + [len(t) for t in group])
        of_byte = np.repeat(np.arange(len(group)), np.diff(bounds))
        space = np.concatenate([data <= 32, [True]])
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        first, last = edge[::2], edge[1::2]
        words = Grams(BYTE_VALUES[data]).at(first, last)
        of_word = of_byte[first] if len(first) else np.empty(0, dtype=np.int64)
        repeated = np.zeros(len(words), dtype=np.int64)
        for back in range(REPEAT_WITHIN, 0, -1):
            same = (words[back:] == words[:-back]) & (of_word[back:] == of_word[:-back])
            repeated[back:][same] = back
        # The first buckets say how far back a word last stood (0: not near).
        hashed = (words % U64(WORD_BUCKETS - REPEAT_WITHIN - 1)).astype(np.int64) + REPEAT_WITHIN + 1
        buckets, owners = [repeated, hashed], [of_word, of_word]
        code = data.astype(np.uint32)
        whole = code
        for n in range(2, max(GRAMS) + 1):
            code = (code[:-1] << np.uint32(8)) | whole[n - 1 :]
            if n in GRAMS:
                mixed = (code ^ np.uint32(n)) * np.uint32(0x9E3779B1)
                mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B)
                own = of_byte[: len(mixed)]
                buckets.append((mixed[: len(own)] >> np.uint32(18)).astype(np.int64) + WORD_BUCKETS)
                owners.append(own)
        # An empty text still has its own line break as a feature.
        buckets.append(np.full(len(group), WORD_BUCKETS))
        owners.append(np.arange(len(group)))
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        yield np.concatenate(buckets)[order], np.bincount(owner, minlength=len(group))
        at = stop


@dataclass(frozen=True)
class QualityModel:
    #: Log odds of label 1 that each bucket adds, and those of an average of 0.
    odds: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 per text."""
        out = [np.empty(0)]
        for buckets, sizes in features(texts):
            starts = np.cumsum(sizes) - sizes
            out.append(np.add.reduceat(self.odds[buckets], starts) / sizes + self.bias)
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out), -30, 30)))


def descend(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    weights: np.ndarray,
    width: int = 8,
    epochs: int = 12,
    rate: float = 0.1,
    batch: int = 64,
) -> QualityModel:
    """Stochastic gradient descent over ``(buckets, shares)`` of each document.

    Each parameter's steps shrink with the squares of its past gradients, so
    rare features learn as fast as common ones.
    """
    random = np.random.default_rng(0)
    vectors = random.normal(0, 1 / width, (BUCKETS, width)).astype(np.float32)
    layer, bias = random.normal(0, 0.5, (width, 2)).astype(np.float32), np.zeros(2, dtype=np.float32)
    seen = [np.full_like(p, 1e-8) for p in (vectors, layer, bias)]
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(rows), batch):
            chosen = order[at : at + batch]
            used, place = np.unique(np.concatenate([rows[i][0] for i in chosen]), return_inverse=True)
            x = np.zeros((len(chosen), len(used)), dtype=np.float32)
            owner = np.repeat(np.arange(len(chosen)), [len(rows[i][0]) for i in chosen])
            x[owner, place] = np.concatenate([rows[i][1] for i in chosen])
            mean = x @ vectors[used]
            logits = mean @ layer + bias
            soft = np.exp(logits - logits.max(axis=1, keepdims=True))
            soft /= soft.sum(axis=1, keepdims=True)
            soft[np.arange(len(chosen)), labels[chosen]] -= 1
            error = soft * (weights[chosen, None] / len(chosen))
            steps = [x.T @ (error @ layer.T), mean.T @ error, error.sum(axis=0)]
            for parameter, past, step, at_rows in zip((vectors, layer, bias), seen, steps, (used, ..., ...)):
                past[at_rows] += step**2
                parameter[at_rows] -= rate * step / np.sqrt(past[at_rows])
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample: int = 2000,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """A model from at most ``sample`` documents of each label (0 and 1).

    The sample goes by the id's hash, so it is the same in every run. Both
    labels weigh the same in training. Rows without a label, an id or a text
    are left out; without any rows, every score is 0.5.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("id").isNotNull()
    )
    parts = [known.where(F.col("label") == v).orderBy(F.xxhash64("id"), "id").limit(sample) for v in (0, 1)]
    chosen = parts[0].unionByName(parts[1])
    rows = (
        docs.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))
        .where(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "id")
        .select("id", "label", "text")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, shares = [], []
            for buckets, sizes in features(utf8(batch, "text")):
                for own in np.split(buckets, np.cumsum(sizes)[:-1]):
                    used, n = np.unique(own, return_counts=True)
                    found.append(used.astype(np.int32).tobytes())
                    shares.append((n / n.sum()).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").cast(pa.string()), batch.column("label"), pa.array(found, pa.binary()), pa.array(shares, pa.binary())],
                ["id", "label", "buckets", "shares"],
            )

    got = rows.mapInArrow(count, "id string, label int, buckets binary, shares binary").toArrow().to_pylist()
    if not got:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    got.sort(key=lambda r: (r["id"], r["label"], r["buckets"]))
    y = np.array([r["label"] for r in got])
    weight = np.array([1 / (y == v).sum() for v in y])
    pairs = [(np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["shares"], np.float32)) for r in got]
    return descend(pairs, y, (weight / weight.mean()).astype(np.float32))


def score(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 in column ``name``.

    Null texts count as empty, and empty texts have a score too. Other
    columns pass through; one that is called ``name`` is replaced.
    """
    kept = [c for c in docs.columns if c != name]
    types = {f.name: f.dataType for f in docs.schema}
    schema = ", ".join([*(f"`{c}` {types[c].simpleString()}" for c in kept), f"`{name}` double"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(model.scores(utf8(batch, text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*kept, name])

    return docs.select(*kept).mapInArrow(task, schema)


def learned_quality(spark: SparkSession, base_dir: str) -> QualityModel:
    """The model of two of three folds of the labelled documents."""
    labels = read_table(spark, base_dir, "labels").where(~in_fold("doc_id", 3, 1))
    return train(read_table(spark, base_dir, "documents"), labels)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = score(docs, learned_quality(spark, base_dir))
    return found.select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
