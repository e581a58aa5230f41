"""Packing tokenised examples into training sequences.

A sequence holds at most so many tokens, so many segments (pieces of
examples, each of which costs an attention mask entry) and so many tokens
that bear loss. Placing pieces under all three limits is vector bin packing:
the open sequence takes the piece whose demand has the largest dot product
with the room left in each dimension, so scarce room weighs less and pieces
that fit its shape come first.

Examples longer than a sequence are cut. A gap that no piece fits is filled
by cutting one. What another limit keeps short of tokens, and what remains at the
end, goes into sequences whose lengths are powers of two, so next to nothing is
padding. Each task packs the rows it
reads; nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tokens import tokenizer
from encore.session import read_table


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048
    #: Gaps of fewer tokens stay empty rather than cut an example.
    shortest_cut: int = 16


@dataclass(frozen=True)
class Piece:
    """Tokens ``[start, stop)`` of example ``doc``; those from ``answer`` on bear loss."""

    doc: int
    start: int
    stop: int
    answer: int

    @property
    def demand(self) -> tuple[int, int, int]:
        return self.stop - self.start, 1, max(0, self.stop - max(self.start, self.answer))

    def cut(self, tokens: int, loss: int) -> tuple[Piece, Piece | None]:
        """The longest front part within both limits, and the rest."""
        at = min(self.start + tokens, max(self.start, self.answer) + loss, self.stop)
        front = Piece(self.doc, self.start, at, self.answer)
        return front, Piece(self.doc, at, self.stop, self.answer) if at < self.stop else None


class _Waiting:
    """Pieces that wait for a place, by demand.

    Pieces of equal demand are equally good, so a choice looks at each different
    demand once, however many pieces wait.
    """

    def __init__(self, pieces: list[Piece]):
        self.number: dict[tuple[int, int], int] = {}
        self.pieces: list[list[Piece]] = []
        #: Tokens and loss-bearing tokens by demand; infinite where none waits.
        self.tokens, self.loss = np.full((2, 256), np.inf)
        self.left = 0
        for piece in pieces:
            self.add(piece)

    def add(self, piece: Piece) -> None:
        demand = piece.demand[0], piece.demand[2]
        at = self.number.setdefault(demand, len(self.pieces))
        if at == len(self.pieces):
            self.pieces.append([])
            if at == len(self.tokens):
                empty = np.full(at, np.inf)
                self.tokens, self.loss = np.concatenate([self.tokens, empty]), np.concatenate([self.loss, empty])
        self.pieces[at].append(piece)
        self.tokens[at], self.loss[at] = demand
        self.left += 1

    def take(self, at: int) -> Piece:
        piece = self.pieces[at].pop()
        if not self.pieces[at]:
            self.tokens[at] = np.inf
        self.left -= 1
        return piece

    def best(self, tokens: int, loss: int, limits: Limits) -> int | None:
        """The demand that fits and has the largest dot product with the room
        left, each dimension as a share of its limit. A piece is one segment,
        which adds the same to all."""
        fits = (self.tokens <= tokens) & (self.loss <= loss)
        weight = tokens / limits.tokens**2, loss / limits.loss_tokens**2
        score = np.where(fits, self.tokens, -1.0) * weight[0] + np.where(fits, self.loss, 0.0) * weight[1]
        at = int(score.argmax())
        return at if fits[at] else None

    def longest(self) -> int:
        return int(np.where(np.isfinite(self.tokens), self.tokens, -1.0).argmax())


def place(pieces: list[Piece], limits: Limits) -> Iterator[tuple[list[Piece], bool]]:
    """Sequences of pieces by the dot-product heuristic, and whether each is full.

    Pieces each fit an empty sequence. Every token of every piece comes out
    exactly once. A sequence is full if one of its dimensions is; only the last
    may not be.
    """
    waiting = _Waiting(pieces)
    while waiting.left:
        tokens, segments, loss = limits.tokens, limits.segments, limits.loss_tokens
        chosen = []
        while waiting.left and segments:
            at = waiting.best(tokens, loss, limits)
            if at is not None:
                piece = waiting.take(at)
            elif min(tokens, loss) >= limits.shortest_cut:
                piece, rest = waiting.take(waiting.longest()).cut(tokens, loss)
                if rest:
                    waiting.add(rest)
            else:
                break
            chosen.append(piece)
            tokens, segments, loss = tokens - piece.demand[0], segments - 1, loss - piece.demand[2]
        yield chosen, not segments or min(tokens, loss) < limits.shortest_cut


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The pieces in order, cut into sequences whose lengths are powers of two."""
    total = sum(p.stop - p.start for p in pieces)
    queue = pieces[::-1]
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        sequence = []
        while room:
            front, rest = (p := queue.pop()).cut(room, p.stop)
            sequence.append(front)
            room -= front.stop - front.start
            if rest:
                queue.append(rest)
        yield sequence


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    end_id: int = 1,
    limits: Limits = Limits(),
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """One row per piece: where it comes from, its token ids, where it goes.

    Columns: ``id_column``, ``start`` (tokens of the example before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. ``end_id`` closes every
    example. With ``prompt``, that column's text comes first and bears no
    loss. Null texts count as empty (one piece with the end id alone);
    repeated rows are packed as often as they occur; other columns are not
    looked at. An empty table gives an empty result. About ``pool_tokens``
    tokens are in memory at a time.
    """
    inputs = [F.col(id_column).alias("id"), F.col(text).cast("string").alias("text")]
    inputs.append((F.col(prompt).cast("string") if prompt else F.lit(None).cast("string")).alias("prompt"))
    rows = docs.select(*inputs)
    kind = rows.schema["id"].dataType.simpleString()
    schema = (
        f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
        "sequence_id bigint, offset bigint"
    )
    end = np.array([end_id], dtype="<u4").tobytes()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_path).encode
        next_id = TaskContext.get().partitionId() << 36
        keys: list = []
        ids: list[bytes] = []
        pieces: list[Piece] = []
        held = 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal keys, ids, pieces, held, next_id
            out: list[tuple] = []
            again: list[Piece] = []
            for sequence, full in place(pieces, limits):
                used = sum(p.stop - p.start for p in sequence)
                if used > limits.tokens - limits.shortest_cut or used & (used - 1) == 0:
                    done = [sequence]
                elif full or last:
                    done = list(powers_of_two(sequence))
                else:
                    again += sequence
                    continue
                for pieces_of_one in done:
                    offset = 0
                    for p in pieces_of_one:
                        n = p.stop - p.start
                        out.append(
                            (keys[p.doc], p.start, n, ids[p.doc][4 * p.start : 4 * p.stop],
                             len(ids[p.doc]) // 4, next_id, offset)
                        )
                        offset += n
                    next_id += 1
            if out:
                columns = dict(zip(("id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"), zip(*out)))
                yield pa.RecordBatch.from_pydict(columns, schema=arrow)
            kept = sorted({p.doc for p in again})
            number = {doc: i for i, doc in enumerate(kept)}
            keys, ids = [keys[d] for d in kept], [ids[d] for d in kept]
            pieces = [Piece(number[p.doc], p.start, p.stop, p.answer) for p in again]
            held = sum(p.stop - p.start for p in pieces)

        arrow = None
        for batch in batches:
            arrow = arrow or pa.schema(
                [("id", batch.schema.field("id").type), ("start", pa.int64()), ("length", pa.int64()),
                 ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
            )
            for key, body, head in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "prompt"))):
                asked = encode(head or "")
                example = asked + encode(body or "") + end
                rest: Piece | None = Piece(len(keys), 0, len(example) // 4, len(asked) // 4)
                keys.append(key)
                ids.append(example)
                held += len(example) // 4
                while rest:
                    piece, rest = rest.cut(limits.tokens, limits.loss_tokens)
                    pieces.append(piece)
                if held >= pool_tokens:
                    yield from packed(last=False)
        if pieces:
            yield from packed(last=True)

    return rows.mapInArrow(task, schema).withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document in sequences of 2,048 tokens, with a checksum per piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, base_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
