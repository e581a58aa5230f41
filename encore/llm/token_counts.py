"""Token counts under a unigram tokenizer, without making the tokens.

The best segmentation of a word has the highest sum of piece scores. An
Aho-Corasick automaton lists every vocabulary piece that ends at each
character; a running table keeps, for each end, the best score and how many
pieces lead there. Equal scores go to the segmentation whose last piece is
longer, as unigram tokenizers do. Characters that no piece covers become one
piece per UTF-8 byte where the model has byte pieces. Words repeat, so each
worker remembers the counts of words it has seen.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import read_table

SPACE = "▁"
#: An unknown character scores this much less than the least likely piece.
UNKNOWN_PENALTY = 10.0
KNOWN_WORDS = 1 << 20


def vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece model with log-probabilities.

    The file orders pieces by frequency but has no probabilities; they follow
    Zipf's law over that order. Control pieces are left out, and so are byte
    pieces, which never match text: see :func:`has_byte_pieces`.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    total = math.log(sum(1 / (i + 1) for i in range(len(pieces))))
    return [(piece, -math.log(i + 1) - total) for i, piece in enumerate(pieces)]


def has_byte_pieces(path: str) -> bool:
    """Whether a sentencepiece model spells unknown characters in bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return any(model.is_byte(i) for i in range(model.get_piece_size()))


class PieceCounter(dict):
    """Number of pieces of each word, found when first asked for.

    An unknown character counts as its UTF-8 bytes; without ``byte_pieces``,
    neighbouring unknown characters are one piece.
    """

    def __init__(self, pieces: list[tuple[str, float]], byte_pieces: bool = True):
        self.byte_pieces = byte_pieces
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.single = {piece for piece, _ in pieces if len(piece) == 1}

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        count = self[word] = self.count(SPACE + word)
        return count

    def count(self, word: str) -> int:
        """Pieces of the best segmentation."""
        n = len(word)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, match in self.automaton.iter(word):
            ends[end].append(match)
        # Best score, pieces and whether the last one is unknown, by end.
        scores, counts, open_end = [0.0], [0], [False]
        for end in range(n):
            best, count, is_unknown = -math.inf, 0, False
            # Longest first: only a higher score replaces an earlier start.
            for length, score in sorted(ends[end], reverse=True):
                start = end + 1 - length
                if scores[start] + score > best:
                    best, count, is_unknown = scores[start] + score, counts[start] + 1, False
            if word[end] not in self.single and scores[end] + self.unknown > best:
                more = len(word[end].encode()) if self.byte_pieces else not open_end[end]
                best, count, is_unknown = scores[end] + self.unknown, counts[end] + more, True
            scores.append(best)
            counts.append(count)
            open_end.append(is_unknown)
        return counts[n]

    def of_text(self, text: str) -> int:
        """Pieces of a whole text; words start at spaces."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        return sum(map(self.__getitem__, words[1:] if words[0] == "" else words))


_loaded: dict[str, PieceCounter] = {}


def count_tokens(docs: DataFrame, model_path: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_column``, ``n_tokens`` and ``n_chars`` of every row.

    Null and empty texts have no tokens; repeated rows each come out.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_path not in _loaded:
            _loaded[model_path] = PieceCounter(vocabulary(model_path), has_byte_pieces(model_path))
        count = _loaded[model_path].of_text
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(count, texts), pa.int64()), pa.array(map(len, texts), pa.int64())],
                ["id", "n_tokens", "n_chars"],
            )

    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens bigint, n_chars bigint"
    return rows.mapInArrow(task, schema).withColumnRenamed("id", id_column)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, base_dir, "documents"), path)
