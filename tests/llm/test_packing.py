"""Packing of texts that strain the tokenizer or the packer. All made up."""

from __future__ import annotations

import os
import time
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm import packing
from encore.llm.tokens import tokenizer

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("run", [" ", "\n", "\t \n", "a", "!", "é", "12", "a  "])
def test_very_long_runs_are_tokenised_like_any_text(run):
    text = "Start " + run * (10**6 // len(run)) + " end."
    whole = Tokenizer.from_file(BPE).encode(text, add_special_tokens=False).ids
    assert tokenizer(BPE).encode(text) == array("I", whole).tobytes()


def pieces(lengths):
    return [packing.Piece(i, 0, n, 0) for i, n in enumerate(lengths)]


def test_time_grows_with_the_number_of_short_texts():
    def seconds(n):
        start = time.process_time()
        placed = list(packing.place(pieces(1 + i % 40 for i in range(n)), packing.Limits()))
        assert sum(len(s) for s, _ in placed) >= n and all(full for _, full in placed[:-1])
        return time.process_time() - start
    seconds(2000)
    assert seconds(64000) < 40 * max(seconds(4000), 0.02)


def test_a_task_full_of_short_texts_ends(spark):
    rows = spark.range(20000, numPartitions=1).select(F.col("id").alias("doc_id"), F.lit("Hi.").alias("text"))
    packed = packing.pack(rows, BPE, pool_tokens=4096)
    whole = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.count(F.lit(1)).alias("pieces"))
    tokens = rows.count() * packed.first()["doc_tokens"]
    assert packed.agg(F.sum("length")).first()[0] == tokens
    # Each is a power of two long or all but full, so little is padding.
    assert whole.where("pieces > 128 or (n & (n - 1) != 0 and n <= 2032)").isEmpty()
