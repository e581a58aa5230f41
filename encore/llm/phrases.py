"""Removal of passages that documents share, located by phrase automata.

Passages that recur in the corpus are confirmed first. Each shard of
documents then gets an Aho-Corasick automaton of the confirmed passages that
occur in it, over words rather than characters, and streams its documents
through it: every occurrence is found in one pass, word by word, however
many passages there are. An automaton is never larger than its shard's text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.repeats import Passage, merged, without_repeats, word_values
from encore.session import read_table

WORDS_AT_ONCE = 1 << 19


def _occurrences(texts: list[tuple[int, ...]], runs: list[list[tuple[int, int]]]) -> Iterator[list[tuple[int, int]]]:
    """Maximal stretches of each text that confirmed passages cover."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for words, own in zip(texts, runs):
        for start, stop in own:
            automaton.add_word(words[start:stop], stop - start)
    if not len(automaton):
        yield from ([] for _ in texts)
        return
    automaton.make_automaton()
    for words in texts:
        found = automaton.iter(words) if words else ()
        yield merged([{"start": end + 1 - length, "stop": end + 1} for end, length in found])


def _stream(texts: list[bytes], runs: list[list[tuple[int, int]]]) -> Iterator[tuple[int, list[tuple[int, int]], bytes]]:
    numbers: dict[bytes, int] = {}
    at, size, shard = 0, 0, []
    for i, text in enumerate(texts):
        shard.append(text.split())
        size += len(shard[-1])
        if size < WORDS_AT_ONCE and i < len(texts) - 1:
            continue
        if any(runs[at : i + 1]):
            coded = [tuple(numbers.setdefault(w, len(numbers)) for w in words) for words in shard]
            covered = _occurrences(coded, runs[at : i + 1])
        else:
            covered = ([] for _ in shard)
        for words, removed in zip(shard, covered):
            keep = np.ones(len(words), dtype=bool)
            for start, stop in removed:
                keep[start:stop] = False
            yield len(words), removed, b" ".join(w for w, k in zip(words, keep) if k)
        numbers, at, size, shard = {}, i + 1, 0, []


def remove_repeated_passages(
    docs: DataFrame, words: int = 35, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every row without the words of passages of ``words`` words that start
    anywhere else too.

    Columns: ``id_column``, ``n_units`` (words of the text), ``removed``
    (maximal runs of words, ``start`` to ``stop``) and ``kept`` (the other
    words, joined by one space, as UTF-8). ASCII white space separates words,
    which are compared as they are. All copies go, the first included. Null
    texts have no words; repeated rows are copies of each other; an empty
    table gives an empty result.
    """
    return without_repeats(docs, Passage(word_values, words, max(1, words // 3)), _stream, id_column, text)


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without its 35-word passages that stand elsewhere too."""
    found = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["stop"] - r["start"])
    return found.select(
        "doc_id", F.col("n_units").alias("n_words"), size.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256")
    )
