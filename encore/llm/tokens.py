"""Token ids of whole texts at corpus speed.

Byte-level BPE never merges across a space between two words, so the ids of
a text are those of its words in order. Each worker keeps the ids of words
it has met; only new words are encoded.
"""

from __future__ import annotations

import json
import re
from array import array

import tiktoken
from tokenizers import Tokenizer

#: How the byte-level tokenizer splits text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space between two words: ids never reach across it.
GAP = re.compile(r"(?<=\S) (?=\S)")
DOUBLE = re.compile(r"\s\s|^\s|\s$")
#: Words whose ids a worker keeps; the table starts anew beyond that.
KNOWN_WORDS = 1 << 20
#: Longer stretches without a single space between words go to the whole
#: tokenizer: the fast one cannot split very long runs of white space.
LONGEST_WORD = 1 << 16


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    itself if it prints, else the next one from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


class _Known(dict):
    """Ids (little-endian, 32 bits each) of words, found when first asked for."""

    def __init__(self, encode, whole, before: str):
        self.encode, self.whole, self.before = encode, whole, before

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONGEST_WORD:
            return array("I", self.whole.encode(self.before + word, add_special_tokens=False).ids).tobytes()
        if len(self) >= KNOWN_WORDS:
            self.clear()
        ids = self[word] = array("I", self.encode(self.before + word)).tobytes()
        return ids


class WordTokenizer:
    """Encodes texts with a byte-level BPE tokenizer file (``tokenizers``
    JSON), without adding special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec["added_tokens"]]
        of = _byte_characters()
        ranks = {
            bytes(of[c] for c in piece): i
            for piece, i in spec["model"]["vocab"].items()
            if piece not in self.special
        }
        merges = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_file(path)
        self.first = _Known(merges.encode_ordinary, self.whole, "")
        self.later = _Known(merges.encode_ordinary, self.whole, " ")

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        words = GAP.split(text) if DOUBLE.search(text) else text.split(" ")
        return self.first[words[0]] + b"".join(map(self.later.__getitem__, words[1:]))


_loaded: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, loaded once per worker."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
