"""Pre-tokenization for byte-pair encoding that splits text at exactly the same boundaries as tiktoken.

The ``regex`` module and tiktoken each bundle their own Unicode tables. If the Unicode versions differ, they
disagree on whether recently added characters are letters or numbers, so the same pattern produces different splits.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import regex
import tiktoken

from tallyhouse.llm.words import SPLIT_PATTERN

# A placeholder for each class that varies by Unicode version: a member the split pattern does not match as a literal.
_CLASS_PLACEHOLDERS = {r"\p{L}+": "x", r"\p{N}+": "0"}
_DEFAULT_PLACEHOLDER = "#"


@cache
def disputed_characters() -> dict[str, str]:
    """Map each character the two libraries classify differently to an unambiguous placeholder of its tiktoken class."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    placeholders = {}
    for pattern, placeholder in _CLASS_PLACEHOLDERS.items():
        # With no merges, the encoding returns the raw bytes of the text matched by its pattern.
        matcher = tiktoken.Encoding(
            "members", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        expected = set(bytes(matcher.encode_ordinary(characters)).decode())
        actual = set("".join(regex.findall(pattern, characters)))
        placeholders = (
            dict.fromkeys(actual - expected, _DEFAULT_PLACEHOLDER)
            | placeholders
            | dict.fromkeys(expected - actual, placeholder)
        )
    return placeholders


class PreTokenizer:
    """Splits text with the split pattern, substituting placeholders for :func:`disputed_characters` while matching."""

    def __init__(self, placeholders: Mapping[str, str]):
        self._matches = regex.compile(SPLIT_PATTERN).findall
        self._disputed = frozenset(placeholders)
        self._stand_ins = str.maketrans(dict(placeholders))

    def split(self, text: str) -> list[str]:
        if text.isascii() or self._disputed.isdisjoint(text):
            return self._matches(text)
        offsets = accumulate(
            map(len, self._matches(text.translate(self._stand_ins))), initial=0
        )
        return [text[start:stop] for start, stop in pairwise(offsets)]
