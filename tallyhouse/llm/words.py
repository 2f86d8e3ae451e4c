"""Per-task caching of word tokenization, for byte-level vocabularies that never merge across word boundaries."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import pack_binary, unpack_binary

# Pre-tokenization pattern for the 50k byte-level vocabularies. Merges are applied within each match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORD_CACHE_SIZE = 700_000
_MAX_CACHED_WORD_BYTES = 40

# The last two UTF-8 bytes of each non-ASCII whitespace character, packed into an integer.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets where the split pattern starts a new match, regardless of text past the next byte.

    Boundaries occur before a space or line feed that follows non-whitespace, after such a line feed if visible ASCII
    follows, and before a period or comma that follows an ASCII letter.
    """
    prev_byte, byte = data[1:-2], data[2:-1]
    spaces = (
        np.flatnonzero(
            ((byte == ord(" ")) | (byte == ord("\n"))) & (prev_byte > ord(" "))
        )
        + 2
    )
    spaces = spaces[
        ~np.isin(
            data[spaces - 2].astype(np.int32) << 8 | data[spaces - 1],
            _MULTIBYTE_SPACE_SUFFIXES,
        )
    ]
    line_starts = spaces[data[spaces] == ord("\n")] + 1
    punctuation = np.flatnonzero((byte == ord(".")) | (byte == ord(","))) + 2
    is_visible = (data[line_starts] > ord(" ")) & (data[line_starts] < 127)
    is_letter = (data[punctuation - 1] | 32) - ord("a") < 26
    return np.concatenate((spaces, line_starts[is_visible], punctuation[is_letter]))


class WordEncoder:
    """Batch text encoder that caches a function mapping a list of words to each word's packed token ids.

    Args:
        by_words: If false, treat each text as a single word, which works with any tokenizer.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[bytes]],
        by_words: bool = True,
    ):
        self._encode_words = encode_words
        self._by_words = by_words
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them."""
        data, offsets = unpack_binary(texts)
        boundaries = (
            np.sort(np.concatenate((offsets, word_boundaries(data))))
            if self._by_words
            else offsets
        )
        words = pack_binary(data, boundaries).dictionary_encode()
        encoded_words = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, word_offsets = unpack_binary(
            pa.array(encoded_words, pa.binary()).take(words.indices)
        )
        return ids.view("<u4"), word_offsets[np.searchsorted(boundaries, offsets)] // 4

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self._remembered) > _WORD_CACHE_SIZE:
            self._remembered.clear()
        encoded = list(map(self._remembered.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._encode_words([words[i].decode() for i in cache_misses]),
            strict=True,
        ):
            encoded[i] = ids
            if len(words[i]) <= _MAX_CACHED_WORD_BYTES:
                self._remembered[words[i]] = ids
        return encoded
