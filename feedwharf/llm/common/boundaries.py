"""Find byte offsets where UTF-8 text can be split without changing its tokenization.

A boundary finder takes a buffer of concatenated texts and an offset range, and returns the
offsets in that range before which it is safe to split.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

import numpy as np

BoundaryFinder = Callable[[np.ndarray, int, int], np.ndarray]


def _build_byte_mask(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), list("".join(characters).encode()))


# Every character that a regex engine may treat as whitespace. The highest is U+3000.
_SPACES = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [chr(0x180E)]
_IS_ASCII_SPACE = _build_byte_mask(filter(str.isascii, _SPACES))
_MULTIBYTE_SPACES = [
    int.from_bytes(space.encode()) for space in _SPACES if not space.isascii()
]
_IS_LETTER = _build_byte_mask(string.ascii_letters)
_IS_LETTER_OR_DIGIT = _build_byte_mask(string.ascii_letters + string.digits)


def make_word_boundary_finder(added_tokens: Iterable[str]) -> BoundaryFinder:
    """Build a finder for byte-level BPE, whose pre-tokenizer never extends a token past a word end.

    It is safe to split at the start of a whitespace run, and before punctuation that follows a
    letter or digit. It never splits before a character that occurs in one of the ``added_tokens``
    after the first position.
    """
    in_added_token = _build_byte_mask(token[1:] for token in added_tokens)
    is_delimiter = (
        _build_byte_mask(string.whitespace + string.punctuation) & ~in_added_token
    )

    def find_boundaries(data: np.ndarray, start: int, stop: int) -> np.ndarray:
        offsets = start + np.flatnonzero(is_delimiter[data[start:stop]])
        is_safe = _IS_LETTER_OR_DIGIT[data[offsets - 1]]
        remaining = np.flatnonzero(~is_safe)
        is_safe[remaining] = _IS_ASCII_SPACE[
            data[offsets[remaining]]
        ] & ~_follows_space(data, offsets[remaining])
        return offsets[is_safe]

    return find_boundaries


def lone_spaces(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Find single spaces between ASCII letters, for tokenizers that encode each word separately."""
    offsets = start + np.flatnonzero(data[start:stop] == ord(" "))
    return offsets[
        _IS_LETTER[data[offsets - 1]] & _IS_LETTER[data.take(offsets + 1, mode="clip")]
    ]


def nowhere(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Return no split points, for tokenizers whose tokens may span any boundary."""
    return np.empty(0, np.int64)


def _follows_space(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    first, second, last = (
        data.take(offsets - lag, mode="clip").astype(int) for lag in (3, 2, 1)
    )
    two_bytes = second << 8 | last
    is_multibyte_space = np.isin(two_bytes, _MULTIBYTE_SPACES) | np.isin(
        first << 16 | two_bytes, _MULTIBYTE_SPACES
    )
    return _IS_ASCII_SPACE[last] | is_multibyte_space
