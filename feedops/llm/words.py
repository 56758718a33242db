"""Vectorized word segmentation and hashing for batches of texts."""

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from feedops.llm.batches import lengths_to_offsets

_SEPARATOR, _LETTER, _DIGIT, _IDEOGRAPH = range(4)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER
    return _DIGIT if category == "Nd" else _SEPARATOR


# Both lookup tables cover the Basic Multilingual Plane. Characters outside it act as separators.
_CHARACTER_CLASSES = np.array(
    [_classify_character(chr(codepoint)) for codepoint in range(0x10000)], np.uint8
)
_CASEFOLD_TABLE = np.array(
    [ord(chr(codepoint).casefold()[0]) for codepoint in range(0x10000)], np.uint16
)

# Scan text in chunks that end at whitespace, so per-character arrays do not grow with text length.
_CHUNK_PATTERN = re.compile(r".{1,131072}\S*", re.DOTALL)

_NUMBER_PUNCTUATION = [ord(char) for char in ".,/:"]
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class SpanHashes:
    """Computes a 64-bit hash of any array span in constant time using polynomial prefix sums."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values) + 1, _HASH_MULTIPLIER, np.uint64).cumprod()
        self._sums = np.cumulative_sum(values * powers[:-1], include_initial=True)
        self._shifts = powers[::-1]
        self._unit = np.uint64(pow(_HASH_MULTIPLIER, -len(values), 2**64))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        hashes = (
            (self._sums[ends] - self._sums[starts]) * self._shifts[starts] * self._unit
        )
        hashes ^= hashes >> 31
        hashes *= _HASH_MULTIPLIER
        return hashes ^ (hashes >> 29)


@dataclass(frozen=True)
class Words:
    """Flattened word features for a batch of texts; text i spans `offsets[i]:offsets[i + 1]`.

    A word is a run of letters, a number such as 1,200.50, or a single character of a script written
    without spaces. Null texts have no words. Each row of `hashes` holds a word's full hash followed
    by its prefix hashes, computed after NFKC normalization and case folding. `is_capitalized` is
    true if the first character is uppercase and the last is not.
    """

    hashes: np.ndarray
    is_number: np.ndarray
    is_capitalized: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str | None], prefixes: Sequence[int] = ()) -> "Words":
        texts = [
            unicodedata.normalize("NFKC", text or "").replace("ß", "ss")
            for text in texts
        ]
        chunks = _CHUNK_PATTERN.finditer("\n".join([*texts, "\n"]))
        scans = [_scan_words(chunk[0], chunk.start(), prefixes) for chunk in chunks]
        starts, *features = map(np.concatenate, zip(*scans))
        return cls(
            *features,
            starts.searchsorted(lengths_to_offsets([len(text) + 1 for text in texts])),
        )


def _scan_words(
    text: str, base_offset: int, prefixes: Sequence[int]
) -> tuple[np.ndarray, ...]:
    """Return word starts shifted by `base_offset`, then word features in `Words` field order."""
    codepoints = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4").astype(np.intp)
    char_classes = _CHARACTER_CLASSES.take(codepoints, mode="clip")
    casefolded = _CASEFOLD_TABLE.take(codepoints, mode="clip")
    between_digits = (
        np.flatnonzero((char_classes[:-2] == _DIGIT) & (char_classes[2:] == _DIGIT)) + 1
    )
    char_classes[
        between_digits[np.isin(codepoints[between_digits], _NUMBER_PUNCTUATION)]
    ] = _DIGIT

    is_boundary = (char_classes[1:] != char_classes[:-1]) | (
        char_classes[1:] == _IDEOGRAPH
    )
    starts = np.flatnonzero(is_boundary & (char_classes[1:] != _SEPARATOR)) + 1
    ends = np.flatnonzero(is_boundary & (char_classes[:-1] != _SEPARATOR)) + 1
    hasher = SpanHashes(casefolded)
    prefix_ends = [np.minimum(ends, starts + size) for size in prefixes]
    hashes = np.stack(
        [hasher.of(starts, span_ends) for span_ends in (ends, *prefix_ends)], axis=1
    )
    is_upper = codepoints != casefolded
    is_capitalized = is_upper[starts] & ~is_upper[ends - 1]
    return (
        starts + base_offset - 1,
        hashes,
        char_classes[starts] == _DIGIT,
        is_capitalized,
    )
