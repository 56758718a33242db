"""Convert texts to templates by replacing numbers, units and names with typed placeholders."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from feedops.llm.batches import lengths_to_offsets
from feedops.llm.words import SpanHashes, Words

_LITERAL, _NUMBER, _UNIT, _NAME = range(4)

# Each mode replaces the placeholder kinds up to and including its own. Names are detected by
# capitalization, so the first two modes are needed to match copies with different casing.
MATCH_MODES = (_LITERAL, _UNIT, _NAME)

# Slash-separated spellings of each number or unit. A unit is only recognized right after a number.
_NUMBER_WORDS = """
0/zero 1/one 2/two 3/three 4/four 5/five 6/six 7/seven 8/eight 9/nine 10/ten 11/eleven 12/twelve
13/thirteen 14/fourteen 15/fifteen 16/sixteen 17/seventeen 18/eighteen 19/nineteen 20/twenty
30/thirty 40/forty 50/fifty 60/sixty 70/seventy 80/eighty 90/ninety 100/hundred 1000/thousand
"""
_UNIT_WORDS = """
mm/millimeter/millimeters/millimetre/millimetres cm/centimeter/centimeters/centimetre/centimetres
m/meter/meters/metre/metres km/kilometer/kilometers/kilometre/kilometres inch/inches ft/foot/feet
yd/yard/yards mi/mile/miles acre/acres hectare/hectares mph kph
mg/milligram/milligrams g/gram/grams kg/kilogram/kilograms ton/tons/tonne/tonnes oz/ounce/ounces
lb/lbs/pound/pounds ml/milliliter/milliliters/millilitre/millilitres l/liter/liters/litre/litres
cup/cups pint/pints quart/quarts gallon/gallons
s/sec/second/seconds min/minute/minutes h/hr/hour/hours day/days week/weeks month/months year/years
cent/cents usd/dollar/dollars eur/euro/euros yen rupee/rupees percent degree/degrees
watt/watts volt/volts joule/joules calorie/calories kb/kilobytes mb/megabytes gb/gigabytes
"""

# Common sentence-initial words that should not be treated as names.
_SENTENCE_STARTERS = """
after an and are as at before but by calculate each every find for from given how if in is it of on
so suppose that the then there these this to what when where which while who why with
"""


def _build_lexicon() -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Return each lexicon word's hash, its kind, and the hash of its canonical (first) spelling."""
    entries = [
        (spelling, kind, spellings.split("/")[0])
        for kind, vocab in (
            (_NUMBER, _NUMBER_WORDS),
            (_UNIT, _UNIT_WORDS),
            (_LITERAL, _SENTENCE_STARTERS),
        )
        for spellings in vocab.split()
        for spelling in spellings.split("/")
    ]
    spellings, kinds, canonical = zip(*entries)
    hashes = Words.of(spellings).hashes[:, 0]
    canonical_hashes = Words.of(canonical).hashes[:, 0]
    return pd.Index(hashes), np.array(kinds, np.uint8), canonical_hashes


_LISTED, _LISTED_KINDS, _LISTED_VALUES = _build_lexicon()


class Templates:
    """The concatenated words of a batch of texts, each with its kind and slot value."""

    def __init__(self, texts: Sequence[str | None]):
        words = Words.of(texts)
        self.offsets = words.offsets
        self._words = words.hashes[:, 0]
        self._kinds = np.where(
            words.is_number, _NUMBER, words.is_capitalized * np.uint8(_NAME)
        )
        self._values = self._words.copy()

        lexicon_idx = _LISTED.get_indexer(self._words)
        matched = np.flatnonzero(lexicon_idx >= 0)
        self._kinds[matched] = _LISTED_KINDS[lexicon_idx[matched]]
        self._values[matched] = _LISTED_VALUES[lexicon_idx[matched]]
        follows_number = np.concatenate([[False], self._kinds == _NUMBER])
        follows_number[self.offsets] = False
        self._kinds[(self._kinds == _UNIT) & ~follows_number[:-1]] = _LITERAL

    def window_hashes(self, mode: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and template hashes of `width`-word windows, ignoring text boundaries.

        A window that is mostly slots would match any list of numbers or names, so its hashed span
        is extended within its text until it holds half a window's worth of literal words. It is
        emitted once for each way to split the extra words between left and right context. Every
        window of a copied passage therefore matches, provided the passage has that many literals.
        """
        is_slot = self._is_slot(self._kinds, mode)
        min_literals = (width + 1) // 2
        spans = SpanHashes(np.where(is_slot, self._kinds, self._words))
        literals_before = lengths_to_offsets(~is_slot)
        num_missing = min_literals - (
            literals_before[width:] - literals_before[:-width]
        )
        regular = np.flatnonzero(num_missing <= 0)
        extended = np.flatnonzero(num_missing > 0)
        starts = [regular]
        hashes = [spans.of(slice(0, -width), slice(width, None))[regular]]

        # Literals are indexed from 1. Out-of-range indices map to sentinels outside every text.
        literal_positions = np.concatenate(
            [[-1], np.flatnonzero(~is_slot), [len(is_slot)]]
        )
        rows = self.offsets.searchsorted(extended, "right") - 1
        for num_left in range(min_literals + 1):
            num_right = num_missing[extended] - num_left
            first = literal_positions.take(
                literals_before[extended] + 1 - num_left, mode="clip"
            )
            last = literal_positions.take(
                literals_before[extended + width] + num_right, mode="clip"
            )
            lo = np.minimum(first, extended)
            hi = np.maximum(last + 1, extended + width)
            valid = (
                (num_right >= 0)
                & (lo >= self.offsets[rows])
                & (hi <= self.offsets[rows + 1])
            )
            # Distinguish windows that extend to the same span by their offset within it.
            window_offsets = (extended - lo)[valid].astype(np.uint64)
            starts.append(extended[valid])
            hashes.append(spans.of(lo[valid], hi[valid]) + window_offsets)
        return np.concatenate(starts), np.concatenate(hashes).view(np.int64)

    def windows(
        self, mode: int, width: int, starts: np.ndarray, hashes: np.ndarray
    ) -> pa.Table:
        """Build a table of the given windows, dropping those that cross a text boundary.

        Each window has its text's index (`row`) and word count (`words`), its `position` in the
        text, its `template` hash, and its slot values: `names`, and `quantities` for other kinds.
        """
        rows = self.offsets.searchsorted(starts, "right") - 1
        word_idx = starts[:, None] + np.arange(width)
        kinds = self._kinds[word_idx]
        values = self._values[word_idx].view(np.int64)
        is_slot = self._is_slot(kinds, mode)

        def collect_slot_values(mask: np.ndarray) -> pa.ListArray:
            return pa.ListArray.from_arrays(
                lengths_to_offsets(mask.sum(axis=1)), values[mask]
            )

        columns = {
            "row": rows,
            "words": np.diff(self.offsets)[rows],
            "reading": np.full(len(starts), mode),
            "width": np.full(len(starts), width),
            "template": hashes,
            "position": starts - self.offsets[rows],
            "names": collect_slot_values(is_slot & (kinds == _NAME)),
            "quantities": collect_slot_values(is_slot & (kinds != _NAME)),
        }
        in_bounds = starts + width <= self.offsets[rows + 1]
        return pa.table(columns).filter(in_bounds)

    @staticmethod
    def _is_slot(kinds: np.ndarray, mode: int) -> np.ndarray:
        return (kinds != _LITERAL) & (kinds <= mode)
