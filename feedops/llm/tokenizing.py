"""Texts to token ids with the `tokenizers` library, which is asked about each word only once."""

import os
import string
from array import array
from collections.abc import Callable, Iterable
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedops.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    gather,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)

_ID_BYTES = 4
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

# A word is remembered by its bytes, filled up with 0xFF, which UTF-8 never uses.
_KEY_BYTES = 16
_KEY_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8))
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0x2545F4914F6CDD1D)

# The slots of the word cache, and the words after which it starts afresh.
_SLOT_BITS = 22
_MAX_CACHED_WORDS = 1_500_000


class TextEncoder:
    """Gives the ids that the tokenizer gives whole texts, without special tokens, cuts or padding.

    Some tokenizers ignore case and white space and never merge a letter with punctuation. Their ids
    can be put together from those of the words, which is many times faster. Whether this one does
    is tested on a probe text; any other encodes the texts whole. Lists of ids are handled as their
    bytes, which Arrow gathers faster.
    """

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._as_model_sees = {
            ord(letter): self._prepared(letter) for letter in _LATIN_LETTERS
        }
        self._cache = _WordCache(self._encode_words)
        probe = pa.array([self._probe_text()])
        self.by_word = self._encode_by_word(probe) == self._encode_whole(probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and their offsets. A null text has none."""
        encode = self._encode_by_word if self.by_word else self._encode_whole
        parts = [encode(texts[part].fill_null("")) for part in text_slices(texts)]
        data, offsets = flatten_bytes(
            pa.chunked_array(parts, pa.large_binary()).combine_chunks()
        )
        return data.view(np.uint32), offsets // _ID_BYTES

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        found = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return _pack_token_ids(text.ids for text in found)

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        if len(self._cache) > _MAX_CACHED_WORDS:
            self._cache = _WordCache(self._encode_words)
        data, offsets = flatten_bytes(texts)
        starts, ends = _word_spans(data, offsets)
        ids, word_offsets = flatten_bytes(
            self._cache.ids_of(data, starts, ends - starts)
        )
        return unflatten_bytes(ids, word_offsets[starts.searchsorted(offsets)])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """A word of Latin letters is prepared letter by letter, and then needs only the model."""
        is_latin = np.asarray(pc.match_substring_regex(words, f"^[{_LATIN_LETTERS}]+$"))
        latin = words.filter(is_latin).to_numpy(zero_copy_only=False)
        prepared = (word.translate(self._as_model_sees) for word in latin)
        found = map(self._tokenizer.model.tokenize, prepared)
        id_of = attrgetter("id")
        ids = _pack_token_ids(map(id_of, tokens) for tokens in found)
        both = pa.concat_arrays([self._encode_whole(words.filter(~is_latin)), ids])
        return both.take(is_latin.argsort(stable=True).argsort())

    def _prepared(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if splitter is not None:
            text = "".join(piece for piece, _ in splitter.pre_tokenize_str(text))
        return text

    def _probe_text(self) -> str:
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        marks = [
            f"it{mark}s café{mark}{mark} {mark}"
            for mark in [*string.punctuation, *added]
        ]
        return " ".join(
            ["One of the\nMANY  Words, etc. in 12 345.\n\n", _LATIN_LETTERS, *marks]
        )


class _WordCache:
    """The ids of the words seen so far, in a hash table that NumPy probes for many words at once.

    A slot holds the latest word that hashed to it, and a hit is confirmed by comparing the bytes.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        # Entry 0, to which free slots lead, is the empty word.
        self._keys = bytearray(_KEY_PADDING_MASKS[0])
        self._ids = bytearray()
        self._offsets = bytearray(np.zeros(2, np.int64))

    def __len__(self) -> int:
        return len(self._keys) // _KEY_BYTES

    def ids_of(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        """The ids of the words at these places of some bytes."""
        data = np.pad(data, (0, _KEY_BYTES))
        # An initial is lowered unless a combining mark may follow, with which case matters.
        capitals = starts.compress(gather(data, starts) - ord("A") < 26)
        data[capitals.compress(data[capitals + 1] <= 0xC3)] |= 0x20

        from_each_byte = np.ndarray(
            len(data) - _KEY_BYTES, f"V{_KEY_BYTES}", data, strides=(1,)
        )
        keys = from_each_byte[starts].view(np.uint64).reshape(-1, 2)
        keys |= _KEY_PADDING_MASKS.take(lengths, axis=0, mode="clip").view(np.uint64)
        hashes = keys[:, 0] * _HASH_MULTIPLIERS[0] + keys[:, 1] * _HASH_MULTIPLIERS[1]
        slots = (hashes >> (64 - _SLOT_BITS)).view(np.int64)

        entries = gather(self._slots, slots)
        unlike = (
            gather(np.frombuffer(self._keys, np.uint64).reshape(-1, 2), entries) ^ keys
        )
        new = np.flatnonzero(
            (unlike[:, 0] | unlike[:, 1] != 0) | (lengths >= _KEY_BYTES)
        )
        spelled = unflatten_bytes(
            data[concat_ranges(starts[new], lengths[new])],
            lengths_to_offsets(lengths[new]),
        )
        self._slots[slots[new]] = entries[new] = self._add(spelled, keys[new])
        offsets = np.frombuffer(self._offsets, np.int64)
        return unflatten_bytes(np.frombuffer(self._ids, np.uint8), offsets).take(
            entries
        )

    def _add(self, words: pa.Array, keys: np.ndarray) -> np.ndarray:
        """Give each distinct word an entry, and return the entries of all."""
        distinct = words.view(pa.large_string()).dictionary_encode()
        known = len(self)
        numbers = distinct.indices.to_numpy()
        ids, offsets = flatten_bytes(self._encode(distinct.dictionary))
        self._keys += keys[np.unique(numbers, return_index=True)[1]].tobytes()
        self._offsets += (len(self._ids) + offsets[1:]).tobytes()
        self._ids += ids.tobytes()
        return known + numbers


def _pack_token_ids(id_lists: Iterable[Iterable[int]]) -> pa.Array:
    ids, offsets = array("I"), array("q", [0])
    for some in id_lists:
        ids.extend(some)
        offsets.append(len(ids) * _ID_BYTES)
    return unflatten_bytes(np.asarray(ids), np.asarray(offsets))


def _word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words end at spaces, line feeds and texts, and between a Latin letter and a common mark."""
    ends_letter = (data | 0x20) - ord("a") < 26
    # In UTF-8 the accented letters begin with 0xC3, as do only the signs × and ÷ besides.
    ends_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_mark = (data - ord("!") <= ord("/") - ord("!")) & (data != ord("'"))
    in_word = np.pad((data != ord(" ")) & (data != ord("\n")), 1)
    is_edge = in_word[:-1] != in_word[1:]
    is_edge[1:-1] |= ends_letter[:-1] & is_mark[1:]
    is_edge[offsets] = True
    return np.flatnonzero(is_edge & in_word[1:]), np.flatnonzero(is_edge & in_word[:-1])
