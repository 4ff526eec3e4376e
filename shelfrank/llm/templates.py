"""Token windows over text, both verbatim and templated (numbers, names and units replaced by typed placeholders)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.words import (
    replace_unicode_symbols,
    to_list_array,
    counts_to_offsets,
    lookup_indices,
    concat_ranges,
    span_hashes,
    split_words,
    word_hashes,
)

# A slot is encoded as the hash of its value, with its type in the two lowest bits. Fixed (literal) words have slot 0.
NUMBER, NAME, UNIT = 1, 2, 3
TYPE_BITS = 3
# A window with fewer fixed words, such as a row of numbers, is too generic to seed a match.
MIN_FIXED_WORDS = 4

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen"""
# Units of length, mass, volume, time, currency and other quantities, including plurals and abbreviations.
UNIT_WORDS = """mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen rupee rupees usd eur gbp
    percent degree degrees mph kph watt watts volt volts joule joules calorie calories"""


class Tokens(NamedTuple):
    """A tokenized batch of texts. ``words`` holds each token's first word index, followed by the total word count."""

    hashes: np.ndarray
    slots: np.ndarray | None
    words: np.ndarray
    firsts: np.ndarray

    def keys(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return span_hashes(self.hashes, starts, lengths).view(np.int64)

    def fixed_words(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count the fixed (non-placeholder) words in each window."""
        if self.slots is None:
            return lengths
        prefix_sums = counts_to_offsets(self.slots == 0)
        return prefix_sums[starts + lengths] - prefix_sums[starts]

    def telling(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a mask of informative windows. A template window with no slot only duplicates the verbatim one."""
        if self.slots is None:
            return np.ones(len(starts), bool)
        return self.fixed_words(starts, lengths) < lengths

    def long_windows(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of spans with ``MIN_FIXED_WORDS`` fixed words that are longer than ``window``.

        Each span starts and ends with a fixed word, so a token belongs to only a few spans regardless of their length.
        """
        if self.slots is None:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        fixed_indices = np.flatnonzero(self.slots == 0)
        ends = fixed_indices[MIN_FIXED_WORDS - 1 :]
        long_spans = np.flatnonzero(ends - fixed_indices[: len(ends)] >= window)
        starts = fixed_indices[long_spans]
        ends = ends[long_spans]
        in_same_text = ends < self.firsts[np.searchsorted(self.firsts, starts, "right")]
        return starts[in_same_text], (ends - starts + 1)[in_same_text]

    def slot_lists(self, starts: np.ndarray, lengths: np.ndarray | int) -> pa.ListArray:
        if self.slots is None:
            return to_list_array(np.zeros(len(starts) + 1, int), np.empty(0, np.int64))
        lengths = np.broadcast_to(lengths, len(starts))
        return to_list_array(
            counts_to_offsets(lengths), self.slots[concat_ranges(starts, lengths)]
        )


def iter_tokenizations(texts: pa.Array) -> Iterator[Tokens]:
    """Yield the verbatim tokenization (ignoring case and punctuation), then the template tokenization.

    A name is any capitalized word that is not a number or unit. Adjacent words of the same type, as in "Mary Jane"
    or "twenty five", are merged into one slot whose value is the last word.
    """
    normalized = pc.replace_substring_regex(
        replace_unicode_symbols(texts), r"(\d)[.,](\d)", r"\1·\2"
    )
    prepared = pc.replace_substring_regex(normalized, r"(\d)([A-Za-z])", r"\1 \2")
    cased = split_words(prepared)
    words = split_words(pc.utf8_lower(prepared))
    hashes = word_hashes(words)
    yield Tokens(hashes, None, np.arange(len(hashes) + 1), words.firsts)

    offsets_buffer = pa.py_buffer(np.append(cased.starts, len(cased.data)))
    cased_strings = pa.LargeStringArray.from_buffers(
        len(hashes), offsets_buffer, pa.py_buffer(cased.data)
    )
    types = pc.utf8_is_title(cased_strings).to_numpy(zero_copy_only=False) * np.uint8(
        NAME
    )
    number_hashes = _hash_word_list(NUMBER_WORDS)
    unit_hashes = _hash_word_list(UNIT_WORDS)
    lexicon_indices = lookup_indices(hashes, np.append(number_hashes, unit_hashes))
    types[(lexicon_indices >= 0) | (words.data[words.starts] <= ord("9"))] = NUMBER
    types[lexicon_indices >= len(number_hashes)] = UNIT

    follows_space = words.data[words.starts[1:] - 1] == ord(" ")
    is_adjacent = follows_space & (np.diff(words.starts) == words.lengths[:-1] + 1)
    is_token_start = np.ones(len(hashes) + 1, bool)
    is_token_start[1:-1] = ~(is_adjacent & (types[1:] > 0) & (types[1:] == types[:-1]))
    is_token_start[words.firsts] = True
    token_starts = np.flatnonzero(is_token_start)
    types = types[token_starts[:-1]]
    token_hashes = hashes[token_starts[1:] - 1]

    slot_indices = np.flatnonzero(types)
    slots = np.zeros(len(types), np.int64)
    slots[slot_indices] = (
        token_hashes[slot_indices].view(np.int64) & ~TYPE_BITS | types[slot_indices]
    )
    token_hashes[slot_indices] = _hash_word_list("NUMBER NAME UNIT")[
        types[slot_indices] - 1
    ]
    yield Tokens(
        token_hashes, slots, token_starts, np.searchsorted(token_starts, words.firsts)
    )


def _hash_word_list(words: str) -> np.ndarray:
    return word_hashes(split_words(pa.array([words])))
