"""Vectorized tokenization and hashing of text batches, operating directly on Arrow's UTF-8 buffers."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 128

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Lookup tables marking which bytes belong to a word in each tokenization mode.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
PUNCTUATION = NOT_SPACE & ~ALPHANUMERIC


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``max_bytes`` of ``text`` each. A single text is never split."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        slice_starts = run_starts((np.cumsum(sizes) - sizes) // max_bytes)
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def concat_text_bytes(texts: pa.Array, gap: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each prefixed with ``gap`` spaces, and return the byte buffer and offsets.

    The buffer is padded with eight trailing spaces.
    """
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()), " " * gap)
    offsets = counts_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
    return np.append(data, np.full(8, ord(" "), np.uint8)), offsets


def replace_unicode_symbols(texts: pa.Array) -> pa.Array:
    """Replace non-ASCII punctuation and symbols with spaces so ``ALPHANUMERIC`` treats them as delimiters."""
    return pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]+", " ")


class Words(NamedTuple):
    """A tokenized batch. The words of text ``i`` have indices from ``firsts[i]`` to ``firsts[i + 1]``, exclusive."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray


def split_words(texts: pa.Array, word_bytes: np.ndarray = ALPHANUMERIC) -> Words:
    data, offsets = concat_text_bytes(texts)
    in_word = word_bytes.take(data)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    return Words(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, offsets)
    )


def split_lowercase_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase alphanumeric words."""
    return split_words(pc.utf8_lower(replace_unicode_symbols(texts)))


def word_hashes(words: Words, max_bytes: int | None = None) -> np.ndarray:
    """Compute a 64-bit hash of each word, or of its first ``max_bytes`` bytes, in eight-byte chunks."""
    lengths = (
        words.lengths if max_bytes is None else np.minimum(words.lengths, max_bytes)
    )
    uint64_view = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))
    heads = uint64_view[words.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.astype(np.uint64) * _GAMMA)
    long_words = np.flatnonzero(lengths > 8)
    if len(long_words):
        counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, counts)
        offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        tails = (
            uint64_view[words.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tails ^ mix64(offsets.astype(np.uint64))),
            counts_to_offsets(counts)[:-1],
        )
    return hashes


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute an order-sensitive rolling hash of each word span. Prefix sums make this O(1) per span."""
    powers = np.cumprod(np.full(len(hashes), _GAMMA, np.uint64))
    inverses = np.cumprod(np.full(len(hashes), pow(_GAMMA, -1, 1 << 64), np.uint64))
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values = (values ^ (values >> 27)) * _SECOND_FACTOR
    return values ^ (values >> 31)


def count_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, value and count of each distinct value per text. Sorts ``values`` in place."""
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    bounds = np.flatnonzero(is_run_start)
    return (
        offsets_to_parent_indices(np.searchsorted(bounds, offsets)),
        values[bounds[:-1]],
        np.diff(bounds),
    )


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set=pa.array(value_set)).fill_null(-1).to_numpy()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at ``starts`` and have lengths ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
