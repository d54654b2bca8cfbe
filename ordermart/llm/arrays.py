"""Flat-array utilities for texts and words. ``offsets`` always holds each item's start, then the end of the last."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest, xxh64_intdigest

# The odd number nearest to 2**64 divided by the golden ratio, as in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
LETTER_OR_DIGIT = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``indexes`` point into ``vocabulary``, and ``bounds`` holds the per-text offsets."""

    vocabulary: pa.Array
    indexes: np.ndarray
    bounds: np.ndarray


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert the sizes of consecutive items to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def flatten(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array. The array must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one entry per item, holding the raw bytes of its values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_byte_strings(strings: pa.Array) -> list[bytes]:
    """Convert an Arrow array to a list of Python byte strings."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def find_word_spans(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the runs of bytes set in ``word_mask``. Words never cross a text boundary."""
    padded = np.concatenate([[False], word_mask, [False]])
    continues_word = padded[:-1] & padded[1:]
    continues_word[offsets] = False
    return np.flatnonzero(padded[1:] & ~continues_word), np.flatnonzero(
        padded[:-1] & ~continues_word
    )


def split_words(texts: pa.Array, is_word_byte: np.ndarray) -> TokenizedTexts:
    """Split texts into words, using the ``is_word_byte`` lookup table to classify bytes."""
    data, offsets = flatten(texts)
    word_mask = is_word_byte[data]
    starts, ends = find_word_spans(word_mask, offsets)
    words = unflatten(
        data[word_mask], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def hash_words(text: bytes) -> np.ndarray:
    """Return a 32-bit hash of each word, after lowercasing ASCII letters and splitting on ASCII whitespace."""
    words = text.lower().split()
    return np.fromiter(map(xxh32_intdigest, words), "<u4", len(words))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxh64_intdigest, to_byte_strings(strings)), np.uint64, len(strings)
    )


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each 64-bit sequence hash."""
    mixed = (hashes + values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def hash_ngrams(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``width`` unsigned values."""
    count = max(len(values) - width + 1, 0)
    hashes = np.full(count, seed + width, np.uint64)
    for shift in range(width):
        hashes = extend_hashes(hashes, values[shift : shift + count])
    return hashes


def same_item_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the sliding windows of ``width`` elements that lie within a single item."""
    parents = parent_indices(offsets)
    return parents[: max(len(parents) - width + 1, 0)] == parents[width - 1 :]


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return each hash's bucket index in a table of ``2 ** bits`` entries."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
