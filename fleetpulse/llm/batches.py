"""Shared executor-side helpers for vectorized splitting and hashing of Arrow batches with NumPy."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The intermediate arrays for this much text use at most about 100 MB.
SLICE_BYTES = 1 << 20

SPACES = b" \t\n\x0b\x0c\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_INVERSE_GAMMA = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


class TokenizedTexts(NamedTuple):
    """The words in a batch of texts. Text i spans the word indices bounds[i]:bounds[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def slice_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole rows into contiguous slices whose size exceeds `limit` by at most one row."""
    row_sizes = sizes.fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(row_sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(row_sizes)])


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds at most about `SLICE_BYTES` of `text`."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch["text"])):
            yield batch[row_slice]


def encode_utf8(texts: pa.Array) -> pa.Array:
    """Encode texts as UTF-8 bytes, treating null as an empty string."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes of a large binary array and the zero-based offsets of its values."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def split_words(texts: pa.Array, separators: bytes = SPACES) -> TokenizedTexts:
    """Split texts on the bytes in `separators`, which must include the space character."""
    # Space padding separates the texts and makes an 8-byte read safe at any offset in a word.
    padding, empty = (pa.scalar(value, pa.large_binary()) for value in (b" " * 8, b""))
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(encode_utf8(texts), padding, empty)
    )
    separator_mask = data.tobytes().translate(
        bytes(byte in separators for byte in range(256))
    )
    word_boundaries = np.flatnonzero(
        np.diff(np.frombuffer(separator_mask, bool), prepend=True)
    )
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    return TokenizedTexts(data, starts, ends - starts, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIXERS[0]
    values = (values ^ (values >> 27)) * _MIXERS[1]
    return values ^ (values >> 31)


def hash_words(words: TokenizedTexts) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each word."""
    block_view = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))

    def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        remaining_bytes = remaining_bytes.view(np.uint64)
        blocks = block_view[starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
        return mix64(blocks + remaining_bytes * GOLDEN_GAMMA)

    hashes = hash_blocks(words.starts, words.lengths)
    long_word_indices = np.flatnonzero(words.lengths > 8)
    n_extra_blocks = (words.lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    extra_hashes = hash_blocks(
        words.starts[word_indices] + offsets, words.lengths[word_indices] - offsets
    )
    np.add.at(hashes, word_indices, extra_hashes)
    return hashes


class RollingHash:
    """Polynomial rolling hash over a sequence of hashes. Each span is hashed from two prefix sums."""

    def __init__(self, hashes: np.ndarray):
        powers = np.full(len(hashes), GOLDEN_GAMMA).cumprod()
        self._sums = np.insert((hashes * powers).cumsum(), 0, 0)
        self._inverse_powers = np.full(len(hashes), _INVERSE_GAMMA).cumprod()

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hash of each span, independent of its position and the enclosing sequence."""
        sums = self._sums[starts + lengths] - self._sums[starts]
        return mix64(sums * self._inverse_powers[starts])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)
