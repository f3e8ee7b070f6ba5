"""Vectorized primitives for processing a batch of texts within a task, without a Python loop over words."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed at a time. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 1 << 19

# Lookup tables for ``bytes.translate`` that map word bytes to 1 and separators to 0.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about ``size`` bytes each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    split_points = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def small_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``size`` bytes in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(batch["text"], size)
    )


def apply_in_slices(
    func: Callable[..., pa.Array],
    texts: pa.Array,
    *other_columns: pa.Array,
    size: int = SLICE_BYTES
) -> pa.Array:
    """Apply a vectorized function to about ``size`` bytes of text at a time and concatenate the results."""
    return pa.concat_arrays(
        [
            func(*(column[row_slice] for column in (texts, *other_columns)))
            for row_slice in slices(texts, size)
        ]
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 data and byte offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to boundary offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lists_by_row(
    row_indices: np.ndarray, num_rows: int, values: pa.Array
) -> pa.ListArray:
    """Group values into ``num_rows`` lists, one per row. The input must be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_reduce(
    combine: Callable[..., np.ndarray], values: np.ndarray, window_size: int
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values by combining two subwindows of at least half that size."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def window_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram of ``window_size`` words."""
    return sliding_reduce(
        lambda left, right: mix64(3 * left + right), word_hashes, window_size
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds per-text word offsets."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_table: bytes = NOT_SPACE) -> "Words":
        data, offsets = to_utf8_buffers(texts)
        is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def row_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def code_points(self, row_index: int, byte_offsets: Sequence) -> list:
        """Convert byte offsets in ``data`` to code point offsets within one text."""
        start, stop = self.offsets[row_index : row_index + 2]
        return np.searchsorted(
            start + np.flatnonzero(self.data[start:stop] >> 6 != 0b10), byte_offsets
        ).tolist()

    def strings(self) -> pa.Array:
        words_and_separators = from_utf8_buffers(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def hashes(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Compute a 64-bit hash of each selected word, reading it in 8-byte blocks."""
        starts = self.starts[selection]
        ends = self.ends[selection]
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        word_indices, block_indices = ragged_indices((ends - starts + 7) >> 3)
        block_offsets = starts[word_indices] + 8 * block_indices
        remaining_bytes = (ends[word_indices] - block_offsets).view(np.uint64)
        trimmed_blocks = uint64_view[block_offsets] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        return np.add.reduceat(
            mix64(mix64(trimmed_blocks) + remaining_bytes),
            np.flatnonzero(block_indices == 0),
        )
