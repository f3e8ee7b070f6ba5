"""Sets of word shingles, represented as 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arrears.llm.batches import Words, counts_to_offsets, ragged_indices, window_hashes

SHINGLE_WORDS = 5


def shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the offsets that delimit each set.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``width`` words yields
    a single shingle of all its words; a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    row, pos = ragged_indices(words.counts)
    # Zero-pad each text so that one shorter than the shingle width still yields a full shingle.
    padded_offsets = counts_to_offsets(words.counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[padded_offsets[row] + pos] = words.hashes()
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    row, pos = ragged_indices(counts)
    shingles = window_hashes(padded, width)[padded_offsets[row] + pos].view(np.int64)
    offsets = counts_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = pos == 0
    is_first_occurrence[1:] |= shingles[1:] != shingles[:-1]
    return (
        shingles[is_first_occurrence],
        counts_to_offsets(is_first_occurrence)[offsets],
    )
