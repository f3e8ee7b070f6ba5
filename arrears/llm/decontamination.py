"""Detect approximate matches of benchmark text in a corpus by q-gram filtering (Rasmussen, Stoye and Myers, 2006).

A passage is any ``m`` consecutive characters of a benchmark item, at any offset. It has leaked into a document if some
substring of the document is within edit distance ``k``. One edit changes at most ``q`` of the passage's q-grams, so by
the q-gram lemma such a substring shares at least ``m + 1 - q (k + 1)`` of them, all on ``k + 1`` adjacent diagonals.
An item's shared q-grams (hits) are counted in overlapping diagonal bands, using a sliding window over the item, and
only passages that meet the bound are aligned. The filter has no false negatives, and alignment removes false positives.

Matching is case-insensitive, and each run of whitespace is collapsed to one space.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from arrears.llm.batches import (
    counts_to_offsets,
    sliding_reduce,
    ragged_indices,
    run_starts,
    small_batches,
)
from arrears.llm.corpus import document_key, store
from arrears.llm.workers import distribute_package
from arrears.operators.frames import empty_frame, union_all
from arrears.operators.joins import broadcast_if_small
from arrears.sources.scratch import materialize

# Benchmark characters per broadcast index. A larger benchmark requires multiple passes over the corpus.
BLOCK_CHARS = 4_000_000

# Long items are indexed in sections of this many passages. Sections overlap so each passage fits in exactly one.
_SECTION_PASSAGES = 2_000

# Batch size limits for counting q-gram hits and for aligning bands.
_HITS_AT_ONCE = 1 << 18
_BANDS_PER_BATCH = 1 << 12

# Sentinel that separates texts and never equals a valid code point.
_GAP = 0xFFFF_FFFF

_MATCHES = (
    "key long, item_id long, passage_start long, edits long, start long, end long"
)


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds for leak detection.

    Passages are ``passage_chars`` characters long and start at every offset. A shorter item is a single passage, and
    an item under ``min_chars`` is skipped as too short to be evidence of a leak. A passage may differ by ``error_rate``
    edits per character, capped so that at least one of its q-grams stays intact.
    """

    passage_chars: int = 100
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 30

    def __post_init__(self):
        if not (
            0 < self.q <= self.min_chars <= self.passage_chars and self.error_rate >= 0
        ):
            raise ValueError(
                "A tolerance needs 0 < q <= min_chars <= passage_chars and no negative error rate."
            )

    def budget(self, chars: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.minimum(
            (chars * self.error_rate + 1e-9).astype(np.int64), chars // self.q - 1
        )

    def passage_starts(self, chars: int) -> range:
        return range(
            max(0, chars - self.passage_chars) + 1 if chars >= self.min_chars else 0
        )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, the matched item count (``n_items``) and ``leaks`` for every row.

    Each leak has the ``item_id``, the number of matched ``passages``, their minimum ``edits``, and approximate
    ``start`` and ``end`` offsets in the text. A passage that occurs more than once counts at its earliest best match.
    Null and empty texts never match. Ids may be null or duplicated in both tables, other columns are ignored, and an
    empty benchmark flags no documents.
    """
    leaks_df = broadcast_if_small(_find_leaks(docs, benchmark, config, block_chars))
    joined = docs.select("doc_id", document_key().alias("key")).join(
        leaks_df, "key", "left"
    )
    leaks = coalesce("leaks", array())
    return joined.select(
        "doc_id",
        (size(leaks) > 0).alias("contaminated"),
        size(leaks).alias("n_items"),
        leaks.alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`contamination_report` flags as contaminated, preserving all columns."""
    contaminated_keys = broadcast_if_small(
        _find_leaks(docs, benchmark, config, BLOCK_CHARS).select("key")
    )
    return docs.join(
        contaminated_keys, document_key() == contaminated_keys["key"], "left_anti"
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, block_chars: int
) -> DataFrame:
    distribute_package(docs.sparkSession)
    sections = materialize(_split_benchmark(benchmark, config, _SECTION_PASSAGES))
    num_blocks = math.ceil(
        (sections.agg(F.sum(length("text"))).first()[0] or 0) / block_chars
    )
    texts = docs.select(document_key().alias("key"), "text")
    matches = [empty_frame(docs.sparkSession, _MATCHES)]
    for block in range(num_blocks):
        in_block = pmod(xxhash64("*"), lit(num_blocks)) == block
        matches.append(
            _search(texts, PassageIndex(sections.filter(in_block).toArrow(), config))
        )
    aggs = {
        "passages": count_distinct("passage_start"),
        "edits": F.min("edits"),
        "start": F.min("start"),
        "end": F.max("end"),
    }
    by_item = (
        union_all(matches)
        .groupBy("key", "item_id")
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )
    leaks = sort_array(collect_list(struct("item_id", *aggs)))
    return materialize(by_item.groupBy("key").agg(leaks.alias("leaks")))


def _search(texts: DataFrame, index: "PassageIndex") -> DataFrame:
    index_bc = texts.sparkSession.sparkContext.broadcast(index)
    matches = store(
        texts.mapInArrow(
            lambda batches: map(index_bc.value.search, small_batches(batches)), _MATCHES
        )
    )
    index_bc.unpersist()
    return matches


def _split_benchmark(
    benchmark: DataFrame, config: MatchConfig, passages: int
) -> DataFrame:
    section_chars = passages + config.passage_chars - 1

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = (
                " ".join((text or "").split()) for text in batch["text"].to_pylist()
            )
            sections = [
                {
                    "item_id": item_id,
                    "start": start,
                    "text": text[start : start + section_chars],
                }
                for item_id, text in zip(batch["item_id"].to_pylist(), texts)
                for start in config.passage_starts(len(text))[::passages]
            ]
            yield pa.RecordBatch.from_pylist(
                sections, batch.schema.append(pa.field("start", pa.int64()))
            )

    items = benchmark.select(col("item_id").cast("long"), "text")
    return items.mapInArrow(
        split_items, "item_id long, text string, start long"
    ).distinct()


@cache
def _normalization_table() -> np.ndarray:
    """Build a lookup table that maps each code point to lowercase, and whitespace to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(" " if char.isspace() else char.lower()[0]) for char in characters),
        np.uint32,
    )


def _normalize_texts(
    texts: pa.Array, gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the texts as normalized code points, with ``gap`` sentinels around each text.

    Also returns each code point's position and each text's start offset, both from before whitespace was collapsed.
    """
    strings = texts.fill_null("").to_pylist()
    codes = _normalization_table().take(
        np.frombuffer((" " * gap).join(["", *strings, ""]).encode("utf-32-le"), "<u4")
    )
    starts = gap + counts_to_offsets(
        np.array([len(text) + gap for text in strings], np.int64)
    )
    codes[(starts[:, None] - 1 - np.arange(gap)).ravel()] = _GAP
    is_extra_space = codes == ord(" ")
    is_extra_space[1:] &= is_extra_space[:-1].copy()
    positions = np.flatnonzero(~is_extra_space)
    return codes[positions], positions, starts


def _gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """Return a 32-bit hash of the q-gram at each position. Collisions only inflate hit counts, so no match is lost."""
    golden_ratio = np.uint32(0x9E3779B1)
    return sliding_reduce(
        lambda left, right: ((left ^ left >> 15) * 257 + right) * golden_ratio,
        codes * golden_ratio,
        q,
    )


class PassageIndex:
    """Inverted q-gram index for one block of sections. Each occurrence is stored once, even if passages overlap it."""

    def __init__(self, sections: pa.Table, config: MatchConfig):
        self._q = config.q
        self._item_ids = sections["item_id"].combine_chunks()
        self._item_starts = sections["start"].to_numpy()
        self._codes, positions, starts = _normalize_texts(
            sections["text"].combine_chunks(), gap=1
        )
        self._firsts = np.searchsorted(positions, starts)
        section_chars = np.diff(self._firsts) - 1

        # All passages in a section have the same length, and therefore the same edit budget.
        self._lengths = np.minimum(section_chars, config.passage_chars)
        self._last_starts = section_chars - self._lengths
        self._budgets = config.budget(self._lengths)
        self._needed = self._lengths + 1 - self._q * (self._budgets + 1)

        # A band spans two adjacent strips of diagonals, so any match falls entirely within one band.
        self._strip = int(self._budgets.max(initial=0)) + 1
        self._reach = config.passage_chars + self._strip
        self._longest = int(section_chars.max(initial=1))

        section, offset = ragged_indices(section_chars - self._q + 1)
        self._shift = 32 - min(len(section).bit_length() + 3, 23)
        slots = (
            _gram_hashes(self._codes, self._q)[self._firsts[section] + offset]
            >> self._shift
        )
        order = np.argsort(slots)
        self._section = section[order].astype(np.int32)
        self._offset = offset[order].astype(np.int32)
        self._slot_bounds = counts_to_offsets(
            np.bincount(slots, minlength=1 << 32 - self._shift)
        ).astype(np.int32)
        self._is_used = np.diff(self._slot_bounds) > 0

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best match, if any, of each passage in each text."""
        # The gap is wide enough that no alignment within the edit budget can span two texts.
        codes, positions, starts = _normalize_texts(batch["text"], gap=2 * self._strip)
        matches = [np.empty((5, 0), np.int64)]
        for candidates in self._promising_passages(codes):
            for first in range(0, candidates.shape[1], _BANDS_PER_BATCH):
                aligned = self._align(
                    codes, *candidates[:, first : first + _BANDS_PER_BATCH]
                )
                matches.append(
                    np.vstack(
                        [
                            np.searchsorted(
                                starts, positions[aligned[-1]], side="right"
                            )
                            - 1,
                            aligned,
                        ]
                    )
                )
            matches = [self._best(np.concatenate(matches, axis=1))]
        row, section, start, edits, last = matches[0]
        first = np.maximum(last + 1 - self._lengths[section], 0)
        return pa.record_batch(
            {
                "key": batch["key"].take(row),
                "item_id": self._item_ids.take(section),
                "passage_start": self._item_starts[section] + start,
                "edits": edits,
                "start": np.maximum(positions[first] - starts[row], 0),
                "end": positions[last] + 1 - starts[row],
            }
        )

    def _best(self, matches: np.ndarray) -> np.ndarray:
        """Keep the match with the fewest edits per (text, passage) pair, breaking ties by earliest position."""
        row, section, start, edits, last = matches
        pair_key = row * len(self._codes) + self._firsts[section] + start
        order = np.lexsort((last, edits, pair_key))
        return matches[:, order[run_starts(pair_key[order])]]

    def _promising_passages(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of (section, passage start, band's lowest diagonal) candidates that pass the q-gram filter."""
        slots = _gram_hashes(codes, self._q) >> self._shift
        hit_positions = np.flatnonzero(self._is_used.take(slots))
        slots = slots[hit_positions].astype(np.intp)
        slot_starts = self._slot_bounds[slots]
        counts = self._slot_bounds[slots + 1] - slot_starts
        batch_starts = run_starts(
            counts_to_offsets(counts)[:-1] // _HITS_AT_ONCE
        ).tolist()
        for start, stop in pairwise([*batch_starts, len(hit_positions)]):
            stop = np.searchsorted(hit_positions, hit_positions[stop - 1] + self._reach)
            gram, rank = ragged_indices(counts[start:stop])
            entry = slot_starts[start:stop][gram] + rank
            offsets = self._offset[entry]
            strip = (
                hit_positions[start:stop][gram] - offsets + self._longest
            ) // self._strip
            yield self._slide(
                *self._full_bands(
                    self._section[entry].astype(np.int64) << 32 | strip, offsets
                )
            )

    def _full_bands(
        self, hits: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bands with enough hits across their section, plus those hits' band indices and offsets, sorted."""
        order = np.argsort(hits)
        hits = hits[order]
        strip_starts = run_starts(hits)
        strips = hits[strip_starts]
        hit_counts = np.diff(strip_starts, append=len(hits))
        hit_counts[:-1] += hit_counts[1:] * (np.diff(strips) == 1)
        candidates = np.flatnonzero(hit_counts >= self._needed[strips >> 32])
        band, rank = ragged_indices(hit_counts[candidates])
        sorted_keys = np.sort(
            band * self._longest + offsets[order[strip_starts[candidates][band] + rank]]
        )
        return strips[candidates], band, sorted_keys % self._longest

    def _slide(
        self, bands: np.ndarray, band: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return section, start and lowest diagonal per passage with enough hits in a band, found by its first hit."""
        section, strip = np.divmod(bands[band], 1 << 32)
        last_hit = np.arange(len(band)) + self._needed[section] - 1
        has_enough_hits = np.append(band, -1).take(last_hit, mode="clip") == band
        after_previous = np.roll(offsets, 1) + 1
        after_previous[run_starts(band)] = 0
        min_start = np.maximum(
            after_previous,
            offsets.take(last_hit, mode="clip") + self._q - self._lengths[section],
        )
        max_start = np.minimum(offsets, self._last_starts[section])
        hit, step = ragged_indices(
            np.maximum(max_start + 1 - min_start, 0) * has_enough_hits
        )
        return np.stack(
            [
                section[hit],
                min_start[hit] + step,
                strip[hit] * self._strip - self._longest,
            ]
        )

    def _align(
        self,
        codes: np.ndarray,
        sections: np.ndarray,
        starts: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Run vectorized banded edit distance; return section, start, edits and last position of in-budget matches."""
        lengths = self._lengths[sections]
        min_diagonal = diagonals - self._strip
        num_rows = int(lengths.max())
        width = 4 * self._strip
        text = codes.take(
            min_diagonal + starts + np.arange(num_rows + width)[:, None], mode="clip"
        )
        pattern = self._codes.take(
            self._firsts[sections] + starts + np.arange(num_rows)[:, None], mode="clip"
        )
        costs, final_costs = np.zeros(
            (2, width, len(sections)), np.min_scalar_type(num_rows + width)
        )
        # The length of any run of insertions within the edit budget is a sum of these powers of two.
        run_lengths = [1 << power for power in range(self._strip.bit_length())]
        for row in range(num_rows):
            prev_costs = costs
            costs = costs + (text[row : row + width] != pattern[row])
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            for run_length in run_lengths:
                np.minimum(
                    costs[run_length:],
                    costs[:-run_length] + run_length,
                    out=costs[run_length:],
                )
            is_last_row = lengths == row + 1
            final_costs[:, is_last_row] = costs[:, is_last_row]
        edits = final_costs.min(axis=0)
        last = min_diagonal + starts + lengths - 1 + final_costs.argmin(axis=0)
        return np.stack([sections, starts, edits, last])[
            :, edits <= self._budgets[sections]
        ]
