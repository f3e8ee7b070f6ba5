"""Exact substring deduplication across a corpus, using passes of doubling n-gram length.

A window can only be duplicated if the shorter n-grams inside it are. The first pass counts short n-grams across the
whole corpus. Each later pass doubles the length and recounts only the remaining candidates, until none are left or the
target length is reached. Longer duplicates are covered by overlapping windows of that length.

Two optimisations reduce the data in each pass without missing duplicates:

* Only the n-gram with the minimum hash in each candidate (its minimizer) is counted. Identical candidates have the
  same minimizer, and adjacent candidates usually share one.
* Each pass outputs the *unique* n-grams, whose positions come directly from the aggregation. There is no join on
  n-grams, so even a passage found in a third of all documents costs only one row per task.

N-grams are compared by 64-bit hash. A false positive requires a hash collision in every pass that would otherwise
have ruled out the window.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    struct,
)

from arrears.llm.batches import (
    Words,
    counts_to_offsets,
    apply_in_slices,
    sliding_reduce,
    run_starts,
    small_batches,
    from_utf8_buffers,
    make_struct_array,
    window_hashes,
)
from arrears.llm.corpus import document_key
from arrears.llm.workers import distribute_package

WINDOW_WORDS = 35


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, initial_length: int | None = None
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected on the original
    input and all occurrences are removed, including those within a single document. The first pass uses n-grams of
    ``initial_length`` words, which defaults to a quarter of the window.

    Returns all input rows and columns, plus ``n_words`` and ``n_removed`` (overwritten if present). Texts without
    duplicates, including nulls, are unchanged; in the others, the whitespace before each retained word is preserved.
    Identical rows count as duplicates of each other, and ``doc_id`` may be null or non-unique.
    """
    distribute_package(docs.sparkSession)
    # Every pass uses the same join key, so Spark shuffles the texts once and reuses the shuffle output.
    df = docs.select(document_key().alias("key"), struct("*").alias("doc"))
    df = df.withColumn("cleared", array().cast("array<long>"))
    for length in level_lengths(window, initial_length or math.ceil(window / 4)):
        df = df.join(
            _find_unique_runs(df, length, window).hint("shuffle_hash"), "key", "left"
        )
        cleared = concat("cleared", coalesce("runs", array()))
        df = df.select("key", "doc", cleared.alias("cleared"))

    @arrow_udf("text string, n_words long, n_removed long")
    def deduplicate(texts: pa.Array, cleared: pa.Array) -> pa.Array:
        return apply_in_slices(
            partial(_remove_repeated_words, window=window), texts, cleared
        )

    # Mark the UDF nondeterministic so that predicate pushdown on the counts does not evaluate it twice.
    df = df.select(
        "doc", deduplicate.asNondeterministic()("doc.text", "cleared").alias("cut")
    )
    result = col("doc").withField("text", coalesce("cut.text", "doc.text"))
    result = result.withField("n_words", col("cut.n_words")).withField(
        "n_removed", col("cut.n_removed")
    )
    return df.select(result.alias("doc")).select("doc.*")


def level_lengths(window: int, initial_length: int) -> list[int]:
    """Return the n-gram length for each pass, doubling from ``initial_length`` and capped at ``window``."""
    if not 0 < initial_length <= window:
        raise ValueError("The first length must be positive and at most the window.")
    return (
        [window]
        if initial_length == window
        else [initial_length, *level_lengths(window, min(2 * initial_length, window))]
    )


def _find_unique_runs(df: DataFrame, length: int, window: int) -> DataFrame:
    """Return each document's ``runs`` of candidates ruled out because their ``length``-word minimizer is unique."""

    def extract_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        text_batches = (
            batch.append_column("text", batch["doc"].field("text")) for batch in batches
        )
        return (
            _select_windows(batch, length, window)
            for batch in small_batches(text_batches)
        )

    ngrams = df.mapInArrow(extract_minimizers, "hash long, key long, run long")
    counts = ngrams.groupBy("hash").agg(
        F.count("*").alias("n"), F.min("key").alias("key"), F.min("run").alias("run")
    )
    unique_ngrams = counts.filter((col("n") == 1) & col("key").isNotNull())
    return (
        unique_ngrams.repartition("key")
        .groupBy("key")
        .agg(collect_list("run").alias("runs"))
    )


def _coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any ``[start, stop)`` range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def _candidates(words: Words, cleared: pa.ListArray, window: int) -> np.ndarray:
    """Return the starting word index of each window that no pass has ruled out as a duplicate.

    ``cleared`` encodes each run of up to ``window`` adjacent candidates as a single integer:
    ``start * window + (run_length - 1)``.
    """
    run_start, run_span = np.divmod(cleared.flatten().to_numpy(), window)
    run_start = run_start + words.bounds[pc.list_parent_indices(cleared).to_numpy()]
    tail_starts = np.maximum(words.bounds[:-1], words.bounds[1:] - window + 1)
    starts = np.append(run_start, tail_starts)
    stops = np.append(run_start + run_span + 1, words.bounds[1:])
    return np.flatnonzero(~_coverage_mask(len(words), starts, stops))


def _select_windows(batch: pa.RecordBatch, length: int, window: int) -> pa.RecordBatch:
    """Select each candidate's minimizer. Duplicates within the batch are emitted once, with a null key and run."""
    words = Words.of(batch["text"])
    candidates = _candidates(words, batch["cleared"], window)
    candidate_mask = _coverage_mask(len(words), candidates, candidates + window)
    hashes = window_hashes(words.hashes(candidate_mask), length)
    sort_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    min_indices = sliding_reduce(np.minimum, sort_keys, window - length + 1).astype(
        np.uint32
    )
    minimizers = min_indices[counts_to_offsets(candidate_mask)[candidates]]

    starts = run_starts(minimizers)
    row = words.row_of(candidates[starts])
    runs = (
        (candidates[starts] - words.bounds[row]) * window
        + np.diff(starts, append=len(minimizers))
        - 1
    )
    distinct, index, count = np.unique(
        hashes[minimizers[starts]].view(np.int64), return_index=True, return_counts=True
    )
    # Restore text order so that the keys and runs compress well in the shuffle.
    order = np.argsort(index)
    index, is_dup = index[order], count[order] > 1
    keys = batch["key"].to_numpy()[row[index]]
    return pa.record_batch(
        {
            "hash": distinct[order],
            "key": pa.array(keys, mask=is_dup),
            "run": pa.array(runs[index], mask=is_dup),
        }
    )


def _remove_repeated_words(
    texts: pa.Array, cleared: pa.ListArray, window: int
) -> pa.StructArray:
    """Return each deduplicated text (null if unchanged) with its total and removed word counts."""
    words = Words.of(texts)
    duplicate_starts = _candidates(words, cleared, window)
    is_removed = _coverage_mask(len(words), duplicate_starts, duplicate_starts + window)
    n_removed = np.diff(counts_to_offsets(is_removed)[words.bounds])

    retained = np.flatnonzero(~is_removed & np.repeat(n_removed > 0, words.counts))
    row = words.row_of(retained)
    starts = words.ends[retained - 1]
    row_starts = run_starts(row)
    starts[row_starts] = words.starts[retained[row_starts]]
    data = words.data[_coverage_mask(len(words.data), starts, words.ends[retained])]
    offsets = counts_to_offsets(words.ends[retained] - starts)[
        np.searchsorted(row, np.arange(len(texts) + 1))
    ]
    deduplicated = pc.if_else(
        n_removed > 0, from_utf8_buffers(data, offsets).cast(pa.string()), None
    )
    return make_struct_array(
        text=deduplicated, n_words=words.counts, n_removed=n_removed
    )
