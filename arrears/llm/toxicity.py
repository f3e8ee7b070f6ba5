"""Toxic passage detection using maximal scoring segment search.

Each word is scored by its log-odds of coming from a toxic rather than a clean document, under a Dirichlet prior.
Neutral words score slightly below zero, so a passage scores highly only where toxic words cluster. A single linear
scan finds all maximal segments (Ruzzo and Tompa, 1999). The maximum score of a random text of ``n`` words follows an
extreme value distribution (Karlin and Altschul, 1990): about ``K n exp(-lambda s)`` passages reach a score ``s``.
Both parameters are fitted to the labels and make scores comparable across document lengths.

Individual inflected and compound insults are too rare to learn. A word that is not significant on its own therefore
backs off to its stem, which pools the counts of all non-significant words with the same prefix.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    regexp_replace,
    substring,
    when,
    xxhash64,
)

from arrears.llm.batches import (
    ALPHANUMERIC,
    Words,
    apply_in_slices,
    run_starts,
    small_batches,
)
from arrears.llm.corpus import store
from arrears.llm.jaccard_join import class_representatives
from arrears.llm.workers import distribute_package
from arrears.sources.scratch import materialize, temporary_scratch

# Use larger slices than usual, since each distinct word is normalised once per slice.
_SLICE_BYTES = 1 << 20

# A passage is significant if it alone raises its document's toxicity probability to 0.5.
_SIGNIFICANCE_THRESHOLD = -math.log(math.log(2))

_PASSAGE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "e_value": pa.float64(),
    }
)
_PREDICTION = pa.struct({"score": pa.float64(), "passages": pa.list_(_PASSAGE)})
_PREDICTION_TYPE = "score double, passages array<struct<start: long, end: long, log_odds: double, e_value: double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``max_examples`` limits the number of labelled training documents, which are sampled by a hash of their id.
    ``max_words`` limits the vocabulary of words and stems; all others share one out-of-vocabulary bucket.
    ``prior`` is each word's Dirichlet pseudo-count, split between the classes in proportion to their sizes.
    ``stem_length`` is the length, in characters, of the prefix that a word backs off to.
    """

    max_examples: int = 500_000
    max_words: int = 100_000
    prior: float = 2.0
    stem_length: int = 5


class Segment(NamedTuple):
    """A span of words from ``first`` to ``last`` inclusive, with the cumulative score before and after it."""

    first: int
    last: int
    low: float
    high: float

    @property
    def score(self) -> float:
        return self.high - self.low


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal scoring segments in order, using the linear-time Ruzzo-Tompa algorithm."""
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    positive = np.flatnonzero(scores > 0)
    segments: list[Segment] = []
    predecessors: list[int] = []
    for index, low, high in zip(
        positive.tolist(), totals[positive].tolist(), totals[positive + 1].tolist()
    ):
        first, candidate = index, len(segments) - 1
        while True:
            # Each segment links to the nearest earlier one with a smaller ``low``, which keeps the search linear.
            while candidate >= 0 and segments[candidate].low >= low:
                candidate = predecessors[candidate]
            if candidate < 0 or segments[candidate].high >= high:
                break
            merge_index = candidate
            candidate = predecessors[candidate]
            first = segments[merge_index].first
            low = segments[merge_index].low
            del segments[merge_index:], predecessors[merge_index:]
        segments.append(Segment(first, index, low, high))
        predecessors.append(candidate)
    return segments


@dataclass(frozen=True)
class WordOdds:
    """Toxic and clean document frequencies of significant words, and of significant stems of the remaining words.

    Each entry is set in either ``words`` or ``stems`` and null in the other. The last count pools all other words.
    """

    words: pa.Array
    stems: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    prior: float
    min_evidence: float
    stem_length: int

    def scores(self, without_toxic: int = 0, without_clean: int = 0) -> np.ndarray:
        """Return each word's log-odds, optionally excluding a document from its counts for leave-one-out scoring."""
        base_rate = (self.toxic.sum() + 1) / (self.toxic.sum() + self.clean.sum() + 2)
        toxic = np.maximum(self.toxic - without_toxic, 0)
        clean = np.maximum(self.clean - without_clean, 0)
        log_odds = np.log(toxic / base_rate + self.prior) - np.log(
            clean / (1 - base_rate) + self.prior
        )
        log_likelihood_ratio = sum(
            observed
            * np.log(
                np.maximum(observed, 1) / (np.maximum(toxic + clean, 1) * expected_rate)
            )
            for observed, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
        )
        background = min(log_odds[-1], 0.0)
        return np.append(
            np.where(log_likelihood_ratio >= self.min_evidence, log_odds, background)[
                :-1
            ],
            background,
        )

    def slots(self, words: Words) -> np.ndarray:
        """Return each word's index into :meth:`scores`, falling back to its stem, then the out-of-vocabulary bucket."""
        distinct, codes = _normalise_words(words)
        word_indices = pc.index_in(distinct, value_set=self.words)
        stem_indices = pc.index_in(
            pc.utf8_slice_codeunits(distinct, 0, self.stem_length), value_set=self.stems
        )
        return (
            pc.coalesce(word_indices, stem_indices)
            .fill_null(len(self.words))
            .to_numpy()[codes]
        )


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null model: a clean text of ``n`` words averages ``exp(log_k) n exp(-decay s)`` passages reaching score ``s``."""

    decay: float = 1.0
    log_k: float = 0.0

    def surprise(self, score, words):
        """Return the negative log of the expected passage count (the E-value)."""
        return self.decay * score - self.log_k - np.log(words)


@dataclass(frozen=True)
class ToxicityModel:
    odds: WordOdds
    law: ExtremeValueLaw

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on the documents whose ``doc_id`` is labelled 0 or 1 in ``labels.toxic``.

        Null ids and labels are ignored, and an id with conflicting labels is treated as toxic. Within each label,
        exact and near duplicates (texts linked by a verified Jaccard similarity of at least 0.8) count once.
        If either class has no examples, no word or document is classified as toxic.
        """
        distribute_package(docs.sparkSession)
        with temporary_scratch(docs.sparkSession):
            examples = _distinct_examples(
                docs.select("doc_id", "text"), labels, config.max_examples
            )
            odds = _count_words(examples, config)
            return cls(odds, _fit_law(_best_score_histogram(examples, odds)))

    def verdict(self, docs: DataFrame) -> Column:
        """Return a struct column with a ``score`` from 0 to 1 and the significant ``passages`` of each ``text``.

        The score is the probability that a clean text of the same length has nothing as extreme as those passages
        combined. It reaches 0.5 if and only if a passage is significant. Passage ``start`` and ``end`` offsets are in
        code points. Texts that are null, empty or free of toxic words score 0. Predictions depend only on the text.
        """
        distribute_package(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @arrow_udf(_PREDICTION_TYPE)
        def predict(texts: pa.Array) -> pa.Array:
            return apply_in_slices(
                broadcast_model.value.judge, texts, size=_SLICE_BYTES
            )

        return predict("text")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``predicted`` and ``passages`` for every row, including duplicates."""
        scored = docs.select("doc_id", self.verdict(docs).alias("verdict")).select(
            "doc_id", "verdict.*"
        )
        return scored.select(
            "doc_id",
            "score",
            (col("score") >= 0.5).cast("int").alias("predicted"),
            "passages",
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out rows that contain a significant passage, preserving all columns."""
        return docs.filter(self.verdict(docs)["score"] < 0.5)

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return predictions for a batch of texts."""
        words = Words.of(texts, ALPHANUMERIC)
        scores = self.odds.scores()[self.odds.slots(words)]
        predictions = []
        for row, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
            surprisals = {
                seg: self.law.surprise(seg.score, stop - start)
                for seg in maximal_segments(scores[start:stop])
            }
            significant = {
                seg: value
                for seg, value in surprisals.items()
                if value >= _SIGNIFICANCE_THRESHOLD
            }
            total = (
                sum(significant.values())
                if significant
                else max(surprisals.values(), default=-math.inf)
            )
            byte_spans = [
                [words.starts[start + seg.first], words.ends[start + seg.last]]
                for seg in significant
            ]
            spans = words.code_points(row, byte_spans) if byte_spans else []
            passages = [
                (*span, seg.score, math.exp(-significant[seg]))
                for span, seg in zip(spans, significant)
            ]
            predictions.append((math.exp(-math.exp(min(-total, 700))), passages))
        return pa.array(predictions, _PREDICTION)


def _normalise_words(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Lowercase the words and strip punctuation, returning the distinct values and each word's index into them."""
    raw = words.strings().dictionary_encode()
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(raw.dictionary), r"[^\p{L}\p{M}\p{N}]+", ""
    ).dictionary_encode()
    return normalised.dictionary, normalised.indices.to_numpy()[raw.indices.to_numpy()]


def _distinct_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``text`` and ``toxic`` for training, deduplicating so that repeated pages don't bias word counts."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    # Prefilter by hash so that the exact selection only sorts a small multiple of the sample size.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    valid_labels = valid_labels.filter(
        sample_key < 2 * max_examples / max(1, valid_labels.count())
    )
    sample = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    sample = materialize(
        docs.join(
            F.broadcast(sample.orderBy(sample_key, "doc_id").limit(max_examples)),
            "doc_id",
        )
    )

    # Tag the words of toxic texts so that they share no shingles with clean texts and one join handles both labels.
    tagged = when(
        col("toxic") == 1, regexp_replace("text", r"\S+", "$0\x01")
    ).otherwise(col("text"))
    deduped = class_representatives(
        sample.select(
            "doc_id", "toxic", col("text").alias("plain"), tagged.alias("text")
        )
    )
    return deduped.select(col("plain").alias("text"), "toxic")


def _count_words(examples: DataFrame, config: TrainingConfig) -> WordOdds:
    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, _SLICE_BYTES):
            words = Words.of(batch["text"], ALPHANUMERIC)
            distinct, codes = _normalise_words(words)
            doc_word_keys = np.sort(
                np.repeat(np.arange(len(batch)) << 32, words.counts) | codes
            )
            row, code = np.divmod(doc_word_keys[run_starts(doc_word_keys)], 1 << 32)
            counts = np.bincount(
                2 * code + batch["toxic"].to_numpy()[row], minlength=2 * len(distinct)
            )
            yield pa.record_batch(
                {
                    "word": distinct.cast(pa.string()),
                    "clean": counts[::2],
                    "toxic": counts[1::2],
                }
            )

    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in ("toxic", "clean")]
    counts = store(
        examples.mapInArrow(count_docs, "word string, clean long, toxic long")
        .groupBy("word")
        .agg(*sums)
    )
    total_toxic, total_clean, vocab_size = counts.agg(*sums, F.count("*")).first()
    base_rate = (total_toxic + 1) / (total_toxic + total_clean + 2)

    # Correct for multiple testing, so that hardly any word in the vocabulary is significantly toxic by chance.
    min_evidence = math.log(vocab_size + 2)
    toxic = col("toxic")
    clean = greatest(col("clean") - 1, lit(0))
    log_likelihood_ratio = sum(
        observed
        * log(
            greatest(observed, lit(1))
            / (greatest(toxic + clean, lit(1)) * expected_rate)
        )
        for observed, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    is_significant = (toxic > base_rate * (toxic + clean)) & (
        log_likelihood_ratio >= min_evidence
    )
    stems = (
        counts.filter(~is_significant)
        .groupBy(substring("word", 1, config.stem_length).alias("stem"))
        .agg(*sums)
    )
    significant_terms = counts.unionByName(stems, allowMissingColumns=True).filter(
        is_significant
    )
    vocab = (
        significant_terms.orderBy(log_likelihood_ratio.desc(), "word", "stem")
        .limit(config.max_words)
        .toArrow()
    )
    toxic_counts = vocab["toxic"].to_numpy()
    clean_counts = vocab["clean"].to_numpy()
    return WordOdds(
        vocab["word"].combine_chunks().cast(pa.large_string()),
        vocab["stem"].combine_chunks().cast(pa.large_string()),
        np.append(toxic_counts, total_toxic - toxic_counts.sum()),
        np.append(clean_counts, total_clean - clean_counts.sum()),
        config.prior,
        min_evidence,
        config.stem_length,
    )


def _best_score_histogram(examples: DataFrame, odds: WordOdds) -> pa.Table:
    """Build a histogram of the examples by label, length and maximum leave-one-out segment score.

    Scores and lengths are binned on a log scale to limit the number of bins.
    """
    broadcast = examples.sparkSession.sparkContext.broadcast(odds)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores_by_label = np.stack(
            [
                broadcast.value.scores(without_clean=1),
                broadcast.value.scores(without_toxic=1),
            ]
        )
        for batch in small_batches(batches, _SLICE_BYTES):
            words = Words.of(batch["text"], ALPHANUMERIC)
            scores = scores_by_label[
                np.repeat(batch["toxic"].to_numpy(), words.counts),
                broadcast.value.slots(words),
            ]
            doc_segments = (
                maximal_segments(scores[start:stop])
                for start, stop in pairwise(words.bounds)
            )
            max_scores = np.array(
                [
                    max((seg.score for seg in segs), default=0.0)
                    for segs in doc_segments
                ],
                float,
            )
            yield pa.record_batch(
                {"toxic": batch["toxic"], "score": max_scores, "words": words.counts}
            )

    scored = examples.mapInArrow(
        score_batches, "toxic int, score double, words long"
    ).filter(col("score") > 1e-3)
    bins = [
        exp(F.round(steps * log(name)) / steps).alias(name)
        for name, steps in (("score", 32), ("words", 4))
    ]
    return store(scored.groupBy("toxic", *bins).count()).toArrow()


def _fit_law(histogram: pa.Table) -> ExtremeValueLaw:
    """Maximise the label likelihood by coarse-to-fine grid search, regularising small samples towards the defaults."""
    toxic, score, words, count = (
        histogram[name].to_numpy() for name in ("toxic", "score", "words", "count")
    )

    def loss(log_decay: float, log_k: float) -> float:
        surprisal = ExtremeValueLaw(math.exp(log_decay), log_k).surprise(score, words)
        probability = np.exp(-np.exp(np.minimum(-surprisal, 700)))
        # Allow for 0.1% label noise so that a single example can't dominate the fit.
        neg_log_likelihood = -count @ np.log(
            1e-3 + np.where(toxic == 1, probability, 1 - probability)
        )
        return neg_log_likelihood + 2 * log_decay**2 + log_k**2 / 18

    best, steps = (0.0, 0.0), np.linspace(-1, 1, 21)
    for radius in (1, 0.25, 0.05):
        grid = [
            (best[0] + 1.5 * radius * dx, best[1] + 12 * radius * dy)
            for dx in steps
            for dy in steps
        ]
        best = min(grid, key=lambda params: loss(*params))
    return ExtremeValueLaw(math.exp(best[0]), float(best[1]))
