"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; escape method C).

Each language has a tree of the byte contexts seen in training. A byte is encoded in the longest context in which it
was observed. Every longer context first adds an escape cost and excludes the bytes that it could have encoded itself.
The statistics are frozen after training, so a text's code length is exact and independent of other texts. The
language with the shortest code length is predicted.

An n-gram of up to eight bytes is packed into one integer, with its last byte least significant. Dropping that byte
gives its context, and dropping the most significant byte gives the n-gram for the next shorter context.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    length,
    lit,
    log2,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from arrears.llm.batches import (
    apply_in_slices,
    run_starts,
    slices,
    small_batches,
    make_struct_array,
    to_utf8_buffers,
)
from arrears.llm.corpus import document_key
from arrears.llm.workers import distribute_package
from arrears.operators.frames import union_all
from arrears.operators.joins import broadcast_if_small, salted_join
from arrears.operators.skew import find_hot_keys
from arrears.sources.scratch import materialize

UNDETERMINED = "und"

# Start-of-text padding byte. It never occurs in UTF-8.
_START = 0xFF

# Each distinct n-gram is scored once per slice, so slices are larger than usual.
_SLICE_BYTES = 1 << 21


@dataclass(frozen=True)
class _Level:
    """Statistics for one context length. Both sorted key arrays end in a sentinel to keep lookups in bounds."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    # Total count of this context's symbols in the next shorter context, which is excluded after an escape.
    ruled_out: np.ndarray


class ContextTree:
    """Frozen PPM statistics for one language."""

    def __init__(self, nodes: pa.Table, order: int):
        self._levels: list[_Level] = []
        for depth in range(order + 1):
            level = nodes.filter(pc.field("depth") == depth).sort_by("gram")
            ngrams, counts = level["gram"].to_numpy(), level["count"].to_numpy()
            starts = run_starts(ngrams >> 8)
            parent_counts = np.zeros_like(counts)
            if depth:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, ngrams & _mask(depth - 1))
                ]
            sums = (
                np.append(np.add.reduceat(arr, starts), 0)
                for arr in (counts, np.ones_like(counts), parent_counts)
            )
            sentinel = np.iinfo(np.int64).max
            self._levels.append(
                _Level(
                    np.append(ngrams, sentinel),
                    counts,
                    np.append(ngrams[starts] >> 8, sentinel),
                    *sums,
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams), np.int64)
        for depth, level in reversed(list(enumerate(self._levels))):
            suffixes = ngrams[pending] & _mask(depth)
            ctx_idx = np.searchsorted(level.contexts, suffixes >> 8)
            ngram_idx = np.searchsorted(level.grams, suffixes)
            has_ctx = level.contexts[ctx_idx] == suffixes >> 8
            has_ngram = level.grams[ngram_idx] == suffixes
            counts = level.symbols[ctx_idx]
            counts[has_ngram] = level.counts[ngram_idx[has_ngram]]
            rows, ctx_idx = pending[has_ctx], ctx_idx[has_ctx]
            bits[rows] += np.log2(
                (level.totals[ctx_idx] - excluded[rows] + level.symbols[ctx_idx])
                / counts[has_ctx]
            )
            excluded[rows] = level.ruled_out[ctx_idx]
            pending = pending[~has_ngram]
        bits[pending] += np.log2(256 - self._levels[0].symbols[0])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]
    # Materialized counts of all n-grams, set only if the trees were pruned.
    counts: DataFrame | None = None

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 3, max_nodes: int = 2_000_000
    ) -> "LanguageModel":
        """Train by counting the byte n-grams of ``text`` per ``lang``, with contexts of up to ``order`` bytes.

        The trees are broadcast, so they are limited to ``max_nodes`` n-grams in total: each language keeps the most
        frequent ones that fit in an equal share. If any are pruned, :meth:`predict` joins to the full counts instead.
        Rows with a null text or language are ignored; duplicate rows are counted each time.
        """
        if not 0 <= order <= 6:
            raise ValueError("The order must be from 0 to 6.")
        distribute_package(docs.sparkSession)
        counts = materialize(_count_ngrams_by_language(docs, order))
        nodes = _prune_rare_ngrams(counts, max_nodes).toArrow()
        languages = sorted(nodes["lang"].unique().to_pylist())
        trees = {
            lang: ContextTree(nodes.filter(pc.field("lang") == lang), order)
            for lang in languages
        }
        return cls(order, trees, counts if len(nodes) < counts.count() else None)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits for each language (row) and text (column), using only the trees."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        non_empty = np.flatnonzero(np.diff(offsets))
        lengths = np.zeros((len(self.trees), len(texts)))
        for row, tree in enumerate(self.trees.values()):
            lengths[row, non_empty] = np.add.reduceat(
                tree.bits(distinct_ngrams)[indices], offsets[non_empty]
            )
        return lengths

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and predicted ``lang_pred``, with its posterior ``score`` and ``code_bits``.

        A text that is null or has no letters gets ``und`` with score 0, as does every text if the model is empty. Ties
        go to the language that sorts first. The prediction uses only ``text``; other columns are ignored.
        """
        distribute_package(docs.sparkSession)
        has_letter = col("text").rlike(r"\p{L}")
        find_best = self._best_by_trees if self.counts is None else self._best_by_join
        return find_best(docs, has_letter).select(
            "doc_id",
            coalesce("best.lang", lit(UNDETERMINED)).alias("lang_pred"),
            coalesce("best.score", lit(0.0)).alias("score"),
            col("best.bits").alias("code_bits"),
        )

    def _best_by_trees(self, docs: DataFrame, has_letter: Column) -> DataFrame:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_slice(texts: pa.Array) -> pa.Array:
            lengths = broadcast_model.value.code_lengths(texts)
            min_bits = lengths.min(axis=0)
            lang = pa.array(list(broadcast_model.value.trees)).take(
                lengths.argmin(axis=0)
            )
            return make_struct_array(
                lang=lang,
                score=1 / np.exp2(min_bits - lengths).sum(axis=0),
                bits=min_bits,
            )

        @arrow_udf("lang string, score double, bits double")
        def predict_udf(texts: pa.Array) -> pa.Array:
            return apply_in_slices(predict_slice, texts, size=_SLICE_BYTES)

        can_predict = has_letter if self.trees else lit(False)
        return docs.select(
            "doc_id", when(can_predict, predict_udf("text")).alias("best")
        )

    def _best_by_join(self, docs: DataFrame, has_letter: Column) -> DataFrame:
        docs = docs.select("doc_id", document_key().alias("key"), "text")
        ngrams = materialize(
            _count_ngrams_by_document(
                docs.filter(has_letter).drop("doc_id").dropDuplicates(["key"]),
                self.order,
            )
        )
        ngram_bits = _ngram_code_lengths(
            ngrams.select("gram").distinct(), self.counts, self.order
        )
        scored = salted_join(
            ngrams,
            ngram_bits,
            "gram",
            left_hot=find_hot_keys(ngrams, "gram").spread("key"),
        )
        # Sum as decimals so that the result is order-independent and ties are preserved.
        bits = F.sum((col("times") * col("bits")).cast("decimal(28, 14)")).cast(
            "double"
        )
        lengths = scored.groupBy("key", "lang").agg(bits.alias("bits"))
        ranked = lengths.groupBy("key").agg(
            sort_array(collect_list(struct("bits", "lang"))).alias("codes")
        )
        best = col("codes")[0]
        normalizer = aggregate(
            "codes",
            lit(0.0),
            lambda acc, code: acc + F.pow(2.0, best["bits"] - code["bits"]),
        )
        predictions = ranked.select(
            "key", best.withField("score", 1 / normalizer).alias("best")
        )
        return docs.join(predictions, "key", "left").select("doc_id", "best")


def _mask(depth: int) -> int:
    """Return a bitmask that selects one byte and its context of ``depth`` bytes."""
    return (1 << 8 * (depth + 1)) - 1


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return every byte packed with its ``order`` preceding bytes, and the offsets that delimit each text."""
    data, offsets = to_utf8_buffers(texts)
    ngram_bytes = np.zeros((len(data), 8), np.uint8)
    ngram_bytes[:, 0] = data
    for lag in range(1, order + 1):
        data = np.roll(data, 1)
        data[offsets[offsets < len(data)]] = _START
        ngram_bytes[:, lag] = data
    return ngram_bytes.view("<i8").ravel(), offsets


def _count_ngrams_by_language(docs: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` per ``lang``, ``depth`` and ``gram``. Shorter contexts are rolled up from the longest."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for rows in slices(texts, _SLICE_BYTES):
                    ngrams, counts = pc.value_counts(
                        _extract_ngrams(texts[rows], order)[0]
                    ).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    labeled = docs.select(col("lang").cast("string"), "text").dropna()
    total = F.sum("count").alias("count")
    longest = (
        labeled.mapInArrow(count_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(total)
    )
    suffixes = array(
        *[col("gram").bitwiseAND(_mask(depth)) for depth in range(order + 1)]
    )
    nodes = longest.select("lang", "count", posexplode(suffixes).alias("depth", "gram"))
    return nodes.groupBy("lang", "depth", "gram").agg(total)


def _count_ngrams_by_document(texts: DataFrame, order: int) -> DataFrame:
    """Count the occurrences (``times``) of each ``gram`` per document ``key``."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ngrams, offsets = _extract_ngrams(batch["text"], order)
            occurrences = pa.table(
                {
                    "key": np.repeat(batch["key"].to_numpy(), np.diff(offsets)),
                    "gram": ngrams,
                }
            )
            counts = occurrences.group_by(["key", "gram"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from counts.select(["key", "gram", "count_all"]).rename_columns(
                {"count_all": "times"}
            ).to_batches()

    return texts.mapInArrow(count_ngrams, "key long, gram long, times long")


def _ngram_code_lengths(ngrams: DataFrame, counts: DataFrame, order: int) -> DataFrame:
    """Compute ``bits`` per ``gram`` and ``lang``. This is the join-based equivalent of :meth:`ContextTree.bits`."""

    def get_level_counts(depth: int) -> DataFrame:
        return counts.filter(col("depth") == depth).select(
            "lang", col("gram").alias("suffix"), "count"
        )

    languages = broadcast_if_small(
        materialize(get_level_counts(0).select("lang").distinct())
    )
    pending = ngrams.crossJoin(languages).withColumns(
        {"bits": lit(0.0), "ruled_out": lit(0)}
    )
    context = shiftright("suffix", 8).alias("context")
    scored_dfs = []
    for depth in range(order, -1, -1):
        parents = get_level_counts(depth - 1).toDF("lang", "parent", "in_parent")
        nodes = get_level_counts(depth).withColumn(
            "parent", col("suffix").bitwiseAND(_mask(depth - 1))
        )
        aggs = (
            F.sum("count").alias("total"),
            count("*").alias("symbols"),
            F.sum("in_parent").alias("rules_out"),
        )
        contexts = materialize(
            nodes.join(parents, ["lang", "parent"], "left")
            .groupBy("lang", context)
            .agg(*aggs)
        )
        suffix = col("gram").bitwiseAND(_mask(depth)).alias("suffix")
        rows = pending.select("lang", "gram", "bits", "ruled_out", suffix).select(
            "*", context
        )
        rows = rows.join(broadcast_if_small(contexts), ["lang", "context"], "left")
        rows = rows.join(
            broadcast_if_small(get_level_counts(depth)), ["lang", "suffix"], "left"
        )
        cost = log2(
            (col("total") - col("ruled_out") + col("symbols"))
            / coalesce("count", "symbols")
        )
        updates = {
            "bits": col("bits") + zeroifnull(cost),
            "ruled_out": coalesce("rules_out", "ruled_out"),
        }
        rows = materialize(rows.withColumns(updates))
        scored_dfs.append(rows.filter(col("count").isNotNull()))
        pending = rows.filter(col("count").isNull())
    scored_dfs.append(
        pending.withColumn("bits", col("bits") + log2(256 - col("symbols")))
    )
    return union_all(df.select("lang", "gram", "bits") for df in scored_dfs)


def _prune_rare_ngrams(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Prune each language's n-grams at the lowest power-of-two count threshold that fits its share of ``max_nodes``.

    The suffixes of a retained n-gram are always retained too.
    """
    magnitude = length(F.bin("count"))
    max_nodes_per_lang = max_nodes // max(1, nodes.select("lang").distinct().count())
    histogram = nodes.groupBy("lang", magnitude.alias("magnitude")).agg(
        count("*").alias("nodes")
    )
    running_total = F.sum("nodes").over(
        Window.partitionBy("lang").orderBy(desc("magnitude"))
    )
    within_limit = histogram.withColumn("so_far", running_total).filter(
        col("so_far") <= max_nodes_per_lang
    )
    thresholds = materialize(
        within_limit.groupBy("lang").agg(F.min("magnitude").alias("floor"))
    )
    return (
        nodes.join(broadcast_if_small(thresholds), "lang")
        .filter(magnitude >= col("floor"))
        .drop("floor")
    )
