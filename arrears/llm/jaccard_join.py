"""An exact self-join on the Jaccard similarity of shingle sets, using prefix filters under several token orderings.

Under any global ordering of the shingles, two similar sets share a token in their prefixes (their first few tokens).
Each ordering therefore gives a filter with no false negatives, and different orderings admit different false
positives. A candidate pair is verified only if it passes all of them:

1. **Hash order** needs no statistics, so it prefilters the whole corpus: a set is kept only if enough of its prefix
   occurs in the prefixes of other sets. This eliminates most documents.
2. **Rarest-first order**, based on exact frequencies among the remaining sets, generates the candidate pairs.
   Boilerplate sorts last, and the position of a shared token bounds the overlap (Xiao et al., 2008).
3. **Reshuffled orders** are checked for each pair, on short prefixes, before the full sets are fetched.

Exact duplicates collapse into one set. Clustering also avoids comparing all pairs of near duplicates: each set is
first verified against one likely match, and after that only sets in different components are compared. While too many
candidates remain, only a sample is compared, since one edge makes a set's other comparisons with that component
redundant.

Shingles and sets are identified by 64-bit hashes.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
    zip_with,
)

from arrears.functions.numbers import ceil_div
from arrears.llm.batches import (
    counts_to_offsets,
    apply_in_slices,
    mix64,
    ragged_indices,
    small_batches,
    make_struct_array,
)
from arrears.llm.corpus import document_key, store, materialize_and_clean_up
from arrears.llm.shingles import SHINGLE_WORDS, shingle_sets
from arrears.llm.workers import distribute_package
from arrears.operators.components import connected_components, with_component_summary
from arrears.operators.frames import empty_frame
from arrears.operators.joins import broadcast_if_small, salted_join
from arrears.operators.skew import find_hot_keys
from arrears.settings import PAIR_BLOCK_SIZE, SHUFFLE_PARTITIONS

# The prefilter adds one prefix token, and requires one more match, for every this many tokens of minimum overlap.
_SCREEN_STEP = 16

# Approximate minimum number of sets per batch when a token bucket is split for comparison.
_MIN_BATCH_SIZE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their ``width``-word shingles have a Jaccard similarity of at least ``percent`` / 100."""

    percent: int = 80
    width: int = SHINGLE_WORDS
    reshuffled_orders: int = 2

    def __post_init__(self):
        if not (0 < self.percent <= 100 and self.width > 0):
            raise ValueError(
                "A similarity needs a percentage from 1 to 100 and a positive shingle width."
            )

    def least_overlap(self, size):
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return _ceil_div(self.percent * size, 100)

    def screen_surplus(self, size):
        return _ceil_div(self.least_overlap(size), _SCREEN_STEP)

    def screen_length(self, size):
        return size - self.least_overlap(size) + self.screen_surplus(size)


def similarity_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Run :meth:`JaccardJoin.classes` and clean up the join's intermediate tables."""
    return materialize_and_clean_up(
        docs.sparkSession, lambda: JaccardJoin(docs, config).classes()
    )


def class_representatives(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per similarity class, keeping the row with the smallest id and all its columns."""
    duplicates = materialize_and_clean_up(
        docs.sparkSession, lambda: JaccardJoin(docs, config).surplus()
    )
    rows = docs.select(document_key().alias("key"), struct("*").alias("doc"))
    deduped = rows.join(broadcast_if_small(duplicates), "key", "left_anti")
    repeated_keys = duplicates.filter("stays")
    if not repeated_keys.isEmpty():
        repeated_rows = rows.join(broadcast_if_small(repeated_keys), "key", "left_semi")
        deduped = deduped.union(
            repeated_rows.groupBy("key").agg(min_by("doc", to_json("doc")))
        )
    return deduped.select("doc.*")


class JaccardJoin:
    """An index of the shingle sets of the ``text`` column of ``docs``, for similarity self-joins.

    A text that is null or has no words yields the empty set and matches nothing, not even another empty set.
    Repeated rows are exact duplicates, ``doc_id`` may be null or non-unique, and empty input gives empty results.
    """

    def __init__(self, docs: DataFrame, config: SimilarityConfig = SimilarityConfig()):
        self._docs = docs
        self._similarity = config
        self._spark = docs.sparkSession
        distribute_package(self._spark)
        texts = docs.select("doc_id", document_key().alias("key"), "text")
        self._members = store(_set_ids(texts, config))
        first_doc = F.min(
            struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "key")
        ).alias("first")
        non_empty = self._members.filter(col("n_shingles") > 0)
        self._distinct = store(
            non_empty.groupBy("set_id", col("n_shingles").alias("size")).agg(first_doc)
        )
        candidate_keys = broadcast_if_small(
            store(_prefilter_sets(texts, self._distinct, config))
        )
        self._sets = store(
            _build_shingle_sets(texts.join(candidate_keys, "key", "left_semi"), config)
        )
        self._postings = store(_rarest_prefixes(self._sets, config))

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``set_id``. Exact duplicates share a ``set_id``."""
        return self._members.select("doc_id", "n_shingles", "set_id")

    def links(self) -> DataFrame:
        """Return all pairs of distinct similar sets ``a`` < ``b``, with their ``jaccard`` similarity."""
        return self._verified(_cross_component_pairs(_active_postings(self._postings)))

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component)."""
        component_id = coalesce("keeper.doc_id", "doc_id").alias("component_id")
        return self._with_keepers().select("doc_id", "n_shingles", component_id)

    def surplus(self) -> DataFrame:
        """Return each document ``key`` with rows to drop. ``stays`` is true if one row represents its class."""
        clustered = self._with_keepers().filter(col("keeper").isNotNull())
        key_counts = clustered.groupBy(
            "key", (col("key") == col("keeper.key")).alias("stays")
        ).count()
        return key_counts.filter(~col("stays") | (col("count") > 1)).drop("count")

    def _with_keepers(self) -> DataFrame:
        aggregations = [F.min("first").alias("keeper")]
        canonical = with_component_summary(
            self._distinct, "set_id", self._spanning_links(), aggregations
        )
        hot_keys = find_hot_keys(self._members, "set_id").spread("key")
        return salted_join(
            self._members,
            canonical.select("set_id", "keeper"),
            "set_id",
            "left",
            left_hot=hot_keys,
        )

    def _spanning_links(self) -> DataFrame:
        """Return verified edges that give the same connected components as the full similarity graph.

        The final iteration compares all remaining candidates.
        """
        postings = _active_postings(self._postings)
        budget, prev_unmerged = postings.count(), math.inf
        if not budget:
            return empty_frame(self._spark, "a long, b long")
        edges = self._verified(_likeliest_pairs(postings))
        for seed in itertools.count():
            labels = connected_components(edges.select("a", "b")).toDF(
                "set_id", "merged"
            )
            postings = postings.join(labels, "set_id", "left").withColumn(
                "component", coalesce("merged", "set_id")
            )
            postings = _active_postings(store(postings))
            minor_postings = postings.filter("component != major")
            comparisons, unmerged = minor_postings.agg(
                F.sum("members"), approx_count_distinct("component")
            ).first()
            if not comparisons:
                break
            n_batches = (
                math.ceil(comparisons / budget) if unmerged < prev_unmerged / 2 else 1
            )
            edges = edges.union(
                self._verified(_cross_component_pairs(postings, n_batches, seed))
            )
            prev_unmerged = unmerged
            if n_batches == 1:
                break
        return edges.select("a", "b")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that pass every reshuffled prefix filter and meet the exact Jaccard threshold."""
        pairs = store(
            pairs.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
        overlaps = zip_with("a_prefixes", "b_prefixes", arrays_overlap)
        pairs = store(
            self._fetch(pairs, "prefixes")
            .filter(~array_contains(overlaps, False))
            .select("a", "b")
        )
        intersection_size = (
            F.size(array_intersect("a_shingles", "b_shingles"))
            .cast("long")
            .alias("shared")
        )
        total_size = (F.size("a_shingles").cast("long") + F.size("b_shingles")).alias(
            "sizes"
        )
        union_size = col("sizes") - col("shared")
        pair_stats = store(
            self._fetch(pairs, "shingles").select(
                "a", "b", intersection_size, total_size
            )
        )
        matches = pair_stats.filter(
            100 * col("shared") >= self._similarity.percent * union_size
        )
        return matches.select("a", "b", (col("shared") / union_size).alias("jaccard"))

    def _fetch(self, pairs: DataFrame, column: str) -> DataFrame:
        """Join ``column`` from the shingle sets onto both sides of the materialized ``pairs``."""
        joined = pairs
        for side, other_side in ("ab", "ba"):
            sets = self._sets.select(
                col("set_id").alias(side), col(column).alias(f"{side}_{column}")
            )
            joined = salted_join(
                joined,
                sets,
                side,
                left_hot=find_hot_keys(pairs, side).spread(other_side),
            )
        return joined


def _ceil_div(number: Column | np.ndarray, divisor: int) -> Column | np.ndarray:
    return (
        ceil_div(number, divisor)
        if isinstance(number, Column)
        else -(-number // divisor)
    )


def _hash_sets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each set by summing its elements, wrapping on overflow."""
    return np.diff(counts_to_offsets(shingles)[offsets])


def _set_ids(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def fingerprint_slice(text_slice: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(text_slice, config.width)
        return make_struct_array(
            set_id=_hash_sets(shingles, offsets), n_shingles=np.diff(offsets)
        )

    @arrow_udf("set_id long, n_shingles long")
    def fingerprint_udf(column: pa.Array) -> pa.Array:
        return apply_in_slices(fingerprint_slice, column)

    return texts.select("doc_id", "key", fingerprint_udf("text").alias("set")).select(
        "doc_id", "key", "set.*"
    )


def _prefilter_sets(
    texts: DataFrame, distinct_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one document ``key`` for each set that passes the hash-order prefix filter."""

    def explode_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], config.width)
            row, pos = ragged_indices(config.screen_length(np.diff(offsets)))
            yield pa.record_batch(
                {
                    "token": shingles[offsets[row] + pos],
                    "set_id": _hash_sets(shingles, offsets)[row],
                }
            )

    tokens = texts.select("text").mapInArrow(
        explode_prefixes, "token long, set_id long"
    )
    id_ranges = tokens.groupBy("token").agg(
        F.min("set_id").alias("set_id"), F.max("set_id").alias("other")
    )
    unshared = (
        id_ranges.filter(col("set_id") == col("other"))
        .groupBy("set_id")
        .agg(count("*").alias("unshared"))
    )
    n_shared = config.screen_length(col("size")) - coalesce("unshared", lit(0))
    min_shared = config.screen_surplus(config.least_overlap(col("size")))
    return (
        distinct_sets.join(unshared, "set_id", "left")
        .filter(n_shared >= min_shared)
        .select("first.key")
    )


def _build_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build each set's ``shingles`` and reshuffled-order ``prefixes``, truncating prefix tokens to 32 bits."""

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], config.width)
            rehashed = [
                mix64(shingles.view(np.uint64) + seed)
                for seed in range(config.reshuffled_orders)
            ]
            prefix_lengths = (
                np.diff(offsets) - config.least_overlap(np.diff(offsets)) + 1
            )
            prefixes = [
                [
                    np.sort(hashes[start:stop])[:length].astype(np.int32)
                    for hashes in rehashed
                ]
                for start, stop, length in zip(offsets, offsets[1:], prefix_lengths)
            ]
            yield pa.record_batch(
                {
                    "set_id": _hash_sets(shingles, offsets),
                    "shingles": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), shingles
                    ),
                    "prefixes": pa.array(prefixes, pa.list_(pa.list_(pa.int32()))),
                }
            )

    schema = "set_id long, shingles array<long>, prefixes array<array<int>>"
    return (
        texts.select("text").mapInArrow(build_sets, schema).dropDuplicates(["set_id"])
    )


def _rarest_prefixes(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one posting per shared ``token`` in each set's prefix, with tokens ordered by ascending frequency.

    The overlap of two sets is limited to their first shared token and the tokens after it. ``reach`` is the maximum
    size of the other set for which that overlap still meets the threshold.
    """
    tokens = sets.select(
        "set_id", F.size("shingles").cast("long").alias("size"), "shingles"
    )
    tokens = tokens.select("set_id", "size", explode("shingles").alias("token"))
    frequencies = (
        tokens.groupBy("token").count().filter(col("count") > 1).hint("shuffle_hash")
    )
    shared = salted_join(
        tokens,
        frequencies,
        "token",
        left_hot=find_hot_keys(tokens, "token").spread("set_id"),
    )
    reverse_window = Window.partitionBy("set_id").orderBy(desc("count"), desc("token"))
    shared = shared.withColumn(
        "remaining", row_number().over(reverse_window).cast("long")
    )
    prefix = shared.filter(col("remaining") >= config.least_overlap(col("size")))
    max_match_size = expr(
        f"remaining * {100 + config.percent} div {config.percent} - size"
    )
    return prefix.select(
        "token",
        "set_id",
        "size",
        max_match_size.alias("reach"),
        col("set_id").alias("component"),
    )


def _active_postings(postings: DataFrame) -> DataFrame:
    """Materialize the postings that could still merge two components, with statistics for their token's bucket.

    The statistics are the number of ``members``, the largest component (``major``), and the member with the fewest
    rare tokens of its own (``pivot_*``). Among near duplicates, the pivot is the original document.
    """
    pivot_rank = col("reach") / col("size") + col("set_id") / 2.0**90
    member_cols = ["set_id", "size", "reach", "component"]
    postings = postings.select("token", *member_cols)
    component_stats = postings.groupBy("token", "component").agg(
        count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.max(pivot_rank).alias("rank"),
        *[max_by(name, pivot_rank).alias(f"pivot_{name}") for name in member_cols],
    )
    buckets = component_stats.groupBy("token").agg(
        count("*").alias("components"),
        F.sum("members").alias("members"),
        max_by("component", "members").alias("major"),
        F.min("least_size").alias("least_size"),
        F.max("most_reach").alias("most_reach"),
        *[
            max_by(f"pivot_{name}", "rank").alias(f"pivot_{name}")
            for name in member_cols
        ],
    )
    # Materialize so that all partitions of a bucket agree on its largest component, even after a task retry.
    buckets = store(buckets.filter("components > 1 AND most_reach >= least_size"))
    joined = salted_join(
        postings,
        buckets,
        "token",
        left_hot=find_hot_keys(postings, "token").spread("set_id"),
    )
    candidates = joined.filter("reach >= least_size AND size <= most_reach")
    return store(candidates.drop("components", "least_size", "most_reach"))


def _passes_filters(col_prefix: str) -> Column:
    """Build the length and position filters between a posting and the one whose columns start with ``col_prefix``."""
    return expr(
        f"component != {col_prefix}_component AND size <= {col_prefix}_reach AND {col_prefix}_size <= reach"
    )


def _likeliest_pairs(postings: DataFrame) -> DataFrame:
    """Pair each set with the pivot that it co-occurs with in the most buckets."""
    cooccurrences = (
        postings.filter(_passes_filters("pivot"))
        .groupBy("set_id", "pivot_set_id")
        .count()
    )
    best_pivot = F.max(struct("count", "pivot_set_id"))["pivot_set_id"]
    return cooccurrences.groupBy(col("set_id").alias("a")).agg(best_pivot.alias("b"))


def _cross_component_pairs(
    postings: DataFrame, n_batches: int = 1, seed: int = 0
) -> DataFrame:
    """Generate candidate pairs across components, without self-joining a bucket's largest component.

    The smaller set of a pair must have ``reach >= size``, so sets that don't are only compared with sets that do.
    Large buckets are split into tiles that run as separate tasks. If ``n_batches`` > 1, sets are hashed into batches
    and only compared within their batch.
    """
    spark = postings.sparkSession
    batches_per_bucket = least(
        lit(n_batches), ceil_div(col("members"), _MIN_BATCH_SIZE)
    )
    postings = postings.withColumn(
        "lot", pmod(xxhash64("set_id", lit(seed)), batches_per_bucket)
    )
    n_tiles = ceil_div(col("members"), batches_per_bucket * PAIR_BLOCK_SIZE.of(spark))
    can_be_smaller = col("reach") >= col("size")
    left = postings.filter(col("component") != col("major")).withColumn(
        "leads", can_be_smaller
    )
    left = left.withColumn("tile", explode(sequence(lit(0), n_tiles - 1)))
    right = postings.select(
        "token",
        "lot",
        pmod("set_id", n_tiles).alias("tile"),
        explode(array_distinct(array(lit(True), ~can_be_smaller))).alias("leads"),
        *[
            col(name).alias(f"other_{name}")
            for name in ("set_id", "size", "reach", "component")
        ],
    )
    join_keys = ["token", "lot", "tile", "leads"]
    left, right = (
        side.repartition(SHUFFLE_PARTITIONS.of(spark), *join_keys)
        for side in (left, right)
    )
    is_canonical_order = expr("other_component = major OR set_id < other_set_id")
    pairs = left.join(right.hint("merge"), join_keys).filter(
        is_canonical_order & _passes_filters("other")
    )
    return pairs.select(col("set_id").alias("a"), col("other_set_id").alias("b"))
