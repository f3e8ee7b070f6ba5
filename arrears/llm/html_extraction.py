"""Extract the main text of web pages using site style trees (Yi, Liu and Li, 2003).

Each host's pages are merged into one tree whose nodes are block element paths. Templates repeat the same text and
layout across pages, while articles do not. Each node therefore gets two importance scores, both one minus the mean
entropy of its features across its pages: ``content`` for its word sequences, and ``presentation`` for the layouts of
its children. A subtree's importance combines its presentation score with the highest content score within it, and
low-importance subtrees are pruned from each page.

The trees are built by aggregating one row per node and feature, so a host of any size is distributed across all tasks.

Entropy cannot detect boilerplate that changes on every page, such as ads and reader comments, or the template of a
host with only one or two pages. Elements that a page's own markup identifies as boilerplate are therefore removed too.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    greatest,
    lit,
    log,
    lower,
    regexp_extract,
    shiftrightunsigned,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from arrears.llm.batches import small_batches
from arrears.llm.corpus import text_or_empty
from arrears.llm.dom import Block, parse_blocks, stable_hash
from arrears.llm.workers import distribute_package
from arrears.operators.joins import fits_broadcast, salted_join
from arrears.operators.skew import find_hot_keys
from arrears.sources.scratch import materialize

MIN_IMPORTANCE = 0.3
PRESENTATION_WEIGHT = 0.1

# Compare short blocks by three-word shingles, since templates may vary in a date or name. Hash longer blocks whole.
_SHORT_BLOCK_WORDS = 20
_RUN_WORDS = 3

# Keep only the blocks marked as the article if they contain at least this fraction of the remaining words.
_ARTICLE_SHARE = 0.2

# Feature types emitted for each node on a page.
_HOST, _ANCESTOR, _PRESENTATION, _CONTENT = range(4)

# Deeper subtrees are kept or pruned along with their ancestors, which bounds the size of the ancestor lists.
_MAX_DEPTH = 32


def extract_text(pages: DataFrame, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, with blocks joined by single spaces.

    A null or empty page produces empty text. Extraction relies on markup alone if the URL is null or has no host, or
    if the entire page is classified as template, as with heavily duplicated pages. Duplicate rows are preserved, other
    columns are ignored, and empty input produces an empty result.
    """
    pruned = materialize(
        build_style_tree(pages)
        .filter(col("importance") < min_importance)
        .select("node")
    )
    pages = pages.select(
        "page_id",
        "url",
        zeroifnull(_host_hash()).alias("host"),
        text_or_empty("html").alias("html"),
    )
    return (
        _extract_by_broadcast(pages, pruned)
        if fits_broadcast(pruned)
        else _extract_by_join(pages, pruned)
    )


def _extract_by_broadcast(pages: DataFrame, pruned: DataFrame) -> DataFrame:
    """Extract text by broadcasting the ``pruned`` nodes. Node hashes are seeded by host, so hosts share no nodes."""
    pruned_bc = pages.sparkSession.sparkContext.broadcast(
        np.sort(pruned.toArrow()["node"].to_numpy())
    )

    @arrow_udf("string")
    def extract_text_udf(htmls: pa.Array, hosts: pa.Array) -> pa.Array:
        rows = zip(htmls, hosts.to_pylist())
        return pa.array(
            [
                _extract_main_text(page.as_py(), host, pruned_bc.value)
                for page, host in rows
            ],
            pa.string(),
        )

    return pages.select(
        "page_id", "url", extract_text_udf("html", "host").alias("text")
    )


def _extract_by_join(pages: DataFrame, pruned: DataFrame) -> DataFrame:
    """Extract text by joining each page to only its own ``pruned`` nodes, however many templates its host has."""

    @arrow_udf("array<long>")
    def extract_nodes_udf(htmls: pa.Array, hosts: pa.Array) -> pa.Array:
        parsed = (
            parse_blocks(page.as_py(), host)
            for page, host in zip(htmls, hosts.to_pylist())
        )
        return pa.array(
            [list({element.node for element in elements}) for elements, _ in parsed],
            pa.list_(pa.int64()),
        )

    @arrow_udf("string")
    def extract_text_udf(
        htmls: pa.Array, hosts: pa.Array, template_nodes: pa.Array
    ) -> pa.Array:
        rows = zip(
            htmls,
            hosts.to_pylist(),
            (np.array(nodes.as_py() or (), np.int64) for nodes in template_nodes),
        )
        return pa.array(
            [
                _extract_main_text(page.as_py(), host, template)
                for page, host, template in rows
            ],
            pa.string(),
        )

    pages = pages.withColumn("key", xxhash64("page_id", "url", "host", "html"))
    page_nodes = materialize(
        pages.select(
            "key", explode_outer(extract_nodes_udf("html", "host")).alias("node")
        )
    )
    matched_nodes = salted_join(
        page_nodes,
        pruned,
        "node",
        left_hot=find_hot_keys(page_nodes, "node").spread("key"),
    )
    templates = matched_nodes.groupBy("key").agg(
        sort_array(collect_set("node")).alias("template")
    )
    pages = pages.join(templates, "key", "left")
    return pages.select(
        "page_id", "url", extract_text_udf("html", "host", "template").alias("text")
    )


def build_style_tree(pages: DataFrame) -> DataFrame:
    """Return ``pages`` and ``host_pages`` counts and three importance scores in [0, 1] per ``host`` and ``node``."""
    distribute_package(pages.sparkSession)
    valid_pages = pages.select(
        _host_hash().alias("host"), col("html").alias("text")
    ).dropna()
    features = valid_pages.mapInArrow(
        _extract_features, "node long, kind long, feature long, weight long, times long"
    )
    total_count = F.sum("times")
    entropy = log(total_count) - F.sum(col("times") * log("times")) / total_count
    feature_stats = features.groupBy("node", "kind", "feature").agg(
        F.sum(col("times") * col("weight")).alias("mass"), entropy.alias("entropy")
    )

    def when_kind(kind: int, value: Column) -> Column:
        return when(col("kind") == kind, value)

    def mean_entropy(kind: int) -> Column:
        return F.sum(when_kind(kind, col("mass") * col("entropy"))) / F.sum(
            when_kind(kind, col("mass"))
        )

    def compute_importance(entropy_col: str) -> Column:
        """Convert mean entropy to importance, discounting small samples: a node's first page cannot show repetition."""
        count = col("pages")
        return (
            1 - (count - 1) / count * col(entropy_col) / log(greatest(count, lit(2)))
        ).alias(entropy_col)

    nodes = feature_stats.groupBy("node").agg(
        F.max(when_kind(_HOST, col("feature"))).alias("host"),
        F.sum(when_kind(_HOST, col("mass"))).alias("pages"),
        collect_list(when_kind(_ANCESTOR, col("feature"))).alias("ancestors"),
        mean_entropy(_PRESENTATION).alias("presentation"),
        mean_entropy(_CONTENT).alias("content"),
    )
    nodes = materialize(
        nodes.withColumns(
            {name: compute_importance(name) for name in ("presentation", "content")}
        )
    )

    subtree_scores = nodes.select(
        explode(array_append("ancestors", col("node"))).alias("node"), "content"
    )
    maxima = subtree_scores.groupBy("node").agg(F.max("content").alias("best_content"))
    roots = nodes.filter(col("node") == col("host")).select(
        "host", col("pages").alias("host_pages")
    )
    tree = salted_join(
        nodes.join(maxima, "node"),
        roots,
        "host",
        left_hot=find_hot_keys(nodes, "host").spread("node"),
    )
    combined = PRESENTATION_WEIGHT * col("presentation") + (
        1 - PRESENTATION_WEIGHT
    ) * zeroifnull("best_content")
    return tree.select(
        "host",
        "node",
        "pages",
        "host_pages",
        "presentation",
        "content",
        combined.alias("importance"),
    )


def _host_hash() -> Column:
    """Return a hash of the URL's hostname, or null if it has none. The hash is also the root of the host's tree."""
    hostname = lower(
        regexp_extract(
            "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
        )
    )
    return when(hostname != "", shiftrightunsigned(xxhash64(hostname), 1))


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-page counts (``times``) of each node's features; ``weight`` is the number of words each represents."""
    for batch in filter(len, small_batches(batches)):
        pages = zip(batch["text"].to_pylist(), batch["host"].to_pylist())
        rows = [
            (*key, count)
            for page, host in pages
            for key, count in Counter(_page_features(page, host)).items()
        ]
        columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
        yield pa.record_batch(columns, ["node", "kind", "feature", "weight", "times"])


def _page_features(page: str, host: int) -> Iterator[tuple[int, int, int, int]]:
    elements, blocks = parse_blocks(page, host)
    paths: dict[int, tuple[int, ...]] = {}
    for element in elements:
        if element.node not in paths:
            ancestors = paths[element.parent.node] if element.parent else ()
            paths[element.node] = (*ancestors, element.node)[:_MAX_DEPTH]
            if len(ancestors) < _MAX_DEPTH:
                yield element.node, _HOST, host, 1
                yield from (
                    (element.node, _ANCESTOR, ancestor, 1) for ancestor in ancestors
                )
        yield paths[element.node][-1], _PRESENTATION, stable_hash(
            ",".join(element.layout)
        ), 1
    for element, words, _ in blocks:
        length = (
            _RUN_WORDS if _RUN_WORDS <= len(words) <= _SHORT_BLOCK_WORDS else len(words)
        )
        weight = len(words) if length == len(words) else 1
        for start in range(len(words) - length + 1):
            yield paths[element.node][-1], _CONTENT, stable_hash(
                " ".join(words[start : start + length])
            ), weight


def _extract_main_text(page: str, host: int, pruned: np.ndarray) -> str:
    """Return a page's text, excluding boilerplate and the subtrees rooted in ``pruned``, which must be sorted."""
    elements, blocks = parse_blocks(page, host)
    nodes = np.array([element.node for element in elements], np.int64)
    template_nodes = set(
        nodes[
            pruned.searchsorted(nodes) < pruned.searchsorted(nodes, side="right")
        ].tolist()
    )
    for element in elements[1:]:
        if element.parent.node in template_nodes:
            template_nodes.add(element.node)
    blocks = [block for block in blocks if not _is_explicit_boilerplate(block)]
    blocks = [
        block for block in blocks if block.element.node not in template_nodes
    ] or blocks
    article = [block for block in blocks if block.element.is_main]
    if sum(len(block.words) for block in article) >= _ARTICLE_SHARE * sum(
        len(block.words) for block in blocks
    ):
        blocks = article
    return " ".join(" ".join(block.words) for block in blocks)


def _is_explicit_boilerplate(block: Block) -> bool:
    return block.element.is_furniture or (
        block.is_mostly_links and not block.element.is_main
    )
