import random
from collections import Counter
from itertools import combinations

from arrears.llm import jaccard_join
from arrears.llm.jaccard_join import (
    JaccardJoin,
    SimilarityConfig,
    class_representatives,
    similarity_classes,
)
from tests.frames import collect_rows
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_df, generate_text, words


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(1, len(tokens) - width + 1))
        if tokens
    )


def brute_force_links(rows, config):
    shingle_sets = {shingles(text, config.width) for _, text in rows} - {frozenset()}
    return [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 100 * len(a & b) >= config.percent * len(a | b)
    ]


def brute_force_classes(rows, config):
    shingle_sets = [shingles(text, config.width) for _, text in rows]
    components = {doc_set: {doc_set} for doc_set in shingle_sets}
    for a, b in brute_force_links(rows, config):
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    for (doc_id, _), doc_set in zip(rows, shingle_sets):
        ids = [
            other_id
            for (other_id, _), other_set in zip(rows, shingle_sets)
            if doc_set and other_set in components[doc_set] and other_id is not None
        ]
        yield doc_id, len(doc_set), min(ids, default=doc_id)


def generate_variants(seed, count, length, max_edits):
    rng = random.Random(seed)
    for _ in range(count):
        tokens = words(seed, length)[rng.randint(0, max_edits) :]
        for _ in range(rng.randint(0, max_edits)):
            tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(50)}"
        yield " ".join(tokens)


def make_corpus():
    tokens = [f"w{i}" for i in range(400)]
    # Consecutive texts share exactly 40 of 50 shingles, except the last pair, which falls just below the threshold.
    texts = [" ".join(tokens[start : start + 49]) for start in [*range(0, 100, 5), 101]]
    texts += [
        *generate_variants(1, 40, 120, 4),
        *generate_variants(2, 20, 30, 1),
        *generate_variants(3, 2, 20_000, 60),
    ]
    texts += [
        generate_text(4, 60) + " " + generate_text(seed, 12) for seed in range(10, 40)
    ]
    texts += ["Short text", "short\tTEXT", "short text too", "É", "é"]
    return [
        *enumerate(random.Random(0).sample(texts, len(texts))),
        (None, texts[0]),
        *EDGE_CASE_ROWS,
    ]


def test_similarity_classes_match_brute_force(spark):
    rows = make_corpus()
    actual = collect_rows(similarity_classes(make_documents_df(spark, rows)))
    assert Counter(actual) == Counter(brute_force_classes(rows, SimilarityConfig()))


def test_finds_all_links_with_tiled_buckets_and_salted_keys(spark, as_if_large):
    rows = make_corpus()
    config = SimilarityConfig(percent=70, width=3, reshuffled_orders=3)
    join = JaccardJoin(make_documents_df(spark, rows), config)
    set_sizes = {set_id: size for _, size, set_id in collect_rows(join.membership())}
    actual = [
        (*sorted([set_sizes[a], set_sizes[b]]), jaccard)
        for a, b, jaccard in collect_rows(join.links())
    ]
    expected = [
        (*sorted([len(a), len(b)]), len(a & b) / len(a | b))
        for a, b in brute_force_links(rows, config)
    ]
    assert sorted(actual) == sorted(expected)


def test_deduplicates_large_group_without_generating_all_pairs(spark, monkeypatch):
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join, pairs):
        candidate_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    rows = [
        *enumerate(
            [generate_text(5, 150)] * 200
            + [f"{generate_text(5, 150)} signed {i}" for i in range(400)]
        )
    ]
    docs_df = make_documents_df(spark, [*rows, rows[0], *EDGE_CASE_ROWS])
    deduplicated_df = class_representatives(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(collect_rows(deduplicated_df, "doc_id", "text")) == Counter(
        [rows[0], *EDGE_CASE_ROWS[:-1]]
    )
    assert sum(candidate_counts) <= 2 * 400


def test_group_without_good_pivot_is_merged_in_batches(spark, monkeypatch, calls_of):
    original_likeliest_pairs = jaccard_join._likeliest_pairs
    monkeypatch.setattr(
        jaccard_join,
        "_likeliest_pairs",
        lambda postings: original_likeliest_pairs(postings).limit(0),
    )
    candidate_batches = calls_of(jaccard_join, "_cross_component_pairs")
    rows = [*enumerate(generate_variants(6, 500, 200, 2))]
    actual = collect_rows(JaccardJoin(make_documents_df(spark, rows)).classes())
    assert Counter(actual) == Counter(brute_force_classes(rows, SimilarityConfig()))
    assert (
        sum(pairs.distinct().count() for pairs in candidate_batches) < 500 * 499 / 2 / 3
    )


def test_empty_input_returns_no_classes(spark):
    assert collect_rows(similarity_classes(make_documents_df(spark, []))) == []
