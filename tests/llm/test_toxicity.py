import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from arrears.llm.toxicity import ToxicityModel, _distinct_examples, maximal_segments
from tests.frames import make_df, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    words,
)

# Synthetic words are used in place of real insults.
INSULTS = ["zorblax", "grunthos", "wärgl"]
VOCABULARY = words(0, 300)


def make_text_with_insults(num_insults, seed, length=80):
    rng = random.Random(seed)
    tokens = rng.choices(VOCABULARY, k=length) + rng.choices(INSULTS, k=num_insults)
    return " ".join(rng.sample(tokens, len(tokens)))


def make_labels_df(spark, rows):
    return with_clashing_columns(make_df(spark, "doc_id long, toxic int", rows))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_text_with_insults(3 * (seed % 5 == 0), seed)) for seed in range(400)
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(400)]
    # Add many duplicates of one toxic document. Its rare benign words must not be learned as toxic.
    rows += [
        (seed, make_text_with_insults(3, -1) + " marigold heliotrope")
        for seed in range(400, 600)
    ]
    labels += [(seed, 1) for seed in range(400, 600)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (9001, 1),
        (9002, 0),
        (9005, 0),
    ]
    return ToxicityModel.fit(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), make_labels_df(spark, labels)
    )


def brute_force_maximal_segments(scores, offset=0):
    """Find maximal segments by taking the highest-scoring segment and recursing on both sides of it."""
    spans = [(start, stop) for stop in range(len(scores) + 1) for start in range(stop)]
    start, stop = max(spans, key=lambda span: sum(scores[slice(*span)]), default=(0, 0))
    if sum(scores[start:stop]) <= 0:
        return []
    best_segment = (offset + start, offset + stop - 1)
    return [
        *brute_force_maximal_segments(scores[:start], offset),
        best_segment,
        *brute_force_maximal_segments(scores[stop:], offset + stop),
    ]


def test_maximal_segments_match_brute_force():
    rng = random.Random(0)
    for length in [*range(30)] * 10:
        scores = [rng.gauss(-0.2, 1) for _ in range(length)]
        assert [
            segment[:2] for segment in maximal_segments(np.array(scores))
        ] == brute_force_maximal_segments(scores)


def test_zero_sum_span_does_not_merge_segments():
    assert [
        segment[:2]
        for segment in maximal_segments(np.array([2.0, -2.0, 2.0, -1.0, 3.0]))
    ] == [(0, 0), (2, 4)]


def test_classifies_unseen_documents_and_treats_edge_cases_as_clean(spark, model):
    rows = [
        (seed, make_text_with_insults(3 * (seed % 2), seed))
        for seed in range(1000, 1100)
    ]
    docs_df = make_documents_df(
        spark, [*rows, (0, "marigold heliotrope " * 3), *EDGE_CASE_ROWS]
    )
    predictions = collect_rows(model.score(docs_df), "doc_id", "predicted", "score")
    expected = [(seed, seed % 2) for seed, _ in rows] + [
        (doc_id, 0) for doc_id in [0, *(row[0] for row in EDGE_CASE_ROWS)]
    ]
    assert Counter(row[:2] for row in predictions) == Counter(expected)
    assert all(
        0.5 <= score <= 1 if predicted else score == 0
        for _, predicted, score in predictions
    )
    clean_df = model.drop_toxic(docs_df)
    assert clean_df.columns == docs_df.columns
    assert Counter(collect_rows(clean_df, "doc_id")) == Counter(
        (doc_id,) for doc_id, toxic in expected if not toxic
    )


def test_finds_offsets_of_all_toxic_passages_in_long_text(model):
    first = "Zorblax, grunthos… “WÄRGL” zorblax"
    second = "wärgl/zorblax grunthos grunthos"
    text = " ".join(
        [
            make_text_with_insults(0, 1, 100_000),
            first,
            make_text_with_insults(0, 2, 100_000),
            second,
        ]
    )
    (prediction,) = model.judge(pa.array([text])).to_pylist()
    assert [
        text[passage["start"] : passage["end"]] for passage in prediction["passages"]
    ] == [first, second]


def test_same_passage_scores_lower_in_longer_text(model):
    texts = [
        make_text_with_insults(0, 1, length) + " zorblax wärgl" for length in (5, 5000)
    ]
    short, long = model.judge(pa.array(texts)).to_pylist()
    assert short["score"] > long["score"]


def test_learns_rare_insult_variants_by_stem(spark):
    def make_text_with_variants(seed):
        stem = "snärf" if seed % 5 == 0 else "snärt"
        return f"{make_text_with_insults(0, seed)} {stem}ish{seed} {stem}ling{seed}"

    rows = [(seed, make_text_with_variants(seed)) for seed in range(200)]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(200)]
    model = ToxicityModel.fit(
        make_documents_df(spark, rows), make_labels_df(spark, labels)
    )
    toxic, clean = model.judge(
        pa.array([make_text_with_variants(1000), make_text_with_variants(1001)])
    ).to_pylist()
    assert toxic["score"] >= 0.5
    assert clean["score"] == 0


def test_distinct_examples_drops_only_near_duplicates_with_same_label(spark):
    distinct = [
        (f"{generate_text(0, 60)} {generate_text(seed, 20)}", seed % 2)
        for seed in range(1, 31)
    ]
    distinct += [(distinct[0][0], 0)]
    duplicates = [
        (text + suffix, toxic)
        for text, toxic in distinct[20:24]
        for suffix in ("", " more")
    ]
    docs_df = make_documents_df(
        spark, [(n, text) for n, (text, _) in enumerate(distinct + duplicates)]
    )
    labels_df = make_labels_df(
        spark, [(n, toxic) for n, (_, toxic) in enumerate(distinct + duplicates)]
    )
    assert Counter(
        collect_rows(
            _distinct_examples(docs_df.select("doc_id", "text"), labels_df, 1000)
        )
    ) == Counter(distinct)


def test_words_sharing_prefix_with_known_insult_are_not_flagged(model):
    assert model.judge(pa.array(["zorblossom grunting zorbl"])).to_pylist() == [
        {"score": 0.0, "passages": []}
    ]


@pytest.mark.parametrize("known", [[], [(1, 1)]])
def test_flags_nothing_when_training_data_is_missing_a_class(spark, known):
    untrained = ToxicityModel.fit(
        make_documents_df(spark, [(1, "zorblax wärgl")] * len(known)),
        make_labels_df(spark, known),
    )
    assert untrained.judge(pa.array(["zorblax wärgl"])).to_pylist() == [
        {"score": 0.0, "passages": []}
    ]
    assert collect_rows(untrained.score(make_documents_df(spark, []))) == []
