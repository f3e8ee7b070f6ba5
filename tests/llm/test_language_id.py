import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from arrears.llm.language_id import LanguageModel
from tests.frames import make_df, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

# Synthetic languages with different letter frequencies. The last two are identical.
ALPHABETS = {"aa": "aaaabbcé", "bb": "abbbbccccé", "yy": "жзий", "zz": "жзий"}
TRAINING_ROWS = [
    (generate_text(seed, 60, letters=letters), lang)
    for lang, letters in ALPHABETS.items()
    for seed in range(12)
]
TRAINING_ROWS += [
    TRAINING_ROWS[0],
    (None, "aa"),
    ("", "bb"),
    ("", "never written"),
    ("unlabelled", None),
]


def make_labelled_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "text string, lang string", rows).repartition(2)
    )


def ppm_code_length(training_texts, text, order):
    """Compute the PPM code length in bits, one byte at a time, using escape method C with exclusions."""
    context_counts = defaultdict(Counter)
    for data in (
        b"\xff" * order + training_text.encode() for training_text in training_texts
    ):
        for pos in range(order, len(data)):
            for depth in range(order + 1):
                context_counts[data[pos - depth : pos]][data[pos]] += 1
    bits, data = 0.0, b"\xff" * order + text.encode()
    for pos in range(order, len(data)):
        excluded = set()
        for counts in filter(
            None,
            (context_counts[data[pos - depth : pos]] for depth in range(order, -1, -1)),
        ):
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(data[pos], len(counts)))
            if data[pos] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(make_labelled_df(spark, TRAINING_ROWS))


def test_code_lengths_match_reference_ppm(model):
    texts = [
        generate_text(50, 30, letters="abcé"),
        "",
        "a",
        "ab жз unseen \N{ROCKET}\0",
        generate_text(51, 30, letters="abcж"),
        "",
    ]
    assert list(model.trees) == list(ALPHABETS)
    for lang, lengths in zip(model.trees, model.code_lengths(pa.array(texts))):
        training_texts = [
            text for text, label in TRAINING_ROWS if label == lang and text
        ]
        assert lengths == pytest.approx(
            [ppm_code_length(training_texts, text, model.order) for text in texts]
        )


def test_predicts_language_of_unseen_texts_and_picks_first_on_tie(spark, model):
    rows = [
        (1, generate_text(60, 40, letters=ALPHABETS["aa"])),
        (2, generate_text(61, 400_000, letters=ALPHABETS["bb"])),
        (3, "жз ий"),
    ]
    actual = collect_rows(
        model.predict(
            make_documents_df(spark, [*rows, (4, "12 + 3"), *EDGE_CASE_ROWS])
        ),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert Counter(row[0] for row in actual) == Counter(
        [1, 2, 3, 4, *(row[0] for row in EDGE_CASE_ROWS)]
    )
    predictions = {doc_id: (lang, round(score, 3)) for doc_id, lang, score in actual}
    assert [predictions[doc_id] for doc_id in (1, 2, 3)] == [
        ("aa", 1),
        ("bb", 1),
        ("yy", 0.5),
    ]
    assert {predictions[doc_id] for doc_id in (4, 9001, 9002, 9003)} == {("und", 0)}
    assert predictions[9005][0] in ALPHABETS


def test_pruned_trees_compress_worse_but_still_distinguish_languages(spark, model):
    pruned_model = LanguageModel.fit(
        make_labelled_df(spark, TRAINING_ROWS), max_nodes=200
    )
    texts = pa.array([TRAINING_ROWS[0][0], TRAINING_ROWS[12][0]])
    assert pruned_model.code_lengths(texts).argmin(axis=0).tolist() == [0, 1]
    assert (
        pruned_model.code_lengths(texts).min(axis=0)
        > model.code_lengths(texts).min(axis=0)
    ).all()


@pytest.mark.parametrize(("max_nodes", "large"), [(200, False), (0, True)])
def test_predictions_stay_exact_when_model_exceeds_max_nodes(
    spark, request, model, max_nodes, large
):
    if large:
        request.getfixturevalue("as_if_large")
    texts = [
        TRAINING_ROWS[0][0],
        generate_text(50, 30, letters="abcé"),
        "ab жз unseen \N{ROCKET}\0",
        "жз ий",
        "a",
        "12 + 3",
    ]
    docs_df = make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    pruned_model = LanguageModel.fit(
        make_labelled_df(spark, TRAINING_ROWS), max_nodes=max_nodes
    )
    actual, expected = (
        collect_rows(classifier.predict(docs_df).orderBy("doc_id", "code_bits"))
        for classifier in (pruned_model, model)
    )
    assert actual == [pytest.approx(row, abs=1e-9) for row in expected]


def test_fit_and_predict_handle_empty_input(spark, model):
    assert collect_rows(
        LanguageModel.fit(make_labelled_df(spark, [])).predict(
            make_documents_df(spark, [(1, "abc")])
        )
    ) == [(1, "und", 0, None)]
    assert collect_rows(model.predict(make_documents_df(spark, []))) == []
