from collections import Counter

import pytest
import regex
from pyspark.sql.functions import col

from arrears.llm.fingerprints import Lexicon, fingerprint_similarity
from tests.frames import make_df, collect_rows
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_df

# Each "mid" term appears in at most three documents, "the" in all of them, and each "rare" term in exactly one.
DOCUMENT_ROWS = [
    (
        n,
        " ".join(
            ["The", *(f"mid{20 * n + offset}" for offset in range(60)), f"rare{n}."]
        ),
    )
    for n in range(40)
]
SAMPLE_TEXT = DOCUMENT_ROWS[10][1]


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.fit(make_documents_df(spark, DOCUMENT_ROWS + EDGE_CASE_ROWS))


def test_lexicon_contains_terms_within_document_frequency_range(lexicon):
    texts = [(text or "").lower() for _, text in DOCUMENT_ROWS + EDGE_CASE_ROWS]
    doc_freqs = Counter(
        term
        for text in texts
        for term in set(regex.findall(r"[\p{L}\p{M}\p{N}]+", text))
    )
    assert len(lexicon.terms) == sum(
        1 < count <= len(texts) / 5 for count in doc_freqs.values()
    )


def test_similarity_decreases_only_when_lexicon_terms_change(spark, lexicon):
    candidates = [
        SAMPLE_TEXT.upper(),
        ", ".join(reversed(SAMPLE_TEXT.split())) * 5000,
        SAMPLE_TEXT.replace("The", "unseen").replace("rare10", "rare11"),
        SAMPLE_TEXT.replace("mid200 ", ""),
        DOCUMENT_ROWS[11][1],
        DOCUMENT_ROWS[30][1],
        None,
    ]
    pairs_df = make_df(
        spark,
        "a string, b string",
        [(SAMPLE_TEXT, text) for text in candidates] + [(None, ""), ("x y", "x z")],
    )
    fingerprints_df = pairs_df.select(
        lexicon.fingerprint("a").alias("a"), lexicon.fingerprint("b").alias("b")
    )
    is_equal, scores = zip(
        *collect_rows(
            fingerprints_df, col("a") == col("b"), fingerprint_similarity("a", "b")
        )
    )
    assert is_equal == (True, True, True, False, False, False, False, True, False)
    assert (
        1
        == scores[0]
        == scores[1]
        == scores[2]
        == scores[7]
        > scores[3]
        > 0.9
        > scores[4]
        > 0.2
        > scores[5]
        == scores[6]
        == 0
    )


def test_fingerprints_every_row_without_python_udf_or_shuffle(spark, lexicon):
    result_df = (
        make_df(spark, "doc_id long, text string", EDGE_CASE_ROWS)
        .coalesce(1)
        .select(lexicon.fingerprint("text"))
    )
    assert sorted(Counter(collect_rows(result_df)).values()) == [1, 1, 1, 2, 4]
    assert not regex.search(
        "Python|Exchange", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_yields_empty_lexicon_that_still_distinguishes_texts(spark):
    empty_lexicon = Lexicon.fit(make_documents_df(spark, []))
    assert empty_lexicon.terms == ()
    assert len(
        set(
            collect_rows(
                make_documents_df(spark, DOCUMENT_ROWS),
                empty_lexicon.fingerprint("text"),
            )
        )
    ) == len(DOCUMENT_ROWS)
