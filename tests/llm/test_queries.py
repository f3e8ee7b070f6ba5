"""Integration tests that run the operators on the sample corpus with production settings."""

import html
import re
import zlib
from statistics import fmean

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from arrears.llm import queries
from arrears.llm.tokenizer import tokenizer_path
from tests.comparison import assert_same_rows
from tests.frames import collect_row_set, collect_rows


@pytest.fixture(scope="module")
def sample(sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "pages"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    return connection


def tokenize_sample(connection, tokenizer_file):
    doc_ids, texts = zip(
        *connection.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )
    encodings = Tokenizer.from_file(tokenizer_path(tokenizer_file)).encode_batch(
        texts, add_special_tokens=False
    )
    return zip(doc_ids, texts, (encoding.ids for encoding in encodings))


@pytest.mark.parametrize("name", ["repeated_passages", "near_duplicate_classes"])
def test_query_matches_sql_definition(spark, sample_dir, sample, name):
    expected = sample.sql(queries.sql_definition(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def test_token_counts_match_reference_tokenizer(spark, sample_dir, sample):
    documents = tokenize_sample(sample, queries.COUNTING_TOKENIZER)
    expected = {
        (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
        for doc_id, text, ids in documents
    }
    assert collect_row_set(queries.token_counts(spark, sample_dir)) == expected


def test_packing_manifest_covers_all_tokens_with_little_padding(
    spark, sample_dir, sample
):
    manifest = collect_rows(queries.packing_manifest(spark, sample_dir))
    expected = {
        (doc_id, 4096 * i, len(piece), zlib.crc32(piece.tobytes()), len(ids) + 1)
        for doc_id, _, ids in tokenize_sample(sample, queries.PACKING_TOKENIZER)
        for i, piece in enumerate(
            np.split(np.array([*ids, 2], "<u4"), range(4096, len(ids) + 1, 4096))
        )
    }
    assert sorted(row[:5] for row in manifest) == sorted(expected)
    assert sum(row[2] for row in manifest) > 0.95 * 4096 * len(
        {row[5] for row in manifest}
    )


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir, sample):
    labels = dict(sample.sql("SELECT doc_id, lang FROM documents").fetchall())
    predictions = collect_rows(
        queries.languages(spark, sample_dir), "doc_id", "held_out", "lang_pred"
    )
    assert {row[:2] for row in predictions} == {
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in labels
    }
    assert (
        fmean(
            lang == labels[doc_id] for doc_id, held_out, lang in predictions if held_out
        )
        > 0.98
    )


def test_toxicity_model_halves_held_out_errors_of_all_clean_baseline(
    spark, sample_dir, sample
):
    labels = dict(sample.sql("SELECT doc_id, toxic FROM labels").fetchall())
    predictions = collect_rows(
        queries.toxicity_scores(spark, sample_dir).filter("held_out"),
        "doc_id",
        "predicted",
    )
    eval_pairs = [
        (labels[doc_id], predicted)
        for doc_id, predicted in predictions
        if doc_id in labels
    ]
    assert (
        sum(toxic != predicted for toxic, predicted in eval_pairs)
        <= sum(toxic for toxic, _ in eval_pairs) / 2
    )


def test_flags_exactly_the_documents_containing_benchmark_text(
    spark, sample_dir, sample
):
    expected_ids = sample.sql(
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    contaminated_df = queries.benchmark_leaks(spark, sample_dir).filter("contaminated")
    assert (
        collect_row_set(contaminated_df, "doc_id")
        == set(expected_ids.fetchall())
        != set()
    )


def test_extracted_page_text_matches_article_element(spark, sample_dir, sample):
    articles = sample.sql(
        "SELECT page_id, regexp_extract(html, '(?s)<article>.*</article>') FROM pages"
    ).fetchall()
    texts = {
        page_id: " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for page_id, article in articles
    }
    actual = collect_row_set(
        queries.page_texts(spark, sample_dir), "page_id", "text", "n_chars"
    )
    assert actual == {(page_id, text, len(text)) for page_id, text in texts.items()}
