from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from arrears.llm import tokenizer
from arrears.llm.token_counts import Chunking, count_tokens
from arrears.llm.tokenizer import Encoder, tokenizer_path
from tests.frames import collect_rows
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_df, generate_text, words

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]

# Fragments whose token boundaries depend on the surrounding text.
EDGE_CASE_FRAGMENTS = [
    *"aZ9 \n\t'.é\xa0　\x85\x1ćΣ日",
    "  ",
    "\n\n",
    "'re",
    "'s",
    " the",
    "<|endoftext|>",
    "\N{ROCKET}",
]


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name):
    return Encoder(library(name).to_str())


def get_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name).encode(pa.array(texts, pa.string())).to_pylist() == [
        get_token_ids(name, text) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMORY_BYTES", 100)
    small_cache_encoder = Encoder(library(TOKENIZER_FILES[0]).to_str())
    for text in (generate_text(1, 60), generate_text(2, 60), generate_text(1, 90)):
        assert small_cache_encoder.encode(pa.array([text])).to_pylist() == [
            get_token_ids(TOKENIZER_FILES[0], text)
        ]


def test_context_sensitive_tokenizer_encodes_full_text_without_truncation():
    prefix_tokenizer = Tokenizer.from_str(library(TOKENIZER_FILES[0]).to_str())
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    expected = prefix_tokenizer.encode("one\ntwo three").ids
    prefix_tokenizer.enable_truncation(2)
    assert Encoder(prefix_tokenizer.to_str()).encode(
        pa.array(["one\ntwo three"])
    ).to_pylist() == [expected]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_counts_match_full_text_counts(spark, name, calls_of):
    texts = ["".join(words(seed, 150, EDGE_CASE_FRAGMENTS)) for seed in range(40)]
    texts += [
        generate_text(1, 20_000),
        "a" * 900,
        " " * 700,
        generate_text(2, 100) + "x" * 400 + generate_text(3, 100),
        "日本語、" * 300,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[1]),
        (2, texts[3]),
        *EDGE_CASE_ROWS,
    ]
    widened_chunkings = calls_of(Chunking, "widened")
    counts_df = count_tokens(
        make_documents_df(spark, rows),
        tokenizer_path(name),
        Chunking(chars=100, overlap=70),
    )
    expected = [
        (doc_id, len((text or "").encode()), len(get_token_ids(name, text)))
        for doc_id, text in rows
    ]
    assert Counter(collect_rows(counts_df)) == Counter(expected)
    assert [chunking.overlap for chunking in widened_chunkings][:2] == [280, 1120]


def test_empty_input_returns_no_counts(spark):
    assert (
        collect_rows(
            count_tokens(
                make_documents_df(spark, []), tokenizer_path(TOKENIZER_FILES[0])
            )
        )
        == []
    )


def test_rejects_overlap_larger_than_chunk_size():
    with pytest.raises(ValueError, match="overlap"):
        Chunking(chars=10, overlap=11)
