import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from arrears.llm.batches import Words, slices
from arrears.llm.shingles import shingle_sets

TEXTS = st.lists(
    st.none() | st.text("aAbé\0 \t\n\x0b\x1c\xa0", max_size=40), max_size=6
)
hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@hypothesis_settings
@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words.of(pa.array(["not in the slice", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(words.hashes()))
        == len(set(expected))
        == len(set(zip(expected, words.hashes())))
    )


@hypothesis_settings
@given(TEXTS, st.integers(1, 5))
def test_shingle_overlap_matches_word_ngram_overlap(texts, width):
    shingles, offsets = shingle_sets(pa.array(texts, pa.string()), width)
    actual = [set(shingles[start:stop]) for start, stop in zip(offsets, offsets[1:])]
    tokenized = [split((text or "").replace("A", "a")) for text in texts]
    expected = [
        {tuple(doc[i : i + width]) for i in range(max(1, len(doc) - width + 1)) if doc}
        for doc in tokenized
    ]
    assert [[len(a & b) for b in actual] for a in actual] == [
        [len(a & b) for b in expected] for a in expected
    ]
    assert len(shingles) == sum(map(len, expected))


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["a" * 6, "b" * 6, None, "c" * 30, "d"])
    assert [(row_slice.start, row_slice.stop) for row_slice in slices(texts, 10)] == [
        (0, 2),
        (2, 4),
        (4, 5),
    ]
