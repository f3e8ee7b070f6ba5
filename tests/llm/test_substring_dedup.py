import random
import re
from collections import Counter

import pytest

from arrears.llm.substring_dedup import level_lengths, remove_repeated_substrings
from tests.frames import collect_rows
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_df, generate_text, words


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_dedup(rows, window):
    def ngrams(tokens):
        return [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    ngram_counts = Counter(ngram for _, text in rows for ngram in ngrams(split(text)))
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate(ngrams(split(text)))
            if ngram_counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = tuple(
            word
            for index, word in enumerate(split(text))
            if index not in removed_indices
        )
        yield doc_id, len(split(text)), len(removed_indices), remaining_words


def test_level_lengths_double_up_to_window_size():
    assert level_lengths(35, 9) == [9, 18, 35]
    assert level_lengths(8, 1) == [1, 2, 4, 8]


@pytest.mark.parametrize(("window", "first_length"), [(35, None), (10, 2), (1, None)])
def test_dedup_matches_brute_force(spark, window, first_length):
    rng = random.Random(window)
    passage = words(0, 4 * window)
    # A two-letter alphabet makes short n-grams repeat by chance, so candidates are pruned at every level.
    texts = [
        generate_text(seed, rng.randint(0, 60), letters="ab", longest=1)
        for seed in range(30)
    ]
    for seed in range(30):
        start = rng.randrange(3 * window)
        length = window + rng.choice([-1, -1, 0, 1])
        doc_words = [
            *words(100 + seed, seed),
            *passage[start : start + length],
            f"end{seed}",
        ]
        texts.append(rng.choice(" \n\t").join(doc_words))
    texts += [
        "ha " * (window + 1),
        "ho " * window,
        generate_text(7, 90_000),
        generate_text(8, 50) + " x " + generate_text(8, 50),
    ]
    rows = [
        *enumerate(texts),
        *[(-1, generate_text(9, 40))] * 2,
        (None, generate_text(10, 40)),
        (None, generate_text(11, 40)),
        *EDGE_CASE_ROWS,
    ]
    deduped_df = remove_repeated_substrings(
        make_documents_df(spark, rows), window, first_length
    )
    actual = collect_rows(deduped_df, "doc_id", "n_words", "n_removed", "text")
    assert Counter((*row[:3], tuple(split(row[3]))) for row in actual) == Counter(
        brute_force_dedup(rows, window)
    )


def test_preserves_whitespace_and_extra_columns_and_shuffles_text_once(spark):
    rows = [
        (1, "a b c\nkept  here\na b c\n\tand on "),
        (2, " as\tit was \n"),
        (3, None),
        (4, "A b c"),
    ]
    docs_df = make_documents_df(spark, rows)
    result_df = remove_repeated_substrings(docs_df, window=3)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert [rows_by_id[doc_id].text for doc_id, _ in rows] == [
        "kept  here\n\tand on",
        " as\tit was \n",
        None,
        "A b c",
    ]
    assert result_df.columns == [*docs_df.columns, "n_removed"]
    assert {
        (row["a.b"], row.key, row.doc, row.cleared) for row in rows_by_id.values()
    } == {("extra",) * 4}
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert re.search(r"ReusedExchange \[key#\d+L, doc#", final_plan)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_substrings(make_documents_df(spark, []))) == []
