import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from arrears.llm import decontamination
from arrears.llm.decontamination import (
    PassageIndex,
    MatchConfig,
    contamination_report,
    drop_contaminated,
)
from tests.frames import make_df, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    (1, generate_text(1, 40)),
    (2, generate_text(2, 10)),
    (2, generate_text(2, 10)),
    (None, generate_text(3, 30)),
    (4, "too short"),
    (5, None),
]


def min_edit_distance(passage, text):
    costs = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[i] + (passage_char != text_char),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def min_edit_distance_by_start(item, text, passage_chars):
    """Compute :func:`min_edit_distance` for all passages of an item, vectorised and without filtering or banding."""
    passages = np.lib.stride_tricks.sliding_window_view(
        np.array(list(item)), min(passage_chars, len(item))
    )
    text_array = np.array(list(text))
    positions = np.arange(len(text) + 1)
    costs = np.zeros((len(passages), len(positions)), int)
    for chars in passages.T:
        prev_costs, costs = costs, costs + 1
        costs[:, 1:] = np.minimum(
            costs[:, 1:], prev_costs[:, :-1] + (chars[:, None] != text_array)
        )
        costs = np.minimum.accumulate(costs - positions, axis=1) + positions
    return costs.min(axis=1).tolist()


def corrupt_text(text, n_edits, rng):
    """Apply random single-character deletions, substitutions and insertions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", "#" + text[pos]]) + text[pos + 1 :]
    return text


def make_benchmark_df(spark, items):
    return with_clashing_columns(make_df(spark, "item_id long, text string", items))


@pytest.mark.parametrize("hits_at_once", [50, 1 << 18])
def test_filter_and_alignment_match_brute_force_edit_distance(
    monkeypatch, hits_at_once
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)
    config = MatchConfig(passage_chars=30, error_rate=0.15, q=4, min_chars=8)
    passages = [
        *("".join(rng.choices("abcé", k=rng.randint(8, 30))) for _ in range(10)),
        "a" * 30,
    ]
    texts = [
        "".join(rng.choices("abcé", k=rng.choice([0, 3, 25])))
        + corrupt_text(rng.choice(passages), rng.randint(0, 6), rng)
        for _ in range(200)
    ]
    index = PassageIndex(
        pa.table({"item_id": range(11), "start": [0] * 11, "text": passages}), config
    )
    matches = index.search(
        pa.record_batch({"key": range(len(texts)), "text": texts})
    ).to_pylist()
    expected = {
        (key, item_id): edits
        for key, text in enumerate(texts)
        for item_id, passage in enumerate(passages)
        if (edits := min_edit_distance(passage, text))
        <= min(int(0.15 * len(passage)), len(passage) // 4 - 1)
    }
    assert {
        (match["key"], match["item_id"]): match["edits"] for match in matches
    } == expected
    assert 50 < len({key for key, _ in expected}) < 190


@pytest.mark.parametrize("hits_at_once", [50, 1 << 18])
@pytest.mark.parametrize(
    ("item", "tolerance", "budget"),
    [
        (BENCHMARK_ITEMS[0][1], MatchConfig(), 10),
        (generate_text(4, 20, letters="ab") + "a" * 40, MatchConfig(30, 0.15, 4, 8), 4),
    ],
    ids=["varied", "repetitive"],
)
def test_quotes_at_every_offset_match_brute_force_edit_distance(
    monkeypatch, hits_at_once, item, tolerance, budget
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(2)
    passage_chars = tolerance.passage_chars
    quotes = [
        item[start : start + passage_chars]
        for start in range(len(item) - passage_chars + 1)
    ]
    edited = [
        "x" * rng.randrange(30) + corrupt_text(quote, rng.randint(1, budget + 4), rng)
        for quote in quotes
    ]
    texts = (
        quotes
        + [" ".join(text.split()) for text in edited]
        + [quotes[7][:15] + "#" * budget + quotes[7][15:]]
    )
    index = PassageIndex(
        pa.table({"item_id": [1], "start": [0], "text": [item]}), tolerance
    )
    matches = index.search(
        pa.record_batch({"key": range(len(texts)), "text": texts})
    ).to_pylist()
    expected = [
        (key, start, edits)
        for key, text in enumerate(texts)
        for start, edits in enumerate(
            min_edit_distance_by_start(item, text, passage_chars)
        )
        if edits <= budget
    ]
    assert (
        sorted(
            (match["key"], match["passage_start"], match["edits"]) for match in matches
        )
        == expected
    )


@pytest.mark.parametrize("section_passages", [37, 2_000])
def test_detects_verbatim_quote_at_any_offset(spark, monkeypatch, section_passages):
    monkeypatch.setattr(decontamination, "_SECTION_PASSAGES", section_passages)
    item = BENCHMARK_ITEMS[0][1]
    quotes = [
        (start, f"<{item[start : start + 100]}>") for start in range(len(item) - 99)
    ]
    docs_df = make_documents_df(spark, [*quotes, (-1, item), (-2, item[20:109])])
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS)
    leaks = dict(
        collect_rows(contamination_report(docs_df, benchmark_df), "doc_id", "leaks")
    )
    assert all([leak.edits for leak in leaks[start]] == [0] for start, _ in quotes)
    assert [leak.passages for leak in leaks[-1]] == [len(quotes)]
    assert collect_rows(drop_contaminated(docs_df, benchmark_df), "doc_id") == [(-2,)]


def test_detects_full_edited_and_partial_leaks_in_any_block(spark):
    item = BENCHMARK_ITEMS[0][1]
    rng = random.Random(1)
    contaminated = [
        (1, "é\n\n" + item + " tail"),
        (2, generate_text(5, 100_000) + " " + corrupt_text(item, 12, rng)),
        (3, item.upper().replace(" ", " \n  ")),
        (4, generate_text(6, 20) + item[40:200]),
        (5, BENCHMARK_ITEMS[1][1] + " and " + BENCHMARK_ITEMS[3][1]),
    ]
    clean = [
        (6, generate_text(7, 500)),
        (7, "too short"),
        (8, item[:50]),
        (9, item[50:100]),
        *EDGE_CASE_ROWS,
    ]
    report = contamination_report(
        make_documents_df(spark, contaminated + clean),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        block_chars=400,
    ).collect()
    expected = [(doc_id, True, 1 + (doc_id == 5)) for doc_id, _ in contaminated] + [
        (doc_id, False, 0) for doc_id, _ in clean
    ]
    assert Counter(row[:3] for row in report) == Counter(expected)
    (leak,) = next(row.leaks for row in report if row.doc_id == 1)
    assert (leak.item_id, leak.edits, contaminated[0][1][leak.start : leak.end]) == (
        1,
        0,
        item,
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs_df = make_documents_df(
        spark,
        [(9004, BENCHMARK_ITEMS[0][1]), (None, BENCHMARK_ITEMS[0][1]), *EDGE_CASE_ROWS],
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs_df.columns
    assert Counter(collect_rows(clean_df, "doc_id", "text")) == Counter(EDGE_CASE_ROWS)


def test_empty_inputs_return_no_leaks(spark):
    assert (
        collect_rows(
            contamination_report(
                make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
            )
        )
        == []
    )
    assert collect_rows(
        contamination_report(
            make_documents_df(spark, [(1, "text")]), make_benchmark_df(spark, [])
        )
    ) == [(1, False, 0, [])]
