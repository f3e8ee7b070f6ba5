import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from arrears.llm.packing import (
    FillLevels,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from arrears.llm.tokenizer import tokenizer_path
from tests.frames import make_df, collect_rows
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_df, generate_text

TOKENIZER_FILE = "word_bpe_49k.json"


def test_placement_minimises_sum_of_squares_and_picks_fullest_sequence_on_tie():
    rng, capacity, fills = random.Random(0), 12, []
    levels = FillLevels(capacity)
    for length in (rng.randint(1, capacity) for _ in range(400)):

        def sum_of_squares(level):
            counts = Counter(fills) + Counter([level + length]) - Counter([level])
            return sum(count**2 for fill, count in counts.items() if fill < capacity)

        best_fill = min(
            {0, *(fill for fill in fills if fill + length <= capacity)},
            key=lambda fill: (sum_of_squares(fill), -fill),
        )
        sequence_id, offset = levels.place(length)
        fills += [0] * (sequence_id == len(fills))
        assert offset == fills[sequence_id] == best_fill
        fills[sequence_id] += length


def test_rejects_piece_longer_than_sequence_capacity():
    with pytest.raises(ValueError, match="1 to 8"):
        FillLevels(8).place(9)


def test_all_tokens_round_trip_through_packed_sequences(spark):
    rows = [
        *((seed, generate_text(seed, seed % 17)) for seed in range(150)),
        (-1, generate_text(1, 5000)),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack_documents(
        make_documents_df(spark, rows),
        tokenizer_path(TOKENIZER_FILE),
        end_id=2,
        capacity=64,
    )
    sequences = {
        row[0]: np.frombuffer(row[1], "<u4").tolist()
        for row in collect_rows(assemble_sequences(packed_df, 70_000, 64))
    }

    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, i, len(ids), tuple(ids[i : i + 64]))
        for doc_id, ids in encoded
        for i in range(0, len(ids), 64)
    ]
    actual = [
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            tuple(sequences[row.sequence_id][row.offset :][: row.length]),
        )
        for row in packed_df.collect()
    ]
    assert Counter(actual) == Counter(expected)
    padding = sum(ids.count(70_000) for ids in sequences.values())
    assert (
        padding
        == 64 * len(sequences) - sum(len(ids) for _, ids in encoded)
        < 0.02 * 64 * len(sequences)
    )


def test_sharded_packing_is_contiguous_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(i // 2, rng.randint(1, 50), "kept", "replaced") for i in range(3000)]
    pieces_df = make_df(
        spark, "doc_id long, length long, shard string, offset string", rows
    )
    first, second = (
        collect_rows(
            place_pieces(pieces_df.repartition(n_partitions), 50, shard_pieces=1000)
        )
        for n_partitions in (1, 3)
    )
    assert Counter(first) == Counter(second)
    assert Counter(row[:3] for row in first) == Counter(row[:3] for row in rows)
    sequences = defaultdict(list)
    for _, length, _, sequence_id, offset in first:
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= 50


def test_empty_input_returns_no_pieces(spark):
    assert (
        collect_rows(
            pack_documents(
                make_documents_df(spark, []), tokenizer_path(TOKENIZER_FILE), end_id=2
            )
        )
        == []
    )
