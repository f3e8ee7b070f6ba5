"""Pack documents into training sequences using Sum-of-Squares bin packing (Csirik et al., JACM 2006).

Documents are tokenized and split into pieces no longer than a sequence. The pieces are hash-partitioned into shards,
and each shard is packed online: a piece goes to the fill level that minimizes the sum, over all levels, of the squared
number of partially filled sequences. This keeps gaps of every size available, so most sequences end up exactly full.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from arrears.llm.batches import counts_to_offsets, ragged_indices, small_batches
from arrears.llm.corpus import store
from arrears.llm.tokenizer import ENCODE_BYTES, SharedTokenizer
from arrears.settings import SHUFFLE_PARTITIONS

SEQUENCE_TOKENS = 4096

# Only sequences that are still open at the end of a shard are padded, so larger shards need less padding overall.
SHARD_PIECES = 100_000

_ID = np.dtype("<u4")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split documents into pieces (see :func:`token_pieces`) and assign each a ``sequence_id`` and ``offset``."""
    return place_pieces(token_pieces(docs, tokenizer_file, end_id, capacity), capacity)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the result every ``capacity`` tokens.

    Each piece has its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, and its
    token ``ids`` as little-endian 32-bit integers. A null or empty text yields only ``end_id``. Rows with a null or
    duplicate ``doc_id`` are packed like any other, other columns are ignored, and empty input yields no pieces.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, ENCODE_BYTES):
            encoded = tokenizer.encoder().encode(batch["text"])
            doc_offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], end_id).astype(
                _ID, copy=False
            )
            doc_lengths = np.diff(doc_offsets) + 1
            row, piece_idx = ragged_indices(-(-doc_lengths // capacity))
            lengths = np.minimum(capacity, doc_lengths[row] - piece_idx * capacity)
            offsets = (_ID.itemsize * counts_to_offsets(lengths)).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "doc_tokens": doc_lengths[row],
                    "ids": pa.Array.from_buffers(
                        pa.binary(),
                        len(row),
                        [None, *map(pa.py_buffer, (offsets, ids))],
                    ),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_split, schema
    )


def place_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Bin-pack pieces by ``length``, assigning each a ``sequence_id`` and ``offset`` with no gaps between pieces.

    A piece's hash determines its shard and packing order, so the result is deterministic across task retries and input
    partitionings. Ties go to the highest fill level. Sequence ids are unique, but not consecutive across shards.
    """
    pieces = store(pieces.drop("sequence_id", "offset"))
    n_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    hashed_pieces = pieces.select(
        struct("*").alias("piece"), xxhash64("*").alias("turn")
    )
    hashed_pieces = hashed_pieces.withColumn("shard", pmod("turn", lit(n_shards)))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, levels = None, None
        for batch in batches:
            sequence_ids, offsets = np.empty((2, len(batch)), np.int64)
            lengths = batch["piece"].field("length").to_pylist()
            for row, shard in enumerate(batch["shard"].to_pylist()):
                if shard != current_shard:
                    current_shard = shard
                    levels = FillLevels(capacity)
                sequence_idx, offsets[row] = levels.place(lengths[row])
                sequence_ids[row] = sequence_idx * n_shards + shard
            yield pa.record_batch(
                {
                    "piece": batch["piece"],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

    schema = (
        StructType([hashed_pieces.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    by_shard = hashed_pieces.repartition(
        SHUFFLE_PARTITIONS.of(pieces.sparkSession), "shard"
    )
    sorted_pieces = by_shard.sortWithinPartitions("shard", "turn")
    return sorted_pieces.mapInArrow(pack_partition, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and ``piece_lengths`` for an attention mask."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(ids, capacity * _ID.itemsize, lit(np.array(pad_id, _ID).tobytes()))
    sequences = packed_pieces.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id", padded.alias("ids"), col("pieces.length").alias("piece_lengths")
    )


class FillLevels:
    """The partially filled sequences of one shard, counted and indexed by fill level (number of tokens)."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int32)
        self._waiting: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece and return its sequence index and its offset within that sequence."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {length}."
            )
        level = self._best_level(length)
        if level:
            sequence_idx = self._waiting[level].pop()
            self._counts[level] -= 1
        else:
            sequence_idx, self._opened = self._opened, self._opened + 1
        if level + length < self._capacity:
            self._waiting[level + length].append(sequence_idx)
            self._counts[level + length] += 1
        return sequence_idx, level

    def _best_level(self, length: int) -> int:
        """Return the fill level at which adding a piece of ``length`` tokens minimizes the sum of squares.

        Moving a sequence from a level with ``a`` sequences to one with ``b`` adds (2b + 1) - (2a - 1) to the sum.
        """
        source_counts = self._counts[:-length]
        target_counts = self._counts[length:]
        delta = 2 * (target_counts - source_counts) + 2
        # Empty and full sequences are not part of the sum.
        delta[0] -= 1
        delta[-1] -= 1
        delta[1:][source_counts[1:] == 0] = np.iinfo(delta.dtype).max
        return len(delta) - 1 - int(delta[::-1].argmin())
