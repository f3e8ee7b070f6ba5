"""Exact token counting over overlapping chunks, so that no single task has to encode a very large document.

Long texts are split into overlapping chunks, which separate tasks encode with offsets. A tokenizer pre-tokenizes its
input into words from left to right, without lookbehind, and then encodes each word independently. So if a verified
chunk shares a word boundary with the next chunk, the next chunk is also correct from that boundary on. The first
chunk is correct from its start, so the remaining splices are verified by induction.

If two chunks share no such boundary, the remaining text is retried from the last verified splice with a larger
overlap. In the worst case, such as one extremely long word, the remainder becomes a single chunk.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    lag,
    lead,
    lit,
    map_keys,
    octet_length,
    size,
    substr,
    try_element_at,
    when,
)
from tokenizers import Tokenizer

from arrears.llm.batches import apply_in_slices, run_starts, small_batches
from arrears.llm.corpus import document_key, text_or_empty
from arrears.llm.tokenizer import ENCODE_BYTES, SharedTokenizer
from arrears.operators.frames import union_all
from arrears.settings import SHUFFLE_PARTITIONS
from arrears.sources.scratch import materialize

_OVERLAP_GROWTH_FACTOR = 4

# Assumed maximum lookahead of a pre-tokenizer pattern, in characters.
_LOOKAHEAD = 4

_BOUNDARIES = pa.map_(pa.int64(), pa.int64())
_ENCODED = pa.struct(
    [("tokens", pa.int64()), ("head", _BOUNDARIES), ("tail", _BOUNDARIES)]
)


@dataclass(frozen=True)
class Chunking:
    """Chunking parameters: each chunk starts ``chars`` characters after the previous and overlaps by ``overlap``."""

    chars: int = 32_768
    overlap: int = 256

    def __post_init__(self):
        if not 0 < self.overlap <= self.chars:
            raise ValueError("The overlap must be positive and no longer than a chunk.")

    def widened(self) -> "Chunking":
        overlap = _OVERLAP_GROWTH_FACTOR * self.overlap
        return Chunking(max(self.chars, 2 * overlap), overlap)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, chunking: Chunking = Chunking()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row. Counts match encoding the full ``text`` in one call.

    Null and empty texts have zero bytes and tokens. Rows with a null or duplicate id are counted normally,
    other columns are ignored, and empty input produces an empty result.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_file)
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    docs = docs.withColumns(
        {"key": document_key(), "n_bytes": octet_length("text").cast("long")}
    )
    is_long = col("n_bytes") > chunking.chars + chunking.overlap

    @arrow_udf("long")
    def count_unchunked(texts: pa.Array) -> pa.Array:
        encode = tokenizer.encoder().encode
        return apply_in_slices(
            lambda batch: encode(batch).value_lengths(), texts, size=ENCODE_BYTES
        ).cast(pa.int64())

    short_docs = docs.filter(~is_long).withColumn("n_tokens", count_unchunked("text"))
    long_docs = docs.filter(is_long)
    long_docs = long_docs.join(
        _count_tokens_chunked(long_docs.select("key", "text"), tokenizer, chunking),
        "key",
    )
    return short_docs.unionByName(long_docs).select("doc_id", "n_bytes", "n_tokens")


def _count_tokens_chunked(
    texts: DataFrame, tokenizer: SharedTokenizer, chunking: Chunking
) -> DataFrame:
    attempts = []
    while True:
        attempts.append(
            materialize(
                _merge_chunk_counts(
                    _encode_chunks(
                        _split_into_chunks(texts, chunking), tokenizer, chunking
                    )
                )
            )
        )
        unfinished = attempts[-1].filter(col("resume_at").isNotNull())
        if unfinished.isEmpty():
            return (
                union_all(attempts)
                .groupBy("key")
                .agg(F.sum("proven_tokens").alias("n_tokens"))
            )
        remaining_text = substr("text", col("resume_at") + 1).alias("text")
        texts = materialize(texts.join(unfinished, "key").select("key", remaining_text))
        chunking = chunking.widened()


def _split_into_chunks(texts: DataFrame, chunking: Chunking) -> DataFrame:
    """Split texts into overlapping chunks, repartition them evenly and drop duplicates."""

    def generate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, small_batches(batches)):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "key": key,
                        "start": start,
                        "text": text[start : start + chunking.chars + chunking.overlap],
                    }
                    for key, text in zip(
                        batch["key"].to_pylist(), batch["text"].to_pylist()
                    )
                    for start in range(
                        0, max(1, len(text) - chunking.overlap), chunking.chars
                    )
                ]
            )

    chunks = texts.mapInArrow(generate_chunks, "key long, start long, text string")
    return chunks.repartition(
        SHUFFLE_PARTITIONS.of(texts.sparkSession), "key", "start"
    ).distinct()


def _encode_chunks(
    chunks: DataFrame, tokenizer: SharedTokenizer, chunking: Chunking
) -> DataFrame:
    @arrow_udf("tokens long, head map<long, long>, tail map<long, long>")
    def encode_batch(texts: pa.Array, starts: pa.Array) -> pa.Array:
        backend = tokenizer.encoder().tokenizer
        chunks = zip(texts, starts.to_pylist())
        return pa.array(
            [
                _encode_chunk(backend, text.as_py(), start, chunking)
                for text, start in chunks
            ],
            _ENCODED,
        )

    return chunks.withColumn("encoded", encode_batch("text", "start")).select(
        "key", "start", "encoded.*"
    )


def _encode_chunk(
    tokenizer: Tokenizer, text: str, start: int, chunking: Chunking
) -> tuple[int, list, list]:
    """Return a chunk's token count and the (word offset, token index) pairs in its head and tail overlaps."""
    encoding = tokenizer.encode(text, add_special_tokens=False)
    first_tokens = run_starts(np.array(encoding.word_ids, np.int64)).tolist()
    token_by_offset = {
        encoding.token_to_chars(token)[0]: token for token in reversed(first_tokens)
    }
    # Skip the edges of the overlap, where either chunk may truncate a special token or a pattern match.
    special_tokens = tokenizer.get_added_tokens_decoder().values()
    margin = _LOOKAHEAD + max(
        (len(token.content) for token in special_tokens), default=0
    )

    def find_word_boundaries(overlap_start: int) -> list[tuple[int, int]]:
        safe_offsets = range(
            overlap_start + margin, overlap_start + chunking.overlap - margin
        )
        return [
            (start + offset, token_by_offset[offset])
            for offset in safe_offsets
            if offset in token_by_offset
        ]

    return len(encoding), find_word_boundaries(0), find_word_boundaries(chunking.chars)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum each text's ``proven_tokens`` up to its first failed splice, with a ``resume_at`` offset if one failed."""
    chunk_window = Window.partitionBy("key").orderBy("start")
    next_head = lead("head").over(chunk_window)
    common = array_intersect(map_keys("tail"), map_keys(next_head))
    # A boundary is stable if both chunks also share the previous and next boundaries.
    chunks = chunks.withColumns(
        {"exit": when(size(common) >= 3, common[1]), "is_last": next_head.isNull()}
    )
    splice_failed = col("exit").isNull() & ~col("is_last")
    chunks = chunks.withColumns(
        {
            "entry": lag("exit", default=0).over(chunk_window),
            "first_failure": F.min(when(splice_failed, col("start"))).over(
                chunk_window
            ),
        }
    )
    end_token = when(col("is_last"), col("tokens")).otherwise(
        try_element_at("tail", "exit")
    )
    start_token = coalesce(try_element_at("head", "entry"), lit(0))
    return chunks.groupBy("key").agg(
        F.sum(
            when(col("first_failure").isNull(), end_token - start_token).otherwise(0)
        ).alias("proven_tokens"),
        F.max(when(col("start") == col("first_failure"), col("entry"))).alias(
            "resume_at"
        ),
    )
