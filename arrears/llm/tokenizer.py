"""Broadcast a ``tokenizers`` definition and use it to encode text on the executors."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from arrears.llm.batches import (
    NOT_SPACE,
    counts_to_offsets,
    apply_in_slices,
    from_utf8_buffers,
    to_utf8_buffers,
)
from arrears.llm.workers import distribute_package

# Bytes of text per batch. Larger batches need fewer word lookups, but use ten times their size in memory.
ENCODE_BYTES = 1 << 21

# Size limit of each worker's cache, covering words, token ids and the offsets of both.
_MEMORY_BYTES = 1 << 24
_OFFSET_BYTES = 8 + 4

# Batch sizes for uncached words: bytes per tokenizer call and words per input line.
_CALL_BYTES = 1 << 13
_LINE_WORDS = 24

# Normalizers and pre-tokenizers that process the text on each side of a space independently.
_LOCAL_NORMALIZERS = [
    *({"type": name} for name in ("NFC", "NFD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]

# The last two UTF-8 bytes of each non-ASCII whitespace character, as an integer.
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(character.encode()[-2:], "big")
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace()
]


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


class SharedTokenizer:
    """A ``.json`` tokenizer loaded on the driver and broadcast, so executors don't need access to the file."""

    def __init__(self, spark: SparkSession, path: str):
        distribute_package(spark)
        self._definition = spark.sparkContext.broadcast(
            Tokenizer.from_file(path).to_str()
        )

    def encoder(self) -> "Encoder":
        """Return this worker's encoder, which is cached across tasks."""
        return _encoder(self._definition.value)


class Encoder:
    """Produces the same token ids as ``tokenizers``, without added special tokens, truncation or padding.

    Most words in a corpus repeat, so if the tokenizer is guaranteed to encode words independently, each distinct
    word is encoded once and cached. Otherwise, texts are encoded in full.
    """

    def __init__(self, definition: str):
        config = json.loads(definition) | dict.fromkeys(
            ["truncation", "padding", "post_processor"]
        )
        self.tokenizer = Tokenizer.from_str(json.dumps(config))
        self._by_word = _encodes_words_independently(config)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null."""
        # Arrow's memory pool would otherwise retain the old buffers each time the cache grows.
        pa.default_memory_pool().release_unused()
        data, offsets = to_utf8_buffers(texts)
        is_boundary = self._can_cut(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_utf8_buffers(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        match_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(match_indices >= 0)
        indices = np.full(len(distinct_words), -1)
        indices[match_indices[cache_hits]] = np.arange(len(cache_hits))
        new_words = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(cache_hits) + np.arange(len(new_words))
        new_ids = apply_in_slices(self._encode_new, new_words, size=_CALL_BYTES)
        self._remember(new_words, new_ids)
        return pa.concat_arrays([self._ids.take(cache_hits), new_ids]).take(indices)

    def _remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        """Cache as many words as fit. Ids and offsets count towards the limit, as they are larger than the text."""
        sizes = (
            pc.binary_length(words).to_numpy()
            + 4 * ids.value_lengths().to_numpy()
            + _OFFSET_BYTES
        )
        free_bytes = _MEMORY_BYTES - self._words.nbytes - self._ids.nbytes
        if n_to_cache := np.searchsorted(np.cumsum(sizes), free_bytes, side="right"):
            self._words = pa.concat_arrays([self._words, words[:n_to_cache]])
            self._ids = pa.concat_arrays([self._ids, ids[:n_to_cache]])

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words, concatenating them at safe split points to reduce per-input tokenizer overhead."""
        data, offsets = to_utf8_buffers(words)
        is_break = ~self._can_cut(data)[offsets]
        is_break[::_LINE_WORDS] = True
        lines = from_utf8_buffers(data, offsets[is_break]).to_pylist()
        encodings = self.tokenizer.encode_batch(lines, add_special_tokens=False)
        word_starts = counts_to_offsets(pc.utf8_length(words).to_numpy())
        line_starts = word_starts[is_break].tolist()
        token_starts = [
            base + start
            for base, encoding in zip(line_starts, encodings)
            for start, _ in encoding.offsets
        ]
        ids = pa.array(
            [token for encoding in encodings for token in encoding.ids], pa.uint32()
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, word_starts).astype(np.int32), ids
        )

    def _can_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: byte offsets where ASCII whitespace follows non-whitespace."""
        can_split = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_non_space = np.frombuffer(data.tobytes().translate(NOT_SPACE), bool)
            offsets = np.flatnonzero(is_non_space[1:-1] & ~is_non_space[2:]) + 2
            preceding_bytes = (
                data[offsets - 2].astype(np.uint16) << 8 | data[offsets - 1]
            )
            can_split[offsets[~np.isin(preceding_bytes, _WIDE_SPACE_ENDINGS)]] = True
        return can_split


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _encodes_words_independently(definition: dict) -> bool:
    normalizer = definition["normalizer"] or {"normalizers": []}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and any(splitter.items() <= first_step.items() for splitter in _WORD_SPLITTERS)
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            not token["rstrip"] and token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
    )
