"""Tests for the corpus operators' memory use outside the executor heap, which Spark cannot track or spill."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat_ws, lit
from tokenizers import Tokenizer

from arrears.llm import decontamination, tokenizer, toxicity
from arrears.llm.batches import small_batches
from arrears.llm.tokenizer import Encoder, tokenizer_path
from arrears.llm.workers import distribute_package
from tests.frames import make_df
from tests.llm.made_up import generate_text

NUM_DOCUMENTS = 3000


@pytest.fixture
def large_partition(spark):
    """Return a DataFrame with 6 MB of synthetic text in a single partition."""
    distribute_package(spark)
    text = concat_ws(" ", lit(generate_text(1, 280)), "id").alias("text")
    toxic = (col("id") % 2).cast("int").alias("toxic")
    return spark.range(NUM_DOCUMENTS, numPartitions=1).select(
        col("id").alias("doc_id"), text, toxic
    )


@pytest.fixture
def small_workers(monkeypatch):
    """Fail any task that exceeds the input batch size limit or the peak memory limit."""

    def split_with_memory_limits(batches, *size_args):
        tracemalloc.start()
        try:
            for batch in batches:
                if batch.nbytes > 3e6:
                    raise MemoryError(f"A batch has {batch.nbytes} bytes.")
                yield from small_batches([batch], *size_args)
            if (peak := tracemalloc.get_traced_memory()[1]) > 60e6:
                raise MemoryError(f"A task took {peak} bytes.")
        finally:
            tracemalloc.stop()

    for module in (decontamination, toxicity):
        # The patch target must match the name under which each module imports small_batches.
        monkeypatch.setattr(module, "small_batches", split_with_memory_limits)


def test_word_cache_stays_within_limit_including_ids_and_offsets(monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMORY_BYTES", 100_000)
    reference = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    encoder = Encoder(reference.to_str())
    for seed in (1, 2, 3, 1, 4, 2):
        text = generate_text(seed, 2000)
        assert encoder.encode(pa.array([text])).to_pylist() == [
            reference.encode(text, add_special_tokens=False).ids
        ]
    assert (
        99_000
        < encoder._words.get_total_buffer_size() + encoder._ids.get_total_buffer_size()
        < 101_000
    )


def test_toxicity_training_uses_small_batches(large_partition, small_workers):
    odds = toxicity._count_words(large_partition, toxicity.TrainingConfig())
    assert (
        odds.toxic.sum()
        == odds.clean.sum()
        == NUM_DOCUMENTS // 2 * (len(set(generate_text(1, 280).split())) + 1)
    )
    assert toxicity._best_score_histogram(large_partition, odds).num_rows == 0


def test_decontamination_uses_small_batches(spark, large_partition, small_workers):
    benchmark_df = make_df(
        spark, "item_id long, text string", [(1, generate_text(2, 30))]
    )
    assert (
        decontamination.drop_contaminated(large_partition, benchmark_df).count()
        == NUM_DOCUMENTS
    )
