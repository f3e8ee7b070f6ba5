"""Corpus queries with production settings. Each takes a SparkSession and a directory of Parquet tables."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, regexp_replace, sha2, trim

from arrears.llm.corpus import held_out, read_table, text_or_empty
from arrears.llm.decontamination import contamination_report
from arrears.llm.html_extraction import extract_text
from arrears.llm.jaccard_join import similarity_classes
from arrears.llm.language_id import LanguageModel
from arrears.llm.packing import place_pieces, token_pieces
from arrears.llm.substring_dedup import remove_repeated_substrings
from arrears.llm.token_counts import count_tokens
from arrears.llm.tokenizer import tokenizer_path
from arrears.llm.toxicity import ToxicityModel

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    return build_manifest(read_table(spark, data_dir, "documents"))


def build_manifest(docs: DataFrame) -> DataFrame:
    """Build the packing manifest for ``docs``. Token ids are reduced to a checksum before the shuffle."""
    pieces = token_pieces(docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)
    return place_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return model.score(docs).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "passages"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(~held_out())).predict(docs)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "code_bits"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that substring deduplication removes per document, and a hash of the remainder."""
    deduped = remove_repeated_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(text_or_empty(), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which benchmark items it matches."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, labeling each cluster with its smallest document id."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def sql_definition(query_name: str) -> str:
    """Load the reference DuckDB SQL for :func:`repeated_passages` or :func:`near_duplicate_classes`."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text("utf-8")
