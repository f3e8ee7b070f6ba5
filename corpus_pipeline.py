"""Process raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from arrears.llm.corpus import held_out, read_table, store
from arrears.llm.decontamination import drop_contaminated
from arrears.llm.jaccard_join import class_representatives
from arrears.llm.queries import build_manifest
from arrears.llm.substring_dedup import remove_repeated_substrings
from arrears.llm.toxicity import ToxicityModel


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a significant toxic passage.

    Null and empty texts are kept. Without labels, nothing is dropped.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return ToxicityModel.fit(docs, labels).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping each group's smallest id and all texts with no words."""
    return class_representatives(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of repeated passages, and drop documents that lose all their words.

    ``n_chars`` is recomputed for modified texts. Other rows, including those with null or empty text, are unchanged.
    """
    deduplicated = remove_repeated_substrings(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    )
    is_changed = col("n_removed") > 0
    filtered = deduplicated.filter(~is_changed | (col("n_removed") < col("n_words")))
    columns = {name: col("rest")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(is_changed, length("text")).otherwise(
            columns["n_chars"]
        )
    return filtered.select(*[column.alias(name) for name, column in columns.items()])


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences. Null or empty text becomes one EOS token."""
    return build_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
