"""An exact self-join on edit distance 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)

from arrears.functions.numbers import int_div
from arrears.operators.joins import lookup_join
from arrears.sources.scratch import materialize

_SEGMENTS = 4


def one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return all id pairs ``a < b`` whose texts differ by one insertion, deletion or substitution.

    ``texts`` must be materialized and have an ``id`` and a distinct, non-empty ``text``. Two texts match if and only
    if deleting a character from one gives the other, or deleting the same position from both makes them equal. Both
    cases are equi-joins that yield only true pairs, so a common surname or suffix causes no extra comparisons.
    """
    candidates = materialize(_candidate_segments(texts))
    position = col("position")
    deletion_variant = concat(
        left("segment", position - 1), substr("segment", position + 1)
    )
    deletions = (
        candidates.filter(col("segment") != "")
        .withColumn("position", explode(sequence(lit(1), F.length("segment"))))
        .select("id", "position", xxhash64("rest", deletion_variant).alias("digest"))
    )
    originals = candidates.select(
        col("id").alias("other"), xxhash64("rest", "segment").alias("digest")
    )
    substitutions = deletions.join(
        deletions.withColumnRenamed("id", "other"), ["digest", "position"]
    ).filter("id < other")
    matches = substitutions.unionByName(deletions.join(originals, "digest"))
    pairs = matches.select(
        least("id", "other").alias("a"), greatest("id", "other").alias("b")
    ).distinct()

    # Verify the edit distance; only hash collisions can fail this check.
    candidate_texts = texts.join(candidates, "id", "left_semi").select("id", "text")
    text_pairs = pairs.join(candidate_texts.toDF("a", "text_a"), "a").join(
        candidate_texts.toDF("b", "text_b"), "b"
    )
    return text_pairs.filter(levenshtein("text_a", "text_b", 1) == 1).select("a", "b")


def _candidate_segments(texts: DataFrame) -> DataFrame:
    """Return each ``segment`` whose surrounding text, hashed as the blocking key ``rest``, matches another text's.

    A single edit affects one segment, so only these segments can contain it. Boundaries depend on the length of the
    shorter text in a pair, so each text is split twice: for its own length and for that length minus one.
    """
    length = F.length("text")
    base_length = col("base")
    index = col("index")
    start = int_div(base_length * index, _SEGMENTS).cast("int")
    end = (
        int_div(base_length * (index + 1), _SEGMENTS).cast("int") + length - base_length
    )
    segments = (
        texts.withColumn("base", explode(array(length, length - 1)))
        .withColumn("index", explode(lit(list(range(_SEGMENTS)))))
        .select(
            "id",
            substr("text", start + 1, end - start).alias("segment"),
            xxhash64(
                base_length, index, left("text", start), substr("text", end + 1)
            ).alias("rest"),
        )
    )
    shared_keys = materialize(
        segments.groupBy("rest").count().filter(col("count") > 1).select("rest")
    )
    return lookup_join(segments, shared_keys, "rest", spread_by="id")
