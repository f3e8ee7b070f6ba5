"""I-Match document fingerprints (Chowdhury et al., 2002; Kołcz et al., 2004), using only Spark SQL functions.

Very common terms are uninformative, and very rare ones are often noise. Each text is therefore reduced to its distinct
terms within an inverse document frequency (IDF) band, which are sorted and hashed. That signature is unaffected by
edits outside the band, but changes with any edit inside it. The lexicon is therefore also randomly partitioned into
subsets, each with its own short signature: an edit changes only the affected subsets, and the fraction that still
match measures the similarity of two texts.

Terms are lowercased runs of letters, marks and digits, stored as seeded hashes. Sorting them also groups them by
subset, since each subset is a range of hash values.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    lit,
    log,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    sha1,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from arrears.llm.corpus import text_or_empty

# Keep terms with a document frequency between 0.2% and 20%.
IDF_BAND = (math.log(5), math.log(500))
SUBSETS = 128

# Texts with fewer in-band terms than this fall back to all their terms, to avoid collisions between unrelated texts.
MIN_TERMS = 5

_TERM_BITS = 55
_SEPARATOR = "-"


@dataclass(frozen=True)
class Lexicon:
    """The term hashes used to build fingerprints. Fingerprints are only comparable if they use the same lexicon."""

    terms: tuple[int, ...]
    subsets: int = SUBSETS
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.subsets <= 256:
            raise ValueError("A lexicon has 1 to 256 subsets.")

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        idf_band: tuple[float, float] = IDF_BAND,
        subsets: int = SUBSETS,
        seed: int = 0,
    ) -> "Lexicon":
        """Build a lexicon of the ``text`` terms in at least two documents, with ln(documents / count) in ``idf_band``.

        Document frequencies sum to the number of documents times their mean number of distinct terms, so the lexicon
        has at most that mean times ``exp(idf_band[1])`` terms for any corpus size. Only these are collected.
        """
        terms = docs.select(explode(_term_hashes(text_or_empty(), seed)).alias("term"))
        idf = log(lit(docs.count()) / col("count"))
        in_band_terms = (
            terms.groupBy("term")
            .count()
            .filter((col("count") > 1) & idf.between(*idf_band))
        )
        return cls(
            tuple(sorted(row.term for row in in_band_terms.select("term").collect())),
            subsets,
            seed,
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the SHA-1 of a text's selected terms, followed by the index and signature of each non-empty subset.

        Requires no shuffle and depends on no other row or column. A null text is treated as empty, and all texts
        without terms have the same fingerprint.
        """
        # A SQL expression passes the whole list to Spark in one call, and Spark converts it to a hash set.
        in_lexicon = expr(
            f"term -> term IN ({', '.join(f'{term}L' for term in self.terms or [-1])})"
        )

        def select_terms(terms: Column) -> Column:
            in_band = call_function("filter", terms, in_lexicon)
            return _let(
                in_band,
                lambda hits: sort_array(
                    when(size(hits) >= MIN_TERMS, hits).otherwise(terms)
                ),
            )

        return _let(
            _let(_term_hashes(coalesce(text, lit("")), self.seed), select_terms),
            self._signatures,
        )

    def _signatures(self, terms: Column) -> Column:
        def get_subset(index: Column) -> Column:
            return shiftright(get(terms, index) * self.subsets, _TERM_BITS)

        def hash_subset(start: Column, stop: Column) -> Column:
            digest = xxhash64(F.slice(terms, start + 1, stop - start)).bitwiseAND(
                0xFFFF
            )
            return lpad(F.hex(shiftleft(get_subset(start), 16) + digest), 6, "0")

        def hash_all_subsets(bounds: Column) -> Column:
            count = size(bounds) - 1
            return zip_with(
                F.slice(bounds, 1, count), F.slice(bounds, 2, count), hash_subset
            )

        indices = sequence(lit(0), size(terms))
        bounds = F.filter(
            indices,
            lambda index: coalesce(
                get_subset(index) != get_subset(index - 1), lit(True)
            ),
        )
        return concat_ws(
            _SEPARATOR, sha1(terms.cast("string")), _let(bounds, hash_all_subsets)
        )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching subsets among those non-empty in either fingerprint, or 1 if there are none."""

    def get_subsets(fingerprint: Column | str) -> Column:
        return F.slice(split(fingerprint, _SEPARATOR), 2, 256)

    def score_overlap(left: Column, right: Column) -> Column:
        subset_ids = array_distinct(
            transform(concat(left, right), lambda part: substring(part, 1, 2))
        )
        return when(size(left) + size(right) == 0, 1.0).otherwise(
            size(array_intersect(left, right)) / size(subset_ids)
        )

    return _let(
        get_subsets(first),
        lambda left: _let(
            get_subsets(second), lambda right: score_overlap(left, right)
        ),
    )


def _term_hashes(text: Column, seed: int) -> Column:
    words = regexp_extract_all(lower(text), lit(r"[a-z\p{L}\p{M}\p{N}]+"), 0)
    hashes = transform(
        words,
        lambda word: shiftrightunsigned(xxhash64(lit(seed), word), 64 - _TERM_BITS),
    )
    return array_distinct(hashes)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]
