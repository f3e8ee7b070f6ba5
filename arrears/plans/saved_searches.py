"""Execute a table of saved searches in a single job, regardless of how many it contains."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    ilike,
    least,
    lit,
    log2,
    lower,
    regexp_extract,
    regexp_extract_all,
    signum,
    sqrt,
    when,
)

from arrears.functions.numbers import to_cents
from arrears.functions.text import contains_pattern
from arrears.operators.frames import union_all
from arrears.operators.joins import fits_broadcast, lookup_join
from arrears.operators.windows import over_large_groups
from arrears.plans.report_sources import ReportSource
from arrears.plans.search import (
    LARGEST,
    MAX_PAGE_SIZE,
    SORT_COLUMNS,
    SORT_ORDERS,
    Search,
    as_records,
    ascending_key,
    searchable_debts,
)
from arrears.session import run_concurrently
from arrears.sources.scratch import materialize

# Debts are indexed in two grids, by year and by balance band. Both are subdivided by nature and position band.
_CELL_KEYS = ["nature_key", "by_year", "band", "position_band"]
_BANDS_PER_DOUBLING = 8

# Sampling this multiple of sqrt(debt count) roughly balances the sample size against the extra rows its margin admits.
_SAMPLE_SCALE = 4


def find_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the ``request_id`` and rejection ``reason`` of each invalid request."""
    return (
        _parse_requests(requests)
        .filter(col("reason").isNotNull())
        .select("request_id", "reason")
    )


def execute_search_requests(
    source: ReportSource,
    requests: DataFrame,
    as_of_year: int | None = None,
    margin: float = 4,
) -> DataFrame:
    """Return the result page of every valid request, matching :func:`arrears.plans.search.one_page`.

    Sorting each request's matches would sort the portfolio once per request. Instead, requests are deduplicated and
    a sample estimates where each page ends. Each search is then joined only to the grid cells that can contain a
    match up to ``margin`` standard errors beyond that estimate. Searches whose cutoff yields too few debts are
    retried with a wider one, so sampling affects only performance, never the results.
    """
    valid_requests = (
        _parse_requests(requests).filter(col("reason").isNull()).drop("reason")
    )
    dedup_window = Window.partitionBy(*valid_requests.drop("request_id").columns)
    valid_requests = materialize(
        valid_requests.withColumn("search_id", F.min("request_id").over(dedup_window))
    )
    searches = valid_requests.filter(col("request_id") == col("search_id")).drop(
        "request_id"
    )
    candidates = _select_candidates(
        source, materialize(_join_matching_natures(searches, source.natures)), margin
    )

    ranked = _rank_matches(source.facts(candidates, few=True), source.fact_order)
    pages = ranked.filter(
        (col("row_no") > col("page_offset")) & (col("row_no") <= col("page_end"))
    )
    results = lookup_join(
        valid_requests.select("request_id", "search_id"),
        materialize(pages),
        "search_id",
        spread_by="request_id",
    )
    return as_records(source, results, as_of_year, "request_id", "row_no")


def _select_candidates(
    source: ReportSource, searches: DataFrame, margin: float
) -> DataFrame:
    """Return a small superset of each search's first ``page_end`` matching debts."""
    debt_count, min_position = source.debts.agg(count("*"), F.min("src_pos")).first()
    debts = searchable_debts(source)
    # Each debt joins to many searches, so convert its decimal balance to primitive types once, before the join.
    debts = debts.withColumns(
        {
            "amount": debts.valor_saldo.cast("double"),
            "cents": to_cents(debts.valor_saldo),
        }
    )
    indexed_debts = _assign_grid_cells(debts, min_position or 0)
    fraction = min(1.0, _SAMPLE_SCALE / math.sqrt(debt_count + 1))
    sample = materialize(debts.sample(fraction, seed=0))
    cells, ranked_sample = run_concurrently(
        debts.sparkSession,
        lambda: materialize(_compute_cell_bounds(indexed_debts)),
        lambda: _rank_matches(
            _filter_matches(
                lookup_join(
                    sample,
                    _filter_range_searches(searches),
                    "nature_key",
                    spread_by="src_pos",
                )
            ),
            ["src_pos"],
        ),
    )

    point_lookups = searches.filter(col("numcda").isNotNull())
    results = [
        materialize(
            _filter_matches(
                lookup_join(
                    debts, point_lookups, ["numcda", "nature_key"], spread_by="src_pos"
                )
            )
        )
    ]
    expected_rank = col("page_end") * fraction
    pending = _filter_range_searches(searches)
    cutoff_rank = ceil(expected_rank + margin * sqrt(expected_rank) + margin**2)
    while True:
        # A search with too few sampled matches to reach the cutoff rank gets no cutoff.
        cutoffs = ranked_sample.filter(col("row_no") == cutoff_rank).select(
            "search_id", "sort_key", "src_pos"
        )
        with_cutoffs = materialize(
            pending.join(
                cutoffs.toDF("search_id", "last_key", "last_pos"), "search_id", "left"
            )
        )
        candidates = _scan_to_cutoff(
            indexed_debts, materialize(_prune_cells(cells, with_cutoffs))
        )
        complete = (
            candidates.groupBy("search_id", "page_end")
            .count()
            .filter(col("count") >= col("page_end"))
        )
        incomplete = with_cutoffs.filter(col("last_key").isNotNull()).join(
            complete, "search_id", "left_anti"
        )
        pending = materialize(incomplete.drop("last_key", "last_pos"))
        cutoff_rank = 4 * cutoff_rank
        if pending.isEmpty():
            return union_all([*results, candidates])
        results.append(candidates.join(pending, "search_id", "left_anti"))


def _filter_range_searches(searches: DataFrame) -> DataFrame:
    return searches.filter(col("numcda").isNull()).drop("numcda")


def _assign_grid_cells(debts: DataFrame, min_position: int) -> DataFrame:
    """Return one row per debt and grid, with its cell. Position breaks ties, so early positions get narrow bands."""
    balance_band = floor(
        signum("cents") * log2(F.abs("cents") + 1) * _BANDS_PER_DOUBLING
    )
    return debts.withColumn("by_year", explode(lit([True, False]))).withColumns(
        {
            "band": when(col("by_year"), col("ano_inscricao")).otherwise(balance_band),
            "position_band": floor(
                log2(col("src_pos").cast("double") - min_position + 1)
            ),
        }
    )


def _compute_cell_bounds(indexed_debts: DataFrame) -> DataFrame:
    """Return each cell's row count and min/max statistics. The cell count is logarithmic in the number of debts."""
    stat_columns = {
        "year": coalesce("ano_inscricao", lit(LARGEST)),
        "cents": coalesce("cents", lit(LARGEST)),
    }
    stat_columns["amount"] = col("amount")
    return indexed_debts.groupBy(*_CELL_KEYS).agg(
        count("*").alias("debts"),
        F.min("src_pos").alias("least_pos"),
        *[
            F.min(column).alias(f"least_{name}")
            for name, column in stat_columns.items()
        ],
        *[F.max(column).alias(f"most_{name}") for name, column in stat_columns.items()],
    )


def _prune_cells(cells: DataFrame, searches: DataFrame) -> DataFrame:
    """Join each search to the cells that may contain a match up to its cutoff, using the grid that scans fewer debts."""
    min_sort_key = least(
        *[_sort_key(f"{bound}_year", f"{bound}_cents") for bound in ("least", "most")]
    )
    candidate_cells = lookup_join(
        cells, searches, "nature_key", spread_by="least_pos"
    ).filter(
        _overlaps("least_amount", "most_amount", "minsaldo", "maxsaldo")
        & _overlaps("least_year", "most_year", "minano", "maxano")
        & _before_cutoff(min_sort_key, "least_pos")
    )
    cost_diff = F.sum(when(col("by_year"), col("debts")).otherwise(-col("debts")))
    costed_cells = candidate_cells.withColumn(
        "years_are_cheaper", cost_diff.over(Window.partitionBy("search_id")) < 0
    )
    return costed_cells.filter(col("by_year") == col("years_are_cheaper")).select(
        *searches.columns, *_CELL_KEYS[1:]
    )


def _scan_to_cutoff(indexed_debts: DataFrame, search_cells: DataFrame) -> DataFrame:
    """Return each search's matching debts up to its cutoff, or at least the first ``page_end`` of them."""
    matches = _filter_matches(
        lookup_join(indexed_debts, search_cells, _CELL_KEYS, spread_by="src_pos")
    )
    candidates = matches.filter(_before_cutoff(col("sort_key"), "src_pos")).drop(
        "last_key", "last_pos", *_CELL_KEYS[1:]
    )
    candidates = materialize(candidates)
    if fits_broadcast(candidates):
        return candidates
    # Every debt has a fact, so debts past page_end can't be on the page. Drop them to avoid shuffling scores and links.
    return materialize(
        _rank_matches(candidates, ["src_pos"])
        .filter(col("row_no") <= col("page_end"))
        .drop("row_no")
    )


def _parse_requests(requests: DataFrame) -> DataFrame:
    defaults = Search()
    with_defaults = requests.fillna(
        {
            "numcda": "",
            "natureza": "",
            "sort_by": defaults.sort_by,
            "sort_order": defaults.sort_order,
            "page_limit": defaults.limit,
            "page_offset": defaults.offset,
        }
    )
    raw_numcda = col("numcda")
    parsed_numcda = when(
        raw_numcda.rlike(r"\A *[+-]?\d+ *\z"), raw_numcda.try_cast("bigint")
    )
    reason = (
        when(
            (raw_numcda != "") & parsed_numcda.isNull(),
            "numcda is not a 64-bit integer",
        )
        .when(
            ~col("page_limit").between(1, MAX_PAGE_SIZE),
            f"page_limit is outside 1..{MAX_PAGE_SIZE}",
        )
        .when(col("page_offset") < 0, "page_offset is negative")
        .when(~col("sort_by").isin(*SORT_COLUMNS), "sort_by is unknown")
        .when(~col("sort_order").isin(*SORT_ORDERS), "sort_order is unknown")
    )
    page_end = col("page_offset").cast("bigint") + col("page_limit")
    return with_defaults.withColumns(
        {"numcda": parsed_numcda, "reason": reason, "page_end": page_end}
    ).drop("page_limit")


def _join_matching_natures(requests: DataFrame, natures: DataFrame) -> DataFrame:
    """Return one row per request and matching ``nature_key``.

    A search term can only match names containing its first literal character, which serves as an equi-join key.
    Terms without a literal character join on the empty string, which every name contains.
    """
    term = col("natureza")
    keyed_requests = requests.withColumn(
        "letter", regexp_extract(lower(term), r"[^%_\\]", 0)
    )
    name_chars = regexp_extract_all(lower(coalesce("name", lit(""))), lit("(?s).?"), 0)
    pairs = keyed_requests.join(
        natures.withColumn("letter", explode(array_distinct(name_chars))), "letter"
    )
    return pairs.filter((term == "") | ilike("name", contains_pattern(term))).drop(
        "letter", "name", "natureza"
    )


def _filter_matches(pairs: DataFrame) -> DataFrame:
    """Keep the debt-search pairs whose debt is within the search's bounds, and add ``sort_key``."""
    return (
        pairs.filter(_overlaps("amount", "amount", "minsaldo", "maxsaldo"))
        .filter(_overlaps("ano_inscricao", "ano_inscricao", "minano", "maxano"))
        .withColumn("sort_key", _sort_key("ano_inscricao", "cents"))
        .drop(
            "amount",
            "cents",
            "minsaldo",
            "maxsaldo",
            "minano",
            "maxano",
            "sort_by",
            "sort_order",
        )
    )


def _sort_key(year_col: str, cents_col: str) -> Column:
    return ascending_key(
        col("sort_by"), col("sort_order"), col(year_col), col(cents_col)
    )


def _overlaps(
    min_col: str, max_col: str, lower_bound_col: str, upper_bound_col: str
) -> Column:
    meets_lower_bound = col(lower_bound_col).isNull() | (
        col(max_col) >= col(lower_bound_col)
    )
    return meets_lower_bound & (
        col(upper_bound_col).isNull() | (col(min_col) <= col(upper_bound_col))
    )


def _before_cutoff(key: Column, position_col: str) -> Column:
    last_key = col("last_key")
    return (
        last_key.isNull()
        | (key < last_key)
        | ((key == last_key) & (col(position_col) <= col("last_pos")))
    )


def _rank_matches(matches: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    return over_large_groups(
        matches,
        ["search_id"],
        ["sort_key", *tiebreakers],
        lambda df, windows: windows.numbered(df, "row_no"),
    )
