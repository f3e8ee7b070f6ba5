"""Build each certificate's version history from its extract row and the update feed.

Versions are ordered by event time (when the status took effect), not by arrival time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, when

from arrears.functions.dates import parse_time
from arrears.operators.frames import union_all
from arrears.operators.ranking import keep_first
from arrears.operators.skew import HotKeys
from arrears.sources.extracts import Extracts

# An extract row without a valid timestamp sorts first; on ties, updates sort after the extract row.
VERSION_ORDER = ("status_time", "is_update", "src_pos")


def version_rejection_reason() -> Column:
    """Return the rejection reason for an update feed row, or null if the row is valid."""
    has_invalid_date = parse_time(col("datsituacao")).isNull()
    return when(col("numcda").isNull(), "no_number").when(has_invalid_date, "bad_date")


def _as_versions(df: DataFrame, is_update: bool) -> DataFrame:
    keyed_rows = df.filter(col("numcda").isNotNull())
    return keyed_rows.withColumns(
        {"status_time": parse_time(col("datsituacao")), "is_update": lit(is_update)}
    )


def get_initial_versions(certificates: DataFrame) -> DataFrame:
    """Return the first extract row for each certificate number."""
    return keep_first(
        _as_versions(certificates, is_update=False), ["numcda"], ["src_pos"]
    )


def get_update_versions(updates: DataFrame) -> DataFrame:
    """Return updates with a certificate number and a valid status time, including redeliveries. Supports streaming."""
    return _as_versions(updates, is_update=True).filter(col("status_time").isNotNull())


def find_hot_update_keys(extracts: Extracts) -> HotKeys:
    """Return the certificate numbers with too many updates for a single task."""
    return extracts.hot_keys("certificate_updates", "numcda").without_null()


def get_all_versions(extracts: Extracts, *columns: Column | str) -> DataFrame:
    """Return all versions, deduplicated, with ``numcda``, the :data:`VERSION_ORDER` columns and ``columns``."""
    extract_versions = _as_versions(extracts["certificates"], is_update=False)
    versions = union_all(
        [extract_versions, get_update_versions(extracts["certificate_updates"])]
    )
    hot_keys = (
        find_hot_update_keys(extracts)
        | extracts.hot_keys("certificates", "numcda").without_null()
    )
    versions = hot_keys.colocate(versions.select("numcda", *VERSION_ORDER, *columns))
    # Deduplicate to one extract row per certificate and one row per update, however often it was delivered.
    return keep_first(
        versions, ["numcda", when(col("is_update"), col("src_pos"))], ["src_pos"]
    )


def get_latest_versions(versions: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest version per certificate number, or per certificate number and ``group_cols``."""
    return keep_first(
        versions, ["numcda", *group_cols], [desc(column) for column in VERSION_ORDER]
    )
