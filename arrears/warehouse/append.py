"""Append newly enrolled certificates to a loaded warehouse without modifying existing facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from arrears.operators.joins import KeyFilter
from arrears.operators.ranking import keep_first
from arrears.session import run_concurrently
from arrears.sources.extracts import Extracts
from arrears.sources.scratch import materialize
from arrears.warehouse import dimensions
from arrears.warehouse.constraints import row_violations
from arrears.warehouse.facts import (
    DimensionKeys,
    build_facts,
    assign_fact_ids,
    fact_rejection_reason,
)
from arrears.warehouse.schema import CALENDAR, DEBTOR, FACT
from arrears.warehouse.store import Warehouse


class AppendValidationError(Exception):
    """Raised when a newly linked debtor violates a constraint. Nothing is appended."""


def append_new_certificates(warehouse: Warehouse, extracts: Extracts) -> DataFrame:
    """Append facts for certificates in the update feed that are not yet loaded, and return the written rows.

    Each certificate is loaded from its first row in the feed, and fact IDs continue from the existing maximum. The
    debtor and calendar dimensions are extended first, then the facts are written in one batch. Every step is
    idempotent, so an interrupted run can be retried and rerunning a completed one adds nothing.
    """
    existing_tables = warehouse.read()
    _extend_debtors(warehouse, extracts)
    updates = extracts["certificate_updates"].filter(col("numcda").isNotNull())
    existing_keys = existing_tables.fact.select(col("num_cda_nk").alias("numcda"))
    existing_keys = KeyFilter(updates, "numcda").narrow(existing_keys).distinct()
    new_certificates = keep_first(updates, ["numcda"], ["src_pos"]).join(
        existing_keys, "numcda", "left_anti"
    )
    new_certificates = materialize(
        new_certificates.withColumn("reason", fact_rejection_reason())
    )
    valid_df = new_certificates.filter(col("reason").isNull())
    valid_key_filter = KeyFilter(valid_df, "numcda")

    run_concurrently(
        warehouse.spark,
        lambda: _quarantine(
            warehouse, new_certificates.filter(col("reason").isNotNull())
        ),
        lambda: extend_calendar(warehouse, dimensions.get_certificate_dates(valid_df)),
    )
    if valid_df.isEmpty():
        warehouse.update_catalog()
        return existing_tables.fact.limit(0)

    dimension_keys = DimensionKeys(
        warehouse.table(DEBTOR).read(), existing_tables.nature, existing_tables.status
    )
    facts = build_facts(valid_df, extracts, dimension_keys, valid_key_filter)
    max_fact_id = existing_tables.fact.agg(F.max("id_divida_ativa")).first()[0] or 0
    appended_facts = warehouse.table(FACT).append(
        assign_fact_ids(facts, after=max_fact_id)
    )
    warehouse.update_catalog()
    return appended_facts


def _quarantine(warehouse: Warehouse, rejected_df: DataFrame) -> None:
    table = warehouse.quarantine()
    table.append_if_any(
        rejected_df.join(table.read(), ["numcda", "src_pos"], "left_anti")
    )


def extend_calendar(warehouse: Warehouse, new_dates: DataFrame) -> None:
    """Append missing dates so the calendar dimension covers the given ``data_completa`` values without gaps."""
    table = warehouse.table(CALENDAR)
    all_dates = (
        table.read().select("data_completa").union(new_dates.select("data_completa"))
    )
    table.append_if_any(
        dimensions.build_calendar_dimension(all_dates).join(
            table.read(), "id_tempo_sk", "left_anti"
        )
    )


def _extend_debtors(warehouse: Warehouse, extracts: Extracts) -> None:
    table = warehouse.table(DEBTOR)
    new_debtors = dimensions.build_new_debtor_rows(
        extracts["debtor_links"], table.read(), dimensions.union_persons(extracts)
    )
    if new_debtors is None:
        return
    violation = row_violations(DEBTOR, new_debtors).first()
    if violation:
        raise AppendValidationError(
            f"A new debtor's {' and '.join(violation.complaints)}: {violation.record}"
        )
    table.append(new_debtors)
