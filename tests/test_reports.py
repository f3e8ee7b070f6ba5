"""Fixtures for report data sources and tests for saved search validation."""

import pytest

from arrears.definitions import sql_definition
from arrears.plans.report_sources import ExtractSource
from arrears.plans.saved_searches import find_invalid_requests
from arrears.sources.extracts import Extracts
from arrears.warehouse.facts import build_star
from arrears.warehouse.store import Warehouse
from tests.frames import collect_row_set
from tests.made_up import make_certificate, links, natures, statuses


@pytest.fixture(scope="module")
def star(spark, awkward_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    warehouse.replace(build_star(Extracts.from_parquet(spark, awkward_dir)))
    return warehouse.read()


@pytest.fixture
def small(spark, extracts_dir) -> ExtractSource:
    certificates = [
        make_certificate(1, 1.0, anoinscricao=None),
        make_certificate(2, None, idnaturezadivida=2),
        make_certificate(3, 2.0, idnaturezadivida=3),
        make_certificate(4, 0.0, idnaturezadivida=3, anoinscricao=2001),
    ]
    lookup_tables = {
        "debt_natures": natures("A", "B", "C"),
        "debt_statuses": statuses("Paga"),
    }
    input_dir = extracts_dir(certificates=certificates, **lookup_tables)
    return ExtractSource.from_parquet(spark, input_dir)


def test_invalid_saved_searches_report_rejection_reason(spark, extracts_dir):
    search_params = [{"numcda": " 12 "}, {"numcda": "12/3"}, {"page_limit": 0}]
    requests = [
        {"request_id": request_id, **params}
        for request_id, params in enumerate(search_params, 1)
    ]
    invalid_df = find_invalid_requests(
        Extracts.from_parquet(spark, extracts_dir(search_requests=requests))[
            "search_requests"
        ]
    )
    assert collect_row_set(invalid_df) == {
        (2, "numcda is not a 64-bit integer"),
        (3, "page_limit is outside 1..500"),
    }
