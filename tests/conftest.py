import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from arrears.operators import skew
from arrears.session import build_session
from arrears.sources.scratch import release_scratch
from tests.made_up import make_edge_case_tables, write_extracts

# Forces a few hundred rows through the code paths for a large, skewed portfolio: salted joins, sliced windows, no
# broadcasts and many partitions. The time zone has DST transitions that skip midnight, which must not affect results.
LARGE_SCALE_CONF = {
    "spark.arrears.hotKeyRows": "10",
    "spark.arrears.broadcastRows": "0",
    "spark.arrears.taskEdges": "30",
    "spark.arrears.pairBlock": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny plans, so the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    release_scratch(session)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides default session settings until the end of the test."""
    overridden_keys = set()

    def apply_overrides(settings: dict[str, str]) -> None:
        overridden_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield apply_overrides
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_SCALE_CONF)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, monkeypatch) -> str:
    """Parametrise a test over the sample, edge-case and empty extract directories.

    The edge-case ("awkward") dataset uses the large-scale config and salts the most frequent keys of every column
    checked for skew, so that every salted code path is exercised even if the data has no hot keys.
    """
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(
            skew, "_slices_needed", lambda hits, **_: dict.fromkeys(list(hits)[:4], 3)
        )
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def extracts_dir(tmp_path_factory) -> Callable[..., str]:
    """Return a function that writes the given tables to a new directory, leaving the other tables empty."""
    return lambda **tables: write_extracts(
        tmp_path_factory.mktemp("extracts"), **tables
    )


@pytest.fixture
def calls_of(monkeypatch) -> Callable[[object, str], list]:
    """Return a helper that spies on a function and returns the list in which its return values are recorded."""

    def spy_on(target: object, name: str) -> list:
        results, original = [], getattr(target, name)

        def wrapper(*args, **kwargs):
            results.append(result := original(*args, **kwargs))
            return result

        monkeypatch.setattr(target, name, wrapper)
        return results

    return spy_on
