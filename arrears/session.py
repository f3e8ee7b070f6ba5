"""Create a Spark session and run independent actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let identical stages in different plans reuse generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    # With isolation enabled, executors request every class referenced by generated code from the driver.
    "spark.sql.artifact.isolation.enabled": "false",
    # The UI is disabled, so skip the detailed plan description generated on each AQE re-plan.
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    conf = (
        SparkConf()
        .setAppName("arrears")
        .setAll(list({**DEFAULTS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to a few items concurrently, so that small Spark jobs don't leave the cluster idle.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the given actions concurrently and return their results in order. See :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
