"""Every job as a function of a session and a folder of Parquet extracts, returning its result.

A job that stores something takes a ``location`` as well. Without one, it uses a new folder in scratch space.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from arrears.jobs import debtors, history, models, portfolio, quality, streams


def get_job_registry() -> dict[str, Callable[..., DataFrame]]:
    """The jobs by name."""
    return {
        name: job
        for module in (quality, portfolio, debtors, history, models, streams)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
