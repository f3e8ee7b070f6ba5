"""Reference DuckDB SQL queries over the extracts that define the result of each exact job.

The queries live in the ``sql`` folders next to the job code. They favor readability over performance,
so they serve as a specification and as an independent check of the Spark results.
"""

from importlib.resources import files

_PACKAGE = files("arrears")
_FOLDERS = ("warehouse/sql", "plans/sql", "streaming/sql")

# Common table expressions (CTEs) available to every query.
_SHARED = ("sources/sql/resolved_extracts.sql", "sources/sql/star_schema.sql")


def with_shared_relations(query: str) -> str:
    """Prepend the shared CTEs to a query so that it runs directly against the extracts."""
    ctes = ",\n".join((_PACKAGE / path).read_text("utf-8").strip() for path in _SHARED)
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query.strip()}\n)"


def _sql_paths_by_job() -> dict:
    return {
        path.name.removesuffix(".sql"): path
        for folder in _FOLDERS
        for path in (_PACKAGE / folder).iterdir()
    }


def defined_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a SQL definition."""
    return sorted(_sql_paths_by_job())


def sql_definition(job_name: str) -> str:
    """Return a job's reference query, including the shared CTEs."""
    return with_shared_relations(_sql_paths_by_job()[job_name].read_text("utf-8"))
