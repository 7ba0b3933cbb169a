"""Load the reference SQL queries that tests use to verify job results."""

import inspect
from collections.abc import Callable
from pathlib import Path


def sql_path(job: Callable) -> Path:
    """Return the path of a job's reference query: `<job name>.sql` next to its module."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def load_reference_sql(job: Callable) -> str:
    """Load the DuckDB query that reproduces a job's result with default arguments.

    The query expects views with the same names as the tables.
    """
    return sql_path(job).read_text(encoding="utf-8")
