"""Reference SQL queries for job results.

If a job's result can be expressed in SQL, a ``.sql`` file with the same name is stored in the job's package.
The query runs on DuckDB over the input tables and is not designed to scale. Tests compare the job against it.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def _sql_file(job: Callable) -> Traversable:
    return files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"


def has_sql(job: Callable) -> bool:
    """Return whether the job has a reference SQL file."""
    return _sql_file(job).is_file()


def load_sql(job: Callable) -> str:
    """Load the job's reference SQL, which assumes the default parameters."""
    return _sql_file(job).read_text(encoding="utf-8")
