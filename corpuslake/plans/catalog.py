"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from corpuslake.plans import (
    attrition,
    documents,
    messages,
    movies,
    reviews,
    speeches,
    titles,
    validation,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (
        speeches,
        documents,
        reviews,
        movies,
        titles,
        messages,
        validation,
        attrition,
    )
    for name in package.__all__
}
