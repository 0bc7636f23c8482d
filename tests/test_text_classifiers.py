"""Tests for tree models: memory budgets for high-dimensional text features, and high-cardinality categories."""

from __future__ import annotations

import numpy as np
import pytest
from corpuslake.ml.tree_memory import TreeMemoryBudget
from corpuslake.runtime import materialize, parallelism


@pytest.fixture(scope="module")
def texts(spark):
    """Return 2,400 texts with two frequent words that determine the label and 200 words that each occur in 12 texts."""
    return materialize(
        spark.range(2400).selectExpr(
            "id", "id % 3 = 0 AS actual", "actual || ' w' || id % 200 AS text"
        )
    )


def test_memory_budget_assumes_dense_features():
    budget = TreeMemoryBudget(bytes_per_core=2 << 30, cores=8)
    assert (budget.most_rows(2**18), budget.histogram_mb) == (14_336, 256)
