"""Block partitioning and top-k selection shared by the exact and approximate neighbor searches."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from corpuslake.operators.ordering import number_rows
from corpuslake.runtime import parallelism

NEIGHBOR_SCHEMA = "id bigint, neighbor_id bigint, distance double"
CODE_BITS = 62
_POINTS_PER_TASK = 100_000


def assign_blocks(
    df: DataFrame, group_size: int, block_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Assign ``block`` IDs in ``code`` order within each group of ``group_size`` rows; the last block takes the remainder."""
    last_block = max(group_size // block_size - 1, 0)
    ranked = number_rows(df, [*by, "code", "id"], "_rank")
    return ranked.withColumn(
        "block",
        expr(
            f"least((_rank - 1) % {max(group_size, 1)} div {block_size}, {last_block})"
        ),
    )


def repartition_blocks(blocks: DataFrame, n_points: int, *keys: str) -> DataFrame:
    """Repartition to an explicit count: blocks are small but compute-heavy, so AQE must not coalesce them by size."""
    return blocks.repartition(
        max(parallelism(blocks.sparkSession), n_points // _POINTS_PER_TASK), *keys
    )


def smallest_k_indices(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the ``k`` smallest values in each row."""
    k = min(k, matrix.shape[1])
    return (
        np.repeat(np.arange(len(matrix)), k),
        np.argpartition(matrix, k - 1, axis=1)[:, :k].ravel(),
    )


def select_k_nearest(candidates: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` nearest candidates in each group, with their rank in ``place``."""
    rank = row_number().over(Window.partitionBy(*by).orderBy("distance", "neighbor_id"))
    return candidates.select(
        *by, rank.alias("place"), "neighbor_id", "distance"
    ).filter(col("place") <= k)
