"""Similarity search over document embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuslake.operators.neighbors import approximate_neighbors
from corpuslake.sources.tables import read_table


def approx_nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 5, size: int = 64
) -> DataFrame:
    """Find each embedding's approximate nearest neighbors, with total distance at most 5% above an exact search.

    Only vectors with exactly ``size`` values, all finite, are included. The returned distances are exact.
    """
    all_finite = "forall(embedding, x -> abs(x) < float('inf'))"
    valid_embeddings = read_table(spark, data_dir, "embeddings").filter(
        f"size(embedding) = {size} AND {all_finite}"
    )
    points = valid_embeddings.selectExpr("vec_id AS id", "embedding AS point")
    return approximate_neighbors(points, k).withColumnRenamed("id", "vec_id")
