"""Staged predictions and truncation for fitted Spark ML tree ensembles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from corpuslake.functions.arrays import to_lists, to_matrix
from corpuslake.runtime import make_arrow_udf, new_scratch_path

Ensemble = GBTClassificationModel | RandomForestClassificationModel

_NODE_SCHEMA = "treeID int, nodeData struct<id: int, leftChild: int, prediction: double, impurityStats: array<double>>"


def get_leaf_contributions(
    spark: SparkSession, model: Ensemble
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's score contribution, ordered by tree, and the offset of each tree's first leaf.

    A boosted tree contributes its weighted prediction, and a random forest tree its positive-class fraction. Spark
    exposes nodes only in a saved model, where they are numbered in the same order as the leaves in ``leafCol``.
    """
    path = new_scratch_path(spark, "trees")
    model.save(path)
    is_boosted = isinstance(model, GBTClassificationModel)
    leaf_value_expr = (
        "prediction"
        if is_boosted
        else "zeroifnull(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]))"
    )
    nodes = (
        spark.read.schema(_NODE_SCHEMA)
        .parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
    )
    leaves = (
        nodes.filter("leftChild < 0")
        .selectExpr("treeID", "id", leaf_value_expr)
        .toArrow()
    )
    tree_ids, _, leaf_values = (
        column.to_numpy()
        for column in leaves.sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    weights = np.array(model.treeWeights)
    return leaf_values * weights[tree_ids], np.searchsorted(
        tree_ids, np.arange(len(weights))
    )


def with_cumulative_scores(
    model: Ensemble, df: DataFrame, output_col: str
) -> DataFrame:
    """Add an array of cumulative scores after each tree, computed from the ``features`` vector in a single pass."""
    contributions_broadcast = df.sparkSession.sparkContext.broadcast(
        get_leaf_contributions(df.sparkSession, model)
    )

    def compute_cumulative_scores(leaf_indices: pa.Array) -> pa.Array:
        contributions, tree_offsets = contributions_broadcast.value
        return to_lists(
            contributions[
                tree_offsets + to_matrix(leaf_indices).reshape(-1, len(tree_offsets))
            ].cumsum(axis=1)
        )

    predictions = model.transform(df, {model.leafCol: output_col})
    scores = make_arrow_udf(compute_cumulative_scores, "array<double>")(
        vector_to_array(output_col).cast("array<int>")
    )
    return predictions.select(*df.columns, scores.alias(output_col))


def truncate_ensemble(
    model: GBTClassificationModel, n_trees: int
) -> GBTClassificationModel:
    """Return a model with only the first ``n_trees`` trees, equivalent to training for that many rounds."""
    trees = model._java_obj.trees()[:n_trees]
    weights = model._java_obj.treeWeights()[:n_trees]
    # The model's constructor exists only in the JVM.
    java_model_class = getattr(
        SparkSession.active()._jvm,
        "org.apache.spark.ml.classification.GBTClassificationModel",
    )
    truncated = GBTClassificationModel(
        java_model_class(model.uid, trees, weights, model.numFeatures, model.numClasses)
    )
    for parameter, value in model.extractParamMap({model.maxIter: n_trees}).items():
        truncated.set(truncated.getParam(parameter.name), value)
    return truncated
