"""Thin wrappers around Spark ML binary classifiers, exposing only what the jobs need.

Models predict the boolean label column ``actual`` from ``features``, which is an array or an ML vector.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    ClassificationModel,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode_outer, struct, when
from pyspark.sql.types import ArrayType

from corpuslake.ml.ensembles import truncate_ensemble, with_cumulative_scores
from corpuslake.operators.sampling import DEFAULT_SEED, random_split
from corpuslake.runtime import materialize
from corpuslake.sources import filesystem
from corpuslake.sources.store import Store

logger = logging.getLogger(__name__)

MIN_LEAF_ROWS = 10
MAX_ITERATIONS = 1000

_NOT_CONVERGED_MARKER = "NOT_CONVERGED"
_HINGE_TOLERANCE = 1e-4
_MIN_VALUES_PER_TASK = 1_000_000
_MAX_VALUES_PER_TASK = 16_000_000
# Each task returns a model-sized partial aggregate, so exceed this task count only to bound partition size.
_MAX_PREFERRED_TASKS = 64
# Minimum relative loss reduction per round for early stopping. Scaled by learning rate so all rates train equally far.
_MIN_GAIN = 0.01


def repartition_for_training(
    rows: DataFrame, key: str, n_features: int, ops_per_value: int = 1
) -> DataFrame:
    """Deterministically repartition, sort and materialize rows of about ``n_features`` features each.

    Spark ML samples by row position, so this makes training reproducible across clusters and input file layouts.
    A higher ``ops_per_value`` in each pass gives more tasks, scaling with the square root of the total work.
    """
    n_values = rows.count() * n_features
    # Each pass waits for its last task, and a power of two avoids a partial final wave of tasks on most machines.
    target_tasks = 1 << max(
        math.isqrt(ops_per_value * n_values // _MIN_VALUES_PER_TASK).bit_length() - 1, 0
    )
    n_partitions = max(
        min(target_tasks, _MAX_PREFERRED_TASKS),
        math.ceil(n_values / _MAX_VALUES_PER_TASK),
    )
    return materialize(rows.repartition(n_partitions, key).sortWithinPartitions(key))


def save_fitted(
    store: Store, name: str, pipeline: PipelineModel, converged: bool
) -> None:
    """Save a fitted pipeline, adding an empty ``NOT_CONVERGED`` marker file to its folder if it did not converge."""
    with store.new_version(name) as path:
        pipeline.save(path)
        if not converged:
            filesystem.write_bytes(store.spark, f"{path}/{_NOT_CONVERGED_MARKER}", b"")


def load_fitted(store: Store, name: str) -> tuple[PipelineModel, bool]:
    """Load a pipeline written by :func:`save_fitted` and return it with its convergence flag."""
    path = store.path(name)
    return PipelineModel.load(path), not filesystem.exists(
        store.spark, f"{path}/{_NOT_CONVERGED_MARKER}"
    )


def has_converged(model: ClassificationModel, iterations: int) -> bool:
    """Return whether training stopped before the iteration limit, logging a warning if it did not."""
    if iterations >= model.getMaxIter():
        logger.warning(
            "%s has not converged in %d iterations", type(model).__name__, iterations
        )
    return iterations < model.getMaxIter()


def _with_vectors(rows: DataFrame) -> DataFrame:
    is_array = isinstance(rows.schema["features"].dataType, ArrayType)
    return (
        rows.withColumn("features", array_to_vector("features")) if is_array else rows
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier. Without training rows or features, ``model`` is ``None`` and every probability is 0.5."""

    model: ClassificationModel | None
    converged: bool = True

    @classmethod
    def fit(cls, estimator: Estimator, rows: DataFrame) -> Classifier:
        """Fit any binary estimator with Spark's default column names."""
        # The metadata declares two classes even if only one appears in the data.
        label = (
            col("actual")
            .cast("double")
            .alias("label", metadata={"ml_attr": {"type": "binary"}})
        )
        labeled = _with_vectors(rows).drop("label").select("*", label)
        first_row = labeled.select("features").first()
        return cls(
            estimator.fit(labeled) if first_row and len(first_row.features) else None
        )

    def _with_output(
        self, rows: DataFrame, prediction_col: str, output_col: str, default: float
    ) -> DataFrame:
        if self.model is None:
            return rows.withColumn(output_col, lit(default))
        scored = self.model.transform(
            _with_vectors(rows.select(struct("*").alias("row"), "features"))
        )
        return scored.select(
            "row.*", vector_to_array(prediction_col)[1].alias(output_col)
        )

    def with_margin(self, rows: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the model's raw margin, where values above zero indicate the positive class."""
        return self._with_output(rows, "rawPrediction", output_col, 0.0)

    def with_probability(self, rows: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability of the positive class."""
        return self._with_output(rows, "probability", output_col, 0.5)

    @property
    def n_trees(self) -> int:
        """The number of trees in the ensemble."""
        return self.model.getNumTrees if self.model else 0

    def scores_by_size(self, rows: DataFrame) -> DataFrame:
        """Return each row once per ensemble size (``trees``) with its cumulative ``score``. Tree ensembles only."""
        passthrough_cols = rows.drop("features").columns
        if self.model is None:
            return rows.select(
                *passthrough_cols, lit(1).alias("trees"), lit(0.0).alias("score")
            )
        model_input = _with_vectors(
            rows.select(struct(*passthrough_cols).alias("row"), "features")
        )
        staged_scores = with_cumulative_scores(
            self.model, model_input, "scores"
        ).select("row", posexplode_outer("scores"))
        return staged_scores.selectExpr("row.*", "pos + 1 AS trees", "col AS score")

    def after_rounds(self, rounds: int) -> Classifier:
        """Return the classifier truncated to its first ``rounds`` boosting rounds. Boosted trees only."""
        return (
            Classifier(truncate_ensemble(self.model, rounds))
            if rounds < self.n_trees
            else self
        )

    def save(self, store: Store, name: str) -> None:
        """Save the model as a single-stage pipeline in Spark's native format, along with its convergence flag."""
        save_fitted(
            store,
            name,
            PipelineModel([self.model] if self.model else []),
            self.converged,
        )

    @classmethod
    def load(cls, store: Store, name: str) -> Classifier:
        """Load a classifier written by :meth:`save`."""
        pipeline, converged = load_fitted(store, name)
        return cls(next(iter(pipeline.stages), None), converged)


Learner = Callable[[DataFrame], Classifier]


def fit_logistic(
    rows: DataFrame,
    penalty: float = 0.0,
    l1_share: float = 0.0,
    max_iterations: int = MAX_ITERATIONS,
    **options: bool,
) -> Classifier:
    """Fit a logistic regression, where ``l1_share`` is the L1 ratio of the elastic-net penalty."""
    estimator = LogisticRegression(
        family="binomial",
        regParam=penalty,
        elasticNetParam=l1_share,
        maxIter=max_iterations,
        **options,
    )
    model = Classifier.fit(estimator, rows).model
    return Classifier(
        model, model is None or has_converged(model, model.summary.totalIterations)
    )


def fit_svm(
    rows: DataFrame, cost: float, max_iterations: int = MAX_ITERATIONS, **options: bool
) -> Classifier:
    """Fit a linear SVM on standardized features, minimizing ``cost * sum(hinge loss) + ||w||^2 / 2``."""
    penalty = 1 / (cost * max(rows.count(), 1))
    estimator = LinearSVC(
        regParam=penalty, maxIter=max_iterations, tol=_HINGE_TOLERANCE, **options
    )
    model = Classifier.fit(estimator, rows).model
    return Classifier(
        model, model is None or has_converged(model, model.summary().totalIterations)
    )


def fit_forest(rows: DataFrame, trees: int, depth: int = 8) -> Classifier:
    """Fit a random forest."""
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=MIN_LEAF_ROWS,
        seed=DEFAULT_SEED,
    )
    return Classifier.fit(forest, rows)


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters.

    Rows are subsampled per tree and features per node. ``balanced`` gives both classes equal total weight.

    ``stopping_share`` enables early stopping: that fraction of rows is held out for validation by hashing ``id``,
    and ``rounds`` becomes an upper bound. The model ends before the first tree that does not sufficiently reduce
    the validation loss. If there are too few rows to split, a single tree is trained.
    """

    rounds: int
    depth: int
    rate: float
    feature_share: float = 1.0
    row_share: float = 1.0
    balanced: bool = False
    stopping_share: float = 0.0
    min_leaf_rows: int = MIN_LEAF_ROWS
    histogram_mb: int = 256

    @property
    def stopping_gain(self) -> float:
        """The minimum relative reduction in validation loss required of each tree."""
        return _MIN_GAIN * self.rate

    def estimator(self) -> GBTClassifier:
        """Build a ``GBTClassifier`` from this configuration."""
        return GBTClassifier(
            maxIter=self.rounds,
            maxDepth=self.depth,
            stepSize=self.rate,
            featureSubsetStrategy=str(float(self.feature_share)),
            subsamplingRate=self.row_share,
            minInstancesPerNode=self.min_leaf_rows,
            maxMemoryInMB=self.histogram_mb,
            seed=DEFAULT_SEED,
        )

    def fit(self, rows: DataFrame) -> Classifier:
        """Fit gradient-boosted trees with log loss. The resulting margin is half the log-odds."""
        estimator = self.estimator()
        if self.balanced:
            n_positive, n_negative = rows.selectExpr(
                "count_if(actual)", "count_if(NOT actual)"
            ).first()
            rows = rows.withColumn(
                "weight",
                (n_positive + n_negative)
                / 2
                / when(col("actual"), n_positive).otherwise(n_negative),
            )
            estimator.setWeightCol("weight")
        if self.stopping_share:
            split_fractions = {
                "held_back": self.stopping_share,
                "learned": 1 - self.stopping_share,
            }
            rows = rows.withColumn(
                "held_back", random_split("id", split_fractions) == "held_back"
            )
            if rows.selectExpr("any(held_back) AND NOT every(held_back)").first()[0]:
                estimator.setParams(
                    validationIndicatorCol="held_back", validationTol=self.stopping_gain
                )
            else:
                estimator.setMaxIter(1)
        return Classifier.fit(estimator, rows)
