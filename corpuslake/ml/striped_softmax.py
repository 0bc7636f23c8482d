"""Multinomial logistic regression that keeps its weights on the executors during training.

Spark's solver collects the full gradient on the driver in every iteration. Here the features are sharded round-robin
into stripes, which send weights to the data partitions and receive gradients back. The driver computes each step
using only the dot products of the stripes' vectors, as in vector-free L-BFGS (Chen et al., 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import callJavaFunc
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, unwrap_udt, xxhash64

from corpuslake.functions.arrays import SparseRows, to_numpy
from corpuslake.ml.row_blocks import row_blocks
from corpuslake.runtime import shared_folder

# These three values match Spark's solver.
_STEPS_RECALLED = 10
_LOSSES_RECALLED = 20
_SUFFICIENT_DECREASE = 1e-4
_ITERATIONS_PER_CHECKPOINT = 15


@dataclass(frozen=True)
class _Block:
    """A block of training rows. The column indices in ``entries`` are positions in the block's ``features``.

    ``shares`` holds the sample weights, normalized to sum to 1 across all blocks.
    """

    features: np.ndarray
    entries: SparseRows
    labels: np.ndarray
    shares: np.ndarray

    def loss_and_gradient(
        self, coefficients: np.ndarray, intercepts: np.ndarray
    ) -> tuple:
        """Return this block's contribution to the mean loss, the feature gradient and the intercept gradient."""
        margins = self.entries.times(coefficients[self.features]) + intercepts
        margins -= margins.max(axis=1, keepdims=True)
        exp_margins = np.exp(margins)
        label_indices = (np.arange(len(margins)), self.labels)
        normalizers = exp_margins.sum(axis=1)
        errors = exp_margins * (self.shares / normalizers)[:, None]
        errors[label_indices] -= self.shares
        gradient = self.entries.transposed(len(self.features)).times(errors)
        return (
            self.shares @ (np.log(normalizers) - margins[label_indices]),
            gradient,
            errors.sum(axis=0),
        )


@dataclass(frozen=True)
class _Stripe:
    """Optimizer state for one shard of standardized ``features``. The last feature overall is the intercept.

    ``wanted`` maps each data partition to the positions of the features it uses. ``recalled`` is the L-BFGS
    history: the most recent steps, each followed by its gradient difference, and finally the current gradient.
    """

    features: np.ndarray
    wanted: dict[int, np.ndarray]
    means: np.ndarray
    scales: np.ndarray
    penalties: np.ndarray
    weights: np.ndarray
    recalled: tuple[np.ndarray, ...] = ()
    loss: float = 0.0

    def moved(self, step_coeffs: np.ndarray) -> np.ndarray:
        return sum(
            (factor * vector for factor, vector in zip(step_coeffs, self.recalled)),
            self.weights,
        )

    def unscaled(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the coefficients on the original feature scale and the intercept offset due to centering."""
        coefficients = weights * self.scales
        return coefficients, -(self.means * coefficients).sum(axis=0)

    def after(self, step_coeffs: np.ndarray, partials: list[tuple]) -> _Stripe:
        weights = self.moved(step_coeffs)
        gradient = np.zeros_like(self.weights)
        errors = 0.0
        loss = 0.0
        for partition_id, partial_loss, partial_gradient, partial_errors in sorted(
            partials
        ):
            gradient[self.wanted[partition_id]] += partial_gradient
            errors = errors + partial_errors
            loss = loss + partial_loss
        gradient = (
            gradient - self.means * errors
        ) * self.scales + self.penalties * weights
        history = (
            (*self.recalled[:-1], weights - self.weights, gradient - self.recalled[-1])
            if self.recalled
            else ()
        )
        loss += (self.penalties * weights**2).sum() / 2
        return replace(
            self,
            weights=weights,
            recalled=(*history[-2 * _STEPS_RECALLED :], gradient),
            loss=loss,
        )

    def loss_and_products(self) -> tuple[float, np.ndarray]:
        vectors = np.array([vector.ravel() for vector in self.recalled])
        return self.loss, vectors @ vectors.T


def _init_stripes(
    blocks: RDD,
    n_features: int,
    log_priors: np.ndarray,
    penalty: float,
    bias_correction: float,
) -> RDD:
    n_stripes = blocks.getNumPartitions()

    def compute_moments(
        partition_id: int, partition: Iterator[tuple[int, _Block]]
    ) -> Iterator[tuple]:
        moments = np.zeros((n_features + 1, 2))
        for _, block in partition:
            entries = block.entries
            for power in (1, 2):
                weighted_values = (
                    block.shares[entries.row] * entries.value.astype(float) ** power
                )
                moments[block.features, power - 1] += np.bincount(
                    entries.column, weighted_values
                )
        active_features = np.append(np.flatnonzero(moments[:, 1]), n_features).astype(
            np.int32
        )
        for stripe_id in range(n_stripes):
            features = active_features[active_features % n_stripes == stripe_id]
            yield stripe_id, (partition_id, features // n_stripes, moments[features])

    def build_stripe(
        stripe_id: int, partials: Iterator[tuple]
    ) -> Iterator[tuple[int, _Stripe]]:
        features = np.arange(stripe_id, n_features + 1, n_stripes, np.int32)
        positions_by_partition = {}
        moments = np.zeros((len(features), 2))
        is_intercept = (features == n_features)[:, None]
        for _, (partition_id, positions, partial_moments) in sorted(partials):
            positions_by_partition[partition_id] = positions
            moments[positions] += partial_moments
        means, mean_sq = np.hsplit(moments, 2)
        # Rounding error in a constant feature must not be mistaken for real variance.
        variances = np.where(
            mean_sq - means**2 > 1e-10 * mean_sq,
            bias_correction * (mean_sq - means**2),
            np.inf,
        )
        scales = np.where(is_intercept, 1, variances**-0.5)
        weights = is_intercept * (log_priors - log_priors.mean())
        yield stripe_id, _Stripe(
            features,
            positions_by_partition,
            means,
            scales,
            penalty * ~is_intercept,
            weights,
        )

    return (
        blocks.mapPartitionsWithIndex(compute_moments)
        .partitionBy(n_stripes, int)
        .mapPartitionsWithIndex(build_stripe, True)
    )


def _apply_step(
    stripes: RDD, blocks: RDD, step_coeffs: np.ndarray, shape: tuple[int, int]
) -> RDD:
    """Update the stripes' weights by one step and evaluate the loss and gradient at the new weights.

    ``step_coeffs`` expresses the step as a linear combination of the history vectors.
    """
    n_stripes = blocks.getNumPartitions()

    def scatter_weights(keyed_stripe: tuple[int, _Stripe]) -> Iterator[tuple]:
        stripe_id, stripe = keyed_stripe
        coefficients, offset = stripe.unscaled(stripe.moved(step_coeffs))
        for partition_id, positions in stripe.wanted.items():
            yield partition_id, (
                stripe_id,
                stripe.features[positions],
                coefficients[positions],
                offset,
            )

    def compute_gradients(partition_id: int, items: Iterator[tuple]) -> Iterator[tuple]:
        coefficients = np.zeros(shape)
        gradient = np.zeros(shape)
        offsets = np.zeros((n_stripes, shape[1]))
        features_by_stripe, loss = {}, 0.0
        for _, item in items:
            if isinstance(item, _Block):
                block_loss, block_gradient, errors = item.loss_and_gradient(
                    coefficients, coefficients[-1] + offsets.sum(axis=0)
                )
                gradient[item.features] += block_gradient
                gradient[-1] += errors
                loss += block_loss
            else:
                stripe_id, features, stripe_coeffs, offset = item
                (
                    features_by_stripe[stripe_id],
                    coefficients[features],
                    offsets[stripe_id],
                ) = (features, stripe_coeffs, offset)
        for stripe_id, features in features_by_stripe.items():
            yield stripe_id, (
                partition_id,
                loss / n_stripes,
                gradient[features],
                gradient[-1],
            )

    def update_stripe(items: Iterator[tuple]) -> Iterator[tuple[int, _Stripe]]:
        (stripe_id, stripe), *partials = items
        yield stripe_id, stripe.after(step_coeffs, [result for _, result in partials])

    # A union of co-partitioned RDDs concatenates matching partitions, left side first, without a shuffle.
    partials = (
        stripes.flatMap(scatter_weights)
        .partitionBy(n_stripes, int)
        .union(blocks)
        .mapPartitionsWithIndex(compute_gradients)
    )
    return stripes.union(partials.partitionBy(n_stripes, int)).mapPartitions(
        update_stripe, True
    )


def _lbfgs_direction(gram: np.ndarray) -> np.ndarray:
    """Compute the L-BFGS direction as coefficients of the history vectors, given their Gram matrix."""
    direction, alphas = -np.eye(len(gram))[-1], {}
    steps = [step for step in range(0, len(gram) - 1, 2) if gram[step, step + 1] > 0]
    if not steps:
        return direction / np.sqrt(gram[-1, -1])
    for step in reversed(steps):
        alphas[step] = gram[step] @ direction / gram[step, step + 1]
        direction[step + 1] -= alphas[step]
    direction *= gram[steps[-1], steps[-1] + 1] / gram[steps[-1] + 1, steps[-1] + 1]
    for step in steps:
        direction[step] += (
            alphas[step] - gram[step + 1] @ direction / gram[step, step + 1]
        )
    return direction


def _minimize(
    stripes: RDD, blocks: RDD, shape: tuple[int, int], estimator: LogisticRegression
) -> tuple[np.ndarray, int]:
    """Run L-BFGS and return the coefficients, with the intercepts as the last row, and the iteration count."""
    step_coeffs = np.zeros(0)
    slope = 0.0
    losses = []
    candidate = stripes
    try:
        while len(losses) <= estimator.getMaxIter():
            candidate = _apply_step(stripes, blocks, step_coeffs, shape).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            if len(losses) % _ITERATIONS_PER_CHECKPOINT == 0:
                candidate.checkpoint()
            loss, gram = map(
                sum, zip(*candidate.values().map(_Stripe.loss_and_products).collect())
            )
            if losses and loss > losses[-1] + _SUFFICIENT_DECREASE * slope:
                candidate.unpersist()
                step_coeffs, slope = step_coeffs / 2, slope / 2
                continue
            stripes.unpersist()
            stripes, losses = candidate, [*losses, loss]
            stalled = (
                len(losses) > _LOSSES_RECALLED
                and losses[-_LOSSES_RECALLED] - loss <= estimator.getTol()
            )
            if stalled or np.sqrt(gram[-1, -1]) <= estimator.getTol():
                break
            step_coeffs = _lbfgs_direction(gram)
            slope = gram[-1] @ step_coeffs
        shards = (
            stripes.values()
            .map(lambda stripe: (stripe.features, *stripe.unscaled(stripe.weights)))
            .collect()
        )
    finally:
        stripes.unpersist()
        candidate.unpersist()
    coefficients = np.zeros(shape)
    for features, stripe_coeffs, offset in shards:
        coefficients[features] += stripe_coeffs
        coefficients[-1] += offset
    return coefficients, len(losses) - 1


def _to_spark_model(
    spark: SparkSession, estimator: LogisticRegression, coefficients: np.ndarray
) -> LogisticRegressionModel:
    n_classes = coefficients.shape[1]
    intercepts = DenseVector(coefficients[-1])
    matrix = DenseMatrix(
        n_classes, len(coefficients) - 1, coefficients[:-1].T.ravel(), isTransposed=True
    )
    # The model's constructor exists only in the JVM.
    java_class = getattr(
        spark._jvm, "org.apache.spark.ml.classification.LogisticRegressionModel"
    )
    java_model = callJavaFunc(
        spark.sparkContext,
        java_class,
        estimator.uid,
        matrix,
        intercepts,
        n_classes,
        True,
    )
    model = LogisticRegressionModel(java_model)
    for parameter in filter(estimator.isSet, estimator.params):
        model.set(model.getParam(parameter.name), estimator.getOrDefault(parameter))
    return model


def fit_in_stripes(
    estimator: LogisticRegression, df: DataFrame, n_features: int
) -> tuple[LogisticRegressionModel, int]:
    """Fit the equivalent of a weighted, L2-regularized multinomial ``estimator``.

    ``df`` must be materialized, with a ``label`` and sparse term-count ``features`` of size ``n_features``.
    Returns the model and the iteration count.
    """
    spark = df.sparkSession
    weight = col(estimator.getWeightCol()).cast("double")
    shared_folder(spark)
    vector = struct(
        *(unwrap_udt("features")[field].alias(field) for field in ("indices", "values"))
    )
    df = df.select(vector, col("label").cast("int"), weight).toDF(
        "features", "label", "weight"
    )
    labels, weight_sums, square_sums = zip(
        *df.groupBy("label")
        .agg(F.sum("weight"), expr("sum(weight * weight)"))
        .collect()
    )
    log_priors = np.log1p(np.bincount(labels, weight_sums, 2))
    total = sum(weight_sums)

    def build_block(batch: pa.RecordBatch) -> _Block:
        matrix = SparseRows.from_arrow(batch["features"])
        features, column = np.unique(matrix.column, return_inverse=True)
        entries = SparseRows(
            matrix.size,
            *np.array([matrix.row, column], np.int32),
            matrix.value.astype(np.float32),
        )
        return _Block(
            features,
            entries,
            to_numpy(batch["label"]),
            to_numpy(batch["weight"]) / total,
        )

    packed = row_blocks(
        df.withColumn("draw", xxhash64(*df.columns)), "draw", build_block
    )
    keyed_blocks = packed.mapPartitionsWithIndex(
        lambda index, partition: ((index, block) for block in partition)
    )
    blocks = keyed_blocks.partitionBy(packed.getNumPartitions(), int).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        # Spark standardizes features using the unbiased weighted variance.
        stripes = _init_stripes(
            blocks,
            n_features,
            log_priors,
            estimator.getRegParam(),
            total / (total - sum(square_sums) / total or 1),
        )
        coefficients, iterations = _minimize(
            stripes, blocks, (n_features + 1, len(log_priors)), estimator
        )
    finally:
        blocks.unpersist()
    return _to_spark_model(spark, estimator, coefficients), iterations
