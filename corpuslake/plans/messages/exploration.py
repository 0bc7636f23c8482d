"""Exploratory analysis of the SMS training set: duplicates, class balance, lengths, neighbors and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, length, lit

from corpuslake.functions.text_features import BASIC_COUNTS, RATIOS
from corpuslake.ml.kmeans import fit_centers, nearest_center
from corpuslake.operators.distributions import correlation_matrix, kernel_density
from corpuslake.operators.frequency import count_by, rank_first_k, grand_total
from corpuslake.operators.joins import lookup_join
from corpuslake.operators.neighbors import nearest_neighbors
from corpuslake.operators.sampling import DEFAULT_SEED, stratified_folds
from corpuslake.operators.scaling import log_standardized
from corpuslake.plans.messages.features import with_text_features
from corpuslake.plans.messages.inputs import (
    KEY,
    deduplicated_messages,
    labeled_messages,
)
from corpuslake.runtime import materialize
from corpuslake.sources.store import Store
from corpuslake.sources.tables import read_table


def sms_prefix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first message for each prefix, with the number of duplicates dropped."""
    return deduplicated_messages(spark, data_dir).selectExpr(
        KEY, "target", "message", "n_seen - 1 AS n_dropped"
    )


def sms_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of unnormalized target values before (``raw``) and after (``kept``) deduplication."""

    def get_class_shares(stage: str, messages: DataFrame) -> DataFrame:
        counts = count_by(messages.filter("target IS NOT NULL"), "target")
        return counts.select(
            lit(stage).alias("stage"),
            "*",
            (col("n") / grand_total(counts)).alias("share"),
        )

    return get_class_shares("raw", read_table(spark, data_dir, "sms_train")).union(
        get_class_shares("kept", deduplicated_messages(spark, data_dir))
    )


def sms_length_density(
    spark: SparkSession, data_dir: str, *, below: int = 300
) -> DataFrame:
    """Estimate the per-class density of message lengths less than ``below``; densities under 1e-12 become 0."""
    labeled = read_table(spark, data_dir, "sms_train").filter("target IN ('yes', 'no')")
    lengths = labeled.select("target", length("message").alias("length")).filter(
        col("length") < below
    )
    curves = kernel_density(
        lengths, "length", "target", points=below, span=(0, below - 1)
    )
    return curves.selectExpr(
        "target", "int(x) AS n_chars", "if(density < 1e-12, 0D, density) AS density"
    )


def sms_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the basic count and ratio features within the ``yes`` class."""
    feature_cols = [*BASIC_COUNTS, *RATIOS]
    positives = with_text_features(
        deduplicated_messages(spark, data_dir).filter("target = 'yes'")
    )
    return correlation_matrix(positives.select(feature_cols))


def sms_repeated_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = 10,
    repeats: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each labeled message to a stratified holdout fold for each repeat.

    The message models use these same folds for cross-validation.
    """
    assignments = stratified_folds(
        labeled_messages(spark, data_dir), KEY, "actual", folds, repeats, seed
    )
    return assignments.selectExpr(
        KEY, "repeat_no", "if(actual, 'yes', 'no') AS target", "fold"
    )


def _standardized_points(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = materialize(
        with_text_features(deduplicated_messages(spark, data_dir)).select(
            KEY, *BASIC_COUNTS
        )
    )
    return log_standardized(counts, BASIC_COUNTS).select(
        col(KEY).alias("id"), array(*BASIC_COUNTS).alias("point")
    )


def sms_nearest_neighbors(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Find each deduplicated message's exact Euclidean and Manhattan nearest neighbors on standardized log counts."""
    return nearest_neighbors(
        _standardized_points(spark, data_dir), k, ("euclidean", "manhattan")
    ).withColumnRenamed("id", KEY)


def sms_kmeans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = 2,
    starts: int = 25,
) -> DataFrame:
    """Run k-means on standardized log counts and return each deduplicated message's cluster and centroid distance.

    Clusters are numbered in order of their lowest message ID. Writes ``clusters`` with their
    centers, sizes and within-cluster sums of squares.
    """
    store = Store.for_job(spark, out_dir, "sms_kmeans")
    points = _standardized_points(spark, data_dir)
    assignments = points.withColumn(
        "nearest", nearest_center(fit_centers(points, k, starts))
    )
    coords = [f"point[{dim}]" for dim in range(len(BASIC_COUNTS))]
    cluster_stats = assignments.groupBy("nearest").agg(
        expr("min(id) AS first_id"),
        expr(f"array({', '.join(f'avg({coord})' for coord in coords)}) AS center"),
        expr("count(*) AS size"),
        expr(
            f"count(*) * ({' + '.join(f'var_pop({coord})' for coord in coords)}) AS sum_of_squares"
        ),
    )
    clusters = materialize(
        rank_first_k(cluster_stats, k, "first_id").withColumnRenamed("place", "cluster")
    )
    store.write(
        "clusters", clusters.select("cluster", "center", "size", "sum_of_squares")
    )
    distance = "sqrt(aggregate(zip_with(point, center, (x, c) -> pow(x - c, 2)), 0D, (sum, x) -> sum + x))"
    return lookup_join(assignments, clusters, "nearest").selectExpr(
        f"id AS {KEY}", "cluster", f"{distance} AS distance"
    )
