"""SMS feature engineering, applied identically to the training and scoring sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from corpuslake.functions.text_features import (
    BASIC_COUNTS,
    TEXT_FEATURES,
    count_features,
    ratio_features,
)
from corpuslake.functions.tokens import words
from corpuslake.ml.word_vectors import learn_word_vectors, mean_vectors
from corpuslake.operators.distributions import kernel_density
from corpuslake.operators.scaling import Scaling, log_standardized
from corpuslake.operators.sentiment import document_sentiment
from corpuslake.plans.messages.inputs import (
    KEY,
    deduplicated_messages,
    labeled_messages,
    union_scoring_messages,
)
from corpuslake.plans.word_lists import lexicons
from corpuslake.runtime import materialize
from corpuslake.sources.store import Store


def with_text_features(messages: DataFrame) -> DataFrame:
    """Add the 18 count and ratio features derived from ``message``."""
    return messages.withColumns(count_features("message")).withColumns(ratio_features())


def feature_array(feature_cols: Sequence[str] = TEXT_FEATURES) -> Column:
    """Assemble the given columns into a dense ``features`` array, replacing nulls with 0."""
    return expr(
        f"array({', '.join(f'coalesce(double({name}), 0D)' for name in feature_cols)}) AS features"
    )


def labeled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the labeled messages as model input: ``id``, ``actual`` and text ``features``."""
    featurized = with_text_features(labeled_messages(spark, data_dir))
    return materialize(
        featurized.select(col(KEY).alias("id"), "actual", feature_array())
    )


def with_all_features(
    messages: DataFrame, data_dir: str, dimensions: int, store: Store
) -> tuple[DataFrame, list[str]]:
    """Add text, sentiment and word-vector features, and return the DataFrame and the feature names.

    Requires a unique ``id``. The vectors are trained on these messages, without labels, and written as ``word_vectors``.
    """
    featurized = materialize(
        with_text_features(messages).withColumn("words", words("message"))
    )
    vectors = store.write(
        "word_vectors", learn_word_vectors(featurized, "id", dimensions)
    )
    sentiment = document_sentiment(
        featurized, lexicons(messages.sparkSession, data_dir), ["id"], "message"
    )
    vector_cols = {
        f"vector_{dim + 1}": expr(f"vector[{dim}]") for dim in range(dimensions)
    }
    all_features = (
        mean_vectors(featurized, vectors, "id", dimensions)
        .join(sentiment, "id")
        .withColumns(vector_cols)
    )
    return materialize(all_features.drop("vector", "n_known")), [
        *TEXT_FEATURES,
        "valence",
        "polarity",
        *vector_cols,
    ]


def _load_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_scoring_messages(deduplicated_messages(spark, data_dir), data_dir)


def sms_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute character and word counts and ratios for both datasets; scoring messages get target ``test``."""
    featurized = with_text_features(_load_all_messages(spark, data_dir))
    return featurized.selectExpr(
        "origin", KEY, "if(origin = 'score', 'test', target) AS target", *TEXT_FEATURES
    )


def sms_sentiment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each message's total valence and its polarity (positive minus negative word count)."""
    return document_sentiment(
        _load_all_messages(spark, data_dir),
        lexicons(spark, data_dir),
        ["origin", KEY],
        "message",
    )


def _basic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        with_text_features(_load_all_messages(spark, data_dir)).select(
            "origin", KEY, *BASIC_COUNTS
        )
    )


def sms_normalized_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Log-transform and standardize the basic counts, returning one row per message and feature.

    Writes ``density_curves`` of the normalized values.
    """
    store = Store.for_job(spark, out_dir, "sms_normalized_features")
    scaled = log_standardized(
        _basic_counts(spark, data_dir).withColumn("raw", struct(*BASIC_COUNTS)),
        BASIC_COUNTS,
    )
    stack_args = ", ".join(f"'{name}', raw.{name}, {name}" for name in BASIC_COUNTS)
    unpivoted = scaled.selectExpr(
        "origin",
        KEY,
        f"stack({len(BASIC_COUNTS)}, {stack_args}) AS (feature, raw, normalized)",
    )
    store.write("density_curves", kernel_density(unpivoted, "normalized", "feature"))
    return unpivoted


def sms_center_scale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert both datasets' basic counts to z-scores using the training set's means and standard deviations.

    Writes the fitted ``scaling``.
    """
    counts = _basic_counts(spark, data_dir)
    scaling = Scaling.fit(counts.filter("origin = 'train'"), BASIC_COUNTS)
    scaling.save(Store.for_job(spark, out_dir, "sms_center_scale"))
    return scaling.apply(counts).withColumnsRenamed(
        {name: "z" + name.removeprefix("n") for name in BASIC_COUNTS}
    )
