"""Spark ML pipelines that convert a ``terms`` array into a sparse ``features`` vector."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    VectorSlicer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, unwrap_udt

from corpuslake.operators.frequency import count_by
from corpuslake.operators.joins import BROADCAST_LIMIT_SETTING, broadcast_limit

# Model size limit, as a multiple of the broadcast limit for lookup tables.
_BROADCASTS_PER_MODEL = 16


def max_model_bytes(spark: SparkSession) -> int:
    """Return the maximum model size per process, in bytes."""
    return _BROADCASTS_PER_MODEL * broadcast_limit(spark)


def check_model_size(spark: SparkSession, n_values: int, description: str) -> None:
    """Fail fast if a model of ``n_values`` doubles is too large to hold in one process or send to executors."""
    max_bytes = max_model_bytes(spark)
    if 8 * n_values > max_bytes:
        raise ValueError(
            f"{description} would take {8 * n_values} bytes, and {max_bytes} are allowed: "
            f"raise the job's frequency floor, or {BROADCAST_LIMIT_SETTING} if the machines have the memory"
        )


def build_term_counter(terms: list[str]) -> CountVectorizerModel:
    """Build a vectorizer that adds a ``counts`` vector with one element per given term."""
    return CountVectorizerModel.from_vocabulary(
        terms, inputCol="terms", outputCol="counts"
    )


def build_tf_idf_vectorizer(vocabulary: DataFrame) -> PipelineModel:
    """Build a pipeline that L1-normalizes the counts of ``vocabulary`` terms and multiplies each by its ``idf``."""
    n_terms = vocabulary.count()
    check_model_size(
        vocabulary.sparkSession, 8 * n_terms, f"a vocabulary of {n_terms} terms"
    )
    # Spark rejects an empty vocabulary, so fall back to a placeholder term that never occurs.
    terms, weights = zip(
        *sorted(vocabulary.select("term", "idf").collect()) or [("", 0.0)]
    )
    normalizer = Normalizer(p=1.0, inputCol="counts", outputCol="shares")
    idf_scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol="shares", outputCol="features"
    )
    return PipelineModel([build_term_counter(list(terms)), normalizer, idf_scaler])


def fit_hashing_vectorizer(
    documents: DataFrame, n_buckets: int, min_doc_freq: int
) -> PipelineModel:
    """Fit a pipeline that counts terms in hash buckets, keeping those used by at least ``min_doc_freq`` documents.

    Spark's trees store rows densely, so buckets too rare to reach the minimum leaf size would only waste memory.
    """
    hashing_tf = HashingTF(numFeatures=n_buckets, inputCol="terms", outputCol="counts")
    buckets = hashing_tf.transform(documents).select(
        explode(unwrap_udt("counts")["indices"]).alias("bucket")
    )
    frequent_buckets = (
        count_by(buckets, "bucket")
        .filter(col("n") >= min_doc_freq)
        .toArrow()["bucket"]
        .to_pylist()
    )
    slicer = VectorSlicer(
        indices=sorted(frequent_buckets) or [0], inputCol="counts", outputCol="features"
    )
    return PipelineModel([hashing_tf, slicer])
