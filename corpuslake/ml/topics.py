"""Topic modeling with Spark's latent Dirichlet allocation (Hoffman et al., 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    lit,
    posexplode,
    struct,
    unwrap_udt,
)

from corpuslake.functions.arrays import to_lists
from corpuslake.functions.values import constant
from corpuslake.ml.classifiers import repartition_for_training
from corpuslake.ml.vectorizers import check_model_size, build_term_counter
from corpuslake.operators.sampling import DEFAULT_SEED
from corpuslake.runtime import materialize
from corpuslake.sources.store import Store

PASSES = 20
# Pseudocount of each term in each topic. With Spark's much smaller default, topics get stuck in the first passes.
_TERM_PRIOR = 0.5
# Spark holds the topic matrix, its expected logarithm, and the per-pass and per-task sufficient statistics.
_TOPIC_MATRIX_COPIES = 4
# Approximate number of iterations per pass for a document's topic distribution to converge.
_STEPS_PER_DOCUMENT = 30


@dataclass(frozen=True)
class TopicModel:
    """A count vectorizer and an LDA model. With an empty vocabulary, both are absent and no document gets topics."""

    model: PipelineModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        key: str,
        vocabulary: DataFrame,
        k: int,
        passes: int = PASSES,
        starts: int = 1,
    ) -> TopicModel:
        """Fit ``k`` topics to all documents' ``terms`` arrays, using a materialized vocabulary with ``doc_count``.

        A run can merge two distinct topics, so the highest-likelihood model of ``starts`` random initializations
        is kept. Raises if the topic matrix is too large to broadcast to the executors in each pass.
        """
        n_terms, n_nonzero = vocabulary.selectExpr("count(*)", "sum(doc_count)").first()
        check_model_size(
            documents.sparkSession,
            _TOPIC_MATRIX_COPIES * k * n_terms,
            f"{k} topics of {n_terms} terms",
        )
        if not n_terms:
            return cls(PipelineModel([]))
        vectorizer = build_term_counter(
            vocabulary.select("term").toArrow().sort_by("term")["term"].to_pylist()
        )
        counts = materialize(vectorizer.transform(documents).select(key, "counts"))
        train_df = repartition_for_training(
            counts, key, math.ceil(n_nonzero / counts.count()), _STEPS_PER_DOCUMENT * k
        )
        make_estimator = partial(
            LDA,
            featuresCol="counts",
            topicDistributionCol="shares",
            k=k,
            maxIter=passes,
            subsamplingRate=1.0,
            learningOffset=1.0,
            topicConcentration=_TERM_PRIOR,
        )
        models = [
            make_estimator(seed=DEFAULT_SEED + run).fit(train_df)
            for run in range(starts)
        ]
        best = (
            max(models, key=lambda model: model.logLikelihood(train_df))
            if starts > 1
            else models[0]
        )
        return cls(PipelineModel([vectorizer, best]))

    def _probabilities(self) -> tuple[list[str], np.ndarray]:
        """Return the terms in code point order and a matrix of their probabilities, with one column per topic."""
        if not self.model.stages:
            return [], np.zeros((0, 0))
        vectorizer, lda_model = self.model.stages
        weights = lda_model.topicsMatrix().toArray()
        return vectorizer.vocabulary, weights / weights.sum(axis=0)

    def word_probabilities(self, spark: SparkSession) -> DataFrame:
        """Return the ``probability`` of each ``term`` in each ``topic``. Topics are numbered from 1."""
        terms, probabilities = self._probabilities()
        df = spark.createDataFrame(
            pa.table(
                {"term": pa.array(terms, pa.string()), "all": to_lists(probabilities)}
            )
        )
        return df.select("term", posexplode("all")).selectExpr(
            "pos + 1 AS topic", "term", "col AS probability"
        )

    def mixes(self, documents: DataFrame, n_top: int = 10) -> DataFrame:
        """Replace ``terms`` with the in-vocabulary token count ``n_words`` and the topic distribution ``shares``.

        Documents with no in-vocabulary terms are dropped. ``topic`` is the dominant topic and ``top_words`` are its
        most probable terms. Ties go to the first topic or term.
        """
        terms, probabilities = self._probabilities()
        top_terms = [
            [terms[i] for i in np.argsort(-topic, kind="stable")[:n_top]]
            for topic in probabilities.T
        ]
        scored = self.model.transform(
            documents.select(
                struct(*documents.drop("terms").columns).alias("row"), "terms"
            )
        )
        counts = distribution = constant([], "array<double>")
        if terms:
            counts = unwrap_udt("counts")["values"]
            distribution = vector_to_array("shares")
        n_words = aggregate(counts, lit(0.0), lambda total, n: total + n).cast("bigint")
        scored = materialize(
            scored.select(
                "row.*", n_words.alias("n_words"), distribution.alias("shares")
            )
        )
        labeled = scored.filter("n_words > 0").withColumn(
            "topic", expr("int(array_position(shares, array_max(shares)))")
        )
        return labeled.withColumn(
            "top_words",
            get(constant(top_terms, "array<array<string>>"), col("topic") - 1),
        )

    def save(self, store: Store, name: str = "model") -> None:
        """Save the model in Spark ML's native format."""
        with store.new_version(name) as path:
            self.model.save(path)

    @classmethod
    def load(cls, store: Store, name: str = "model") -> TopicModel:
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(store.path(name)))
