"""Part-of-speech tagging with multinomial logistic regression trained on annotated sentences.

A token's features are the word itself, its suffixes and its neighbors. Features that occur only once are dropped,
so the model learns to rely on suffixes and neighbors for rare words, and tags unseen words the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, explode, lit, lower, posexplode

from corpuslake.functions.tokens import WORD_PATTERN, extract_matches
from corpuslake.ml.classifiers import (
    MAX_ITERATIONS,
    has_converged,
    load_fitted,
    save_fitted,
    repartition_for_training,
)
from corpuslake.ml.striped_softmax import fit_in_stripes
from corpuslake.ml.vectorizers import check_model_size
from corpuslake.runtime import materialize
from corpuslake.sources.store import Store

WORD_CLASSES = ("noun", "verb", "adjective", "adverb", "other")

_SUFFIX_LENGTHS = (1, 2, 3, 4)
_REG_PARAM = 0.01
_MIN_FEATURE_COUNT = 2
# Each feature needs memory for its string, plus a weight, a gradient and an in-flight copy per class.
_VALUES_PER_FEATURE = 8 + 3 * len(WORD_CLASSES)
# Spark's solver sends the full gradient to the driver in each iteration, which is 2 MB at this many features.
_MOST_CLUES_THROUGH_DRIVER = 50_000


def _extract_token_features(sentences: DataFrame, *kept: str) -> DataFrame:
    """Extract the ``word`` and its features (``clues``) at index ``at`` of each lowercase ``tokens`` array."""

    def token_at(offset: int) -> str:
        return f"replace(coalesce(get(tokens, at + {offset}), '.'), '’', chr(39))"

    feature_exprs = [
        *(token_at(offset) for offset in range(-2, 3)),
        *(f"right(tokens[at], {length})" for length in _SUFFIX_LENGTHS),
        *(
            f"{token_at(first)} || ' ' || {token_at(second)}"
            for first, second in ((-1, 0), (-1, 1))
        ),
    ]
    prefixed_exprs = ", ".join(
        f"'{index}:' || {expr}" for index, expr in enumerate(feature_exprs)
    )
    return sentences.selectExpr(
        *kept, "tokens[at] AS word", f"array('always', {prefixed_exprs}) AS clues"
    )


@dataclass(frozen=True)
class Tagger:
    """A part-of-speech tagger. With fewer than two training examples, ``model`` is empty and all words are nouns."""

    model: PipelineModel
    converged: bool = True

    @classmethod
    def fit(cls, sentences: DataFrame, max_iterations: int = MAX_ITERATIONS) -> Tagger:
        """Fit on ``tokens``, arrays of ``word`` and ``word_class``. Tokens of unknown class serve only as context.

        Every feature that occurs more than once is used. Raises if the model would exceed the size limit.
        """
        tokens = sentences.selectExpr(
            "transform(tokens, token -> lower(coalesce(token.word, ''))) AS tokens",
            "tokens.word_class AS classes",
        )
        tokens = tokens.select(
            "tokens", posexplode("classes").alias("at", "word_class")
        )
        label = array_position(lit(list(WORD_CLASSES)), col("word_class")) - 1
        examples = _extract_token_features(
            tokens.withColumn("label", label).filter("label >= 0"), "label"
        )
        if examples.limit(2).count() < 2:
            return cls(PipelineModel([]))
        feature_counts = (
            examples.select(explode("clues").alias("clue")).groupBy("clue").count()
        )
        n_features = feature_counts.filter(col("count") >= _MIN_FEATURE_COUNT).count()
        check_model_size(
            sentences.sparkSession,
            _VALUES_PER_FEATURE * n_features,
            f"a tagger of {n_features} clues",
        )
        vectorizer = CountVectorizer(
            inputCol="clues",
            outputCol="features",
            minDF=_MIN_FEATURE_COUNT,
            vocabSize=n_features,
        )
        vectorizer_model = vectorizer.fit(examples)
        train_df = vectorizer_model.transform(
            examples.groupBy("clues", "label").count()
        )
        estimator = LogisticRegression(
            family="multinomial", regParam=_REG_PARAM, weightCol="count", tol=1e-4
        )
        estimator.setMaxIter(max_iterations)
        if n_features > _MOST_CLUES_THROUGH_DRIVER:
            classifier, iterations = fit_in_stripes(
                estimator, materialize(train_df.drop("clues")), n_features
            )
        else:
            classifier = estimator.fit(repartition_for_training(train_df, "clues", 64))
            iterations = classifier.summary.totalIterations
        return cls(
            PipelineModel([vectorizer_model, classifier]),
            has_converged(classifier, iterations),
        )

    def tag(self, documents: DataFrame, key: str, text: str) -> DataFrame:
        """Return ``key``, ``word_no``, ``word`` and ``word_class`` for each word occurrence, without a shuffle."""
        tokens = documents.select(
            key,
            extract_matches(lower(text), f"{WORD_PATTERN}|[.,;:!?]").alias("tokens"),
        )
        positions = "array_compact(transform(tokens, (token, at) -> if(contains('.,;:!?', token), NULL, at)))"
        exploded = tokens.selectExpr(
            key, "tokens", f"posexplode_outer({positions}) AS (pos, at)"
        ).filter("at IS NOT NULL")
        tagged = self.model.transform(
            _extract_token_features(exploded, key, "pos + 1 AS word_no")
        )
        class_index = col("prediction").cast("int") if self.model.stages else lit(0)
        return tagged.select(
            key,
            "word_no",
            "word",
            lit(list(WORD_CLASSES))[class_index].alias("word_class"),
        )

    def save(self, store: Store, name: str = "tagger") -> None:
        """Save the model in Spark ML's native format, along with its convergence flag."""
        save_fitted(store, name, self.model, self.converged)

    @classmethod
    def load(cls, store: Store, name: str = "tagger") -> Tagger:
        """Load a tagger written by :meth:`save`."""
        return cls(*load_fitted(store, name))
