"""Tests that the part-of-speech tagger learns every repeated feature or reports failure. Sentences are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer

from corpuslake.ml import word_classes
from corpuslake.ml.word_classes import WORD_CLASSES, Tagger
from corpuslake.runtime import materialize
from tests.support import collect_sorted


def make_duplicated_sentences(spark, count: int):
    """Generate `count` ten-word sentences with disjoint vocabularies, each appearing twice."""
    token_expr = "struct(concat('w', id DIV 2, 'x', at) AS word, if(at % 2 = 0, 'noun', 'verb') AS word_class)"
    return spark.range(2 * count).selectExpr(
        f"transform(sequence(0, 9), at -> {token_expr}) AS tokens"
    )


def test_large_vocabulary_retains_all_repeated_features(spark):
    # One iteration is enough because the vocabulary is built before the solver runs.
    vectorizer, classifier = Tagger.fit(
        make_duplicated_sentences(spark, 4500), max_iterations=1
    ).model.stages
    assert classifier.numFeatures > CountVectorizer().getVocabSize()
    word_features_df = spark.range(45_000).selectExpr(
        "collect_list(concat('2:w', id DIV 10, 'x', id % 10)) AS clues"
    )
    assert (
        vectorizer.transform(word_features_df).first().features.numNonzeros() == 45_000
    )


def test_fit_raises_when_tagger_exceeds_memory_limit(spark, nothing_fits):
    with pytest.raises(ValueError, match="a tagger of"):
        Tagger.fit(make_duplicated_sentences(spark, 2))


def test_saved_tagger_reports_convergence(spark, store):
    for max_iterations in (2, 1000):
        Tagger.fit(make_duplicated_sentences(spark, 5), max_iterations).save(store)
        assert Tagger.load(store).converged == (max_iterations > 2)


def test_distributed_solver_matches_mllib_weights(spark, store, monkeypatch):
    rng = np.random.default_rng(0)
    words = rng.zipf(1.4, (300, 4)) % 60
    labels = np.where(rng.random(words.shape) < 0.9, words, words + 1) % len(
        WORD_CLASSES
    )
    rows = [
        ([(f"w{word}", WORD_CLASSES[label]) for word, label in zip(*sentence)],)
        for sentence in zip(words, labels)
    ]
    sentences = materialize(
        spark.createDataFrame(
            rows, "tokens array<struct<word: string, word_class: string>>"
        )
    )
    expected = Tagger.fit(sentences)
    monkeypatch.setattr(word_classes, "_MOST_CLUES_THROUGH_DRIVER", 0, raising=False)
    monkeypatch.setattr(LogisticRegression, "fit", None)
    monkeypatch.setattr("corpuslake.ml.row_blocks.parallelism", lambda _: 2)
    Tagger.fit(sentences).save(store)
    actual = Tagger.load(store)

    def get_weights(tagger: Tagger) -> np.ndarray:
        vectorizer, classifier = tagger.model.stages
        coefficients = classifier.coefficientMatrix.toArray().T[
            np.argsort(vectorizer.vocabulary)
        ]
        return np.vstack([coefficients, classifier.interceptVector.toArray()])

    assert actual.converged and get_weights(actual) == pytest.approx(
        get_weights(expected), abs=0.01
    )
    texts = spark.range(70).selectExpr(
        "id", "concat('w', id, ' w', id % 7, ' unseen') AS text"
    )
    assert collect_sorted(actual.tag(texts, "id", "text")) == collect_sorted(
        expected.tag(texts, "id", "text")
    )
