"""Multinomial naive Bayes over words, stored as a DataFrame to support vocabularies of any size."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr, lit, log

from corpuslake.functions.tokens import words
from corpuslake.operators.joins import lookup_join
from corpuslake.operators.tokenize import explode_words
from corpuslake.runtime import materialize
from corpuslake.sources.store import Store


@dataclass(frozen=True)
class WordNaiveBayes:
    """A binary naive Bayes text classifier.

    ``prior`` is the prior log odds of the positive class, or None if either class was empty.
    ``evidence`` holds each word's log-likelihood ratio.
    """

    prior: float | None
    evidence: DataFrame

    @classmethod
    def fit(cls, documents: DataFrame, text: str) -> WordNaiveBayes:
        """Fit on documents with a boolean ``actual`` label, applying add-one smoothing to per-class word counts."""
        documents = materialize(documents.select("actual", text))
        class_count_exprs = (
            expr("count_if(actual) AS yes"),
            expr("count_if(NOT actual) AS no"),
        )
        n_positive, n_negative = documents.agg(*class_count_exprs).collect()[0]
        counts = explode_words(documents, text).groupBy("word").agg(*class_count_exprs)
        token_ratio = counts.selectExpr("sum(no + 1) / sum(yes + 1)").scalar()
        evidence = counts.select(
            "word", log(expr("(yes + 1) / (no + 1)") * token_ratio).alias("evidence")
        )
        return cls(
            math.log(n_positive / n_negative) if n_positive and n_negative else None,
            evidence,
        )

    def log_odds(self, documents: DataFrame, key: str, text: str) -> DataFrame:
        """Return each document's ``log_odds`` of the positive class, ignoring out-of-vocabulary words."""
        tokens = documents.select(key, explode_outer(words(text)).alias("word"))
        score = lit(self.prior).cast("double") + expr("coalesce(sum(evidence), 0)")
        return (
            lookup_join(tokens, self.evidence, "word", "left")
            .groupBy(key)
            .agg(score.alias("log_odds"))
        )

    def save(self, store: Store, name: str = "word_bayes") -> None:
        """Save the evidence table and the prior."""
        store.write(f"{name}/evidence", self.evidence)
        store.write_json(f"{name}/prior", self.prior)

    @classmethod
    def load(cls, store: Store, name: str = "word_bayes") -> WordNaiveBayes:
        """Load a model written by :meth:`save`."""
        return cls(store.read_json(f"{name}/prior"), store.read(f"{name}/evidence"))
