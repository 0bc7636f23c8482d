"""Corpus analytics on Spark: word statistics, sentiment, text models and model explainability."""

__version__ = "0.1.0"
