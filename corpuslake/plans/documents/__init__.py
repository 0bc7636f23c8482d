"""Jobs for a general corpus of raw documents and their embeddings."""

from corpuslake.plans.documents.corpus import clean_documents, word_cloud_counts
from corpuslake.plans.documents.vectors import approx_nearest_vectors

__all__ = [
    "approx_nearest_vectors",
    "clean_documents",
    "word_cloud_counts",
]
