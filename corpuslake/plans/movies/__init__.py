"""Jobs for movie reviews."""

from corpuslake.plans.movies.vectors import (
    movie_hashed_vectors,
    movie_l1_matrix,
    movie_lsa_topics,
    movie_ngram_vocabulary,
    movie_sample_split,
)

__all__ = [
    "movie_hashed_vectors",
    "movie_l1_matrix",
    "movie_lsa_topics",
    "movie_ngram_vocabulary",
    "movie_sample_split",
]
