"""Jobs for customer reviews of clothing products."""

from corpuslake.plans.reviews.articles import (
    clothing_keywords,
    clothing_sentiment_vs_rating,
)
from corpuslake.plans.reviews.ingest import review_csv_ingest
from corpuslake.plans.reviews.vocabulary import (
    approx_top_bigrams,
    approx_vocabulary_size,
    frequency_histograms,
    review_bag_of_words,
    review_collocations,
    review_stem_counts,
    review_vocabulary_refresh,
    review_word_classes,
)

__all__ = [
    "approx_top_bigrams",
    "approx_vocabulary_size",
    "clothing_keywords",
    "clothing_sentiment_vs_rating",
    "frequency_histograms",
    "review_bag_of_words",
    "review_collocations",
    "review_csv_ingest",
    "review_stem_counts",
    "review_vocabulary_refresh",
    "review_word_classes",
]
