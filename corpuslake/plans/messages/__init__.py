"""Jobs for SMS messages: a labeled training set and an unlabeled scoring set."""

from corpuslake.plans.messages.exploration import (
    sms_class_balance,
    sms_feature_correlation,
    sms_kmeans,
    sms_length_density,
    sms_nearest_neighbors,
    sms_prefix_dedup,
    sms_repeated_folds,
)
from corpuslake.plans.messages.features import (
    sms_center_scale,
    sms_normalized_features,
    sms_sentiment_features,
    sms_text_features,
)

__all__ = [
    "sms_center_scale",
    "sms_class_balance",
    "sms_feature_correlation",
    "sms_kmeans",
    "sms_length_density",
    "sms_nearest_neighbors",
    "sms_normalized_features",
    "sms_prefix_dedup",
    "sms_repeated_folds",
    "sms_sentiment_features",
    "sms_text_features",
]
