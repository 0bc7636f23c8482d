"""Jobs that validate the output of external scoring tools."""

from corpuslake.plans.validation.scored_cases import (
    confusion_metrics,
    majority_vote,
    residual_quantiles,
    roc_auc,
    youden_cutoff,
)

__all__ = [
    "confusion_metrics",
    "majority_vote",
    "residual_quantiles",
    "roc_auc",
    "youden_cutoff",
]
