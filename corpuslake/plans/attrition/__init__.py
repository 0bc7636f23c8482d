"""Jobs that model and explain staff attrition."""

from corpuslake.plans.attrition.explanations import (
    attrition_breakdown,
    attrition_level_response,
    attrition_partial_dependence,
    attrition_permutation_importance,
    attrition_residuals,
)
from corpuslake.plans.attrition.models import attrition_model_comparison

__all__ = [
    "attrition_breakdown",
    "attrition_level_response",
    "attrition_model_comparison",
    "attrition_partial_dependence",
    "attrition_permutation_importance",
    "attrition_residuals",
]
