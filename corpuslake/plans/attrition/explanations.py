"""Explainability jobs for the attrition models, evaluated on the validation set.

``model_dir`` is the output directory of ``attrition_model_comparison``. If it is omitted, a job uses the models
most recently saved in this session, training them first if there are none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from corpuslake.ml.explain import Explainer
from corpuslake.plans.attrition.models import (
    KEY,
    MODELS,
    AttritionModels,
    attrition_model_comparison,
    predictor_columns,
)
from corpuslake.plans.trained import trained_by
from corpuslake.sources.tables import read_table


def _build_explainer(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> Explainer:
    store = trained_by(
        spark, attrition_model_comparison, data_dir, "employees", model_dir
    )
    validation_df = store.read("validation_rows")
    return Explainer(
        AttritionModels.load(store).score,
        MODELS,
        validation_df,
        KEY,
        predictor_columns(validation_df),
    )


def attrition_residuals(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return the deciles of each model's absolute residuals."""
    return _build_explainer(spark, data_dir, model_dir).residual_quantiles()


def attrition_permutation_importance(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Measure the increase in each model's error when one predictor at a time is randomly permuted."""
    return _build_explainer(spark, data_dir, model_dir).permutation_importance()


def attrition_partial_dependence(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    predictors: Sequence[str] = ("age", "monthly_income"),
) -> DataFrame:
    """Compute each model's mean prediction with a numeric predictor fixed at every second percentile in turn."""
    employees = read_table(spark, data_dir, "employees")
    return _build_explainer(spark, data_dir, model_dir).partial_dependence(
        employees, predictors, range(0, 101, 2)
    )


def attrition_level_response(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    predictor: str = "environment_satisfaction",
) -> DataFrame:
    """Compute each model's mean prediction with a categorical predictor fixed at each of its levels in turn."""
    return _build_explainer(spark, data_dir, model_dir).level_response(
        read_table(spark, data_dir, "employees"), predictor
    )


def attrition_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    employee_id: int | None = None,
) -> DataFrame:
    """Decompose each model's prediction for one employee into additive predictor contributions.

    Defaults to the validation row with the lowest employee ID.
    """
    explainer = _build_explainer(spark, data_dir, model_dir)
    if employee_id is None:
        employee = explainer.rows.orderBy(KEY).first()
    else:
        employee = (
            read_table(spark, data_dir, "employees")
            .filter(col(KEY) == employee_id)
            .first()
        )
    steps = explainer.breakdown(employee and employee.asDict())
    return steps.select(
        "model",
        "step",
        lit(employee and employee[KEY]).cast("bigint").alias(KEY),
        *steps.columns[2:],
    )
