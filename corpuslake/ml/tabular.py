"""Encode numeric and categorical columns as feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame

from corpuslake.operators.distributions import numeric_columns


def fit_encoder(df: DataFrame, predictors: Sequence[str]) -> PipelineModel:
    """Fit a pipeline that assembles ``features`` from unscaled numeric columns and one-hot encoded string columns.

    No rows or levels are dropped. Numeric nulls are imputed with the mean, string nulls form their own
    level, and levels not seen during fitting are encoded as all zeros.
    """
    numeric_cols = numeric_columns(df.select(*predictors))
    n_rows, *means = df.selectExpr(
        "count(*)", *(f"coalesce(avg(`{name}`), 0D)" for name in numeric_cols)
    ).first()
    string_cols = [name for name in predictors if n_rows and name not in numeric_cols]
    imputed = {
        f"_number{i}": f"coalesce(double(`{name}`), {means[i]!r}D)"
        for i, name in enumerate(numeric_cols)
    }
    # Add a prefix because Spark ML names one-hot features after their levels and rejects empty names.
    levels = {
        f"_level{i}": f"coalesce('=' || `{name}`, 'null')"
        for i, name in enumerate(string_cols)
    }
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in levels] for suffix in ("code", "indicators")
    )

    select_list = ", ".join(
        ["*", *(f"{expr} AS {name}" for name, expr in (imputed | levels).items())]
    )
    stages = [SQLTransformer(statement=f"SELECT {select_list} FROM __THIS__")]
    if levels:
        stages.append(
            StringIndexer(
                inputCols=list(levels), outputCols=index_cols, handleInvalid="keep"
            )
        )
        stages.append(OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols))
    return Pipeline(
        stages=[
            *stages,
            VectorAssembler(inputCols=[*imputed, *one_hot_cols], outputCol="features"),
        ]
    ).fit(df)
