"""Train and compare three employee attrition classifiers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from corpuslake.ml.classifiers import (
    BoostingConfig,
    Classifier,
    fit_forest,
    fit_logistic,
    repartition_for_training,
)
from corpuslake.ml.early_stopping import Patience
from corpuslake.ml.tabular import fit_encoder
from corpuslake.operators.evaluation import evaluate_scores
from corpuslake.operators.sampling import random_split
from corpuslake.plans.trained import remember
from corpuslake.runtime import cached, run_concurrently
from corpuslake.sources.store import Store
from corpuslake.sources.tables import read_with_parallelism

KEY = "employee_id"
MODELS = ("linear", "forest", "boost")
SPLIT_WEIGHTS = {"train": 0.7, "valid": 0.15, "test": 0.15}
MAX_TREES = 1000
EARLY_STOPPING = Patience(checks=10, min_gain=0.005)

# A random forest stores a count per row and tree, and each pass reads a row's values for dozens of trees.
_STEPS_PER_VALUE = 16


def labeled_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees known to have left (``label`` 1) or stayed (0), with their ``split`` and predictors."""
    labeled = read_with_parallelism(spark, data_dir, "employees").filter(
        "attrition IN ('Yes', 'No')"
    )
    derived_cols = {
        "label": expr("int(attrition = 'Yes')"),
        "split": random_split(KEY, SPLIT_WEIGHTS),
    }
    return labeled.withColumns(derived_cols).drop("attrition")


def predictor_columns(employees: DataFrame) -> list[str]:
    """Return the names of the :func:`labeled_employees` columns used as model features."""
    return employees.drop(KEY, "label", "split").columns


def _fit_boost(train: DataFrame, num_rounds: int) -> Classifier:
    return BoostingConfig(
        num_rounds, depth=3, rate=0.2, feature_share=0.8, row_share=0.8
    ).fit(train)


def _select_num_trees(fit: Callable[[int], Classifier], valid: DataFrame) -> int:
    return len(
        EARLY_STOPPING.curve(
            lambda size: EARLY_STOPPING.aucs_until_stop(
                fit(size).scores_by_size(valid), size
            ),
            MAX_TREES,
        )
    )


def _fit_forest_with_early_stopping(train: DataFrame, valid: DataFrame) -> Classifier:
    return fit_forest(train, _select_num_trees(partial(fit_forest, train), valid))


def _fit_boost_with_early_stopping(train: DataFrame, valid: DataFrame) -> Classifier:
    """Fit with early stopping and truncate the largest model, since refitting would yield the same initial trees."""
    models = []

    def fit(num_rounds: int) -> Classifier:
        models.append(_fit_boost(train, num_rounds))
        return models[-1]

    num_rounds = _select_num_trees(fit, valid)
    return models[-1].after_rounds(num_rounds)


@dataclass(frozen=True)
class AttritionModels:
    """Elastic-net logistic regression, random forest and boosted tree models that share one feature encoder."""

    encoder: PipelineModel
    by_name: dict[str, Classifier]

    @classmethod
    def fit(cls, employees: DataFrame) -> AttritionModels:
        """Fit on the ``train`` split, using the ``valid`` split only for early stopping."""
        predictors = predictor_columns(employees)
        train_valid = repartition_for_training(
            employees.filter("split != 'test'"), KEY, len(predictors), _STEPS_PER_VALUE
        )
        encoder = fit_encoder(train_valid.filter("split = 'train'"), predictors)
        with cached(
            encoder.transform(train_valid).selectExpr(
                "split", "label = 1 AS actual", "features"
            )
        ) as encoded:
            train, valid = (
                encoded.filter(col("split") == name) for name in ("train", "valid")
            )
            fit_tasks = {
                "linear": partial(fit_logistic, train, penalty=0.002, l1_share=0.5),
                "forest": partial(_fit_forest_with_early_stopping, train, valid),
                "boost": partial(_fit_boost_with_early_stopping, train, valid),
            }
            return cls(encoder, run_concurrently(employees.sparkSession, fit_tasks))

    def score(self, df: DataFrame) -> DataFrame:
        """Add each model's predicted attrition probability: ``p_linear``, ``p_forest``, ``p_boost``."""
        scored = self.encoder.transform(df).select(*df.columns, "features")
        for name, model in self.by_name.items():
            scored = model.with_probability(scored, f"p_{name}")
        return scored.drop("features")

    def save(self, store: Store) -> None:
        """Save the encoder and the three models under ``models``."""
        with store.new_version("models/encoder") as path:
            save_tasks = {
                name: partial(model.save, store, f"models/{name}")
                for name, model in self.by_name.items()
            }
            run_concurrently(
                store.spark, save_tasks | {"encoder": partial(self.encoder.save, path)}
            )

    @classmethod
    def load(cls, store: Store) -> AttritionModels:
        """Load models written by :meth:`save`."""
        by_name = {name: Classifier.load(store, f"models/{name}") for name in MODELS}
        return cls(PipelineModel.load(store.path("models/encoder")), by_name)


def attrition_model_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the three models on a 70/15/15 train/validation/test split and score every labeled employee.

    Writes ``predictions`` and ``validation_auc``, plus the ``models`` and ``validation_rows`` that the
    explainability jobs read.
    """
    store = Store.for_job(spark, out_dir, "attrition_model_comparison")
    employees = labeled_employees(spark, data_dir)
    models = AttritionModels.fit(employees)
    models.save(store)
    store.write("validation_rows", employees.filter("split = 'valid'"))
    predictions = store.write(
        "predictions", models.score(employees).drop(*predictor_columns(employees))
    )
    valid = predictions.filter("split = 'valid'").withColumn(
        "actual", col("label") == 1
    )
    scores = valid.unpivot(
        "actual", [col(f"p_{model}").alias(model) for model in MODELS], "model", "score"
    )
    store.write("validation_auc", evaluate_scores(scores, ["model"], cutoff=0.5))
    remember(store, attrition_model_comparison, data_dir, "employees")
    return predictions
