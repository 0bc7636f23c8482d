"""Model-agnostic explanations for tabular models, based on perturbing their input rows.

Each method generates the perturbed copies of a row within the task that holds it, scores them with
all models at once, and shuffles only partial aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, posexplode, struct
from pyspark.sql.types import ArrayType, StringType, StructType

from corpuslake.functions.values import constant
from corpuslake.operators.ordering import quantiles, random_ranks
from corpuslake.operators.sampling import DEFAULT_SEED
from corpuslake.runtime import small_table

MAX_LEVELS = 1000


@dataclass(frozen=True)
class Explainer:
    """Computes explanations for a set of models on an evaluation dataset.

    ``rows`` has a unique ``key``, a 0/1 ``label`` and the ``predictors``. ``score`` takes rows with these
    predictors and adds a probability column ``p_<model>`` for each of ``models``.
    """

    score: Callable[[DataFrame], DataFrame]
    models: Sequence[str]
    rows: DataFrame
    key: str
    predictors: Sequence[str]

    def _predictions(self, df: DataFrame, *id_cols: str) -> DataFrame:
        probability_cols = [col(f"p_{model}").alias(model) for model in self.models]
        return self.score(df).unpivot(list(id_cols), probability_cols, "model", "p")

    def _type_of(self, predictor: str) -> str:
        return self.rows.schema[predictor].dataType.simpleString()

    def mean_predictions(
        self, scenarios: Sequence[Mapping[str, Any]]
    ) -> dict[str, list[float | None]]:
        """Return each model's mean probability per scenario. A scenario overrides some predictors in all rows."""
        scenario_keys = [frozenset(scenario.items()) for scenario in scenarios]
        scenario_ids = {
            key: index for index, key in enumerate(dict.fromkeys(scenario_keys))
        }
        predictor_schema = self.rows.select(*self.predictors).schema
        schema = (
            StructType()
            .add("names", ArrayType(StringType()))
            .add("values", predictor_schema)
        )
        scenario_array = constant(
            [
                {"names": list(values), "values": values}
                for values in map(dict, scenario_ids)
            ],
            ArrayType(schema),
        )
        exploded = self.rows.select(
            *self.predictors, posexplode(scenario_array).alias("_number", "_set")
        )
        overrides = {
            name: expr(
                f"if(array_contains(_set.names, '{name}'), _set.values.`{name}`, `{name}`)"
            )
            for name in sorted({name for scenario in scenarios for name in scenario})
        }
        # Round so that identical predictions give identical means regardless of summation order.
        mean_expr = expr("round(avg(p), 12)")
        means_df = (
            self._predictions(exploded.withColumns(overrides), "_number")
            .groupBy("model", "_number")
            .agg(mean_expr)
        )
        means = {
            (model, scenario_id): mean
            for model, scenario_id, mean in means_df.collect()
        }
        return {
            model: [means.get((model, scenario_ids[key])) for key in scenario_keys]
            for model in self.models
        }

    def residual_quantiles(
        self, percents: Sequence[int] = range(0, 101, 10)
    ) -> DataFrame:
        """Return the exact quantiles of each model's absolute ``residual``."""
        residuals = self._predictions(self.rows, "label").withColumn(
            "residual", expr("abs(label - p)")
        )
        return quantiles(residuals, "residual", percents, ["model"])

    def permutation_importance(self, seed: int = DEFAULT_SEED) -> DataFrame:
        """Return each model's RMSE before and after permuting each predictor.

        Joining two random rankings of the rows gives a true permutation of the whole dataset.
        """
        recipients, donors = (
            random_ranks(self.rows, [self.key], seed + offset) for offset in (1, 2)
        )
        paired = recipients.join(
            donors.select("rank", struct(*self.predictors).alias("_other")), "rank"
        )
        paired = paired.repartition(self.rows.rdd.getNumPartitions() or 1, "rank")
        exploded = paired.withColumn("predictor", explode(lit(["", *self.predictors])))
        overrides = {
            name: expr(f"if(predictor = '{name}', _other.`{name}`, `{name}`)")
            for name in self.predictors
        }
        losses = (
            self._predictions(exploded.withColumns(overrides), "predictor", "label")
            .groupBy("model", "predictor")
            .agg(expr("sqrt(avg(pow(label - p, 2))) AS loss"))
        )
        base_loss_expr = (
            "max(if(predictor = '', loss, NULL)) OVER (PARTITION BY model) AS base_loss"
        )
        with_baseline = losses.selectExpr(
            "model", "predictor", base_loss_expr, "loss"
        ).filter("predictor != ''")
        return with_baseline.withColumn("importance", expr("loss - base_loss"))

    def partial_dependence(
        self, population: DataFrame, predictors: Sequence[str], percents: Sequence[int]
    ) -> DataFrame:
        """Return each model's ``mean_p`` with a numeric predictor fixed at each of its quantiles in ``population``."""
        unpivoted = population.unpivot([], list(predictors), "predictor", "grid_value")
        grid = quantiles(
            unpivoted, "grid_value", percents, ["predictor"], interpolate=False
        )
        points = grid.collect()
        means = self.mean_predictions(
            [{point.predictor: point.grid_value} for point in points]
        )
        rows = [
            (model, *point, mean)
            for model in self.models
            for point, mean in zip(points, means[model])
        ]
        return small_table(
            self.rows.sparkSession,
            rows,
            f"model string, {grid.schema.toDDL()}, mean_p double",
        )

    def level_response(self, population: DataFrame, predictor: str) -> DataFrame:
        """Return each model's ``mean_p`` with a categorical predictor fixed at each of its levels in ``population``.

        ``place`` ranks the levels by descending ``mean_p``.
        """
        levels = [
            row[0]
            for row in population.select(predictor)
            .dropna()
            .distinct()
            .take(MAX_LEVELS + 1)
        ]
        if len(levels) > MAX_LEVELS:
            raise ValueError(
                f"{predictor} has more than {MAX_LEVELS} levels and can't be treated as a category"
            )
        rows = []
        for model, means in self.mean_predictions(
            [{predictor: level} for level in levels]
        ).items():
            ranked = sorted(
                zip(levels, means), key=lambda pair: (-(pair[1] or 0), pair[0])
            )
            rows += [(model, *pair, rank) for rank, pair in enumerate(ranked, 1)]
        schema = (
            f"model string, level {self._type_of(predictor)}, mean_p double, place int"
        )
        return small_table(self.rows.sparkSession, rows, schema)

    def breakdown(self, record: Mapping[str, Any] | None) -> DataFrame:
        """Decompose one record's prediction into the mean prediction plus a contribution per predictor.

        Each step fixes one more predictor at the record's value in all rows; its contribution is the
        resulting change in the mean. Predictors with the largest individual effect come first.
        """
        schema = "model string, step int, predictor string, contribution double, mean_p double, prediction double"
        if record is None:
            return small_table(self.rows.sparkSession, [], schema)
        orders = {}
        single_overrides = [{name: record[name]} for name in self.predictors]
        for model, (baseline, *single_means) in self.mean_predictions(
            [{}, *single_overrides]
        ).items():
            effects = {
                name: abs(mean - baseline)
                for name, mean in zip(self.predictors, single_means)
            }
            orders[model] = sorted(effects, key=effects.get, reverse=True)

        n_steps = len(self.predictors) + 1
        step_means = self.mean_predictions(
            [
                {name: record[name] for name in order[:step]}
                for order in orders.values()
                for step in range(n_steps)
            ]
        )
        rows = []
        for model_index, (model, order) in enumerate(orders.items()):
            means = step_means[model][
                model_index * n_steps : (model_index + 1) * n_steps
            ]
            for step, (name, previous_mean, mean) in enumerate(
                zip(["baseline", *order], [0.0, *means], means)
            ):
                rows.append((model, step, name, mean - previous_mean, mean, means[-1]))
        return small_table(self.rows.sparkSession, rows, schema)
