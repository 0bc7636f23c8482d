"""Memory budgeting for Spark ML tree training on wide, sparse data.

Spark's trees store four bytes per row and feature, including zeros, and scan all of it for each level of each tree.
A document of a few hundred bytes as a sparse row can thus grow to a megabyte, and would be reread from disk each time.
Large datasets are therefore boosted in sparse blocks instead. So are ensembles with thousands of levels in total,
whose trees are staggered to avoid running a separate Spark job for every level.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from corpuslake.ml.classifiers import (
    BoostingConfig,
    Classifier,
    repartition_for_training,
)
from corpuslake.ml.joint_boosting import NO_FOLD, boost_together
from corpuslake.ml.row_blocks import should_fit_separately
from corpuslake.runtime import materialize, parallelism

TREE_MEMORY_SETTING = "spark.corpuslake.treeBytesPerCore"

_DEFAULT_BYTES_PER_CORE = 2 << 30
_BYTES_PER_VALUE = 4
# Fraction of each core's memory reserved for the histograms of the nodes that a task splits in one pass.
_HISTOGRAM_SHARE = 1 / 8
_MAX_SEQUENTIAL_LEVELS = 1000


@dataclass(frozen=True)
class TreeMemoryBudget:
    """The memory that one training run may use on each of the cluster's ``cores``."""

    bytes_per_core: int
    cores: int

    @classmethod
    def of(cls, spark: SparkSession) -> TreeMemoryBudget:
        """Create a budget from the session's configuration."""
        return cls(
            int(spark.conf.get(TREE_MEMORY_SETTING, str(_DEFAULT_BYTES_PER_CORE))),
            parallelism(spark),
        )

    @property
    def histogram_mb(self) -> int:
        """Histogram memory per task, in MB. A level whose nodes need more is split over several passes."""
        return max(int(_HISTOGRAM_SHARE * self.bytes_per_core) >> 20, 1)

    def most_rows(self, n_features: int) -> int:
        """Return the maximum number of dense rows with ``n_features`` features that fit in the budget."""
        return int((1 - _HISTOGRAM_SHARE) * self.bytes_per_core * self.cores) // (
            _BYTES_PER_VALUE * max(n_features, 1)
        )

    def fit(
        self, config: BoostingConfig, df: DataFrame, key: str, n_features: int
    ) -> Classifier:
        """Train boosted trees on sparse vectors of size ``n_features``.

        Large datasets and ensembles stay sparse. Small ones use Spark ML and raise if the dense rows exceed the budget.
        """
        df = materialize(df)
        staggered = config.rounds * config.depth > _MAX_SEQUENTIAL_LEVELS
        if staggered or not should_fit_separately(df):
            return boost_together(df, [(config, NO_FOLD)], key, staggered)[0]
        if (n_rows := df.count()) > self.most_rows(n_features):
            raise ValueError(
                f"trees can hold {self.most_rows(n_features)} rows of {n_features} features, not {n_rows}: "
                f"train on fewer rows or with larger leaves, or raise {TREE_MEMORY_SETTING}"
            )
        return replace(config, histogram_mb=self.histogram_mb).fit(
            repartition_for_training(df, key, n_features)
        )
