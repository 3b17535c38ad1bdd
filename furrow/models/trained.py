"""Yield models trained with MLlib, with target encoding for the state.

One-hot encoding would make every feature vector, and MLlib's per-node statistics, as wide as the number of states.
Instead, each state is encoded as its median training yield, which is robust to outliers such as a misplaced decimal
point. The encodings are joined from a lookup table, so the regressor stays small for any number of states.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PredictionModel, Predictor, regression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.columns import STATE_YEAR_KEY, NUMERIC_INPUTS, YIELD_COL
from furrow.models.base import NoImportancesError, YieldModel
from furrow.operators.skew import salted_join
from furrow.session import checkpoint
from furrow.settings import SEED
from furrow.sources.folders import Folder
from furrow.sources.tables import create_small_dataframe

FOREST_TREES = 20
FOREST_DEPTH = 8

_STATE_LEVEL_COL = "state_level"
_IS_FIRST_COL = "_is_first_of_state"
_COLUMN_PARAMS = {
    "featuresCol": "_features",
    "labelCol": YIELD_COL,
    "predictionCol": "prediction",
}

# MLlib runs several short jobs per tree level, so use few partitions for small datasets and cap their size for large ones.
_DEFAULT_TASKS = 8
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 1_000_000


def random_forest(
    trees: int = FOREST_TREES, max_depth: int = FOREST_DEPTH, seed: int = SEED
) -> Predictor:
    """Create a random forest regressor that considers 75% of the features at each split."""
    return regression.RandomForestRegressor(
        **_COLUMN_PARAMS,
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=64,
        minInstancesPerNode=10,
        featureSubsetStrategy="0.75",
        seed=seed,
    )


def boosted_trees(trees: int = 10, max_depth: int = 4, seed: int = SEED) -> Predictor:
    """Create a GBT regressor with few trees and a high learning rate, as each tree needs its own passes over the data."""
    return regression.GBTRegressor(
        **_COLUMN_PARAMS,
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.4,
        maxBins=64,
        minInstancesPerNode=20,
        seed=seed,
    )


def linear_model() -> Predictor:
    """Create a single-pass least squares regressor with a minimal ridge penalty to handle collinear features."""
    return regression.LinearRegression(**_COLUMN_PARAMS, solver="normal", regParam=1e-6)


@dataclass(frozen=True)
class TargetSummary:
    """Summary statistics of the training yields. The mean and bounds are None if there are no rows."""

    rows: int
    mean: float | None
    lowest: float | None
    highest: float | None


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data that can be reused to fit multiple regressors."""

    encoded: DataFrame
    inputs: Sequence[str]
    target: TargetSummary

    @classmethod
    def of(
        cls, df: DataFrame, inputs: Sequence[str] = tuple(NUMERIC_INPUTS)
    ) -> "TrainingSet":
        """Build a target-encoded training set from panel rows. The input is scanned twice.

        MLlib's sampling depends on partitioning and row order. Fixing both makes training reproducible regardless of
        storage order, core count or executor loss.
        """
        target = TargetSummary(
            *df.agg(
                F.count("*"), F.avg(YIELD_COL), F.min(YIELD_COL), F.max(YIELD_COL)
            ).first()
        )
        preferred_partitions = min(_DEFAULT_TASKS, target.rows // _MIN_ROWS_PER_TASK)
        num_partitions = max(
            2, preferred_partitions, math.ceil(target.rows / _MAX_ROWS_PER_TASK)
        )
        encoded = (
            df.select(*dict.fromkeys([*STATE_YEAR_KEY, *inputs, YIELD_COL]))
            .repartition(num_partitions, "state")
            .withColumn(
                _STATE_LEVEL_COL, F.median(YIELD_COL).over(Window.partitionBy("state"))
            )
            .withColumn(
                _IS_FIRST_COL,
                F.row_number().over(Window.partitionBy("state").orderBy("year")) == 1,
            )
            .sortWithinPartitions(STATE_YEAR_KEY)
        )
        return cls(checkpoint(encoded), inputs, target)

    def fit(
        self, regressor: Predictor, inputs: Sequence[str] | None = None
    ) -> "TrainedModel":
        """Fit a regressor on the encoded state and the numeric features, optionally restricted to ``inputs``."""
        if not self.target.rows:
            raise ValueError("There are no rows to train on.")
        inputs = inputs or self.inputs
        fitted = regressor.fit(_with_features(self.encoded, inputs))
        return TrainedModel(
            self.encoded.filter(_IS_FIRST_COL).select("state", _STATE_LEVEL_COL),
            inputs,
            fitted,
            self.target,
        )


@dataclass(frozen=True)
class TrainedModel(YieldModel):
    """A fitted regressor and its state encodings. Unseen states are encoded as the mean training yield."""

    levels: DataFrame
    inputs: Sequence[str]
    regressor: PredictionModel
    target: TargetSummary

    def score(self, df: DataFrame) -> DataFrame:
        encoded = salted_join(
            df.withColumn("_row", F.xxhash64(*df.columns)),
            self.levels,
            ["state"],
            "_row",
        )
        return self._predict(encoded).select(*df.columns, "prediction")

    def score_panel(self, panel: DataFrame) -> DataFrame:
        """Score a panel with one row per state and year. The join key is not skewed, so no salting is needed."""
        return self._predict(panel.join(self.levels, "state", "left")).select(
            *panel.columns, "prediction"
        )

    def importances(self) -> DataFrame:
        """Return each feature's share of the squared error reduction, or equal shares if the trees have no splits."""
        if not hasattr(self.regressor, "featureImportances"):
            raise NoImportancesError(
                f"A {type(self.regressor).__name__} has no importances."
            )
        features = ["state", *self.inputs]
        importances = self.regressor.featureImportances.toArray().tolist()
        if not any(importances):
            importances = [1 / len(features)] * len(features)
        return create_small_dataframe(
            self.levels.sparkSession,
            list(zip(features, importances)),
            "feature string, importance double",
        )

    def save(self, path: str) -> None:
        """Save the model as a new version under ``path``. The previous version is loaded until the save completes."""
        versions = Folder(self.levels.sparkSession, f"{path}/versions")
        version = f"{len(versions.names()):06d}"
        version_dir = f"{version}-{uuid.uuid4().hex}"
        self.levels.write.parquet(f"{path}/{version_dir}/levels")
        self.regressor.save(f"{path}/{version_dir}/regressor")
        metadata = {
            "kind": type(self.regressor).__name__,
            "inputs": list(self.inputs),
            "target": asdict(self.target),
        }
        versions.add_note(f"{version}.json", {"folder": version_dir, **metadata})

    @staticmethod
    def is_saved_at(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a fully saved model version."""
        return bool(Folder(spark, f"{path}/versions").names())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainedModel":
        """Load the latest model version from ``path``."""
        versions = Folder(spark, f"{path}/versions")
        if not versions.names():
            raise FileNotFoundError(f"No trained model is saved at {path}.")
        metadata = versions.read_note(versions.names()[-1])
        version_dir = f"{path}/{metadata['folder']}"
        state_encodings = spark.read.schema(
            f"state string, {_STATE_LEVEL_COL} double"
        ).parquet(f"{version_dir}/levels")
        regressor = getattr(regression, metadata["kind"]).load(
            f"{version_dir}/regressor"
        )
        return cls(
            state_encodings,
            metadata["inputs"],
            regressor,
            TargetSummary(**metadata["target"]),
        )

    def _predict(self, encoded: DataFrame) -> DataFrame:
        """Predict and clip to the training yield range, which also limits linear extrapolation on extreme weather."""
        is_complete = F.col("state").isNotNull()
        for name in self.inputs:
            is_complete &= F.col(name).isNotNull()
        clipped = F.least(
            F.greatest("prediction", F.lit(self.target.lowest)),
            F.lit(self.target.highest),
        )
        predictions = self.regressor.transform(
            _with_features(
                encoded.fillna({_STATE_LEVEL_COL: self.target.mean}), self.inputs
            )
        )
        return predictions.withColumn("prediction", F.when(is_complete, clipped))


def _with_features(encoded: DataFrame, inputs: Sequence[str]) -> DataFrame:
    assembler = VectorAssembler(
        inputCols=[_STATE_LEVEL_COL, *inputs],
        outputCol=_COLUMN_PARAMS["featuresCol"],
        handleInvalid="keep",
    )
    return assembler.transform(encoded)
