"""MLlib random forest models, one for each of the two energy flows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel, PredictionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattweave.columns import FEATURES, FLOW, FLOW_NAMES, PREDICTION, TARGET
from wattweave.functions.scales import LOG, SCALES, TargetScale
from wattweave.models.examples import (
    FEATURES_COLUMN,
    feature_vector,
    max_concurrent_fits,
)
from wattweave.session import concurrently, create_small_dataframe
from wattweave.sources.folders import VersionedFolder

# Model output column, on the same scale as the training target.
ESTIMATE = "estimate"

_SCALE_PREFIX = "scale="


@dataclass(frozen=True)
class ForestConfig:
    """Random forest hyperparameters. `features_per_split` is MLlib's `featureSubsetStrategy`."""

    trees: int
    depth: int = 8
    features_per_split: str = "onethird"
    min_leaf_rows: int = 5
    bins: int = 32
    seed: int = 42

    def fit(
        self, examples: DataFrame, features_col: str = FEATURES_COLUMN
    ) -> RandomForestRegressionModel:
        return RandomForestRegressor(
            featuresCol=features_col,
            labelCol=TARGET,
            numTrees=self.trees,
            maxDepth=self.depth,
            featureSubsetStrategy=self.features_per_split,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            seed=self.seed,
        ).fit(examples)


SMALL_FOREST = ForestConfig(trees=4)
# A large ensemble benefits more from decorrelated trees than from considering many features per split.
FULL_FOREST = ForestConfig(trees=100, features_per_split="sqrt")
# Lags span several orders of magnitude. With few bins, a forecast in energy units is off by a bin width.
HIGH_RESOLUTION_FOREST = ForestConfig(trees=8, depth=10, min_leaf_rows=10, bins=256)


def with_predictions(
    examples: DataFrame, conditional_models: Iterable[tuple[Column, PredictionModel]]
) -> DataFrame:
    """Add `estimate` in a single pass, using the first model whose condition matches the row, or null if none does."""
    scored_df, candidate_exprs = examples, []
    for index, (condition, model) in enumerate(conditional_models):
        scored_df = model.transform(
            scored_df, {model.predictionCol: f"{ESTIMATE}_{index}"}
        )
        candidate_exprs.append(F.when(condition, F.col(f"{ESTIMATE}_{index}")))
    return scored_df.select(
        *examples.columns,
        F.coalesce(*candidate_exprs, F.lit(None).cast("double")).alias(ESTIMATE),
    )


@dataclass(frozen=True)
class FlowModels:
    """One random forest per flow with training data, predicting the target on `scale` from the 40 features."""

    forests: Mapping[int, RandomForestRegressionModel]
    scale: TargetScale = LOG

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        config: ForestConfig = SMALL_FOREST,
        scale: TargetScale = LOG,
    ) -> FlowModels:
        """Fit one model per flow. The target must already be transformed by `scale`."""

        def fit_flow(flow: int) -> RandomForestRegressionModel:
            return config.fit(examples.filter(F.col(FLOW) == flow))

        flows = sorted(flow for (flow,) in examples.select(FLOW).distinct().collect())
        return cls(
            concurrently(
                examples.sparkSession, fit_flow, flows, max_concurrent_fits(examples)
            ),
            scale,
        )

    def estimate(self, examples: DataFrame) -> DataFrame:
        """Add `estimate` on the training scale, using the model for each example's flow."""
        return with_predictions(
            examples,
            ((F.col(FLOW) == flow, model) for flow, model in self.forests.items()),
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Add `target_predicting` in energy units. It is null for a flow without a model."""
        scored_df = self.estimate(features.select("*", feature_vector()))
        return scored_df.select(
            *features.columns, self.scale.inverse(ESTIMATE).alias(PREDICTION)
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return ranked feature importances per flow, measured as the share of squared error reduction."""
        rows = []
        for flow, model in self.forests.items():
            importance_by_feature = dict(
                zip(FEATURES, model.featureImportances.toArray().tolist(), strict=True)
            )
            ranked_features = sorted(
                sorted(importance_by_feature),
                key=importance_by_feature.get,
                reverse=True,
            )
            rows += [
                (flow, name, importance_by_feature[name], rank)
                for rank, name in enumerate(ranked_features, start=1)
            ]
        return create_small_dataframe(
            spark,
            rows,
            f"{FLOW} int, feature string, importance double, importance_rank int",
        )

    def publish(self, model_store: VersionedFolder) -> None:
        """Save the models and their scale as a new version. Each model is a pipeline that records its feature names.

        A flow without a model gets an empty folder, to distinguish it from one whose model files are missing.
        """
        with model_store.publishing() as staging_folder:

            def save_flow(flow: int) -> None:
                assembler = VectorAssembler(
                    inputCols=list(FEATURES), outputCol=FEATURES_COLUMN
                )
                PipelineModel([assembler, self.forests[flow]]).save(
                    (staging_folder / FLOW_NAMES[flow]).path
                )

            for name in (
                _SCALE_PREFIX + self.scale.name,
                *map(FLOW_NAMES.get, FLOW_NAMES.keys() - set(self.forests)),
            ):
                (staging_folder / name).create()
            concurrently(staging_folder.spark, save_flow, self.forests)

    @classmethod
    def load(
        cls, model_store: VersionedFolder, version: int | None = None
    ) -> FlowModels:
        """Load the given model version, defaulting to the latest."""
        if version is not None and version not in model_store.numbers():
            raise FileNotFoundError(
                f"there is no version {version} in {model_store.folder.path}"
            )
        version_folder = (
            model_store.latest() if version is None else model_store.at(version)
        )

        def load_flow(flow: int) -> RandomForestRegressionModel:
            assembler, forest = PipelineModel.load(
                (version_folder / FLOW_NAMES[flow]).path
            ).stages
            if tuple(assembler.getInputCols()) != FEATURES:
                raise ValueError(
                    f"the models in {version_folder.path} were fitted on other features"
                )
            return forest

        if missing_flows := [
            name for name in FLOW_NAMES.values() if not (version_folder / name).exists()
        ]:
            raise FileNotFoundError(
                f"{version_folder.path} lacks the model of {' and '.join(missing_flows)}"
            )
        flows = [
            flow
            for flow, name in FLOW_NAMES.items()
            if (version_folder / name).labels("")
        ]
        (scale_name,) = version_folder.labels(_SCALE_PREFIX) or [LOG.name]
        return cls(
            concurrently(version_folder.spark, load_flow, flows), SCALES[scale_name]
        )
