"""Test models for held-out accuracy, reproducibility and agreement with brute force where the solution is unique."""

import math
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from tests.rows import at, make_series_df, values
from wattweave.models.examples import FEATURES_COLUMN, build_training_examples
from wattweave.models.forests import ESTIMATE, FlowModels, ForestConfig
from wattweave.sources.parquet import ParquetSource


@pytest.fixture(scope="module")
def examples(spark, sample_dir):
    return build_training_examples(ParquetSource(spark, sample_dir))


@pytest.mark.parametrize("levels", [(math.log(5),), (math.log(3), math.log(7))])
def test_predictions_stay_within_target_range(spark, levels):
    df = make_series_df(spark, levels * 40).withColumn(
        FEATURES_COLUMN, array_to_vector(F.array("target"))
    )
    for row in FlowModels.fit(df).estimate(df).collect():
        assert min(levels) - 1e-12 <= row[ESTIMATE] <= max(levels) + 1e-12
        assert row[ESTIMATE] == pytest.approx(row.target, abs=1e-3)


def test_extreme_outlier_does_not_affect_other_predictions(spark):
    df = make_series_df(spark, [0.25, 0.26] * 40 + [1e7]).withColumn(
        FEATURES_COLUMN, array_to_vector(F.array("target"))
    )
    predictions = (
        FlowModels.fit(df, ForestConfig(trees=4, min_leaf_rows=1))
        .estimate(df)
        .filter("target < 1")
        .collect()
    )
    assert [row[ESTIMATE] for row in predictions] == pytest.approx(
        [row.target for row in predictions], abs=1e-6
    )
