import math
import random
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.rows import at, records, values
from wattweave.functions import clock, energy, numeric, probability
from wattweave.period import to_utc


def evaluate(spark, expression, inputs) -> list:
    return values(
        spark.createDataFrame(pa.table({"x": inputs})).select(expression.alias("y")),
        "y",
    )


def test_safe_log_keeps_zero_and_returns_null_for_negatives(spark):
    assert evaluate(spark, numeric.safe_log("x"), [0.0, 1.0, math.e, -1.0, None]) == [
        0,
        0,
        1,
        None,
        None,
    ]


def test_grid_keys_round_half_to_even(spark):
    assert evaluate(
        spark, energy.grid_key("x"), [59.14, 59.25, 30.75, -0.02, -1.25]
    ) == [591, 592, 308, 0, -12]


def test_unknown_product_codes_default_to_spot(spark):
    labels = evaluate(spark, energy.product_label("x"), [0, 1, 2, 3, -9])
    assert labels == ["Combined", "Fixed", "General service", "Spot", "Spot"]


def test_calendar_parts_use_utc_including_before_epoch(spark):
    timestamps = [
        at(-0.25),
        at(0),
        to_utc("1969-12-31 23:30"),
        to_utc("2022-03-13 05:45"),
    ]
    df = spark.createDataFrame(pa.table({"t": timestamps})).withColumns(
        clock.calendar_parts("t")
    )
    for row in records(
        df.withColumns(
            {"floor": clock.floor_hour("t"), "back": clock.from_calendar_parts()}
        )
    ):
        assert [row[part] for part in ("year", "month", "day", "hour")] == list(
            row["t"].timetuple()[:4]
        )
        assert row["floor"] == row["back"] == row["t"].replace(minute=0)


def test_stable_means_do_not_depend_on_order_or_partitioning(spark):
    rng = random.Random(0)
    numbers = [rng.uniform(-500, 500) * 10 ** -rng.randint(0, 6) for _ in range(3000)]
    means = {
        spark.createDataFrame(pa.table({"x": rng.sample(numbers, len(numbers))}))
        .repartition(n_partitions)
        .agg(numeric.stable_mean("x"))
        .first()[0]
        for n_partitions in (1, 3, 7)
    }
    assert len(means) == 1
    assert means.pop() == pytest.approx(math.fsum(numbers) / len(numbers), rel=1e-14)


def test_normal_quantiles_match_reference_in_centre_and_tails(spark):
    probabilities = [
        1e-300,
        1e-15,
        1e-11,
        1e-5,
        *np.linspace(0.001, 0.999, 99).tolist(),
        1 - 1e-13,
    ]
    df = spark.createDataFrame(pa.table({"p": probabilities})).withColumn(
        "depth", probability.tail_depth("p")
    )
    quantiles = values(
        df.withColumn("q", probability.normal_quantile("p", "depth")), "q", "p"
    )
    assert quantiles == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], rel=1e-13, abs=1e-15
    )


@pytest.mark.parametrize("freedom", [2, 8, 2686])
def test_student_t_p_values_match_finite_series_for_even_degrees_of_freedom(
    spark, freedom
):
    def reference_p_value(t: float) -> float:
        ratio = freedom / (freedom + t * t)
        terms = np.cumprod(
            [1.0] + [ratio * (2 * k - 1) / (2 * k) for k in range(1, freedom // 2)]
        )
        return 1 - math.sqrt(1 - ratio) * terms.sum()

    t_statistics = [0.0, 0.3, -2.0, 4.5, 1e6]
    p_values = evaluate(
        spark,
        probability.student_t_p_value(F.col("x"), F.lit(freedom)),
        [*t_statistics, None],
    )
    assert p_values[:-1] == pytest.approx(
        [reference_p_value(t) for t in t_statistics], abs=1e-11
    )
    assert p_values[-1] is None
