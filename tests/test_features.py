import math

import pyarrow as pa
import pytest
from tests.rows import at, make_df, make_readings_df, make_reading, records, values
from wattweave.columns import LAG_DAYS, TIME, UNIT, WEATHER
from wattweave.operators import enrich, lags, readings, skew, weather
from wattweave.sources.schemas import GAS_PRICE, HIST_WEATHER, STATIONS


def test_later_null_target_does_not_overwrite_reading(spark):
    df = make_readings_df(
        spark,
        [
            make_reading(1.0),
            make_reading(2.0, county=4),
            make_reading(None),
            make_reading(None, hour=1),
        ],
    )
    assert [
        (row["target"], row["county"]) for row in records(readings.current_readings(df))
    ] == [(2.0, 4)]
    assert values(readings.current_readings(df, keep_pending=True), "target", TIME) == [
        2.0,
        None,
    ]


def test_missing_days_do_not_shift_lags(spark):
    df = make_readings_df(
        spark, [make_reading(10.0 * day, day=day) for day in (1, 2, 4, 5)]
    )
    assert values(lags.with_lags(df), "target_2_days_ago", TIME) == [
        None,
        None,
        20,
        None,
    ]


def test_lag_statistics_skip_missing_lags(spark):
    cases = [
        [60, 50, 40, 30, 20, 10],
        [60, 50, None, 30, 20, 10],
        [0.1] * 6,
        [None] * 5 + [7],
        [None] * 6,
    ]
    history = [
        make_reading(target, day=-days, unit=unit)
        for unit, targets in enumerate(cases)
        for days, target in [
            (0, 1),
            (1, 1000),
            *zip(LAG_DAYS, targets, strict=True),
            (8, 1000),
        ]
        if target is not None
    ]
    rows = records(
        lags.with_lags(make_readings_df(spark, history)).filter("target = 1"), UNIT
    )
    assert [row["target_mean"] for row in rows] == [35, 34, pytest.approx(0.1), 7, None]
    assert [row["target_var"] for row in rows] == [350, 430, 0, None, None]
    assert [row["target_std"] for row in rows] == [
        math.sqrt(350),
        math.sqrt(430),
        0,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("cyclic", "expected"),
    [(False, [0, -0.073151, -0.221540]), (True, [0, 1, -0.258819])],
)
def test_hour_encoding(spark, cyclic, expected):
    df = make_readings_df(
        spark, [make_reading(1.0, hour) for hour in (0, 6, 23)]
    ).withColumns(lags.hour_encoding(cyclic))
    assert values(df, "sin_hour", TIME) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(("shift", "expected"), [(1, 6), (0, 5), (3, None)])
def test_feeds_join_on_shifted_block_id(spark, shift, expected):
    prices = [
        {
            "data_block_id": b,
            "lowest_price_per_mwh": b,
            "forecast_date": at(day=b).date(),
        }
        for b in (5, 6, 6, 7)
    ]
    joined_df = enrich.with_gas_prices(
        make_readings_df(spark, [make_reading(1.0, day=5)]),
        make_df(spark, GAS_PRICE, prices),
        shift,
    )
    assert values(joined_df, "lowest_price_per_mwh") == [expected]


def test_national_mean_is_not_mean_of_county_means(spark):
    stations = [
        {"row_index": n, "county": county, "longitude": n, "latitude": 0}
        for n, county in enumerate([0, 0, 1])
    ]
    observations = [
        dict.fromkeys(WEATHER, value)
        | {"longitude": n, "latitude": 0, "datetime": at(), "data_block_id": 1}
        for n, value in enumerate([0, 2, 10, 99])
    ]
    cleaned_df = weather.clean_weather(
        make_df(spark, HIST_WEATHER, observations), make_df(spark, STATIONS, stations)
    )
    totals_df = weather.compute_hourly_totals(cleaned_df)
    assert values(
        weather.compute_county_means(totals_df),
        "temperature_hist_mean_by_county",
        "county",
    ) == [1, 10]
    assert values(
        weather.compute_national_means(totals_df), "temperature_hist_mean"
    ) == [4]


def test_log_transforms_only_first_skewed_column_without_nulls(spark):
    skewed = [1.0, 2.0, 3.0, 10.0]
    columns = {
        "year": skewed,
        "flat": [0.1] * 4,
        "holed": [1.0, 1.0, None, 10.0],
        "a": skewed,
        "b": skewed,
    }
    df = spark.createDataFrame(pa.table(columns))
    assert values(skew.compute_skewness_report(df), "skew", "feature") == [
        pytest.approx(1.018234)
    ] * 2 + [None, None]
    transformed_df, transformed_columns = skew.log_transform_skewed(df)
    assert transformed_columns == ["a"]
    assert transformed_df.toArrow().to_pydict() == columns | {
        "a": pytest.approx([math.log(x) for x in skewed])
    }
    assert skew.log_transform_skewed(df, every_column=True)[1] == ["a", "b"]
    assert skew.find_skewed_columns(df, skip_nulls=True) == ["holed", "a", "b"]
