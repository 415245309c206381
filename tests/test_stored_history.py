"""Test that storing the full history, as a feed table or as training examples, adds little disk overhead."""

import re
from pathlib import Path
from wattweave.columns import FLOW, TARGET, TIME, UNIT
from wattweave.models import examples
from wattweave.operators import lags
from wattweave.sources.scratch import scratch_scope


def test_packed_statistics_round_trip_with_gaps_and_two_readings_in_one_hour(spark):
    days_df = spark.range(60).filter("id != 20").selectExpr("id * 86400 AS second")
    readings_df = days_df.union(
        spark.range(1).selectExpr("40 * 86400 + 1800")
    ).selectExpr(
        f"1 AS {UNIT}",
        f"1 AS {FLOW}",
        f"timestamp_seconds(second) AS {TIME}",
        f"exp(9 * sin(second)) AS {TARGET}",
    )
    lagged_df = lags.with_lags(readings_df)
    packed_df = lags.pack_statistics(lagged_df)
    assert 0 < packed_df.dropna().count() < lagged_df.dropna().count()
    assert (
        lags.unpack_statistics(packed_df).orderBy(TIME).collect()
        == lagged_df.orderBy(TIME).collect()
    )
