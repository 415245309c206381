"""Distribution statistics for the target of each series.

Exact statistics are computed per series, whose size is bounded by the date range. Groups that grow with data
volume, such as counties and contract types, use sketches or bins that can be merged across tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattweave.columns import FLOW, READING_KEY, SERIES_KEY, TARGET, TIME
from wattweave.functions.energy import product_label
from wattweave.functions.numeric import denoise_columns
from wattweave.functions.probability import normal_quantile, tail_depth
from wattweave.operators.readings import drop_null_targets

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
MAX_BINS = 50
CURVE_POINTS = 100

# In bandwidths: how far the grid extends past the data, and where the kernel drops below 1e-31 of its peak.
_GRID_PADDING_BANDWIDTHS = 3
_KERNEL_CUTOFF_BANDWIDTHS = 12
_BINS_PER_BANDWIDTH = 64
_SKETCH_ACCURACY = 4000


def _with_sort_rank(readings: DataFrame) -> DataFrame:
    """Add `sort_rank` by ascending target, and the series row count `n`."""
    rank_window = Window.partitionBy(*SERIES_KEY).orderBy(TARGET, TIME)
    series_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return readings.select(
        *READING_KEY,
        TARGET,
        F.row_number().over(rank_window).cast("long").alias("sort_rank"),
        F.count("*").over(series_window).alias("n"),
    )


def _as_group_aggregate(aggregate: Column) -> Column:
    return aggregate


def _as_window_aggregate(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy(*SERIES_KEY))


def _exact_quantile(
    p: float, wrap_aggregate: Callable[[Column], Column] = _as_group_aggregate
) -> Column:
    """Return the exact, linearly interpolated quantile of a series ranked by `_with_sort_rank`."""
    position = p * (F.col("n") - 1)
    lower, upper = (
        wrap_aggregate(F.max(F.when(F.col("sort_rank") - 1 == index, F.col(TARGET))))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * wrap_aggregate(F.max(position - F.floor(position)))


def _fill_missing_bins(
    sparse_df: DataFrame, bin_col: str, value_col: str, num_bins: Column
) -> DataFrame:
    """Expand each group to bins 0 through `num_bins - 1`, filling missing values with 0. Groups by all other columns."""
    group_cols = [
        name for name in sparse_df.columns if name not in (bin_col, value_col)
    ]
    return (
        sparse_df.groupBy(*group_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(bin_col, value_col))).alias(
                "filled"
            )
        )
        .withColumn(bin_col, F.explode(F.sequence(F.lit(0), num_bins - 1)))
        .select(
            *group_cols,
            bin_col,
            F.coalesce(F.try_element_at("filled", bin_col), F.lit(0)).alias(value_col),
        )
    )


def summarize_series(readings: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each series."""
    summary_df = (
        _with_sort_rank(readings)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_readings"),
            F.avg(TARGET).alias("mean_target"),
            F.stddev_samp(TARGET).alias("std_target"),
            F.min(TARGET).alias("min_target"),
            *(_exact_quantile(p).alias(name) for name, p in QUARTILES.items()),
            F.max(TARGET).alias("max_target"),
        )
    )
    return summary_df.withColumns(
        denoise_columns("mean_target", "std_target", *QUARTILES)
    )


def find_peaks(readings: DataFrame) -> DataFrame:
    """Return the maximum target of each series, with its first timestamp and number of occurrences."""
    rank_window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc(TARGET))
    peaks = readings.select(
        *READING_KEY, TARGET, F.rank().over(rank_window).alias("place")
    ).filter("place = 1")
    return peaks.groupBy(*SERIES_KEY).agg(
        F.min(TIME).alias("peak_datetime"),
        F.max(TARGET).alias("peak_target"),
        F.count("*").alias("n_peak_hours"),
    )


def compute_histogram(readings: DataFrame, num_bins: int | None = None) -> DataFrame:
    """Compute a density histogram per series, including empty bins. `num_bins` defaults to the Freedman-Diaconis rule."""
    stats_df = _with_sort_rank(readings).withColumns(
        {
            "lo": _as_window_aggregate(F.min(TARGET)),
            "hi": _as_window_aggregate(F.max(TARGET)),
            "iqr": _exact_quantile(0.75, _as_window_aggregate)
            - _exact_quantile(0.25, _as_window_aggregate),
        }
    )
    default_bins_sql = f"least({MAX_BINS}, IF(iqr = 0, floor(sqrt(n)), ceil((hi - lo) / (2 * iqr / pow(n, 1D / 3)))))"
    bounds_df = stats_df.withColumns(
        {
            "n_bins": (
                F.lit(num_bins) if num_bins else F.expr(default_bins_sql).cast("int")
            ),
            "lo": F.expr("IF(lo = hi, lo - 0.5D, lo)"),
            "hi": F.expr("IF(lo = hi, hi + 0.5D, hi)"),
        }
    )
    bin_index = F.expr(
        f"int(least(floor(({TARGET} - lo) * n_bins / (hi - lo)), n_bins - 1)) AS bin"
    )
    counts = bounds_df.groupBy(*SERIES_KEY, "n", "n_bins", "lo", "hi", bin_index).agg(
        F.count("*").alias("n_readings")
    )
    return (
        _fill_missing_bins(counts, "bin", "n_readings", F.col("n_bins"))
        .selectExpr(
            *SERIES_KEY,
            "bin",
            "n_bins",
            "lo + (hi - lo) * bin / n_bins AS bin_low",
            "lo + (hi - lo) * (bin + 1) / n_bins AS bin_high",
            "n_readings",
            "n_readings / (n * (hi - lo) / n_bins) AS density",
        )
        .withColumns(denoise_columns("bin_low", "bin_high", "density"))
    )


def _kde_parameters(
    num_points: int, wrap_aggregate: Callable[[Column], Column] = _as_group_aggregate
) -> dict[str, Column]:
    """Return the KDE parameters as aggregates of `value`: count, Scott's bandwidth (null if constant) and grid."""
    n, lo, hi, stddev = (
        wrap_aggregate(aggregate("value"))
        for aggregate in (F.count, F.min, F.max, F.stddev_samp)
    )
    bandwidth = F.when(lo < hi, stddev * F.pow(n, -0.2))
    return {
        "n_readings": n,
        "bandwidth": bandwidth,
        "first_x": lo - _GRID_PADDING_BANDWIDTHS * bandwidth,
        "step": (hi - lo + 2 * _GRID_PADDING_BANDWIDTHS * bandwidth) / (num_points - 1),
    }


def _evaluate_kde(
    weighted_values: DataFrame, group_cols: Sequence[str], num_points: int
) -> DataFrame:
    """Evaluate a Gaussian KDE from rows containing `value`, `weight` and their group's `_kde_parameters`.

    Each value contributes only to grid points where its kernel is significant in double precision.
    """
    first_point_sql = f"greatest(floor((value - {_KERNEL_CUTOFF_BANDWIDTHS} * bandwidth - first_x) / step), 0)"
    last_point_sql = f"least(ceil((value + {_KERNEL_CUTOFF_BANDWIDTHS} * bandwidth - first_x) / step), {num_points - 1})"
    kernel_sums = (
        weighted_values.withColumn(
            "point_no",
            F.expr(f"explode(sequence(int({first_point_sql}), int({last_point_sql})))"),
        )
        .withColumn("z", F.expr("(first_x + point_no * step - value) / bandwidth"))
        .groupBy(*group_cols, *_kde_parameters(num_points), "point_no")
        .agg(F.expr("sum(weight * exp(-z * z / 2)) AS mass"))
    )
    return (
        _fill_missing_bins(kernel_sums, "point_no", "mass", F.lit(num_points))
        .withColumn("x", F.expr("first_x + point_no * step"))
        .withColumn(
            "density", F.expr("mass / (n_readings * bandwidth * sqrt(2 * pi()))")
        )
        .withColumns(denoise_columns("x", "density", "bandwidth"))
    )


def estimate_density_curves(
    readings: DataFrame, num_points: int = CURVE_POINTS
) -> DataFrame:
    """Compute a Gaussian KDE on an evenly spaced grid for each series with at least two distinct targets."""
    values = readings.select(*SERIES_KEY, F.col(TARGET).alias("value"))
    values_with_params = values.withColumns(
        _kde_parameters(num_points, _as_window_aggregate)
    ).filter(F.col("bandwidth") > 0)
    weighted_values = values_with_params.groupBy(*values_with_params.columns).agg(
        F.count("*").alias("weight")
    )
    return _evaluate_kde(weighted_values, SERIES_KEY, num_points).select(
        *SERIES_KEY, "point_no", "x", "density", "bandwidth"
    )


def estimate_product_log_density(
    readings: DataFrame, num_points: int = CURVE_POINTS
) -> DataFrame:
    """Approximate the KDE of the log of positive targets per contract type and flow, with error well under 1%.

    The eight groups can be heavily skewed, so values are pre-aggregated before any shuffle into bins
    much narrower than the kernel. Each bin is represented by its mean, weighted by its row count.
    """
    group_cols = ["product_label", FLOW]
    values = readings.filter(F.col(TARGET) > 0).select(
        product_label().alias(group_cols[0]), FLOW, F.log(TARGET).alias("value")
    )
    params_df = values.groupBy(*group_cols).agg(
        *(column.alias(name) for name, column in _kde_parameters(num_points).items())
    )
    weighted_values = (
        values.join(F.broadcast(params_df.filter(F.col("bandwidth") > 0)), group_cols)
        .groupBy(
            *params_df.columns,
            F.floor(F.col("value") / F.col("bandwidth") * _BINS_PER_BANDWIDTH),
        )
        .agg(F.avg("value").alias("value"), F.count("*").alias("weight"))
    )
    return _evaluate_kde(weighted_values, group_cols, num_points).select(
        *group_cols, "point_no", "n_readings", "x", "bandwidth", "density"
    )


def compute_normal_qq(readings: DataFrame) -> DataFrame:
    """Compute normal Q-Q plot data: each reading's theoretical quantile and a least-squares line per series."""
    # Filliben's (1975) estimate of the medians of the uniform order statistics.
    probability = F.expr("""CASE sort_rank
            WHEN n THEN pow(0.5D, 1D / n)
            WHEN 1 THEN 1 - pow(0.5D, 1D / n)
            ELSE (sort_rank - 0.3175D) / (n + 0.365D)
        END""")
    series_window = Window.partitionBy(*SERIES_KEY)
    regression_funcs = {"slope": F.regr_slope, "intercept": F.regr_intercept}
    return (
        _with_sort_rank(readings)
        .withColumn("probability", probability)
        .withColumn("depth", tail_depth("probability"))
        .withColumn("normal_quantile", normal_quantile("probability", "depth"))
        .drop("n", "depth")
        .withColumns(
            {
                name: func(TARGET, "normal_quantile").over(series_window)
                for name, func in regression_funcs.items()
            }
        )
        .withColumns(denoise_columns("normal_quantile", *regression_funcs))
    )


def estimate_county_quartiles(raw_readings: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quartiles of the raw targets per county and flow in a single pass."""
    approx_quartiles = F.percentile_approx(
        TARGET, list(QUARTILES.values()), _SKETCH_ACCURACY
    )
    return (
        drop_null_targets(raw_readings)
        .groupBy("county", FLOW)
        .agg(
            F.count("*").alias("n_rows"),
            F.min(TARGET).alias("min_target"),
            *(
                approx_quartiles[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ),
            F.max(TARGET).alias("max_target"),
        )
    )
