"""Detect columns with skewed distributions and log-transform them."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wattweave.columns import UNIT
from wattweave.functions.numeric import denoise_columns, safe_log, has_multiple_values

SKEW_THRESHOLD = 0.5
NON_MEASURE_COLUMNS = ("year", UNIT)


def get_numeric_columns(
    df: DataFrame, exclude: Collection[str] = NON_MEASURE_COLUMNS
) -> list[str]:
    """Return the numeric column names in schema order, including numeric codes and flags."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def compute_skewness_report(
    df: DataFrame, skip_nulls: bool = False, threshold: float = SKEW_THRESHOLD
) -> DataFrame:
    """Compute the population skewness of every numeric column in a single pass.

    Skewness is null for constant columns and, unless `skip_nulls` is set, for columns that contain nulls.
    """
    numeric_cols = get_numeric_columns(df)
    # Unpivot to keep the aggregate narrow enough for codegen. Placeholders ensure one row per column on empty input.
    unpivoted_df = df.select(
        F.posexplode(F.array(*numeric_cols).cast("array<double>")),
        F.lit(True).alias("is_row"),
    )
    placeholders = df.sparkSession.range(len(numeric_cols), numPartitions=1).selectExpr(
        "int(id) AS pos"
    )
    is_defined = has_multiple_values("col") & (
        (F.count("col") == F.count("is_row")) | skip_nulls
    )
    return (
        unpivoted_df.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("pos")
        .agg(F.when(is_defined, F.skewness("col")).alias("skew"))
        .select(F.get(F.lit(numeric_cols), "pos").alias("feature"), "skew")
        .withColumns(denoise_columns("skew"))
        .withColumns(
            {
                "abs_skew": F.abs("skew"),
                "is_skewed": F.coalesce(F.abs("skew") >= threshold, F.lit(False)),
            }
        )
    )


def find_skewed_columns(df: DataFrame, skip_nulls: bool = False) -> list[str]:
    """Return the columns flagged by `compute_skewness_report`, in schema order."""
    skewed_cols = {
        row.feature
        for row in compute_skewness_report(df, skip_nulls).filter("is_skewed").collect()
    }
    return [name for name in df.columns if name in skewed_cols]


def log_transform_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the given columns with their `safe_log`."""
    return df.withColumns({name: safe_log(name) for name in columns})


def log_transform_skewed(
    df: DataFrame, every_column: bool = False
) -> tuple[DataFrame, list[str]]:
    """Log-transform the first skewed column, or all of them if `every_column` is set.

    Return the DataFrame and the names of the transformed columns.
    """
    skewed_cols = find_skewed_columns(df)
    selected_cols = skewed_cols if every_column else skewed_cols[:1]
    return log_transform_columns(df, selected_cols), selected_cols
