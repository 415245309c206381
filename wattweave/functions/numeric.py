"""Numeric expressions that handle edge cases: zeros, constant columns and floating-point error."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smaller magnitudes are floating-point cancellation error and are treated as zero.
NOISE_THRESHOLD = 1e-9

_COARSE_GRID = 2**20
_FINE_GRID = 2**32


def denoise_columns(*names: str) -> dict[str, Column]:
    """Return `DataFrame.withColumns` expressions that set magnitudes below `NOISE_THRESHOLD` to 0."""
    return {
        name: F.expr(f"IF(abs(`{name}`) < {NOISE_THRESHOLD}, 0D, `{name}`)")
        for name in names
    }


def safe_log(name: str) -> Column:
    """Return the natural logarithm, mapping 0 to 0 and negative values to null."""
    return F.when(F.col(name) == 0, 0.0).otherwise(F.log(name))


def all_not_null(names: Iterable[str]) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this allows per-column predicate pushdown."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def has_multiple_values(name: str) -> Column:
    """Return an aggregate that checks for multiple distinct values. A computed variance is unreliable for this."""
    return F.expr(f"min(`{name}`) < max(`{name}`)")


def stable_sum(name: str) -> Column:
    """Return a deterministic sum aggregate whose rounding does not depend on row order or partitioning."""
    return stable_quotient(*split_fixed_point(name), "1")


def stable_mean(name: str) -> Column:
    """Return a deterministic mean aggregate, computed like `stable_sum`.

    Features need this: rounding differences between runs could move a value across a tree's split threshold.
    """
    return stable_quotient(*split_fixed_point(name), f"count(`{name}`)")


def split_fixed_point(name: str) -> tuple[str, str]:
    """Return SQL for a value's coarse and fine fixed-point parts, which are integers that sum exactly in any order.

    Sums are exact for totals up to 2**33. Larger totals are still as accurate as a plain sum.
    """
    scaled = f"(`{name}` * {_COARSE_GRID}D)"
    return f"rint({scaled})", f"rint(({scaled} - rint({scaled})) * {_FINE_GRID}D)"


def stable_quotient(coarse: str, fine: str, divisor: str) -> Column:
    """Sum the parts from `split_fixed_point`, or their partial sums, and divide by the aggregate `divisor`."""
    coarse_quotient, fine_quotient = (
        f"try_divide(sum({part}), {divisor})" for part in (coarse, fine)
    )
    return F.expr(
        f"({coarse_quotient} + {fine_quotient} / {_FINE_GRID}D) / {_COARSE_GRID}D"
    )


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1), so task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)
