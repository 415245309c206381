"""Target transformations for model training."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattweave.functions.numeric import safe_log


@dataclass(frozen=True)
class TargetScale:
    """A transform from an energy column to a model target, and its inverse. No scale supports negative energy."""

    name: str
    forward: Callable[[str], Column]
    inverse: Callable[[str], Column]


# Used by the stored tables. Both 0 and 1 map to 0, so zero output is inverse-transformed to about 1.
LOG = TargetScale("log", safe_log, F.exp)
# Used for forecasts that must be able to predict zero.
LOG1P = TargetScale(
    "log1p", lambda name: F.when(F.col(name) >= 0, F.log1p(name)), F.expm1
)

SCALES = {scale.name: scale for scale in (LOG, LOG1P)}
