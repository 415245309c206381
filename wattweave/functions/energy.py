"""Column expressions for the energy feeds: flow direction, labels, grid keys, cost and revenue."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattweave.columns import CONSUMPTION, FLOW, GAS_PRICES, POWER_PRICE

# Contract types by product code. Every other code is a spot contract.
PRODUCT_LABELS = {0: "Combined", 1: "Fixed", 2: "General service"}
DEFAULT_PRODUCT_LABEL = "Spot"


def is_consumption() -> Column:
    return F.col(FLOW) == CONSUMPTION


def product_label(product_type_col: str = "product_type") -> Column:
    """Map a product code to its contract type label."""
    cases = " ".join(
        f"WHEN {code} THEN '{label}'" for code, label in PRODUCT_LABELS.items()
    )
    return F.expr(
        f"CASE `{product_type_col}` {cases} ELSE '{DEFAULT_PRODUCT_LABEL}' END"
    )


def business_label(is_business_col: str = "is_business") -> Column:
    return F.when(F.col(is_business_col) == 1, "yes").otherwise("no")


def grid_key(coordinate_col: str) -> Column:
    """Convert a coordinate to an integer join key in tenths of a degree, rounding half to even."""
    return F.rint(F.col(coordinate_col) * 10).try_cast("long")


def is_deficit() -> Column:
    """Return whether `production` is at most `consumption`, or null if either is null."""
    return F.col("production") <= F.col("consumption")


def cost() -> Column:
    """Return the cost of `consumption` at the electricity price."""
    return F.col("consumption") * F.col(POWER_PRICE)


def revenue() -> Column:
    """Return the value of `production` at the midpoint of the gas price range, since it displaces gas."""
    min_price_col, max_price_col = GAS_PRICES
    return F.col("production") * (F.col(min_price_col) + F.col(max_price_col)) / 2
