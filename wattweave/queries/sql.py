"""SQL fragments shared by the DuckDB versions of the queries."""

from collections.abc import Iterable

from wattweave.functions.numeric import NOISE_THRESHOLD

SERIES = "prediction_unit_id, is_consumption"
KEY = f"{SERIES}, datetime"

READINGS = f"""
SELECT * FROM meter_readings WHERE target IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY row_id DESC) = 1
"""

CALENDAR = """
year(datetime)::INT AS year, month(datetime)::INT AS month, day(datetime)::INT AS day, hour(datetime)::INT AS hour
"""

PRODUCT_LABEL = """
CASE product_type WHEN 0 THEN 'Combined' WHEN 1 THEN 'Fixed' WHEN 2 THEN 'General service' ELSE 'Spot' END
"""


def format_each(template: str, values: Iterable[object], separator: str = ", ") -> str:
    """Substitute each value for `{0}` in the template and join the results with `separator`."""
    return separator.join(template.format(value) for value in values)


def denoised(expr: str) -> str:
    return f"CASE WHEN abs({expr}) < {NOISE_THRESHOLD} THEN 0 ELSE {expr} END"


def safe_log(expr: str) -> str:
    return f"CASE WHEN {expr} = 0 THEN 0 WHEN {expr} > 0 THEN ln({expr}) END"
