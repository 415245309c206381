"""Small versions of all input tables, covering every known data quality issue in the feeds.

All data is synthetic, including the malformed CSV lines.
"""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import make_arrow_table, at, make_reading
from wattweave.columns import WEATHER
from wattweave.period import DAY, HOUR
from wattweave.sources import schemas

# Days around New Year 2022, plus two that test a repeated day of the month and a date in 2023.
DAYS = (*range(-9, 3), 32, 365)
HOURS = [(day, hour) for day in DAYS for hour in range(24)]

# Unit id -> (county, business flag, product type, base level). County 2 has no station and unit 5 has no capacity.
PREDICTION_UNITS = {
    0: (0, 0, 0, 20),
    1: (0, 1, 1, 90),
    2: (1, 0, 2, 4),
    3: (2, 1, 9, 50),
    4: (1, 1, 3, 300),
    5: (0, 0, 7, 11),
}
IDLE_PANELS, NO_PANELS, MOVES = 2, 5, 4

# County, station longitude and latitude, then reported longitude and latitude. The last point matches no station.
WEATHER_GRID_POINTS = [
    (0, 0.0, 30.2, -0.02, 30.25),
    (0, -1.2, 30.0, -1.2, 30.0),
    (1, 0.3, 29.2, 0.34, 29.17),
    (None, None, None, 9.0, 9.0),
]
VALID_CSV_LINE = "0,0,0,1.5,1,2022-01-04 00:00:00,3,900000000,0"
# Field index -> values that make VALID_CSV_LINE invalid when substituted at that index.
INVALID_FIELD_VALUES = {
    0: ["", " 0", "+0", "1.0", "٣", "9223372036854775808"],
    1: ["2", "true", "01"],
    2: ["2147483648", "--1"],
    3: ["nan", "1e3", ".5", "5.", "Infinity", "−1", "9" * 400, "1.5 "],
    5: [
        "2022-02-30 00:00:00",
        "2022-01-04 24:00:00",
        "2022-01-04 00:30:00",
        "2022-1-4 00:00:00",
        "0000-01-01 00:00:00",
    ],
    8: ["0 ", "0\u0085"],
}
WRONG_FIELD_COUNT_LINES = [
    "",
    "0,0",
    VALID_CSV_LINE + ",",
    VALID_CSV_LINE * 700,
    VALID_CSV_LINE.replace("1.5", "1,5"),
]


def replace_field(index: int, value: str, line: str = VALID_CSV_LINE) -> str:
    fields = line.split(",")
    fields[index] = value
    return ",".join(fields)


def _solar_intensity(hour: int) -> float:
    return max(0.0, math.cos((hour - 12) / 3)) if 7 < hour < 17 else 0.0


def _inject_data_quality_issues(
    rows: list[dict], measure_cols: list[str], rng: random.Random, share: float = 0.02
) -> list[dict]:
    """Randomly drop rows, set measures to null and add duplicates, then shuffle the result."""
    sampled_rows = [row for row in rows if rng.random() > share]
    for row in rng.sample(sampled_rows, int(share * len(sampled_rows))):
        row[rng.choice(measure_cols)] = None
    sampled_rows += rng.sample(sampled_rows, math.ceil(share * len(sampled_rows)))
    return rng.sample(sampled_rows, len(sampled_rows))


def _generate_readings(rng: random.Random) -> list[dict]:
    arrivals = []
    for hour_index, (day, hour) in enumerate(HOURS):
        for unit, (county, is_business, product_type, base_level) in (
            PREDICTION_UNITS.items() if (day, hour) != (-2, 5) else ()
        ):
            for is_consumption in (1,) if unit == NO_PANELS else (0, 1):
                hourly_factor = (
                    1 + hour / 24
                    if is_consumption
                    else 0 if unit == IDLE_PANELS else 4 * _solar_intensity(hour)
                )
                target = round(
                    base_level
                    * hourly_factor
                    * rng.choices([rng.uniform(0.8, 1.2), 9, -1], [98, 1, 1])[0],
                    3,
                )
                current_county = (
                    0
                    if unit == MOVES and (day, hour, is_consumption) >= (1, 6, 1)
                    else county
                )
                segment = {
                    "county": current_county,
                    "is_business": is_business,
                    "product_type": product_type,
                }
                row, delay = (
                    make_reading(target, hour, day, unit, is_consumption, **segment),
                    rng.choices([0, 30], [98, 2])[0],
                )
                arrivals.append(
                    (
                        hour_index + delay,
                        row | {"data_block_id": day + rng.randint(0, delay // 24)},
                    )
                )
                if rng.random() < 0.03:
                    arrivals.append(
                        (
                            hour_index + 40,
                            row | {"target": rng.choice([None, target + 1])},
                        )
                    )
    arrivals.append((250, make_reading(7.0, 3, 1, unit=6)))
    arrivals += [
        (60 + hour, make_reading(0.1, hour, -6, unit=7, product_type=0))
        for hour in range(4)
    ]
    arrivals.append((70, make_reading(None, 3, -6, unit=8)))
    arrivals.sort(key=lambda pair: pair[0])
    ordered_rows = [
        row | {"row_id": 1000 * n - 5000} for n, (_, row) in enumerate(arrivals)
    ]
    return _inject_data_quality_issues(ordered_rows, ["target"], rng, share=0.01)


def _generate_weather_measures(timestamp: datetime, rng: random.Random) -> dict:
    measures = {name: round(rng.uniform(0, 100), 1) for name in WEATHER}
    snowfall = rng.choice([0, 0, 0, 0.1])
    return measures | {
        "direct_solar_radiation": round(400 * _solar_intensity(timestamp.hour)),
        "snowfall": snowfall,
    }


def _generate_observations(rng: random.Random) -> list[dict]:
    rows = []
    for day, hour in [
        (day, hour) for day in (-10, 30, 31, 363, 364) for hour in range(24)
    ] + HOURS:
        for *_, longitude, latitude in WEATHER_GRID_POINTS:
            is_off_hour = (day, hour) == (-4, 9) or rng.random() < 0.03
            timestamp = at(hour + is_off_hour / 3, day)
            block_id = day + 1 + (hour >= 11) + (rng.random() < 0.02)
            base_row = {
                "longitude": longitude,
                "latitude": latitude,
                "datetime": timestamp,
                "data_block_id": block_id,
            }
            rows.append(base_row | _generate_weather_measures(timestamp, rng))
    return _inject_data_quality_issues(rows, list(WEATHER), rng)


def _generate_forecasts(rng: random.Random) -> list[dict]:
    rows = [
        {
            "longitude": longitude,
            "latitude": latitude,
            "origin_datetime": at(2, day - 1),
            "data_block_id": day,
        }
        | {
            "hours_ahead": hours_ahead,
            "forecast_datetime": at(2 + hours_ahead, day - 1),
        }
        | _generate_weather_measures(at(2 + hours_ahead), rng)
        for day in DAYS
        for hours_ahead in range(1, 49)
        for *_, longitude, latitude in WEATHER_GRID_POINTS
    ]
    return _inject_data_quality_issues(rows, list(WEATHER), rng)


def _generate_capacities(rng: random.Random) -> list[dict]:
    rows = [
        {
            "county": county,
            "is_business": is_business,
            "product_type": product_type,
            "date": at(day=day).date(),
        }
        | {
            "eic_count": base_level + (unit < 2) * (day % 3),
            "installed_capacity": (unit != 2) * (base_level + day % 2 / 10),
        }
        | {"data_block_id": day + 2}
        for day in DAYS
        for unit, (
            county,
            is_business,
            product_type,
            base_level,
        ) in PREDICTION_UNITS.items()
        if unit != NO_PANELS
    ]
    rows[-13]["date"] -= DAY
    return _inject_data_quality_issues(
        rows, ["eic_count", "installed_capacity"], rng, share=0.05
    )


def _generate_gas_prices() -> list[dict]:
    rows = [
        {
            "forecast_date": at(day=day).date(),
            "origin_date": at(day=day - 1).date(),
            "data_block_id": day + 1,
        }
        | {
            "lowest_price_per_mwh": 60 + day % 7,
            "highest_price_per_mwh": None if day == 32 else 80 + day % 5,
        }
        for day in DAYS
        if day != -9
    ]
    return rows + rows[:2]


def _generate_power_prices(rng: random.Random) -> list[dict]:
    rows = [
        {"forecast_date": at(hour, day), "origin_date": at(hour, day) - 24 * HOUR}
        | {"data_block_id": day + 1 + (rng.random() < 0.03)}
        | {
            "euros_per_mwh": rng.choices(
                [round(rng.uniform(20, 200), 2), 0, -5], [96, 2, 2]
            )[0]
        }
        for day, hour in HOURS
    ]
    return _inject_data_quality_issues(rows, ["euros_per_mwh"], rng)


def write_tables(tables: dict[schemas.Table, list[dict]], folder: Path) -> str:
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), folder / f"{table.name}.parquet")
    return str(folder)
