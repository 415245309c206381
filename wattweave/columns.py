"""Column names and column groups shared across the library.

A *unit* groups customers by county, business flag and product type. A *flow* is consumption or
production. A *series* is one flow of one unit. A *block* holds the data available at one daily forecast time.
"""

UNIT = "prediction_unit_id"
FLOW = "is_consumption"
TIME = "datetime"
BLOCK = "data_block_id"
TARGET = "target"
PREDICTION = "target_predicting"

CONSUMPTION = 1
PRODUCTION = 0
FLOW_NAMES = {CONSUMPTION: "consumption", PRODUCTION: "production"}

SERIES_KEY = (UNIT, FLOW)
READING_KEY = (UNIT, FLOW, TIME)
SEGMENT_KEY = ("county", "is_business", "product_type")
READING_COLUMNS = (*SEGMENT_KEY, TARGET, FLOW, TIME, BLOCK, "row_id", UNIT)

CALENDAR = ("year", "month", "day", "hour")
CAPACITY = ("eic_count", "installed_capacity")
GAS_PRICES = ("lowest_price_per_mwh", "highest_price_per_mwh")
POWER_PRICE = "euros_per_mwh"

# Core weather measures shared by the historical and forecast feeds.
WEATHER = (
    "temperature",
    "dewpoint",
    "cloudcover_total",
    "cloudcover_low",
    "cloudcover_mid",
    "cloudcover_high",
    "direct_solar_radiation",
    "snowfall",
)
NATIONAL_WEATHER = tuple(f"{measure}_hist_mean" for measure in WEATHER)
COUNTY_WEATHER = tuple(f"{measure}_hist_mean_by_county" for measure in WEATHER)
FEED_COLUMNS = (*CAPACITY, *GAS_PRICES, POWER_PRICE, *NATIONAL_WEATHER, *COUNTY_WEATHER)

# Candidate explanatory variables for a series, and the subset used to describe hourly conditions.
FACTORS = (*CAPACITY, *NATIONAL_WEATHER, *COUNTY_WEATHER)
MAIN_FACTORS = (
    "installed_capacity",
    "temperature_hist_mean",
    "dewpoint_hist_mean",
    "cloudcover_total_hist_mean",
    "cloudcover_low_hist_mean",
    "direct_solar_radiation_hist_mean",
    "snowfall_hist_mean",
)
CONDITIONS = (TARGET, *MAIN_FACTORS)

# The previous day's readings are not available at forecast time, so lags start at two days.
LAG_DAYS = range(2, 8)
LAG_NAME = "target_{}_days_ago"
LAGS = tuple(LAG_NAME.format(days) for days in LAG_DAYS)
HOUR_ENCODING = ("sin_hour", "cos_hour")
LAG_STATISTICS = ("target_mean", "target_std", "target_var")

MEASURED_COLUMNS = (*SEGMENT_KEY, TARGET, FLOW, *CALENDAR, *FEED_COLUMNS)
ANALYSIS_COLUMNS = (UNIT, TIME, *MEASURED_COLUMNS)
MODEL_COLUMNS = (*MEASURED_COLUMNS, *LAGS, *HOUR_ENCODING, *LAG_STATISTICS)
FEATURES = tuple(name for name in MODEL_COLUMNS if name != TARGET)
