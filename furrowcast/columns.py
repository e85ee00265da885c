"""Measure, feature and target column names shared by all jobs."""

SITE_DAY = ["site_id", "date"]
TARGET = "irrigation_amount"

# Daily weather measures per site.
MEASURES = [
    "max_temp_f",
    "min_temp_f",
    "mean_temp_f",
    "mean_humidity_pct",
    "precip_in",
    "avg_wind_mph",
    "max_wind_mph",
    "et0_in",
]

# Model table features. Evapotranspiration would leak the proxy target, so it is only a feature
# in tables with logged irrigation.
PROXY_FEATURES = [
    "max_temp_f",
    "min_temp_f",
    "mean_temp_f",
    "mean_humidity_pct",
    "precip_in",
    "avg_wind_mph",
    "max_wind_mph",
    "temp_3day_avg_f",
    "temp_5day_avg_f",
    "precip_3day_sum_in",
    "precip_5day_sum_in",
    "wind_3day_avg_mph",
    "days_since_rain",
    "previous_irrigation_amount",
    "days_since_irrigation",
    "day_of_year",
    "month",
]
LOGGED_FEATURES = [*PROXY_FEATURES, "et0_in", "et0_3day_sum_in"]

# Default input features for the irrigation models.
WEATHER_FEATURES = [
    "max_temp_f",
    "mean_humidity_pct",
    "avg_wind_mph",
    "precip_in",
    "temp_3day_avg_f",
]

# Random noise features used as controls, with their inclusive (min, max) ranges.
NOISE_RANGES = {
    "lucky_number": (1, 99),
    "barn_cat_naps": (0, 11),
    "dice_roll": (1, 6),
    "tractor_color_code": (1, 5),
    "songs_on_radio": (0, 39),
}

# Optional irrigation log columns.
LOG_TEXT_COLUMNS = ["field_name", "notes"]
LOG_NUMERIC_COLUMNS = ["pivot_runtime_hours", "pivot_speed_pct"]

# Source of a model table's target, and the fallback unit when no log specifies one.
PROXY_TARGET_TYPE = "proxy_et0_minus_precip"
PROXY_UNIT = "proxy_inches"
LOGGED_TARGET_TYPE = "real_farmer_irrigation"
UNKNOWN_UNIT = "unknown"

SPLITS = ["train", "val", "test"]
DEFAULT_SEED = 42
