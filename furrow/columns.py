"""Column names for the tables shared between jobs."""

YIELD_COL = "corn_yield_bu_acre"
TEMP_COL = "avg_temp_growing"
RAIN_COL = "total_rain_growing"

STATE_YEAR_KEY = ["state", "year"]
MONTH_KEY = ["state", "year", "month"]

# Monthly mean temperature in degrees Celsius, and precipitation in millimeters per day.
WEATHER_MEASURES = ["t2m", "prectotcorr"]
WEATHER_COLUMNS = [*MONTH_KEY, *WEATHER_MEASURES]

YIELD_COLUMNS = ["year", "state", YIELD_COL]
PANEL_MEASURES = [YIELD_COL, TEMP_COL, RAIN_COL]
PANEL_COLUMNS = ["year", "state", *PANEL_MEASURES]

NUMERIC_INPUTS = ["year", TEMP_COL, RAIN_COL]
MODEL_INPUTS = ["state", *NUMERIC_INPUTS]

# CSV header names expected by downstream scripts and dashboards.
EXPORT_HEADERS = {
    "year": "Year",
    "state": "State",
    "month": "Month",
    "t2m": "T2M",
    "prectotcorr": "PRECTOTCORR",
}
