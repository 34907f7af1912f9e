"""Fixed vocabularies of the market and weather feeds.

The signal catalogue and the areas and sites are data (tables); the lists
here are the names whose meaning the operators depend on.
"""

# The twelve generation sources, in catalogue order.
GENERATION_SOURCES = [
    "WIND_ONSHORE", "WIND_OFFSHORE", "SOLAR", "BIOMASS", "HYDROPOWER",
    "PUMPED_STORAGE", "NATURAL_GAS", "HARD_COAL", "BROWN_COAL", "NUCLEAR",
    "OTHER_CONVENTIONAL", "OTHER_RENEWABLE",
]

# Sources counted as renewable; pumped storage is only in the total.
RENEWABLE_SOURCES = [
    "WIND_ONSHORE", "WIND_OFFSHORE", "SOLAR", "BIOMASS", "HYDROPOWER",
    "OTHER_RENEWABLE",
]

WIND_SOURCES = ["WIND_ONSHORE", "WIND_OFFSHORE"]

# Fossil sources of the daily summary.
FOSSIL_SOURCES = ["NATURAL_GAS", "HARD_COAL", "BROWN_COAL", "OTHER_CONVENTIONAL"]

CONSUMPTION_SIGNALS = ["TOTAL_CONSUMPTION", "RESIDUAL_LOAD"]

# Day-ahead price series: the home bidding zone, then its eight neighbours.
HOME_ZONE = "DE_LU"
NEIGHBOUR_ZONES = [
    "AUSTRIA", "FRANCE", "NETHERLANDS", "POLAND", "SWITZERLAND", "CZECHIA",
    "DENMARK_1", "DENMARK_2",
]
PRICE_SIGNALS = [HOME_ZONE] + NEIGHBOUR_ZONES

# Region code under which the price series are published.
PRICE_REGION = "DE-LU"

# Published forecasts and the actual each one forecasts.
FORECAST_SIGNALS = [
    "FORECAST_WIND_ONSHORE", "FORECAST_WIND_OFFSHORE", "FORECAST_SOLAR",
    "FORECAST_WIND_SOLAR", "FORECAST_TOTAL",
]

MARKET_UNITS = ["MW", "EUR_MWH"]

# Hourly weather variables and their units, in request order.
WEATHER_VARIABLES = [
    "wind_speed_100m", "wind_direction_100m", "shortwave_radiation",
    "cloud_cover", "temperature_2m",
]
WEATHER_UNITS = ["km/h", "°", "W/m²", "%", "°C"]
WEATHER_UNIT_OF = dict(zip(WEATHER_VARIABLES, WEATHER_UNITS))

# Physical ranges for weather validation: (low, high), None is open.
WEATHER_RANGES = {
    "wind_speed_100m": (0.0, None),
    "wind_direction_100m": (0.0, 360.0),
    "shortwave_radiation": (0.0, None),
    "cloud_cover": (0.0, 100.0),
    "temperature_2m": (-60.0, 60.0),
}

# Weather data older than this many days comes from the archive endpoint.
ARCHIVE_LAG_DAYS = 5

DATASETS = ["market", "weather"]
