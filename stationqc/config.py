"""Default settings for the station network. Jobs take them as arguments or from tables."""

from collections.abc import Mapping
from datetime import date, datetime

PROCESSING_YEAR = 2021
REPORT_DATE = date(2021, 2, 5)
REPORT_TIME = datetime(2021, 2, 5, 6)
REPORT_DAYS = 7
WIND_REPORT_STATIONS = (49, 50)
PRECIP_REPORT_STATIONS = (50,)

# No station was recording before this date; earlier timestamps indicate a logger clock error.
NETWORK_START = datetime(2019, 1, 1)

# Stations whose barometer reports in a different unit. Excluded from the pressure plot.
NONSTANDARD_BAROMETER_STATIONS = (42,)

# Minimum gust speed for an hour or day to be classified as windy.
WINDY_THRESHOLD_MPH = 45.0

# Minimum number of hourly readings for a day to count as complete.
MIN_COMPLETE_DAY_HOURS = 20

# Sentinel values that loggers write in place of a reading.
MISSING = -999.0
NOT_COLLECTED = -888.0
SENTINELS = (MISSING, NOT_COLLECTED)

# The file with the short 27-field layout. Its records rank after those of all other files.
LAST_FILE = "met42.dat"

Ranges = Mapping[str, tuple[float, float]]

# Inclusive (min, max) range for each validated measure. bat and pan are not range-checked.
VALID_RANGES: Ranges = {
    "airt": (-40.0, 50.0),
    "maxair": (-40.0, 50.0),
    "minair": (-40.0, 50.0),
    "rh": (0.0, 110.0),
    "ms": (0.0, 50.0),
    "vms": (0.0, 50.0),
    "dir": (-5.0, 365.0),
    "sddir": (0.0, 200.0),
    "maxw": (0.0, 70.0),
    "minw": (0.0, 50.0),
    "cm1": (-30.0, 80.0),
    "cm10": (-10.0, 50.0),
    "vp": (0.0, 30.0),
    "ppt": (0.0, 100.0),
    "sm10": (0.1, 20.0),
    "sm30": (0.1, 20.0),
    "sol": (-5.0, 500.0),
    "maxsol": (-5.0, 800.0),
    "minsol": (-5.0, 400.0),
    "evap": (0.0, 15.0),
    "th2o": (-10.0, 60.0),
    "bar": (0.0, 1030.0),
}

# Calibration divisors as (station, solar, rain). None leaves the sensor's readings unchanged.
CALIBRATION_DIVISORS = (
    (1, 1.023, 0.922),
    (40, 1.0117, 0.975),
    (41, 1.06395, 1.006),
    (42, 1.014, 0.960),
    (43, 0.9936, None),
    (44, 1.003, 1.016),
    (45, 0.9954, 0.903),
    (48, None, 0.94),
    (49, None, 0.94),
    (50, 2.777, None),
)

# Maps each calibrated measure to its sensor, which determines the divisor to apply.
SENSOR_BY_MEASURE = {
    "sol": "solar",
    "maxsol": "solar",
    "minsol": "solar",
    "ppt": "rain",
}
