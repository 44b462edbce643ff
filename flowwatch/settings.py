"""Default parameters of the detection system.

They are keyword defaults of the operators; nothing reads them at import
time except as defaults.
"""

import datetime as _dt

SEED = 42

# Training ends where the test period starts; the test period has no upper bound.
TEST_START = _dt.datetime(2025, 10, 1, 0, 0)

# Ensemble weights are learned on test hours before this time and judged on later ones.
WEIGHTS_FIT_END = _dt.datetime(2025, 12, 1, 0, 0)

# Injection runs of the repeated backtest.
BACKTEST_SEEDS = (42, 43, 44, 45, 46)

# Number of sensors kept in the master panel.
N_SENSORS = 18

# Accuracy thresholds, in percent, all inclusive.
RELIABLE_ACCURACY = 80.0
USABLE_ACCURACY = 50.0
ALERT_ACCURACY = 80.0

# Lags and rolling window, counted in rows of a sensor's series.
LAGS = (1, 24, 168)
ROLLING_WINDOW = 24

# Seasonal detector: weekly period on hourly data, robust fit, cut on the z-score.
SEASONAL_PERIOD = 168
SEASONAL_CUT = 3.5

# Isolation forest and boosted trees.
CONTAMINATION = 0.02
N_TREES = 200
FORECAST_CUT = 3.5

# The twelve model features: calendar, lags, rolling statistics and weather.
MODEL_FEATURES = (
    "hour",
    "dow",
    "month",
    "is_weekend",
    "lag_1h",
    "lag_24h",
    "lag_168h",
    "rolling_mean_24h",
    "rolling_std_24h",
    "temperature_2m",
    "precipitation",
    "wind_speed_10m",
)

# Ensemble percentile and the sweep used to check threshold stability.
ENSEMBLE_PERCENTILE = 99.0
SWEEP_PERCENTILES = (95.0, 97.0, 99.0, 99.5, 99.9)

# Episodes, event matching and the F-beta weight.
EPISODE_GAP_HOURS = 3
EVENT_TOLERANCE_HOURS = 6
BETA = 0.5

# Rain: an hour is wet above this precipitation, in millimetres.
WET_PRECIPITATION = 0.1
