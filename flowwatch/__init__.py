"""flowwatch: anomaly detection for hourly sensor counts on Spark.

The package turns raw daily count and accuracy exports into an hourly
panel (the *master*), scores every sensor-hour with several detectors,
combines the scores into calibrated alerts and episodes that leave out
sensor faults, and evaluates the alerts without labels.

Every operator is a function from DataFrames to a DataFrame, so jobs are
plain chains of ``DataFrame.transform`` calls that Catalyst plans as one
query.
"""

__version__ = "0.1.0"
