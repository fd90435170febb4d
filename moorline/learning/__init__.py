"""Machine learning models for vessel tracks and port calls, trained and scored with Spark."""

# Split by vessel: rows from one vessel are highly correlated, so a row-level split would leak.
HOLDOUT_CONDITION = "pmod(mmsi, 5) = 0"
