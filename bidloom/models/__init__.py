"""Models trained on historical data, for cases where fixed thresholds are insufficient."""
