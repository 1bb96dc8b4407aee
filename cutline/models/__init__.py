"""Feature preparation and model families trained on Spark."""
