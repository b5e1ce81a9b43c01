"""Next-hour disruption forecasts for transit lines, from raw status polls, on Apache Spark."""
