"""A Spark data lake for hourly weather-station readings: raw bronze, cleaned silver and daily gold aggregates."""

__version__ = "0.1.0"
