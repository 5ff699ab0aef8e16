"""Models trained on sensor readings: forecasting, imputation, fault detection and similarity search."""

from tempolake.models.analogs import analog_days
from tempolake.models.anomalies import reading_anomaly_scores
from tempolake.models.faults import sensor_fault_classifier
from tempolake.models.forecasts import next_day_max_forecast, rain_tomorrow_forecast
from tempolake.models.patterns import climate_zones, weather_components
from tempolake.models.radiation import radiation_imputation

__all__ = [
    "analog_days",
    "climate_zones",
    "next_day_max_forecast",
    "radiation_imputation",
    "rain_tomorrow_forecast",
    "reading_anomaly_scores",
    "sensor_fault_classifier",
    "weather_components",
]
