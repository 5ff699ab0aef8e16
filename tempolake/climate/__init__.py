"""Climate reports built from hourly readings and the daily mart."""

from tempolake.climate.drought import (
    daily_evapotranspiration,
    drought_index,
    dry_spells,
    soil_water_balance,
)
from tempolake.climate.rain import (
    monthly_rain_matrix,
    rain_events,
    rain_intensity_maxima,
    rain_return_levels,
    wettest_days_by_state,
)
from tempolake.climate.seasons import rainy_season_onset
from tempolake.climate.summaries import (
    annual_extreme_indices,
    daily_in_station_zone,
    region_state_rollup,
)
from tempolake.climate.temperature import (
    daily_heat_stress,
    diurnal_cycle,
    heat_waves,
    temperature_percentiles,
    temperature_trend,
)
from tempolake.climate.towns import (
    daily_temperature_anomalies,
    monthly_climate_summary,
    record_breaking_days,
    rolling_daily_trends,
)
from tempolake.climate.wind import (
    daily_peak_gust,
    daily_vector_wind,
    wind_power_potential,
    wind_rose,
)

__all__ = [
    "annual_extreme_indices",
    "daily_evapotranspiration",
    "daily_heat_stress",
    "daily_in_station_zone",
    "daily_peak_gust",
    "daily_temperature_anomalies",
    "daily_vector_wind",
    "diurnal_cycle",
    "drought_index",
    "dry_spells",
    "heat_waves",
    "monthly_climate_summary",
    "monthly_rain_matrix",
    "rain_events",
    "rain_intensity_maxima",
    "rain_return_levels",
    "rainy_season_onset",
    "record_breaking_days",
    "region_state_rollup",
    "rolling_daily_trends",
    "soil_water_balance",
    "temperature_percentiles",
    "temperature_trend",
    "wettest_days_by_state",
    "wind_power_potential",
    "wind_rose",
]
