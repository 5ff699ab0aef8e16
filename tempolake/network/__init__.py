"""Station network analysis: registry, neighbours, maps and cross-station time series."""

from tempolake.network.files import file_station_links
from tempolake.network.homogeneity import (
    homogenized_temperature,
    network_temperature_index,
)
from tempolake.network.maps import gridded_daily_temperature, rain_systems
from tempolake.network.registry import (
    station_position_history,
    station_registry_upsert,
    station_succession,
)
from tempolake.network.station_days import archives_to_station_days

__all__ = [
    "archives_to_station_days",
    "file_station_links",
    "gridded_daily_temperature",
    "homogenized_temperature",
    "network_temperature_index",
    "rain_systems",
    "station_position_history",
    "station_registry_upsert",
    "station_succession",
]
