"""Streaming jobs. All of them resume from their checkpoints and never drop late-arriving rows."""

from tempolake.streaming.board import stream_latest_conditions
from tempolake.streaming.correction_trail import stream_correction_matches
from tempolake.streaming.heat_episodes import stream_heat_episodes
from tempolake.streaming.late_rows import stream_late_row_monitor
from tempolake.streaming.layers import (
    stream_archives_to_bronze,
    stream_bronze_to_silver,
    stream_silver_to_gold,
)
from tempolake.streaming.rain_alerts import stream_rain_alerts

__all__ = [
    "stream_archives_to_bronze",
    "stream_bronze_to_silver",
    "stream_correction_matches",
    "stream_heat_episodes",
    "stream_late_row_monitor",
    "stream_latest_conditions",
    "stream_rain_alerts",
    "stream_silver_to_gold",
]
