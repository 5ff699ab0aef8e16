"""Data quality checks and repairs for the hourly readings in silver."""

from tempolake.quality.checks import (
    internal_consistency_report,
    rule_driven_range_check,
)
from tempolake.quality.clipping import outlier_clipping
from tempolake.quality.coverage import (
    cross_file_dedup,
    station_month_completeness,
    station_outages,
    temperature_gap_fill,
)
from tempolake.quality.sensors import (
    mask_faulty_periods,
    stuck_sensor_runs,
    temperature_spikes,
)

__all__ = [
    "cross_file_dedup",
    "internal_consistency_report",
    "mask_faulty_periods",
    "outlier_clipping",
    "rule_driven_range_check",
    "station_month_completeness",
    "station_outages",
    "stuck_sensor_runs",
    "temperature_gap_fill",
    "temperature_spikes",
]
