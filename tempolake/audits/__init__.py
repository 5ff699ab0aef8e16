"""Audit reports on ingestion, rejected records and the contents of each layer."""

from tempolake.audits.archives import (
    archive_entry_status,
    header_drift_report,
    ingest_counts_by_year,
    malformed_line_quarantine,
    preamble_catalog,
)
from tempolake.audits.cells import frequent_bad_cells, metric_cell_profile
from tempolake.audits.deliveries import delivery_latency, download_revisions
from tempolake.audits.labels import municipality_label_variants
from tempolake.audits.mart import gold_day_coverage
from tempolake.audits.rejects import (
    duplicate_conflicts,
    layer_reconciliation,
    rejected_row_quarantine,
    silver_drop_counts,
)
from tempolake.audits.sketches import approx_metric_quantiles, approx_station_hours

__all__ = [
    "approx_metric_quantiles",
    "approx_station_hours",
    "archive_entry_status",
    "delivery_latency",
    "download_revisions",
    "duplicate_conflicts",
    "frequent_bad_cells",
    "gold_day_coverage",
    "header_drift_report",
    "ingest_counts_by_year",
    "layer_reconciliation",
    "malformed_line_quarantine",
    "metric_cell_profile",
    "municipality_label_variants",
    "preamble_catalog",
    "rejected_row_quarantine",
    "silver_drop_counts",
]
