"""Jobs that build and maintain the bronze, silver and gold layers."""

from tempolake.plans.bronze import archives_to_bronze, bronze_rerun_next_year
from tempolake.plans.chain import archives_to_gold, full_history_backfill
from tempolake.plans.corrections import (
    gold_changes_after_corrections,
    silver_apply_corrections,
)
from tempolake.plans.gold import gold_slice_read, rule_driven_rollup, silver_to_gold
from tempolake.plans.merges import silver_incremental_loads, silver_upsert_from_bronze
from tempolake.plans.retraction import retract_source_files
from tempolake.plans.silver import bronze_to_silver, silver_partition_replace

__all__ = [
    "archives_to_bronze",
    "archives_to_gold",
    "bronze_rerun_next_year",
    "bronze_to_silver",
    "full_history_backfill",
    "gold_changes_after_corrections",
    "gold_slice_read",
    "retract_source_files",
    "rule_driven_rollup",
    "silver_apply_corrections",
    "silver_incremental_loads",
    "silver_partition_replace",
    "silver_to_gold",
    "silver_upsert_from_bronze",
]
