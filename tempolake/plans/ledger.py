"""Ledgers of corrections and retractions, stored inside the silver layer so that later writes preserve them."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tempolake.functions.clock import Month
from tempolake.operators.joins import with_join_hint
from tempolake.operators.patches import MaterializedPatches
from tempolake.schema import SILVER_PARTITION
from tempolake.settings import Settings
from tempolake.sources.layers import Layer
from tempolake.sources.scratch import IntermediateTables


def correction_ledger(silver: Layer) -> Layer:
    """Return the ledger of applied corrections and their rows' non-metric columns, partitioned by row UTC year."""
    year_col, month_col = SILVER_PARTITION
    return Layer(
        silver.spark,
        (silver.folder / "_corrections/applied").path,
        (year_col,),
        sort_by=(month_col,),
    )


def read_ledger_entries(
    silver: Layer, months: Collection[Month] | None = None
) -> DataFrame | None:
    """Read corrections for the given silver months (all by default), or return None if the ledger is empty."""
    ledger = correction_ledger(silver)
    if ledger.is_empty():
        return None
    if months is None:
        return ledger.read()
    return ledger.read({month[:1] for month in months}).filter(silver.within(months))


def load_active_patches(
    silver: Layer,
    settings: Settings,
    work: IntermediateTables,
    months: Collection[Month] | None = None,
) -> MaterializedPatches | None:
    """Load the patches to reapply to rows written to these months, or return None if the ledger is empty."""
    entries = read_ledger_entries(silver, months)
    return (
        None
        if entries is None
        else MaterializedPatches(entries, settings.range_rules, work)
    )


def retraction_ledger(silver: Layer) -> Layer:
    """Return the ledger of source file names retracted from the layer."""
    schema = StructType().add("source_file", "string")
    return Layer(
        silver.spark,
        (silver.folder / "_retractions/files").path,
        (),
        fixed_schema=schema,
    ).as_dealt()


def exclude_retracted_files(bronze: DataFrame, silver: Layer) -> DataFrame:
    """Filter out bronze rows whose source file has been retracted from the silver layer."""
    ledger = retraction_ledger(silver)
    ledger.recover()
    if ledger.is_empty():
        return bronze
    retracted_files = ledger.read()
    return bronze.join(
        with_join_hint(retracted_files, retracted_files.count()), "source_file", "anti"
    )
