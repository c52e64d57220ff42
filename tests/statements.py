"""Definitions for comparing jobs with their equivalent SQL statements."""

from fleetlens.jobs import (
    bronze,
    gold,
    maintenance,
    register,
    silver,
)
from fleetlens.plans.quality import landing

# Columns that vary between runs. They have no SQL equivalent but are never null.
NONDETERMINISTIC_COLUMNS = {
    bronze.bronze_ingest: "_ingest_ts",
    silver.silver_quarantine: "_quarantine_ts",
    silver.silver_quality_metrics: "processed_ts",
    maintenance.silver_compaction: "file_count",
}
