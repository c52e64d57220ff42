"""Read the full event history across Silver and the retention archive."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.dedup import drop_existing_keys
from fleetlens.schemas import REPRESENTED_COUNT
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.tables import date_partition_filter


def all_events(
    namespace: Namespace, dates: Iterable[date | None] | None = None
) -> DataFrame:
    """Return Silver and archived events without duplicates, optionally filtered to `dates`."""
    date_filter = (
        F.lit(True) if dates is None else date_partition_filter("event_date", dates)
    )
    silver = namespace.silver.read().where(date_filter)
    if not namespace.archive.exists():
        return silver
    return union_with_archive(silver, namespace.archive.read().where(date_filter))


def union_with_archive(silver: DataFrame, archive: DataFrame) -> DataFrame:
    """Union Silver with the archive, deduplicating events that appear in both.

    Retention archives rows before deleting them, so an interrupted run can leave them in both
    tables. Only rows on archived dates that have not been downsampled yet need to be checked.
    """
    max_archived_date = archive.agg(F.max(F.unix_date("event_date"))).first()[0]
    may_be_archived = F.unix_date("event_date") <= F.lit(max_archived_date)
    if REPRESENTED_COUNT in silver.columns:
        may_be_archived &= F.col(REPRESENTED_COUNT).isNull()
    unarchived = drop_existing_keys(silver.where(may_be_archived), archive, "event_id")
    deduplicated = (
        silver.where(~may_be_archived.eqNullSafe(True))
        .union(unarchived)
        .drop(REPRESENTED_COUNT)
    )
    return deduplicated.unionByName(archive, allowMissingColumns=True)


def read_loaded_event_ids(namespace: Namespace) -> DataFrame:
    """Return every `event_id` in Silver and the archive."""
    event_ids = namespace.silver.read().select("event_id")
    if namespace.archive.exists():
        return event_ids.union(namespace.archive.read().select("event_id"))
    return event_ids
