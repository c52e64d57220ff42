"""Registry of streaming jobs, keyed by checkpoint name."""

from collections.abc import Callable

from fleetlens.sources.namespace import Namespace
from fleetlens.streaming import (
    bounded_dedup,
    chatty_trucks,
    feed_monitor,
    fix_recovery,
    gold_refresh,
    home_crossings,
    late_routing,
    latest_position,
    odometer,
    region_windows,
    sessions,
    silence_alerts,
)

Consumer = Callable[[Namespace], None]

BRONZE_CONSUMERS: dict[str, Consumer] = {
    bounded_dedup.JOB: bounded_dedup.deduplicate_within_a_day,
    chatty_trucks.JOB: chatty_trucks.count_events_per_truck,
    feed_monitor.JOB: feed_monitor.monitor_feed,
    fix_recovery.JOB: fix_recovery.track_fix_recoveries,
    late_routing.JOB: late_routing.route_late_events,
    latest_position.JOB: latest_position.track_latest_positions,
    silence_alerts.JOB: silence_alerts.watch_for_silence,
}
SILVER_CONSUMERS: dict[str, Consumer] = {
    gold_refresh.JOB: gold_refresh.refresh_gold,
    home_crossings.JOB: home_crossings.track_home_crossings,
    odometer.JOB: odometer.track_odometers,
    region_windows.JOB: region_windows.track_region_windows,
    sessions.JOB: sessions.track_sessions,
}
CONSUMERS = BRONZE_CONSUMERS | SILVER_CONSUMERS


def run_silver_consumers(namespace: Namespace) -> None:
    """Run each Silver consumer that has a checkpoint in this namespace."""
    for job, consumer in SILVER_CONSUMERS.items():
        if namespace.files.exists(namespace.checkpoint(job)):
            consumer(namespace)
