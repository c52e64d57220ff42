"""Registry of reports by name, with the input tables each one reads from a namespace."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetlens.jobs import truck_history
from fleetlens.plans.models import (
    depot_forecast,
    missing_speeds,
    unusual_days,
    usage_clusters,
)
from fleetlens.plans.places import depots, encounters, grids, roads
from fleetlens.plans.quality import landing, loaded_events, raw_events, restatements
from fleetlens.plans.reports import distances, drivers, utilization
from fleetlens.plans.sketches import counts, similar_routes
from fleetlens.plans.tracks import cleaning, episodes, hops, simplify
from fleetlens.session import working_tables
from fleetlens.sources.history import all_events
from fleetlens.sources.landing import landed_files
from fleetlens.sources.namespace import Namespace
from fleetlens.sources.tables import Table
from fleetlens.streaming import chatty_trucks

_INPUTS: dict[str, Callable[[Namespace], DataFrame]] = {
    "landing": landed_files,
    "bronze": lambda namespace: namespace.bronze.read(),
    "silver": all_events,
    "register": lambda namespace: namespace.register.read(),
    "changes": lambda namespace: namespace.truck_changes.read(),
    "depots": lambda namespace: namespace.depots.read(),
    "area_sketches": lambda namespace: namespace.table(counts.AREA_SKETCH_TABLE).read(),
    "event_counters": lambda namespace: namespace.table(chatty_trucks.JOB).read(),
}


@dataclass(frozen=True)
class Report:
    """A DataFrame transformation and the names of its inputs."""

    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ("silver",)

    @property
    def purpose(self) -> str:
        return self.compute.__doc__.splitlines()[0]

    def over(self, namespace: Namespace) -> DataFrame:
        return self.compute(*(_INPUTS[name](namespace) for name in self.inputs))


REPORTS = {
    "landing_file_audit": Report(landing.audit_files, ("landing",)),
    "landing_sequence_gaps": Report(landing.missing_file_ranges, ("landing", "bronze")),
    "duplicate_records": Report(raw_events.repeated_events, ("bronze",)),
    "load_reconciliation": Report(
        raw_events.fates_of_loaded_files, ("bronze", "silver")
    ),
    "tracker_health": Report(raw_events.tracker_faults, ("bronze",)),
    "rejection_rate_alerts": Report(raw_events.hourly_rejection_rates, ("bronze",)),
    "resent_readings": Report(loaded_events.resent_events),
    "arrival_lateness": Report(loaded_events.lateness_per_truck),
    "position_anomalies": Report(loaded_events.anomalous_positions),
    "register_reconciliation": Report(
        loaded_events.registration_status, ("silver", "register")
    ),
    "gold_restatements": Report(restatements.restated_days),
    "driver_at_event_time": Report(
        truck_history.assignments_at_event_time, ("silver", "changes", "register")
    ),
    "fleet_rollup": Report(distances.depot_rollup),
    "top_trucks_by_distance": Report(distances.farthest_trucks, ("silver", "register")),
    "local_day_summary": Report(distances.local_days, ("silver", "register", "depots")),
    "driver_weekly_summary": Report(drivers.driver_weeks),
    "driver_daily_hours": Report(drivers.driving_hours),
    "driving_spells": Report(drivers.spells_between_breaks),
    "driver_safety_summary": Report(drivers.safety_records),
    "rolling_utilization": Report(
        utilization.daily_utilization, ("silver", "register")
    ),
    "peak_active_trucks": Report(utilization.peak_concurrency, ("silver", "register")),
    "hop_distances": Report(hops.hops_of),
    "harsh_speed_changes": Report(hops.harsh_changes),
    "track_resample": Report(hops.resampled_tracks),
    "trips": Report(episodes.trips_of),
    "idle_stops": Report(episodes.stops_of),
    "speeding_episodes": Report(episodes.speeding_of),
    "origin_destination_flows": Report(episodes.trip_flows),
    "glitch_free_distance": Report(cleaning.distance_without_glitches),
    "track_smoothing": Report(cleaning.smoothed_tracks),
    "track_simplify": Report(simplify.simplified_tracks),
    "traffic_grid": Report(grids.hourly_traffic),
    "stop_sites": Report(grids.standing_sites),
    "signal_dead_zones": Report(grids.outages_per_cell),
    "depot_visits": Report(depots.yard_visits, ("silver", "depots", "register")),
    "depot_occupancy": Report(depots.yard_occupancy, ("silver", "depots", "register")),
    "home_depot_audit": Report(depots.observed_homes, ("silver", "depots", "register")),
    "nearest_depot": Report(depots.day_end_depots, ("silver", "depots", "register")),
    "depot_service_areas": Report(depots.service_areas, ("silver", "depots")),
    "truck_encounters": Report(encounters.encounters_of),
    "convoy_groups": Report(encounters.convoys_of),
    "road_segments": Report(roads.used_segments),
    "road_network_inference": Report(roads.matched_trips),
    "approx_active_trucks": Report(counts.trucks_per_area, ("area_sketches",)),
    "approx_chatty_trucks": Report(chatty_trucks.chatty_trucks, ("event_counters",)),
    "approx_speed_percentiles": Report(counts.speed_percentiles),
    "approx_similar_routes": Report(similar_routes.similar_routes),
    "truck_usage_clusters": Report(usage_clusters.usage_profiles),
    "speed_imputation": Report(missing_speeds.estimated_speeds),
    "depot_activity_forecast": Report(
        depot_forecast.depot_forecasts, ("silver", "register")
    ),
    "unusual_truck_days": Report(unusual_days.scored_truck_days),
}


def publish_report(namespace: Namespace, name: str) -> Table:
    """Compute a report and overwrite the namespace's `report_<name>` table with the result."""
    table = namespace.table(f"report_{name}")
    with working_tables(namespace.spark):
        table.replace(REPORTS[name].over(namespace))
    return table
