"""Command-line interface. Each command runs one job on one namespace, from any scheduler.

    python -m fleetlens --root s3a://bucket/fleet --namespace prod load

A command handler takes the namespace plus its own keyword arguments, and its docstring is used as
the help text. A failed job raises an exception, so the process exits with a non-zero status.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from fleetlens.jobs import maintenance, register
from fleetlens.jobs.bronze import load_bronze
from fleetlens.jobs.erasure import erase_former_drivers
from fleetlens.jobs.full_load import run_full_load
from fleetlens.jobs.gold import build_gold
from fleetlens.jobs.nightly import run_nightly_pipeline
from fleetlens.jobs.redrive import redrive_quarantine
from fleetlens.jobs.sampling import copy_sample
from fleetlens.jobs.silver import SilverOptions, import_history, load_silver
from fleetlens.jobs.truck_history import build_versions
from fleetlens.plans.catalogue import REPORTS, publish_report
from fleetlens.plans.models import trip_durations, vehicle_types
from fleetlens.plans.quality.landing import (
    infer_schema,
    rescue_values,
    schema_with_fields,
)
from fleetlens.plans.sketches.counts import store_area_sketches
from fleetlens.plans.sketches.loaded_ids import add_loaded_ids, probe_loaded_ids
from fleetlens.plans.tracks.export import export_routes
from fleetlens.schemas import REGISTER_SCHEMA
from fleetlens.session import build_session
from fleetlens.sources.history import all_events
from fleetlens.sources.landing import landed_files
from fleetlens.sources.namespace import SESSION_CATALOG, Namespace
from fleetlens.streaming.followers import CONSUMERS

Argument = tuple[str, dict]
_COMMANDS: dict[str, tuple[Callable[..., None], Sequence[Argument]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetlens").setLevel(logging.INFO)
    arguments = vars(_build_parser().parse_args(argv))
    common_keys = ("command", "root", "namespace", "catalog")
    command, root, name, catalog = (arguments.pop(key) for key in common_keys)
    handler, _ = _COMMANDS[command]
    handler(
        Namespace(build_session(f"fleetlens {name} {command}"), root, name, catalog),
        **arguments,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "fleetlens", description="Load and analyse a fleet's GPS events."
    )
    parser.add_argument(
        "--root", required=True, help="the folder that holds all namespaces"
    )
    parser.add_argument(
        "--namespace", required=True, help="the environment, such as dev or prod"
    )
    parser.add_argument(
        "--catalog", default=SESSION_CATALOG, help="the catalog of its tables"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
    return parser


def _register_command(name: str, *arguments: Argument) -> Callable:
    def decorator(handler: Callable[..., None]) -> Callable[..., None]:
        _COMMANDS[name] = handler, arguments
        return handler

    return decorator


def _argument(flag: str, help_text: str, **options) -> Argument:
    return flag, {"help": help_text, **options}


_PARQUET_SOURCE_ARG = _argument("source", "a Parquet file or folder")
_SINCE_ARG = _argument(
    "--since", "the first event date to include", type=date.fromisoformat
)
_FIXED_SCHEMA_ARG = _argument(
    "--fixed-schema",
    "drop new fields instead of adding them",
    action="store_false",
    dest="evolve",
)


@_register_command(
    "seed", _argument("source", "the trucks: Parquet, or a .csv file with a header")
)
def _seed(namespace: Namespace, source: str) -> None:
    """Create the truck register if needed and insert any missing trucks."""
    reader = namespace.spark.read
    if source.endswith(".csv"):
        csv_options = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}
        trucks = reader.csv(source, REGISTER_SCHEMA, **csv_options)
    else:
        trucks = reader.parquet(source)
    register.seed_register(namespace, trucks)


@_register_command(
    "migrate",
    _argument("--column", "the column to add", default="vehicle_type"),
    _argument("--type", "its SQL type", default="string", dest="sql_type"),
)
def _migrate(namespace: Namespace, column: str, sql_type: str) -> None:
    """Add a column to the register if it does not exist."""
    register.add_register_column(namespace, column, DataType.fromDDL(sql_type))


@_register_command("apply-changes", _PARQUET_SOURCE_ARG)
def _apply_changes(namespace: Namespace, source: str) -> None:
    """Apply change records to the register and rebuild the truck version history."""
    namespace.truck_changes.append(namespace.spark.read.parquet(source))
    register.apply_truck_changes(namespace)
    build_versions(namespace)


@_register_command("import-depots", _PARQUET_SOURCE_ARG)
def _import_depots(namespace: Namespace, source: str) -> None:
    """Overwrite the depots table."""
    namespace.depots.replace(namespace.spark.read.parquet(source))


@_register_command("import-history", _PARQUET_SOURCE_ARG)
def _import_history(namespace: Namespace, source: str) -> None:
    """Bootstrap Silver from historical events loaded elsewhere."""
    import_history(namespace, namespace.spark.read.parquet(source))


@_register_command("load", _FIXED_SCHEMA_ARG)
def _load(namespace: Namespace, evolve: bool) -> None:
    """Run bronze, silver and gold in order."""
    run_full_load(namespace, evolve)


@_register_command(
    "nightly",
    _argument("--night", "its UTC date, by default today", type=date.fromisoformat),
)
def _nightly(namespace: Namespace, night: date | None) -> None:
    """Run silver, redrive, retain and compact in order, and refresh Gold."""
    run_nightly_pipeline(namespace, night or datetime.now(timezone.utc).date())


@_register_command(
    "bronze",
    _argument(
        "--files-per-batch", "cut a backlog into batches of this many files", type=int
    ),
    _argument(
        "--add-fields", "load these fields from now on; see inspect-landing", nargs="+"
    ),
    _FIXED_SCHEMA_ARG,
)
def _bronze(namespace: Namespace, add_fields: list | None, **options) -> None:
    """Load the newly landed files into Bronze."""
    schema = schema_with_fields(namespace, add_fields) if add_fields else None
    load_bronze(namespace, schema, **options)


@_register_command(
    "silver",
    _argument(
        "--checkpoint", "a new name processes all of Bronze again", default="silver"
    ),
    _argument("--strict", "fail on an unreadable event time", action="store_true"),
    _argument("--bytes-per-batch", "cut a backlog into batches of this size", type=int),
)
def _silver(namespace: Namespace, **options) -> None:
    """Validate, deduplicate and enrich the new Bronze rows into Silver."""
    load_silver(namespace, SilverOptions(**options))


@_register_command("gold")
def _gold(namespace: Namespace) -> None:
    """Rebuild the daily summary per truck from Silver and its archive."""
    build_gold(namespace)


@_register_command(
    "follow",
    _argument(
        "jobs", "any of %(choices)s", nargs="+", choices=CONSUMERS, metavar="JOB"
    ),
)
def _run_streaming_jobs(namespace: Namespace, jobs: list[str]) -> None:
    """Run streaming jobs on all available data, then stop."""
    for job in jobs:
        CONSUMERS[job](namespace)


@_register_command("redrive")
def _redrive(namespace: Namespace) -> None:
    """Load the quarantined events whose coordinates can be repaired."""
    redrive_quarantine(namespace)


@_register_command("backfill")
def _backfill(namespace: Namespace) -> None:
    """Backfill the attributes of trucks that were registered late; run gold afterwards."""
    maintenance.backfill_attributes(namespace)


@_register_command("compact")
def _compact(namespace: Namespace) -> None:
    """Compact Silver's small files, sorting by truck and time."""
    maintenance.compact_silver(namespace)


@_register_command(
    "retain",
    _argument("--cutoff", "the first date to keep whole", type=date.fromisoformat),
)
def _apply_retention(namespace: Namespace, cutoff: date | None) -> None:
    """Downsample old events to one per truck every 15 minutes and archive the rest."""
    maintenance.apply_retention(namespace, cutoff)


@_register_command("erase-drivers")
def _erase_drivers(namespace: Namespace) -> None:
    """Erase the names of drivers no longer in the register from Silver, its archive and Gold."""
    erase_former_drivers(namespace)


@_register_command(
    "show",
    _argument("table", "leave it out to list the tables", nargs="?"),
    _argument("--rows", "how many rows to print", type=int, default=20),
)
def _show(namespace: Namespace, table: str | None, rows: int) -> None:
    """Preview the rows of a table."""
    if table:
        namespace.table(table).read().show(rows)
    else:
        print(*namespace.table_names(), sep="\n")


@_register_command("inspect-landing")
def _inspect_landing(namespace: Namespace) -> None:
    """Store the inferred schema of the landed JSON and the values that the event schema drops."""
    files = landed_files(namespace)
    infer_schema(namespace, files)
    rescue_values(namespace, files)


@_register_command(
    "report",
    _argument(
        "names", "any of %(choices)s", nargs="+", choices=REPORTS, metavar="NAME"
    ),
)
def _report(namespace: Namespace, names: list[str]) -> None:
    """Compute reports and store each as the table report_NAME."""
    for name in names:
        print(f"{publish_report(namespace, name).name}: {REPORTS[name].purpose}")


@_register_command("train")
def _train(namespace: Namespace) -> None:
    """Train and store the vehicle type and trip duration models, with holdout evaluation."""
    events = all_events(namespace)
    changes = namespace.truck_changes.read()
    type_predictions = vehicle_types.classify_trucks(namespace, events, changes)
    namespace.table("vehicle_type_checks").replace(type_predictions)
    duration_predictions = trip_durations.predict_recent_trips(namespace, events)
    namespace.table("trip_duration_checks").replace(duration_predictions)


@_register_command("predict-types", _SINCE_ARG)
def _predict_types(namespace: Namespace, since: date | None) -> None:
    """Predict every truck's vehicle type with the stored model."""
    features = vehicle_types.extract_driving_features(
        _read_silver_since(namespace, since)
    )
    predictions = vehicle_types.with_predicted_type(
        features, vehicle_types.load_type_model(namespace)
    )
    namespace.table("predicted_vehicle_types").replace(predictions)


@_register_command("predict-trips", _PARQUET_SOURCE_ARG)
def _predict_trips(namespace: Namespace, source: str) -> None:
    """Predict trip durations in minutes from truck_id, start_lat, start_lon, end_lat, end_lon."""
    model = trip_durations.load_duration_model(namespace)
    namespace.table("predicted_trips").replace(
        model.predict(namespace.spark.read.parquet(source))
    )


@_register_command("sketch", _SINCE_ARG)
def _update_sketches(namespace: Namespace, since: date | None) -> None:
    """Update the trucks-per-area and loaded-ID sketches with Silver events."""
    events = _read_silver_since(namespace, since)
    store_area_sketches(namespace, events)
    add_loaded_ids(namespace, events)


@_register_command("screen-ids", _PARQUET_SOURCE_ARG)
def _screen_ids(namespace: Namespace, source: str) -> None:
    """Probe the loaded-ID sketch to find events that may already be in Silver."""
    events = namespace.spark.read.parquet(source)
    namespace.table("screened_ids").replace(probe_loaded_ids(namespace, events))


@_register_command("export-routes", _SINCE_ARG)
def _export_routes(namespace: Namespace, since: date | None) -> None:
    """Write each truck's daily route as GeoJSON and print the output directory."""
    print(export_routes(namespace, _read_silver_since(namespace, since)))


@_register_command(
    "sample",
    _argument("target", "the new namespace to fill"),
    _argument("--seed", "the same seed draws the same trucks", type=int, default=0),
)
def _sample(namespace: Namespace, target: str, seed: int) -> None:
    """Sample a tenth of each region's trucks and copy them and their events to a test namespace."""
    trucks = register.read_truck_attributes(namespace)
    events = all_events(namespace)
    copy_sample(
        trucks, events, Namespace(namespace.spark, namespace.root, target), seed
    )


def _read_silver_since(namespace: Namespace, since: date | None) -> DataFrame:
    events = all_events(namespace)
    return events.where(F.col("event_date") >= since) if since else events
