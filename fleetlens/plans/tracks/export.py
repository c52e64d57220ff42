"""Export daily routes as newline-delimited GeoJSON for mapping tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.ordered import with_row_number
from fleetlens.operators.tracks import TRACK_ORDER, TRUCK_DAY_KEY, track_events
from fleetlens.sources.datasets import load
from fleetlens.sources.history import all_events
from fleetlens.sources.namespace import Namespace

POINTS_PER_FEATURE = 1_000
_PROPERTY_COLUMNS = [*TRUCK_DAY_KEY, "piece"]


def build_route_features(
    events: DataFrame, points_per_feature: int = POINTS_PER_FEATURE
) -> DataFrame:
    """Build one GeoJSON `feature` per chunk of each truck-day; a single-event chunk is a Point."""
    numbered = with_row_number(
        track_events(events), TRUCK_DAY_KEY, TRACK_ORDER, "number"
    )
    chunk_index = F.floor((F.col("number") - 1) / points_per_feature).alias("piece")
    point = F.struct("number", F.array("lon", "lat").alias("position"))
    chunks = numbered.groupBy(*TRUCK_DAY_KEY, chunk_index).agg(
        F.sort_array(F.collect_list(point))["position"].alias("line")
    )

    def to_geojson(geom_type: str, coords_expr: str) -> Column:
        geometry = F.struct(
            F.lit(geom_type).alias("type"), F.expr(coords_expr).alias("coordinates")
        )
        properties = F.struct(*_PROPERTY_COLUMNS).alias("properties")
        return F.to_json(
            F.struct(
                F.lit("Feature").alias("type"), geometry.alias("geometry"), properties
            )
        )

    is_point = F.size("line") == 1
    feature = F.when(is_point, to_geojson("Point", "line[0]")).otherwise(
        to_geojson("LineString", "line")
    )
    return chunks.select("event_date", feature.alias("feature"))


def export_routes(namespace: Namespace, events: DataFrame | None = None) -> str:
    """Write routes for `events` (default: all loaded events) and return the output directory.

    Output is partitioned by date with dynamic partition overwrite, so pass complete days.
    """
    export_dir = f"{namespace.folder}/exports/routes"
    features = build_route_features(all_events(namespace) if events is None else events)
    features = features.hint("rebalance", "event_date")
    writer = features.write.partitionBy("event_date").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").text(export_dir)
    return export_dir


def read_routes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read exported features as rows, normalising each Point to an array of one position."""
    features = spark.read.schema(
        "geometry struct<type: string, coordinates: string>, "
        "properties struct<truck_id: string, event_date: date, piece: int>"
    ).json(export_dir)
    raw_coords = F.col("geometry.coordinates")
    is_point = F.col("geometry.type") == "Point"
    coords_json = F.when(is_point, F.format_string("[%s]", raw_coords)).otherwise(
        raw_coords
    )
    return features.withColumn(
        "coordinates", F.from_json(coords_json, "array<array<double>>")
    ).select(
        "properties.*",
        F.col("geometry.type").alias("geometry_type"),
        F.size("coordinates").alias("point_count"),
        "coordinates",
    )


def route_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a dataset's routes and read them back from the exported files."""
    export_dir = export_routes(
        Namespace.temporary(spark), load(spark, data_dir, "silver_history")
    )
    return read_routes(spark, export_dir)
