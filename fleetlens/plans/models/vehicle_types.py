"""Predict a truck's vehicle type from its driving features with a random forest."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.readings import (
    has_plausible_speed,
    is_moving,
    is_stationary,
    max_reachable_km,
)
from fleetlens.functions.times import seconds_between
from fleetlens.jobs.register import get_latest_vehicle_types
from fleetlens.operators.ordered import with_previous
from fleetlens.operators.tracks import MAX_GAP_SECONDS, TRUCK_KEY, hop_km
from fleetlens.plans.models.training import (
    repartition_deterministically,
    latest_model_path,
    new_version,
)
from fleetlens.session import materialize
from fleetlens.sources.datasets import load_all
from fleetlens.sources.namespace import Namespace

MODEL_NAME = "vehicle_type"
MIN_EVENTS = 20
# Trucks whose ID ends with one of these suffixes are held out to evaluate the model.
TEST_ID_SUFFIXES = ["0", "3", "7"]
FEATURES = [
    "mean_kmh",
    "spread_kmh",
    "top_kmh",
    "standing_share",
    "interval_seconds",
    "hop_km",
]


def extract_driving_features(events: DataFrame) -> DataFrame:
    """Compute FEATURES for each truck with at least MIN_EVENTS events, filling nulls with -1."""
    reading_cols = ["event_ts", "lat", "lon", "speed_kmh"]
    steps = with_previous(
        events.dropna(subset=TRUCK_KEY),
        TRUCK_KEY,
        [*reading_cols, "event_id"],
        reading_cols,
    )
    seconds = seconds_between("previous_event_ts", "event_ts")
    is_driven = (
        is_moving()
        & (seconds <= MAX_GAP_SECONDS)
        & (hop_km() <= max_reachable_km(seconds))
    )
    speed = F.when(is_moving(), F.col("speed_kmh"))
    aggregations = (
        F.avg(speed),
        F.stddev_pop(speed),
        F.max(speed),
        F.avg(F.when(has_plausible_speed(), is_stationary().cast("int"))),
        F.avg(F.when(is_driven, seconds)),
        F.avg(F.when(is_driven, hop_km())),
    )
    # Cast to single precision to drop the digits that depend on summation order.
    features = (
        expr.cast("float").alias(name) for name, expr in zip(FEATURES, aggregations)
    )
    trucks = steps.groupBy(*TRUCK_KEY).agg(F.count("*").alias("events"), *features)
    return trucks.where(F.col("events") >= MIN_EVENTS).fillna(-1, FEATURES)


def train_type_model(
    namespace: Namespace, training_data: DataFrame
) -> PipelineModel | None:
    """Train and save a model on driving features with a `known_type`; return None if empty."""
    if training_data.isEmpty():
        return None
    pipeline = Pipeline(
        stages=[
            StringIndexer(
                inputCol="known_type", outputCol="label", stringOrderType="alphabetAsc"
            ),
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            RandomForestClassifier(
                numTrees=30, maxDepth=5, minInstancesPerNode=2, seed=1
            ),
        ]
    )
    model = pipeline.fit(repartition_deterministically(training_data, "truck_id"))
    with new_version(namespace, MODEL_NAME) as model_path:
        model.save(model_path)
    # Copy to drop the training summary: with two classes it references the SparkSession, which
    # breaks task serialization.
    return model.copy()


def load_type_model(namespace: Namespace) -> PipelineModel:
    """Load the latest model version for scoring new trucks."""
    return PipelineModel.load(latest_model_path(namespace, MODEL_NAME))


def with_predicted_type(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `predicted_type` to the output of `extract_driving_features`; null without a model."""
    if model is None:
        return features.withColumn("predicted_type", F.lit(None).cast("string"))
    indexer, *scoring_stages = model.stages
    predicted = F.get(F.lit(indexer.labels), F.col("prediction").cast("int"))
    scored = PipelineModel(scoring_stages).transform(features)
    return scored.select(*features.columns, predicted.alias("predicted_type"))


def classify_trucks(
    namespace: Namespace, events: DataFrame, changes: DataFrame
) -> DataFrame:
    """Train on the labelled trucks that are not held out, and predict every truck's type."""
    split = (
        F.when(F.col("known_type").isNull(), "unlabelled")
        .when(F.substring("truck_id", -1, 1).isin(TEST_ID_SUFFIXES), "test")
        .otherwise("train")
    )
    with_labels = extract_driving_features(events).join(
        get_latest_vehicle_types(changes), TRUCK_KEY, "left"
    )
    trucks = materialize(with_labels.withColumn("split", split))
    model = train_type_model(namespace, trucks.where(F.col("split") == "train"))
    predictions = with_predicted_type(trucks, model)
    return predictions.select("truck_id", "known_type", "split", "predicted_type")


def vehicle_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of each truck in a dataset, to fill in missing types in the register."""
    events, changes = load_all(spark, data_dir, "silver_history", "truck_changes")
    return classify_trucks(Namespace.temporary(spark), events, changes)
