"""Time-to-landing prediction, in minutes, from a single position report.

Uses a regression tree on distance to destination, altitude, speed and vertical speed. A tree is
robust to outliers, can branch on destinations missing from the airport register, and only predicts
means of observed durations.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, unix_micros

from skyledger.functions.codes import is_non_empty
from skyledger.functions.geo import distance_km, is_valid_coordinate, place
from skyledger.functions.times import MINUTE, seconds_between
from skyledger.models.training import materialize_training_set
from skyledger.operators.ordered import SLICE_COLUMN, Ordering
from skyledger.plans.positions import get_track_points, with_previous_point
from skyledger.plans.registers import join_reference_table
from skyledger.tracks.legs import MAX_OBSERVED_GAP
from skyledger.workspace import checkpoint_dataframe

_TELEMETRY_COLUMNS = ["altitude", "speed", "vspeed"]
# Lower than any valid reading, so a single split isolates missing values.
_MISSING_SENTINEL = -1e6


def examples(reports: DataFrame) -> DataFrame:
    """Build labelled examples from airborne points that have a destination and no long gap before landing.

    ``landed_at`` is the timestamp of the next ground point, and ``actual_minutes`` is the time until then.
    """
    points = get_track_points(
        reports, "onground", "destination", *_TELEMETRY_COLUMNS
    ).filter("onground IS NOT NULL")
    segments = checkpoint_dataframe(with_previous_point(points, MAX_OBSERVED_GAP, []))
    # The next ground point or long gap determines the label. Reverse the time order to look ahead.
    boundary = expr(
        "IF(onground OR previous_last_update IS NULL,"
        " struct(last_update AS time, previous_last_update IS NOT NULL AS is_landing), NULL)"
    )
    reversed_segments = segments.withColumns(
        {SLICE_COLUMN: -col(SLICE_COLUMN), "countdown": -unix_micros("last_update")}
    )
    return (
        Ordering(["aircraft_id"], ["countdown"])
        .with_preceding(reversed_segments, stop=(F.min, boundary))
        .filter(expr("NOT onground AND stop.is_landing") & is_non_empty("destination"))
        .select(
            "report_id",
            "destination",
            *place(),
            *_TELEMETRY_COLUMNS,
            col("stop.time").alias("landed_at"),
            (seconds_between("last_update", "stop.time") / MINUTE).alias(
                "actual_minutes"
            ),
        )
    )


def train(points: DataFrame, airports: DataFrame, model_path: str) -> None:
    """Fit the model on the output of ``examples`` and save it to ``model_path``, which must not exist yet."""
    regressor = DecisionTreeRegressor(
        labelCol="actual_minutes",
        predictionCol="predicted_minutes",
        maxDepth=8,
        maxBins=128,
        minInstancesPerNode=10,
        seed=0,
    )
    regressor.fit(
        materialize_training_set(
            _with_features(points, airports).select("features", "actual_minutes")
        )
    ).save(model_path)


def score(points: DataFrame, airports: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_minutes`` using the model saved at ``model_path``."""
    predictions = DecisionTreeRegressionModel.load(model_path).transform(
        _with_features(points, airports)
    )
    return predictions.select(*points.columns, "predicted_minutes")


def _with_features(points: DataFrame, airports: DataFrame) -> DataFrame:
    destination_columns = dict(zip(place("goal_"), place()))
    enriched = join_reference_table(
        points,
        airports.filter(is_valid_coordinate(place())),
        "airport_id",
        {"destination": "iata_code"},
        **destination_columns,
    )
    raw_features = {
        "distance": distance_km(place(), place("goal_")),
        **{name: col(name) for name in _TELEMETRY_COLUMNS},
    }
    imputed_features = {
        f"input_{name}": coalesce(value, lit(_MISSING_SENTINEL))
        for name, value in raw_features.items()
    }
    return VectorAssembler(
        inputCols=list(imputed_features), outputCol="features"
    ).transform(enriched.withColumns(imputed_features))
