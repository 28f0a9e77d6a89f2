"""Queries that train and evaluate models on the tables in ``data_dir``. Models are saved to the shared scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.functions.times import utc_date
from skyledger.models import (
    anomalies,
    corridors,
    departure_delay,
    flight_phases,
    forecast,
    time_to_landing,
)
from skyledger.models.training import NoTrainingDataError
from skyledger.sources.tables import (
    airport_register,
    position_reports,
    schedule_flights,
    shuttle_reports,
)
from skyledger.workspace import checkpoint_dataframe, new_scratch_path


def predict_departure_delay(
    spark: SparkSession, data_dir: str, holdout_start: date = date(2024, 3, 11)
) -> DataFrame:
    """Train a departure delay classifier on flights before ``holdout_start`` and score the holdout set.

    Falls back to a probability of 0.5 if there is no training data.
    """
    flights = departure_delay.build_training_examples(schedule_flights(spark, data_dir))
    model_path = new_scratch_path(spark, "delay-model")
    is_holdout = col("departure_date_local") >= holdout_start
    try:
        departure_delay.train(flights.filter(~is_holdout), model_path)
        predictions = departure_delay.score(flights.filter(is_holdout), model_path)
    except NoTrainingDataError:
        predictions = flights.filter(is_holdout).withColumn("probability", lit(0.5))
    return predictions.select("record_id", "delayed", "probability")


def predict_time_to_landing(
    spark: SparkSession, data_dir: str, holdout_start: date = date(2024, 3, 4)
) -> DataFrame:
    """Train a time-to-landing model on landings before ``holdout_start`` and score the reports of holdout landings.

    Falls back to a prediction of 0 minutes if there is no training data.
    """
    points = checkpoint_dataframe(
        time_to_landing.examples(position_reports(spark, data_dir))
    )
    airports = airport_register(spark, data_dir)
    model_path = new_scratch_path(spark, "landing-model")
    is_holdout = utc_date("landed_at") >= holdout_start
    try:
        time_to_landing.train(points.filter(~is_holdout), airports, model_path)
        predictions = time_to_landing.score(
            points.filter(is_holdout), airports, model_path
        )
    except NoTrainingDataError:
        predictions = points.filter(is_holdout).withColumn(
            "predicted_minutes", lit(0.0)
        )
    return predictions.select("report_id", "actual_minutes", "predicted_minutes")


def forecast_airport_delays(
    spark: SparkSession, data_dir: str, holdout_start: date = date(2024, 3, 11)
) -> DataFrame:
    """Return forecast and actual delayed departures per airport for a holdout week."""
    return forecast.backtest(schedule_flights(spark, data_dir), holdout_start)


def cluster_flight_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airborne reports into flight phases by altitude, speed and vertical speed."""
    return flight_phases.cluster_phases(
        position_reports(spark, data_dir), new_scratch_path(spark, "phase-centres")
    )


def route_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the common corridors between each airport pair and assign every flown leg to one."""
    return corridors.assign_corridors(position_reports(spark, data_dir))


def unusual_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score flown legs against their route's baseline to detect detours and diversions."""
    return anomalies.score_legs(position_reports(spark, data_dir))


def shuttle_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the common corridors on shuttle routes and assign every shuttle leg to one."""
    return corridors.assign_corridors(shuttle_reports(spark, data_dir))


def unusual_shuttle_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score shuttle legs against their route's baseline path, altitude and speed."""
    return anomalies.score_legs(shuttle_reports(spark, data_dir))
