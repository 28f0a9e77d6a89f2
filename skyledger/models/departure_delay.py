"""Predict the probability of a departure delay from schedule data alone.

Uses logistic regression on carrier, airports, aircraft type, local weekday and hour. With feature
hashing, the model needs no vocabulary, has a fixed size, and handles unseen or missing categories.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, weekday

from skyledger.functions.parsing import parse_hour
from skyledger.models.training import materialize_training_set
from skyledger.plans.flights import current_flights

FEATURES = [
    "carrier_iata",
    "departure_airport_iata",
    "arrival_airport_iata",
    "aircraft_type_iata",
    "weekday",
    "hour",
    "part_of_day",
]
_NUM_HASH_FEATURES = 1 << 15


def build_training_examples(records: DataFrame) -> DataFrame:
    """Return one row of features per flight, labeled ``delayed`` if any update reports a departure delay."""
    columns = ["arrival_airport_iata", "aircraft_type_iata", "departure_delayed"]
    return (
        current_flights(records, *columns, hour=parse_hour("departure.time.local"))
        .withColumns(
            {
                "weekday": weekday("departure_date_local"),
                "part_of_day": expr("hour DIV 4"),
            }
        )
        .withColumnRenamed("departure_delayed", "delayed")
    )


def train(flights: DataFrame, model_path: str, prior_variance: float = 0.1) -> None:
    """Fit the model to the output of ``build_training_examples`` and save it to a new ``model_path``.

    All weights share one Gaussian prior (L2 regularization), so rare categories shrink toward the average.
    """
    training_set = materialize_training_set(
        flights.select(*FEATURES, col("delayed").cast("double").alias("label"))
    )
    hasher = FeatureHasher(
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    reg_param = 1 / (prior_variance * training_set.count())
    regression = LogisticRegression(
        family="binomial",
        regParam=reg_param,
        standardization=False,
        maxIter=40,
        tol=1e-5,
    )
    Pipeline(stages=[hasher, regression]).fit(training_set).save(model_path)


def score(flights: DataFrame, model_path: str) -> DataFrame:
    """Add the ``probability`` of a departure delay, predicted by the model saved at ``model_path``."""
    predictions = PipelineModel.load(model_path).transform(flights)
    return predictions.select(
        *flights.columns, vector_to_array(col("probability"))[1].alias("probability")
    )
