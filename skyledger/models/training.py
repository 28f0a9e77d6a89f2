"""Training data preparation."""

from pyspark.sql import DataFrame

from skyledger.workspace import checkpoint_dataframe


class NoTrainingDataError(ValueError):
    """Raised when the training set is empty."""


def materialize_training_set(examples: DataFrame) -> DataFrame:
    """Checkpoint the training examples, since fitting makes multiple passes over them."""
    examples = checkpoint_dataframe(examples)
    if examples.isEmpty():
        raise NoTrainingDataError(
            "No examples to train on; check the period that is held out"
        )
    return examples
