"""Surrogate id generation without a shuffle or a database sequence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id


def generate_surrogate_ids(existing: DataFrame | None, id_column: str) -> Column:
    """Generate unique, positive, non-consecutive ids greater than any in ``existing``, if given.

    Each partition assigns ids from its own range, so a retried task cannot collide with
    any other. The id space allows about a billion partitions per table.
    """
    max_id = None if existing is None else existing.agg(F.max(id_column)).first()[0]
    return monotonically_increasing_id() + (max(max_id or 0, 0) + 1)
