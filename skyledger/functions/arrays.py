"""Helpers built on Spark's array functions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, from_json, get, lit, transform, when


def bind_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row. In a lambda, Spark would evaluate it on every use."""
    return transform(array(value), func)[0]


def bucket_index(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the sorted ``boundaries`` below ``value`` using binary search. Return 0 for null."""
    boundary_array = from_json(lit(json.dumps(list(boundaries))), "array<long>")

    def search_step(index: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, index + stride - 1) < value, index + stride
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)]),
        lit(0),
        search_step,
    )
