"""Column expressions for validating and normalizing feed identifiers and flags."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, nullif, octet_length, replace, upper


def all_not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in col_names))


def is_non_empty(text: Column | str) -> Column:
    """Check whether ``text`` is non-empty. Return null for null input."""
    return octet_length(text) > 0


def cleaned_mark(text: Column | str) -> Column:
    """Uppercase a registration or aircraft ID and remove hyphens and spaces. Return null if the result is empty."""
    return nullif(upper(replace(replace(text, lit("-")), lit(" "))), lit(""))


def normalize_flight_designator(text: Column | str) -> Column:
    """Normalize a flight designator for matching, e.g. ``jx 20`` becomes ``JX20``."""
    return upper(replace(text, lit(" ")))


def on_ground(flag: str = "Onground") -> Column:
    """Convert the integer on-ground flag to a boolean: 0 is false, nonzero is true, and null stays null."""
    return col(flag) != 0
