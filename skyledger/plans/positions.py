"""Build report, track point and step DataFrames from the position feed.

A track point is an aircraft's position at one timestamp. Reports with an aircraft ID, a timestamp
and valid coordinates are deduplicated by aircraft and timestamp, keeping the lowest ``report_id``.
A step pairs a point with the same aircraft's previous point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lag, when

from skyledger.functions.codes import cleaned_mark, on_ground
from skyledger.functions.geo import is_valid_coordinate, place
from skyledger.functions.times import seconds_between
from skyledger.operators.ordered import (
    OVERLAP_FLAG_COLUMN,
    Ordering,
    assign_time_slices,
)
from skyledger.operators.picking import get_first_per_key

# Output column name -> source field in the feed.
FEED_FIELDS = {
    "aircraft_id": "AircraftId",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "altitude": "Altitude",
    "speed": "Speed",
    "track": "Track",
    "squawk": "Squawk",
    "type": "Type",
    "registration": "Registration",
    "last_update": "LastUpdate",
    "origin": "Origin",
    "destination": "Destination",
    "flight": "Flight",
    "vspeed": "Vspeed",
    "callsign": "Callsign",
    "source_type": "SourceType",
    "eta": "ETA",
    "radar_id": "RadarId",
}
_DERIVED_COLUMNS = {"onground": on_ground, "tail": lambda: cleaned_mark("Registration")}

POINT_KEY = ["aircraft_id", "last_update"]
TRACK_ORDERING = Ordering(["aircraft_id"], ["last_update"])


def select_report_columns(reports: DataFrame, *names: str) -> DataFrame:
    """Select columns by name: renamed feed fields, derived ``onground`` and ``tail``, or input columns."""

    def resolve_column(name: str) -> Column:
        return (
            _DERIVED_COLUMNS[name]().alias(name)
            if name in _DERIVED_COLUMNS
            else expr(f"{FEED_FIELDS.get(name, name)} AS {name}")
        )

    return reports.select(*map(resolve_column, names))


def deduplicate_reports(reports: DataFrame, *names: str) -> DataFrame:
    """Select ``report_id`` and the named columns, dropping duplicates from replayed deliveries."""
    return select_report_columns(reports, "report_id", *names).distinct()


def select_located_reports(reports: DataFrame, *names: str) -> DataFrame:
    """Select ``report_id``, the point key, the coordinates and the named columns.

    Reports without an aircraft ID, a timestamp or valid coordinates are dropped.
    """
    selected = select_report_columns(reports, "report_id", *POINT_KEY, *place(), *names)
    return selected.filter(
        "aircraft_id IS NOT NULL AND last_update IS NOT NULL"
    ).filter(is_valid_coordinate(place()))


def get_track_points(reports: DataFrame, *names: str) -> DataFrame:
    """Return one row per track point, with the named columns from its report."""
    return get_first_per_key(
        select_located_reports(reports, *names), POINT_KEY, "report_id"
    )


def with_previous_point(
    points: DataFrame,
    max_gap: int,
    lag_columns: Sequence[str],
    ordering: Ordering = TRACK_ORDERING,
) -> DataFrame:
    """Add the previous point's ``last_update`` and ``lag_columns``, prefixed with ``previous_``.

    The added columns are null unless that point is at most ``max_gap`` seconds earlier. The result
    stays time-sliced and sorted for further operations using ``ordering``.
    """
    window = ordering.within_slice
    within_max_gap = (
        seconds_between(lag("last_update").over(window), "last_update") <= max_gap
    )
    previous_columns = {
        f"previous_{name}": when(within_max_gap, lag(name).over(window))
        for name in ("last_update", *lag_columns)
    }
    return (
        assign_time_slices(points, "last_update", lookback=max_gap)
        .withColumns(previous_columns)
        .filter(~col(OVERLAP_FLAG_COLUMN))
        .drop(OVERLAP_FLAG_COLUMN)
    )
