"""Week-ahead forecast of delayed departures per airport.

Daily counts are dominated by weather and noise, but the schedule has weekly seasonality. The
forecast is therefore the product of the average flight count for the weekday, the airport's delay
rate, and a day-of-week factor for that rate estimated across all airports.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_distinct,
    date_add,
    datediff,
    lit,
    pmod,
    posexplode,
    when,
)

from skyledger.delays.trends import count_daily_airport_departures
from skyledger.workspace import checkpoint_dataframe

DAYS_PER_WEEK = 7
# Lookback window for flight counts; delay rates use the full history.
RECENT_WEEKS = 3
# Pseudo-count used to smooth each delay rate towards the global rate.
PRIOR_FLIGHTS = 30


def forecast_week(daily_counts: DataFrame, start: date) -> DataFrame:
    """Return the ``forecast`` per airport and ``day`` for the week beginning on ``start``.

    ``daily_counts`` is the output of ``count_daily_airport_departures``; only days before ``start`` are used.
    """
    days_ago = datediff(lit(start), "day")
    history = daily_counts.filter(days_ago > 0).withColumns(
        {
            "weekday": pmod(-days_ago, lit(DAYS_PER_WEEK)),
            "weeks_ago": ceil(days_ago / DAYS_PER_WEEK),
        }
    )
    totals = [
        F.sum("flights").alias("flights"),
        F.sum("delayed_flights").alias("delayed"),
    ]
    is_recent = col("weeks_ago") <= RECENT_WEEKS

    recent_week_count = count_distinct(when(is_recent, col("weeks_ago"))).alias("weeks")
    weekday_stats = {
        row.weekday: row
        for row in history.groupBy("weekday").agg(*totals, recent_week_count).collect()
    }
    total_flights = sum(row.flights for row in weekday_stats.values())
    global_rate = (sum(row.delayed for row in weekday_stats.values()) + 0.5) / (
        total_flights + 1
    )

    def smoothed_rate(delayed: Column | int, flights: Column | int) -> Column | float:
        return (delayed + PRIOR_FLIGHTS * global_rate) / (flights + PRIOR_FLIGHTS)

    def adjusted_flight_count(weekday: int) -> Column:
        row = weekday_stats.get(weekday)
        factor = (
            smoothed_rate(row.delayed, row.flights) / global_rate / row.weeks
            if row and row.weeks
            else 0.0
        )
        return (
            F.sum(
                when(is_recent & (col("weekday") == weekday), col("flights")).otherwise(
                    0
                )
            )
            * factor
        )

    return (
        history.groupBy("airport_iata")
        .agg(
            *totals,
            array(*map(adjusted_flight_count, range(DAYS_PER_WEEK))).alias("loads"),
        )
        .select("*", posexplode("loads").alias("weekday", "load"))
        .select(
            "airport_iata",
            date_add(lit(start), "weekday").alias("day"),
            (col("load") * smoothed_rate(col("delayed"), col("flights"))).alias(
                "forecast"
            ),
        )
    )


def backtest(records: DataFrame, start: date) -> DataFrame:
    """Return the forecast for the week beginning on ``start``, joined with actual and prior-week counts."""
    daily_counts = checkpoint_dataframe(count_daily_airport_departures(records))
    comparison = forecast_week(daily_counts, start)
    for name, lag in (("actual_delayed", 0), ("week_before", DAYS_PER_WEEK)):
        lagged_counts = daily_counts.selectExpr(
            "airport_iata", f"day + {lag} AS day", f"delayed_flights AS {name}"
        )
        comparison = comparison.join(
            lagged_counts, ["airport_iata", "day"], "left"
        ).fillna(0, name)
    return comparison.selectExpr(
        "airport_iata",
        "day AS forecast_date",
        "actual_delayed",
        "week_before",
        "forecast",
    )
