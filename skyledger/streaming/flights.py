"""Streaming jobs over the schedule feed. Late records are never dropped."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_and,
    explode,
    first,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    unix_date,
    when,
    zip_with,
)
from pyspark.sql.streaming import DataStreamWriter

from skyledger.delays.counts import delays_per_record, sum_delays
from skyledger.functions import status
from skyledger.functions.codes import is_non_empty
from skyledger.functions.geo import place
from skyledger.functions.times import HOUR, MINUTE, add_seconds, time_bucket
from skyledger.operators.picking import get_last_per_key
from skyledger.plans.flights import FLIGHT_KEY, select_keyed_records
from skyledger.plans.positions import select_report_columns
from skyledger.sinks.batches import AppendTable, LookBackLog, MergeTable
from skyledger.streaming.jobs import MergingJob, StreamingJob, deduplicate_stream

_JOIN_SALTS = 4


class DelayCounts(MergingJob):
    """Maintain daily delay counts, counting each record once.

    Records can be replayed at any time, so the IDs of delayed records stay in the on-disk state store indefinitely.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = MergeTable(
            spark,
            f"{path}/delays",
            "departure_date DATE, departure_delay_count BIGINT, arrival_delay_count BIGINT",
            combine=lambda counts: sum_delays(counts, "departure_date"),
        )

    def writers(self, records: DataFrame) -> list[DataStreamWriter]:
        return [
            self._merging(
                deduplicate_stream(
                    delays_per_record(records, "record_id", "departure_date")
                )
            )
        ]


class FlightBoard(MergingJob):
    """Maintain the latest status update for each flight across all of its records.

    Selecting the latest update is order-independent and idempotent, so the job needs no state
    beyond the output table.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = MergeTable(
            spark,
            f"{path}/board",
            "carrier_iata STRING, flight_number INT, departure_airport_iata STRING, departure_date_local DATE,"
            " record_id BIGINT, updated_at TIMESTAMP, state STRING,"
            " out_gate_timeliness STRING, in_gate_timeliness STRING",
            combine=lambda df: get_last_per_key(
                df, FLIGHT_KEY, "updated_at", "record_id"
            ),
            section=unix_date("departure_date_local"),
        )

    def writers(self, records: DataFrame) -> list[DataStreamWriter]:
        updates = select_keyed_records(
            records, "updated_at", "state", "out_gate_timeliness", "in_gate_timeliness"
        )
        return [
            self._merging(
                updates,
                lambda batch: self.table.combine(batch).filter(
                    "updated_at IS NOT NULL"
                ),
            )
        ]


class DelayedFlightPositions(StreamingJob):
    """Join each delayed flight record to its aircraft's position reports received around the same time.

    Records must be in arrival order to within ``watermark_delay``. Either stream may run ahead of the other.

    Most reports never match an alert, but a stream-stream join would still add each one to the state store
    and evict it, row by row. Instead, each micro-batch is written as Parquet under ``arrivals`` and joined
    with itself and with previously stored rows from the surrounding hours.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        reach: int = 30 * MINUTE,
        watermark_delay: str = "10 minutes",
    ):
        super().__init__(spark, path)
        self.reach = reach
        self.disorder = watermark_delay
        schema = (
            "record_id BIGINT, report_id BIGINT, registration STRING,"
            " last_update TIMESTAMP, latitude DOUBLE, longitude DOUBLE"
        )
        self.table = AppendTable(spark, f"{path}/pairs", schema)
        self.arrivals = LookBackLog(
            spark,
            f"{path}/arrivals",
            f"{schema}, is_alert BOOLEAN, received_at TIMESTAMP, hour BIGINT",
            cell="hour",
            reach=math.ceil(reach / HOUR),
        )

    def writers(self, records: DataFrame, reports: DataFrame) -> list[DataStreamWriter]:
        alerts = self._arriving(
            _extract_delay_alerts(records), is_alert=True
        ).dropDuplicates(["record_id", "received_at"])
        positions = select_report_columns(
            reports, "report_id", "registration", "last_update", *place(), "received_at"
        )
        events = alerts.unionByName(
            self._arriving(positions, is_alert=False), allowMissingColumns=True
        )
        return [self._batch_by_batch(events, self.table, self._append_pairs)]

    def read(self) -> DataFrame:
        return self.table.read()

    def _arriving(self, df: DataFrame, is_alert: bool) -> DataFrame:
        valid_df = df.filter(is_non_empty("registration") & isnotnull("received_at"))
        tagged_df = valid_df.withColumns(
            {"is_alert": lit(is_alert), "hour": time_bucket("received_at", HOUR)}
        )
        return tagged_df.withWatermark("received_at", self.disorder)

    def _append_pairs(self, batch: DataFrame, batch_name: str) -> None:
        """Append each alert-report pair in the batch where the later of its two rows first appears."""
        new_events, prior_events = self.arrivals.add(batch, batch_name)
        events = new_events.withColumn("is_new", lit(True)).unionByName(
            prior_events.withColumn("is_new", lit(False))
        )
        alerts = events.filter("is_alert").selectExpr(
            "record_id",
            "registration",
            "received_at AS alert_at",
            "is_new AS is_new_alert",
        )
        position_aggs = [
            first(column).alias(column) for column in ("last_update", *place())
        ]
        positions = (
            events.filter("NOT is_alert")
            .groupBy("report_id", "received_at", "registration")
            .agg(*position_aggs, bool_and("is_new").alias("is_new"))
        )
        # Add the hour and a salt to the join key to spread a skewed registration across tasks.
        hours = sequence(
            *[
                time_bucket(add_seconds("alert_at", offset), HOUR)
                for offset in (-self.reach, self.reach)
            ]
        )
        alerts = alerts.withColumn("hour", explode(hours))
        alerts = alerts.withColumn(
            "salt", explode(sequence(lit(0), lit(_JOIN_SALTS - 1)))
        )
        extra_join_keys = {
            "hour": time_bucket("received_at", HOUR),
            "salt": pmod(F.hash("report_id"), lit(_JOIN_SALTS)),
        }
        tolerance = f"INTERVAL {self.reach} SECONDS"
        pairs = (
            alerts.hint("merge")
            .join(
                positions.withColumns(extra_join_keys),
                ["registration", *extra_join_keys],
            )
            .filter(
                f"received_at >= alert_at - {tolerance} AND received_at <= alert_at + {tolerance}"
            )
            .filter("is_new_alert OR is_new")
        )
        self.table.append(pairs, batch_name)


def _extract_delay_alerts(records: DataFrame) -> DataFrame:
    """Return each record with the registration from its last delayed update, or null if there is none."""
    delay_flags = zip_with(
        status.DEPARTURE_FLAGS,
        status.ARRIVAL_FLAGS,
        lambda departure, arrival: (departure == status.DELAYED)
        | (arrival == status.DELAYED),
    )
    last_delay_index = array_max(
        transform(delay_flags, lambda is_delayed, index: when(is_delayed, index))
    )
    return records.select(
        "record_id",
        "received_at",
        get(status.REGISTRATIONS, last_delay_index).alias("registration"),
    )
