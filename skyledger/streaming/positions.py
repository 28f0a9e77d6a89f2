"""Streaming jobs over the position feed.

A report is timely if it is received at its event time or up to one hour later. In a stream ordered
by arrival, timely reports are therefore at most one hour out of order. This lets a watermark
bound each job's state without dropping any timely report.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.codes import is_non_empty
from skyledger.functions.geo import place
from skyledger.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    time_bucket,
)
from skyledger.loads.targets import AIRCRAFT_POSITIONS
from skyledger.operators.joins import skew_safe_join
from skyledger.operators.ordered import Ordering
from skyledger.plans.positions import POINT_KEY, select_report_columns
from skyledger.session import get_shuffle_partitions
from skyledger.sinks.batches import AppendTable, MergeTable
from skyledger.streaming.jobs import MergingJob, StreamingJob, deduplicate_stream
from skyledger.workspace import checkpoint_dataframe

MAX_LATENESS = HOUR
# Maximum tolerated deviation from arrival order.
OUT_OF_ORDER_TOLERANCE = 10 * MINUTE

WINDOW_LENGTH = HOUR
WINDOW_SLIDE = 15 * MINUTE

# Hijack, radio failure and general emergency.
EMERGENCY_SQUAWKS = (7500, 7600, 7700)
EPISODE_GAP = 15 * MINUTE


def is_timely() -> Column:
    """Return whether a report was received 0 to ``MAX_LATENESS`` seconds after its event time. Never null."""
    return coalesce(
        seconds_between("LastUpdate", "received_at").between(0, MAX_LATENESS),
        lit(False),
    )


def _watermark_timely_reports(reports: DataFrame, *extra_columns: str) -> DataFrame:
    timely_reports = select_report_columns(
        reports.filter(is_timely()), *POINT_KEY, *extra_columns
    )
    return timely_reports.withWatermark(
        "last_update", f"{MAX_LATENESS + OUT_OF_ORDER_TOLERANCE} seconds"
    )


class PositionLoad(StreamingJob):
    """Append every report to the positions table as its file arrives."""

    def writers(self, reports: DataFrame) -> list[DataStreamWriter]:
        # Input files are small, so coalesce to avoid writing many small Parquet files.
        positions = AIRCRAFT_POSITIONS.rows(reports).coalesce(
            get_shuffle_partitions(self.spark)
        )
        return [self._appending(positions, "positions")]

    def read(self) -> DataFrame:
        return self._appended("positions", AIRCRAFT_POSITIONS.schema(with_id=False))

    def hourly_summary(self) -> DataFrame:
        """Count stored rows, distinct aircraft and on-ground rows per UTC hour of event time."""
        return (
            self.read()
            .groupBy(floor_time("last_update", HOUR).alias("report_hour"))
            .agg(
                count("*").alias("stored_rows"),
                count_distinct("aircraft_id").alias("aircraft"),
                count_if("onground").alias("ground_rows"),
            )
        )


class UniquePositions(StreamingJob):
    """Deduplicate timely positions, ignoring report ID and receiver. Other reports are written to ``untimely``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "aircraft_id STRING, last_update TIMESTAMP, latitude DOUBLE, longitude DOUBLE, altitude INT"
        self.table = AppendTable(spark, f"{path}/positions", schema)

    def writers(self, reports: DataFrame) -> list[DataStreamWriter]:
        positions = deduplicate_stream(
            _watermark_timely_reports(reports, *place(), "altitude")
        )
        return [
            self._batch_by_batch(positions, self.table, self.table.append),
            self._appending(reports.filter(~is_timely()), "untimely"),
        ]

    def read(self) -> DataFrame:
        return self.table.read()


class InboundTraffic(MergingJob):
    """Count timely airborne reports and distinct aircraft per destination in sliding windows.

    Windows are one hour long and slide every 15 minutes. Structured Streaming does not support
    distinct counts, so each new report increments the report count of its windows, and each
    aircraft increments a window's aircraft count the first time it appears in that window.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = MergeTable(
            spark,
            f"{path}/counts",
            "destination STRING, window_start TIMESTAMP, reports BIGINT, aircraft BIGINT",
            combine=lambda counts: counts.groupBy("destination", "window_start").agg(
                F.sum("reports").alias("reports"), F.sum("aircraft").alias("aircraft")
            ),
            section=time_bucket("window_start", DAY),
        )

    def writers(self, reports: DataFrame) -> list[DataStreamWriter]:
        inbound = reports.filter("Onground = 0").filter(
            is_non_empty("AircraftId") & is_non_empty("Destination")
        )
        inbound = _watermark_timely_reports(inbound, "report_id", "destination")
        # State holds one entry per report, keyed by slide interval, and one per aircraft and window.
        slide_duration = f"{WINDOW_SLIDE} seconds"
        window_duration = f"{WINDOW_LENGTH} seconds"
        by_report = inbound.select(
            "destination", F.window("last_update", slide_duration), "report_id"
        )
        by_aircraft = inbound.select(
            "destination",
            F.window("last_update", window_duration, slide_duration),
            "aircraft_id",
        )
        deduplicated_df = deduplicate_stream(
            by_report.unionByName(by_aircraft, allowMissingColumns=True)
        )
        is_report = isnotnull("report_id")
        window_offsets = when(
            is_report, lit(list(range(0, WINDOW_LENGTH, WINDOW_SLIDE)))
        ).otherwise(lit([0]))
        increments = deduplicated_df.withColumn(
            "earlier", explode(window_offsets)
        ).select(
            "destination",
            timestamp_seconds(unix_seconds("window.start") - col("earlier")).alias(
                "window_start"
            ),
            is_report.cast("int").alias("reports"),
            (~is_report).cast("int").alias("aircraft"),
        )
        return [self._merging(increments, self.table.combine)]


class EmergencyEpisodes(MergingJob):
    """Sessionize timely reports by aircraft and emergency squawk code, producing one alert per episode.

    An alert is written on its first report and updated as more arrive, whereas a session window
    would not emit it until the episode ended. Alerts are partitioned by the day of their last
    report, so a batch rewrites only the partitions for its own and adjacent days.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = MergeTable(
            spark,
            f"{path}/alerts",
            "aircraft_id STRING, squawk INT, start_time TIMESTAMP, end_time TIMESTAMP,"
            " reports BIGINT, min_altitude INT",
            combine=_merge_episodes,
            section=time_bucket("end_time", DAY),
            reach=1,
        )

    def writers(self, reports: DataFrame) -> list[DataStreamWriter]:
        emergencies = reports.filter(
            isnotnull("AircraftId") & col("Squawk").isin(*EMERGENCY_SQUAWKS)
        )
        deduplicated_df = deduplicate_stream(
            _watermark_timely_reports(emergencies, "report_id", "squawk", "altitude")
        )
        episodes = deduplicated_df.selectExpr(
            "aircraft_id",
            "squawk",
            "last_update AS start_time",
            "last_update AS end_time",
            "1 AS reports",
            "altitude AS min_altitude",
        )
        return [self._merging(episodes)]


def _merge_episodes(episodes: DataFrame) -> DataFrame:
    def aggregate_episodes(df: DataFrame, group_key: Column) -> DataFrame:
        aggregations = {
            "start_time": F.min,
            "end_time": F.max,
            "reports": F.sum,
            "min_altitude": F.min,
        }
        grouped = df.withColumn("group", group_key).groupBy(
            "aircraft_id", "squawk", "group"
        )
        return grouped.agg(
            *[agg_func(name).alias(name) for name, agg_func in aggregations.items()]
        ).drop("group")

    # Episodes starting in the same EPISODE_GAP bucket always merge, so pre-aggregate them.
    # This limits each window partition to four rows per hour.
    pre_aggregated_df = aggregate_episodes(
        episodes, time_bucket("start_time", EPISODE_GAP)
    )
    window = Window.partitionBy("aircraft_id", "squawk").orderBy("start_time")
    previous_end_time = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = pre_aggregated_df.withColumn(
        "is_new", seconds_between(previous_end_time, "start_time") > EPISODE_GAP
    )
    return aggregate_episodes(flagged_df, count_if("is_new").over(window))


class OutOfOrderReports(MergingJob):
    """Track the number of out-of-order reports and their maximum event-time lag per aircraft.

    Each aircraft's reports must be in ``report_id`` order across batches. Reports with an ID at or below
    the aircraft's last processed ID, such as replays, are quarantined in ``set_aside``. The stored row
    holds an aircraft's entire state. The table is hash-partitioned into ``num_buckets`` buckets, and a
    batch reads and rewrites only those containing its aircraft.
    """

    _BY_ARRIVAL = Ordering(["aircraft_id"], ["report_id"])
    _TOTALS = {
        "reports": F.sum,
        "out_of_order": F.sum,
        "max_behind_seconds": F.max,
        "newest_update": F.max,
        "last_report_id": F.max,
    }

    def __init__(self, spark: SparkSession, path: str, num_buckets: int = 16):
        super().__init__(spark, path)
        schema = "report_id BIGINT, aircraft_id STRING, last_update TIMESTAMP"
        self.set_aside = AppendTable(spark, f"{path}/set_aside", schema)
        self.table = MergeTable(
            spark,
            f"{path}/aircraft",
            "aircraft_id STRING, reports BIGINT, out_of_order BIGINT, max_behind_seconds DOUBLE,"
            " newest_update TIMESTAMP, last_report_id BIGINT",
            combine=lambda df: df.groupBy("aircraft_id").agg(
                *[agg_func(name).alias(name) for name, agg_func in self._TOTALS.items()]
            ),
            section=pmod(xxhash64("aircraft_id"), lit(num_buckets)),
        )

    def writers(self, reports: DataFrame) -> list[DataStreamWriter]:
        valid_df = reports.filter(
            "AircraftId IS NOT NULL AND LastUpdate <= received_at"
        )
        return [
            self._batch_by_batch(
                select_report_columns(valid_df, "report_id", *POINT_KEY),
                self.table,
                self._absorb,
            )
        ]

    def read(self) -> DataFrame:
        return super().read().drop("last_report_id")

    def _absorb(self, batch: DataFrame, batch_name: str) -> None:
        aircraft_state = self.table.read_sections_of(batch).select(
            "aircraft_id", "last_report_id", "newest_update"
        )
        reports = checkpoint_dataframe(
            skew_safe_join(batch.distinct(), aircraft_state, ["aircraft_id"], "left")
        )
        self.set_aside.append(reports.filter("report_id <= last_report_id"), batch_name)

        new_reports = self._BY_ARRIVAL.in_even_slices(
            reports.filter("(report_id <= last_report_id) IS NOT TRUE")
        )
        lag_seconds = greatest(
            seconds_between("last_update", greatest("newest_before", "newest_update")),
            lit(0.0),
        )
        report_metrics = self._BY_ARRIVAL.with_preceding(
            new_reports, newest_before=(F.max, "last_update")
        ).select(
            "aircraft_id",
            lit(1).alias("reports"),
            (lag_seconds > 0).cast("int").alias("out_of_order"),
            lag_seconds.alias("max_behind_seconds"),
            col("last_update").alias("newest_update"),
            col("report_id").alias("last_report_id"),
        )
        self.table.merge(self.table.combine(report_metrics), batch_name)
