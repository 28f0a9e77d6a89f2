"""Identify flight phases, such as climb, cruise and approach, with k-means clustering."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    stddev_pop,
)

from skyledger.plans.positions import deduplicate_reports
from skyledger.sinks.parquet import write_table
from skyledger.workspace import checkpoint_dataframe

# Clustering features and their valid ranges, in feet, knots and feet per minute.
VALID_READING_RANGES = {
    "altitude": (0, 60000),
    "speed": (0, 1000),
    "vspeed": (-10000, 10000),
}
# Grid cell size, in standard deviations.
_GRID_STEP = 0.1
_WEIGHT_PIECES = 10_000
_NUM_RESTARTS = 4


def cluster_phases(
    reports: DataFrame, centroids_path: str, num_phases: int = 5
) -> DataFrame:
    """Assign each airborne report with valid readings a ``phase``, numbered by ascending mean altitude.

    Readings are standardized before clustering. Centroids are written in the original units.
    """
    is_valid = " AND ".join(
        f"{name} BETWEEN {low} AND {high}"
        for name, (low, high) in VALID_READING_RANGES.items()
    )
    readings = checkpoint_dataframe(
        deduplicate_reports(
            reports.filter("Onground = 0"), *VALID_READING_RANGES
        ).filter(is_valid)
    )
    clustered = _with_cluster(readings, num_phases)
    centroids = checkpoint_dataframe(
        clustered.groupBy("cluster").agg(
            count("*").alias("reports"),
            *[avg(name).alias(name) for name in VALID_READING_RANGES],
        )
    )
    clusters_by_altitude = [
        row.cluster
        for row in sorted(
            centroids.collect(), key=lambda row: (row.altitude, row.cluster)
        )
    ]
    phase = (
        (
            array_position(lit(clusters_by_altitude).cast("array<int>"), col("cluster"))
            - 1
        )
        .cast("int")
        .alias("phase")
    )
    write_table(
        centroids.select(phase, "reports", *VALID_READING_RANGES), centroids_path
    )
    return clustered.select(*readings.columns, phase)


def _with_cluster(readings: DataFrame, num_clusters: int) -> DataFrame:
    row_count, means, stddevs = readings.select(
        count("*"),
        array(*map(avg, VALID_READING_RANGES)),
        array(*map(stddev_pop, VALID_READING_RANGES)),
    ).first()
    if not row_count:
        return readings.withColumn("cluster", lit(0))
    scaled = [
        (col(name) - mean) / (stddev or 1.0)
        for name, mean, stddev in zip(VALID_READING_RANGES, means, stddevs)
    ]
    # Train on the weighted means of fine grid cells, which bounds the input size while still using every report.
    cells = readings.groupBy(*[floor(value / _GRID_STEP) for value in scaled]).agg(
        array_to_vector(array(*map(avg, scaled))).alias("features"),
        count("*").alias("weight"),
    )
    # Centroid initialization ignores weights, so split high-weight cells into multiple rows to compensate.
    num_splits = ceil(col("weight") * _WEIGHT_PIECES / row_count)
    split_cells = cells.withColumn("piece", explode(sequence(lit(1), num_splits)))
    model = _fit_best_kmeans(
        checkpoint_dataframe(
            split_cells.select("features", (col("weight") / num_splits).alias("weight"))
        ),
        num_clusters,
    )
    return model.transform(
        readings.withColumn("features", array_to_vector(array(*scaled)))
    )


def _fit_best_kmeans(cells: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means with several seeds in parallel and return the model with the lowest training cost.

    A single run often splits cruise into multiple clusters and misses another phase.
    """

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters,
            weightCol="weight",
            predictionCol="cluster",
            maxIter=100,
            tol=5e-3,
            seed=seed,
        )
        return kmeans.fit(cells)

    with ThreadPoolExecutor(_NUM_RESTARTS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(cells.sparkSession)(fit), seed)
            for seed in range(_NUM_RESTARTS)
        ]
    return min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
