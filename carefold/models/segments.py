"""K-means segmentation of patients by pharmacy appointment attendance."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    datediff,
)

from carefold.reports.adherence import FINAL_OUTCOMES, SUPPLY_BANDS
from carefold.runtime.scratch import materialize

SEGMENTS = 4
SHARE_COLUMNS = ["late_share", "missed_share", "long_share"]

_MAX_ITERATIONS = 100

log = logging.getLogger(__name__)


def attendance_profiles(appointments: DataFrame) -> DataFrame:
    """Return each patient's shares of finalised appointments that were late, missed, or booked over a month ahead."""
    outcome = col("outcome")
    is_long_supply = datediff("due_date", "pickup_date") > SUPPLY_BANDS["monthly"][1]
    conditions = zip(
        SHARE_COLUMNS,
        (outcome == "late", outcome == "missed", is_long_supply),
        strict=True,
    )
    shares = [
        (count_if(condition) / count("*")).alias(name) for name, condition in conditions
    ]
    return (
        appointments.filter(outcome.isin(*FINAL_OUTCOMES))
        .groupBy("source_db", "patient_id")
        .agg(*shares)
    )


def _fit_centroids(profiles: DataFrame, num_segments: int) -> list[list[float]]:
    """Return the k-means centroids, or the distinct profiles if there are at most ``num_segments``.

    Shares are ratios of small counts, so many patients have identical profiles. K-means
    therefore runs on the distinct profiles, weighted by patient count.
    """
    profile_counts = materialize(
        profiles.groupBy(SHARE_COLUMNS).count().sortWithinPartitions(SHARE_COLUMNS)
    )
    head = profile_counts.select(SHARE_COLUMNS).take(num_segments + 1)
    if len(head) <= num_segments:
        return [list(point) for point in head] or [[0.0] * len(SHARE_COLUMNS)]
    features_df = profile_counts.select(
        array_to_vector(array(*SHARE_COLUMNS)).alias("features"), "count"
    )
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        initSteps=num_segments,
        maxIter=_MAX_ITERATIONS,
        tol=1e-3,
        seed=1,
    )
    model = kmeans.fit(features_df)
    if model.summary.numIter >= _MAX_ITERATIONS:
        log.warning("the segments have not converged in %d iterations", _MAX_ITERATIONS)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def assign_segments(profiles: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Add ``segment``, the index of each patient's nearest centroid in ascending order of ``missed_share``."""
    profiles = materialize(profiles)
    centroids = sorted(
        _fit_centroids(profiles, num_segments),
        key=lambda c: (c[SHARE_COLUMNS.index("missed_share")], c),
    )

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (col(name) - value) ** 2
            for name, value in zip(SHARE_COLUMNS, centroid, strict=True)
        )

    distances = array(*map(squared_distance, centroids))
    return profiles.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
