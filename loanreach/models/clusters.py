"""Behavioural clustering of members by their counts of contacts received, opens, clicks and loans."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bool_or,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from loanreach.operators.contacts import decode_contacts
from loanreach.operators.frames import union_by_name
from loanreach.operators.members import select_members
from loanreach.operators.ruts import filter_valid_ruts
from loanreach.operators.skew import collect_bounded
from loanreach.session import run_concurrently
from loanreach.sources.inputs import Inputs
from loanreach.sources.scratch import literal_table, materialize
from loanreach.sources.store import Outputs

COUNTS = ("n_received", "n_opened", "n_clicked", "n_loans")

# k-means converges to a local optimum, so keep the best of several random initializations.
STARTS = 4
MAX_ITERATIONS = 100
TOLERANCE = 0.005


def count_behaviour(
    members: DataFrame, contacts: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return ``rut`` and the ``COUNTS`` columns for each person in ``members``."""
    events = [
        filter_valid_ruts(members, "afiliado_rut").select(
            "rut", lit(True).alias("is_member")
        ),
        filter_valid_ruts(decode_contacts(contacts), "gst_nom_rut").select(
            "rut", "received", "opened", "clicked"
        ),
        filter_valid_ruts(loans, "rut").select("rut", lit(True).alias("loans")),
    ]
    count_exprs = [count_if(name.removeprefix("n_")).alias(name) for name in COUNTS]
    counts = (
        union_by_name(events)
        .groupBy("rut")
        .agg(bool_or("is_member").alias("is_member"), *count_exprs)
    )
    return counts.where("is_member").drop("is_member")


def fit_scaling(member_counts: DataFrame) -> DataFrame:
    """Return one row with the ``mean`` and ``spread`` (standard deviation, null if constant) of each log1p count."""

    def compute_stats(column: str) -> Column:
        stddev = when(F.min(column) < F.max(column), stddev_pop(log1p(column)))
        return struct(avg(log1p(column)).alias("mean"), stddev.alias("spread")).alias(
            column
        )

    return member_counts.agg(*map(compute_stats, COUNTS))


def _scale_features(scaling: Row) -> list[Column]:
    return [
        (
            (log1p(column) - scaling[column].mean) / scaling[column].spread
            if scaling[column].spread
            else lit(0.0)
        )
        for column in COUNTS
    ]


def fit_centroids(
    member_counts: DataFrame, scaling: Row, n_clusters: int, seed: int
) -> DataFrame:
    """Fit k-means and return the centroids as ``(cluster_id, mean)``.

    Members with identical counts are aggregated into one weighted point to keep iterations cheap.
    """
    spark = member_counts.sparkSession
    features = array_to_vector(array(_scale_features(scaling))).alias("features")
    points = materialize(member_counts.groupBy(*COUNTS).count()).select(
        features, "count"
    )
    if points.count() <= n_clusters:
        centroids = [row.features.toArray() for row in points.collect()]
    else:
        kmeans = partial(
            KMeans,
            initMode="random",
            weightCol="count",
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        )
        fit_jobs = [
            partial(kmeans(k=n_clusters, seed=seed * STARTS + run).fit, points)
            for run in range(STARTS)
        ]
        centroids = min(
            run_concurrently(spark, fit_jobs),
            key=lambda model: model.summary.trainingCost,
        ).clusterCenters()
    centroid_rows = enumerate(sorted(centroid.tolist() for centroid in centroids))
    return literal_table(spark, centroid_rows, "cluster_id int, mean array<double>")


def assign_clusters(
    member_counts: DataFrame, scaling: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Add the nearest saved centroid's ``cluster_id`` to rows with ``COUNTS``, including members unseen in training."""
    point = _scale_features(scaling.first())

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (coordinate - center) ** 2 for coordinate, center in zip(point, centroid)
        )

    candidates = [
        struct(
            squared_distance(row.mean).alias("distance"),
            lit(row.cluster_id).alias("id"),
        )
        for row in collect_bounded(centroids, "clusters")
    ]
    nearest = (
        array_min(array(candidates))["id"] if candidates else lit(None).cast("int")
    )
    return member_counts.withColumn("cluster_id", nearest)


def member_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: int = 202403,
    n_clusters: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster a period's members by behaviour; save ``cluster_scaling`` and ``cluster_means`` to score new members."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    members = select_members(inputs.read("members"), period)
    member_counts = materialize(
        count_behaviour(members, inputs.read("contacts"), inputs.read("loans"))
    )
    scaling = outputs.table("cluster_scaling")
    centroids = outputs.table("cluster_means")
    scaling.replace(fit_scaling(member_counts))
    centroids.replace(
        fit_centroids(member_counts, scaling.read().first(), n_clusters, seed)
    )
    return assign_clusters(member_counts, scaling.read(), centroids.read())
