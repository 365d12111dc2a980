"""K-means clustering on recency and spend, used to validate the rule-based segments.

The features are standardised recency and log spend. Customers with identical features are pre-aggregated into
weighted points, so iteration cost scales with the distinct (recency, spend) pairs rather than the customer count.
"""

from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.arithmetic import ratio
from tillmark.functions.expressions import case_when, literal, named_columns
from tillmark.schema import CUSTOMER_KEY
from tillmark.segmentation.rfm import get_segments
from tillmark.sources.scratch import materialize
from tillmark.sources.shop import Shop
from tillmark.sources.snapshots import Snapshot

_CUSTOMER_COLUMNS = (CUSTOMER_KEY, "recency", "monetary", "segment")
_FEATURE_EXPRS = {"x": "double(recency)", "y": "log1p(greatest(double(monetary), 0))"}
_POINTS_PER_PARTITION = 250_000


class Centroid(NamedTuple):
    """A cluster's name and its coordinates in the standardised feature space."""

    name: int | str
    x: float
    y: float

    def squared_distance(self) -> str:
        """Return a SQL expression for the squared distance from a row's ``x`` and ``y`` to this centroid."""
        dx = f"(x - {literal(self.x)})"
        dy = f"(y - {literal(self.y)})"
        return f"{dx} * {dx} + {dy} * {dy}"


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each feature."""

    x_mean: float
    x_deviation: float
    y_mean: float
    y_deviation: float

    @classmethod
    def fit(cls, customers: DataFrame) -> "Scaling":
        """Compute scaling statistics from the ``recency`` and ``monetary`` columns."""
        agg_exprs = {}
        for feature, expr in _FEATURE_EXPRS.items():
            agg_exprs[f"{feature}_mean"] = f"avg({expr})"
            agg_exprs[f"{feature}_deviation"] = (
                f"IF(min({expr}) < max({expr}), stddev_pop({expr}), 0D)"
            )
        return cls(*customers.agg(*named_columns(**agg_exprs)).first())

    def apply(self, customers: DataFrame) -> DataFrame:
        """Add the standardised features ``x`` and ``y``. A zero-variance feature is set to 0."""
        stats = {
            "x": (self.x_mean, self.x_deviation),
            "y": (self.y_mean, self.y_deviation),
        }
        scaled_exprs = {
            feature: (
                f"({_FEATURE_EXPRS[feature]} - {literal(mean)}) / {literal(stddev)}"
                if stddev
                else "0D"
            )
            for feature, (mean, stddev) in stats.items()
        }
        return customers.select("*", *named_columns(**scaled_exprs))


def with_nearest_centroid(
    points: DataFrame, centroids: list[Centroid], output_col: str
) -> DataFrame:
    """Add the name of the nearest centroid as ``output_col``. Ties go to the name that sorts first."""
    distances = {
        f"_distance_{i}": centroid.squared_distance()
        for i, centroid in enumerate(sorted(centroids))
    }
    min_distance = f"least(double('inf'), {', '.join(distances)})"
    nearest = case_when(
        (f"{distance} = {min_distance}", c.name)
        for distance, c in zip(distances, sorted(centroids))
    )
    return points.select("*", *named_columns(**distances)).selectExpr(
        *points.columns, f"{nearest} AS {output_col}"
    )


@dataclass(frozen=True)
class ClusterModel:
    """The feature scaling and centroids needed to assign new customers to clusters."""

    scaling: Scaling
    centres: list[Centroid]

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add ``cluster_id`` to rows with ``recency`` and ``monetary``."""
        assigned = with_nearest_centroid(
            self.scaling.apply(customers), self.centres, "nearest"
        )
        return assigned.selectExpr(*customers.columns, "int(nearest) AS cluster_id")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Publish the model, which is small enough to store inline in the snapshot manifest."""
        Snapshot.current(spark, model_dir).draft().publish(**asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ClusterModel":
        """Load the most recently saved model."""
        params = Snapshot.current(spark, model_dir).progress
        if "centres" not in params:
            raise FileNotFoundError(f"no clusters have been saved to {model_dir}")
        return cls(
            Scaling(**params["scaling"]),
            [Centroid(*centroid) for centroid in params["centres"]],
        )


def _build_weighted_points(
    customers: DataFrame, scaling: Scaling, *label_cols: str
) -> DataFrame:
    point_counts = customers.groupBy("recency", "monetary", *label_cols).agg(
        *named_columns(n="count(*)")
    )
    return materialize(scaling.apply(point_counts), "points")


def fit_clusters(customers: DataFrame, k: int = 6, seed: int = 0) -> ClusterModel:
    """Fit ``k`` clusters, numbered from 1 in descending order of spend."""
    scaling = Scaling.fit(customers)
    points = _build_weighted_points(customers, scaling)
    n_points = points.count()
    if not n_points:
        return ClusterModel(scaling, [])
    # Random initialisation depends on row order, so partition and sort by value to keep it deterministic.
    sorted_points = (
        points.repartition(1 + n_points // _POINTS_PER_PARTITION, "recency", "monetary")
        .sortWithinPartitions("recency", "monetary")
        .select("n", array_to_vector(F.array("x", "y")).alias("features"))
    )
    centroids = (
        KMeans(k=k, seed=seed, weightCol="n").fit(sorted_points).clusterCenters()
    )
    sorted_centroids = sorted(centroids, key=lambda centroid: -centroid[1])
    return ClusterModel(
        scaling,
        [
            Centroid(i, *map(float, xy))
            for i, xy in enumerate(sorted_centroids, start=1)
        ],
    )


def train_customer_clusters(shop: Shop, model_dir: str) -> DataFrame:
    """Fit and save a six-cluster model, and return each customer's cluster and segment."""
    customers = get_segments(shop).select(*_CUSTOMER_COLUMNS)
    model = fit_clusters(customers)
    model.save(shop.spark, model_dir)
    return model.assign(customers)


def predict_customer_clusters(shop: Shop, model_dir: str) -> DataFrame:
    """Assign a shop's customers to clusters using the saved model."""
    return ClusterModel.load(shop.spark, model_dir).assign(
        get_segments(shop).select(*_CUSTOMER_COLUMNS)
    )


def _update_centroids(assigned: DataFrame) -> tuple[dict[str, Centroid], bool]:
    """Return the centroid of each ``cluster_name`` and whether any point was reassigned from ``previous_name``."""
    rows = (
        assigned.groupBy("cluster_name")
        .agg(
            *named_columns(
                x="sum(n * x) / sum(n)",
                y="sum(n * y) / sum(n)",
                moved="any(cluster_name <> previous_name)",
            )
        )
        .collect()
    )
    return {row.cluster_name: Centroid(*row[:3]) for row in rows}, any(
        row.moved for row in rows
    )


def cluster_from_segments(segments: DataFrame, max_iterations: int = 20) -> DataFrame:
    """Run Lloyd's k-means initialised from the segment means, and count customers per segment and final cluster.

    Few reassignments indicate that the segment rules fit the data well. Each iteration is a single aggregation over
    the same materialized points with the centroids inlined as literals, so the query plan does not grow.
    """
    points = _build_weighted_points(segments, Scaling.fit(segments), "segment")
    assigned = points.selectExpr(
        "*", "segment AS previous_name", "segment AS cluster_name"
    )
    centroids, _ = _update_centroids(assigned)
    previous = assigned.drop("cluster_name")
    for _ in range(max_iterations if centroids else 0):
        assigned = with_nearest_centroid(
            previous, list(centroids.values()), "cluster_name"
        )
        new_centroids, any_reassigned = _update_centroids(assigned)
        if not any_reassigned:
            break
        previous = with_nearest_centroid(
            points, list(centroids.values()), "previous_name"
        )
        centroids |= new_centroids
    return assigned.groupBy("segment", "cluster_name").agg(
        *named_columns(
            n_customers="sum(n)",
            avg_recency=ratio("sum(n * recency)", "sum(n)"),
            avg_monetary=ratio("sum(n * monetary)", "sum(n)"),
        )
    )
