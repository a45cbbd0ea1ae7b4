"""Geographic clusters of endangered languages, for planning fieldwork."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, expr, struct

from langcensus.functions.columns import expand_struct
from langcensus.functions.entries import is_endangered
from langcensus.functions.geo import has_valid_coordinates, unit_vector
from langcensus.models import features
from langcensus.operators.lineage import checkpoint_and_measure
from langcensus.sources.tables import read_table, create_local_dataframe
from langcensus.sources.warehouse import Warehouse

DEFAULT_HOTSPOT_COUNT = 20
CENTRES_TABLE = "hotspot_centres"

# K-means has converged when no centre moves further than this, in Earth radii (about 6 km).
_CONVERGENCE_TOLERANCE = 0.001

_AXES = ["x", "y", "z"]
_CENTRE_SCHEMA = (
    "hotspot int, centre_latitude double, centre_longitude double, languages bigint"
)


def find_hotspots(
    catalogue: DataFrame, k: int = DEFAULT_HOTSPOT_COUNT
) -> tuple[DataFrame, DataFrame]:
    """Return cluster assignments for geolocated endangered entries, and the centres with their ``languages`` counts.

    K-means runs on unit vectors, so a hotspot can span the antimeridian or a pole.
    """
    entries = catalogue.where(has_valid_coordinates() & is_endangered()).select(
        "glottocode", expand_struct(struct(unit_vector()))
    )
    points = checkpoint_and_measure(
        entries.groupBy(_AXES).agg(count("*").alias("languages"))
    )
    k = min(k, points.row_count)
    centres, sizes = (
        _reseed_empty_clusters(points.rows, _fit_centres(points.rows, k), k)
        if k
        else ([], [])
    )

    centres_df = create_local_dataframe(
        catalogue.sparkSession,
        [
            (cluster_id, *_to_lat_lon(centre), size)
            for cluster_id, (centre, size) in enumerate(zip(centres, sizes))
        ],
        _CENTRE_SCHEMA,
    )
    assignments = entries.select("glottocode", expand_struct(_nearest_centre(centres)))
    return (
        assignments.join(broadcast(centres_df), "hotspot").select(
            "glottocode", *centres_df.columns[:3]
        ),
        centres_df,
    )


def _fit_centres(points: DataFrame, k: int) -> list[np.ndarray]:
    """Fit up to ``k`` cluster centres and project them onto the unit sphere."""
    if k == 1:
        means = [
            np.array(
                points.agg(
                    *(F.sum(col(axis) * col("languages")) for axis in _AXES)
                ).first()
            )
        ]
    else:
        estimator = KMeans(
            k=k,
            weightCol="languages",
            maxIter=features.MAX_STEPS,
            tol=_CONVERGENCE_TOLERANCE,
            seed=1,
        )
        model = estimator.fit(
            points.withColumn("features", array_to_vector(array(_AXES)))
        )
        features.require_convergence("k-means", model.summary.numIter)
        means = model.clusterCenters()
    return [
        mean / np.linalg.norm(mean) if mean.any() else np.array([1.0, 0, 0])
        for mean in means
    ]


def _reseed_empty_clusters(
    points: DataFrame, centres: list[np.ndarray], k: int
) -> tuple[list[np.ndarray], list[int]]:
    """Reseed empty clusters with the points farthest from their centres, until ``k`` clusters are non-empty."""
    while True:
        by_cluster = points.select(
            "*", expand_struct(_nearest_centre(centres))
        ).groupBy("hotspot")
        clusters = by_cluster.agg(
            F.sum("languages").alias("size"),
            F.max(struct("gap", *_AXES)).alias("worst"),
        ).collect()
        clusters.sort(key=lambda cluster: cluster["hotspot"])
        centres = [centres[cluster["hotspot"]] for cluster in clusters]
        squared_distance, *farthest_point = max(
            cluster["worst"] for cluster in clusters
        )
        if len(centres) == k or squared_distance == 0:
            return centres, [cluster["size"] for cluster in clusters]
        centres.append(np.array(farthest_point))


def _nearest_centre(centres: list[np.ndarray]) -> Column:
    """Return a struct of the nearest centre's index (``hotspot``) and the squared distance to it (``gap``)."""
    candidates = []
    for cluster_id, centre in enumerate(centres or [np.zeros(3)]):
        distance_sql = " + ".join(
            f"pow({axis} - {float(value)!r}D, 2)" for axis, value in zip(_AXES, centre)
        )
        candidates.append(
            f"named_struct('gap', {distance_sql}, 'hotspot', {cluster_id})"
        )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _to_lat_lon(centre: np.ndarray) -> tuple[float, float]:
    x, y, z = centre
    return float(np.degrees(np.arctan2(z, np.hypot(x, y)))), float(
        np.degrees(np.arctan2(y, x))
    )


def endangerment_hotspots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the endangered languages into twenty geographic hotspots, and write their centres."""
    assignments, centres_df = find_hotspots(read_table(spark, data_dir, "languages"))
    Warehouse(spark, output_dir).publish({CENTRES_TABLE: centres_df.coalesce(1)})
    return assignments
