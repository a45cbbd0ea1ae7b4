"""Exact nearest-neighbour join between two large sets of points on the unit sphere."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from langcensus.operators.lineage import checkpoint, checkpoint_and_measure
from langcensus.session import pickle_module_by_value, get_max_task_rows

pickle_module_by_value(__name__)

AXES = ["x", "y", "z"]
SITES_PER_TILE = 4096
LANDMARKS_PER_TILE = 32

# Maximum number of full tiles; the tile size grows to stay within it. Allowing for one partial tile
# per band and partition, this limits the broadcast tile index to about 30 MB.
MAX_TILES = 32_768

_PAIRS_PER_BLOCK = 16_384
_ROUNDING_SLACK = 1e-12


def nearest_join(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the nearest ``site`` and its Euclidean ``distance`` for each ``point``.

    ``points`` has the columns ``point, x, y, z`` and ``sites`` has ``site, x, y, z``; IDs are strings.
    If ``sites`` is empty, ``site`` and ``distance`` are null.

    Sites are partitioned into tiles of equal row count, so tiles in dense regions cover less area. A few
    landmark sites per tile give an upper bound on each point's nearest distance, and only tiles within
    that bound are searched. Hot tiles are salted. The result is exact, with no fixed search radius.
    """
    spark = points.sparkSession
    unique_sites = checkpoint_and_measure(
        sites.groupBy(*AXES).agg(F.min("site").alias("site"))
    )
    if not unique_sites.row_count:
        return points.selectExpr(
            "point", "string(NULL) AS site", "double(NULL) AS distance"
        )

    tile_size = max(
        min(SITES_PER_TILE, get_max_task_rows(spark)),
        math.ceil(unique_sites.row_count / MAX_TILES),
    )
    tiled_sites = checkpoint(
        _partition_into_tiles(unique_sites.rows, unique_sites.row_count, tile_size)
    )
    candidates = _search_candidate_tiles(
        checkpoint(_assign_candidate_tiles(points, tiled_sites)), tiled_sites, tile_size
    )
    nearest = candidates.groupBy("point").agg(
        F.min(struct("distance", "site")).alias("best")
    )
    return nearest.select("point", "best.site", "best.distance")


def _partition_into_tiles(sites: DataFrame, count: int, tile_size: int) -> DataFrame:
    """Partition the sites into latitude bands, then split each band into tiles from west to east.

    Sites are range-partitioned by both band and longitude, so a band can span any number of tasks.
    """
    num_bands = math.ceil(math.sqrt(count / tile_size))
    boundaries = sites.agg(
        percentile_approx("z", [band / num_bands for band in range(num_bands)])
    ).first()[0]
    when_clauses = " ".join(
        f"WHEN z >= {z!r}D THEN {band}"
        for band, z in reversed(list(enumerate(boundaries)))
    )
    banded = sites.selectExpr(
        "*", f"CASE {when_clauses} END AS band", "atan2(y, x) AS east"
    )
    partitioned = checkpoint(
        banded.repartitionByRange("band", "east", *AXES).withColumn(
            "part", spark_partition_id()
        )
    )
    row_index = (
        row_number().over(Window.partitionBy("part", "band").orderBy("east", *AXES)) - 1
    )
    return partitioned.withColumn("place", row_index).select(
        "site",
        *AXES,
        xxhash64("part", "band", floor(col("place") / tile_size)).alias("tile"),
        (
            col("place") % tile_size % math.ceil(tile_size / LANDMARKS_PER_TILE) == 0
        ).alias("is_landmark"),
    )


def _assign_candidate_tiles(points: DataFrame, tiled_sites: DataFrame) -> DataFrame:
    """Pair each point with every ``tile`` whose bounding box is no farther away than the nearest landmark."""
    bounding_boxes = tiled_sites.groupBy("tile").agg(
        array(*map(F.min, AXES)).alias("low"),
        array(*map(F.max, AXES)).alias("high"),
        flatten(collect_list(when(col("is_landmark"), array(AXES)))).alias("landmarks"),
    )
    table = bounding_boxes.withColumn(
        "anchor", F.slice("landmarks", 1, len(AXES))
    ).toArrow()
    vectors = [
        np.concatenate(table[name].to_numpy()).reshape(-1, len(AXES))
        for name in table.column_names[1:]
    ]
    tile_index = points.sparkSession.sparkContext.broadcast(
        (table["tile"].to_numpy(), *vectors)
    )

    def assign_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile_ids, low, high, landmarks, anchors = tile_index.value
        for batch in batches:
            coords = batch[AXES].to_numpy()
            max_distance = _find_nearest_sites(coords, landmarks)[1] + _ROUNDING_SLACK
            matched_points, matched_tiles = [], []
            for point_idx, box_idx in _split_into_blocks(coords, anchors, low, high):
                row, tile = np.nonzero(
                    _point_to_box_distances(
                        coords[point_idx], low[box_idx], high[box_idx]
                    )
                    <= max_distance[point_idx, None]
                )
                matched_points.append(point_idx[row])
                matched_tiles.append(tile_ids[box_idx[tile]])
            yield batch.iloc[np.concatenate(matched_points)].assign(
                tile=np.concatenate(matched_tiles)
            )

    return points.select("point", *AXES).mapInPandas(
        assign_tiles, "point string, x double, y double, z double, tile bigint"
    )


def _search_candidate_tiles(
    point_tiles: DataFrame, tiled_sites: DataFrame, tile_size: int
) -> DataFrame:
    """Find the nearest sites per (point, tile) pair. ``salt`` limits the points in a group and ``piece`` its sites."""
    max_rows = get_max_task_rows(point_tiles.sparkSession)
    salt_counts = broadcast(
        point_tiles.groupBy("tile").agg(ceil(F.count("*") / max_rows).alias("salts"))
    )
    num_site_buckets = lit(math.ceil(tile_size / max_rows)).cast("bigint")

    def hash_to_bucket(count: Column, column: str) -> Column:
        return pmod(xxhash64(column), count)

    def explode_buckets(count: Column) -> Column:
        return explode(sequence(lit(0), count - 1))

    group_cols = ["tile", "salt", "piece"]
    points = point_tiles.join(salt_counts, "tile").withColumn(
        "salt", hash_to_bucket(col("salts"), "point")
    )
    sites = tiled_sites.join(salt_counts, "tile").withColumn(
        "salt", explode_buckets(col("salts"))
    )
    points = points.withColumn("piece", explode_buckets(num_site_buckets)).select(
        *group_cols, "point", *AXES
    )
    sites = sites.withColumn("piece", hash_to_bucket(num_site_buckets, "site")).select(
        *group_cols, "site", *AXES
    )
    cogrouped = points.groupBy(group_cols).cogroup(sites.groupBy(group_cols))
    return cogrouped.applyInPandas(
        _search_tile, "point string, site string, distance double"
    )


def _search_tile(visitors: pd.DataFrame, hosts: pd.DataFrame) -> pd.DataFrame:
    if hosts.empty:
        return pd.DataFrame()
    nearest_idx, distance = _find_nearest_sites(
        visitors[AXES].to_numpy(), hosts[AXES].to_numpy()
    )
    return pd.DataFrame(
        {
            "point": visitors["point"],
            "site": hosts["site"].to_numpy()[nearest_idx],
            "distance": distance,
        }
    )


def _find_nearest_sites(
    points: np.ndarray, sites: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the nearest site and the distance to it for each point."""
    nearest_idx = np.empty(len(points), dtype=np.int64)
    for point_idx, site_idx in _split_into_blocks(points, sites, sites, sites):
        squared_distances = sum(
            np.subtract.outer(p, s) ** 2
            for p, s in zip(points[point_idx].T, sites[site_idx].T)
        )
        nearest_idx[point_idx] = site_idx[squared_distances.argmin(axis=1)]
    return nearest_idx, np.linalg.norm(points - sites[nearest_idx], axis=1)


def _split_into_blocks(
    points: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield small blocks of point indices, each with the indices of the boxes that may contain a nearest site.

    Each bounding box contains a site at its anchor. Bisecting a block along its widest axis shrinks its
    bounding sphere, which lets the triangle inequality prune more boxes.
    """
    stack = [(np.arange(len(points)), np.arange(len(anchors)))]
    while stack:
        point_idx, box_idx = stack.pop()
        block = points[point_idx]
        block_min = block.min(axis=0, keepdims=True)
        block_max = block.max(axis=0, keepdims=True)
        centre = (block_min + block_max) / 2
        max_distance = np.linalg.norm(
            anchors[box_idx] - centre, axis=1
        ).min() + np.linalg.norm(block_max - block_min)
        box_idx = box_idx[
            _point_to_box_distances(centre, low[box_idx], high[box_idx])[0]
            <= max_distance + _ROUNDING_SLACK
        ]
        if len(point_idx) == 1 or len(point_idx) * len(box_idx) <= _PAIRS_PER_BLOCK:
            yield point_idx, box_idx
        else:
            mid = len(point_idx) // 2
            order = np.argpartition(block[:, np.argmax(block_max - block_min)], mid)
            stack += [
                (point_idx[order[:mid]], box_idx),
                (point_idx[order[mid:]], box_idx),
            ]


def _point_to_box_distances(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the distance from each point to each bounding box."""
    squared_distances = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        coords = points[:, axis, None]
        squared_distances += (
            coords - np.clip(coords, low[:, axis], high[:, axis])
        ) ** 2
    return np.sqrt(squared_distances)
