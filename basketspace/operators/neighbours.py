"""k-nearest-neighbour search within groups of vectors, either exact or to a target recall.

The search follows the Voronoi join of Lu, Shen, Chen and Ooi (2012):

1. Deduplicate identical vectors into one *site*, so each distinct vector is searched once.
2. Start with one *cell* per group. Split oversized cells around sampled pivots, level by level,
   until all cells are small. The index is a set of tables and is never collected to the driver.
3. Derive each site's search radius from its neighbours within its own cell.
4. Probe only the cells whose boundary lies within that radius.

With ``recall=1`` the search is exact. Below that, each split shrinks the radius by a factor
calibrated on its sample to meet the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    first,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    substring_index,
)

from basketspace.functions.batches import (
    SetBatch,
    tile_slices,
    to_list_array,
    to_matrix,
)
from basketspace.functions.columns import TIE_DECIMALS, round_for_comparison
from basketspace.functions.keys import content_hash, uniform
from basketspace.functions.metrics import Euclidean, top_k_smallest_indices
from basketspace.functions.skew import prepare_for_skew_join
from basketspace.operators.ranking import top_per_group
from basketspace.operators.tasks import Arrays, apply_group_models, map_groups
from basketspace.sources.workspace import materialize

# A cell with more than CROWDED sites is split into cells of about CELL_SIZE.
CROWDED = 4096
CELL_SIZE = 768
MAX_PIVOTS = 384
SAMPLE_SIZE = 12_288
CALIBRATION_SITES = 512
PROBES_PER_SHARD = 16_384

# Distances that round to the same value may differ by this much.
_TIE_MARGIN = 2 * 10.0**-TIE_DECIMALS
_SITE_SCHEMA = (
    "cell string, key binary, ids array<bigint>, vec array<double>, radius double"
)
_PROBE_SCHEMA = "cell string, key binary, vec array<double>, radius double"
_EUCLIDEAN = Euclidean()


@dataclass(frozen=True)
class _IndexLevel:
    """The cells split at one depth, with their sizes, and the pivots of their children."""

    crowded: DataFrame
    pivots: DataFrame


def nearest_neighbours(
    points_df: DataFrame,
    count: int,
    seed: int,
    recall: float = 1.0,
    convert_distance: Callable[[Column], Column] = lambda distance: distance,
    metric: Euclidean = _EUCLIDEAN,
) -> DataFrame:
    """Find each point's ``count`` nearest other points in its group by Euclidean distance.

    ``points_df`` has ``group``, a unique ``id`` and ``vec``, and is read twice. The result has
    ``group``, ``id``, ``neighbour_rank``, ``neighbour_id`` and ``distance``; ties are broken by
    ascending ID. ``convert_distance`` maps the Euclidean distance to the reported one and must
    be monotonically increasing. Distances are computed in the coordinates of ``metric``. Each
    task recomputes those coordinates, because the input vectors often compress far better.
    """
    # Fetch one extra neighbour to allow for the self-match, which is removed later.
    wanted = count + 1
    keyed_df = points_df.withColumn("key", content_hash("group", "vec"))
    sites_df, levels = _build_index(
        _sites(keyed_df, wanted), wanted, recall, seed, metric
    )

    search = partial(_search_cell, wanted=wanted, metric=metric)
    schema = "key binary, neighbour_id bigint, distance double"
    if levels:
        probes_df = _build_probes(sites_df, levels, wanted, metric)
        # Cell size is bounded but the number of probes per cell is not, so shard the probes.
        probe_counts_df = materialize(
            probes_df.groupBy("cell").agg(F.count("*").alias("size"))
        )
        cells_df = sites_df.select("cell", "ids", "vec")
        candidates_df = apply_group_models(
            probes_df,
            cells_df,
            probe_counts_df,
            "key",
            search,
            schema,
            PROBES_PER_SHARD,
        )
    else:
        candidates_df = map_groups(
            sites_df, ["cell"], lambda cell: search(cell, cell), schema
        )
    candidates_df = candidates_df.withColumn(
        "distance", convert_distance(col("distance"))
    )
    return _expand_site_neighbours(keyed_df, sites_df, candidates_df, count)


def _sites(keyed_df: DataFrame, wanted: int) -> DataFrame:
    """Deduplicate to one row per distinct vector in each group.

    Keeps only the ``wanted`` smallest IDs per vector, as the rest can never rank as neighbours.
    """
    smallest_ids_df = top_per_group(keyed_df, ["key"], ["id"], wanted, "copy")
    return smallest_ids_df.groupBy("key").agg(
        first("group").cast("string").alias("cell"),
        sort_array(collect_list("id")).alias("ids"),
        first("vec").alias("vec"),
        lit(math.inf).alias("radius"),
    )


def _build_index(
    sites_df: DataFrame,
    wanted: int,
    recall: float,
    seed: int,
    metric: Euclidean = _EUCLIDEAN,
) -> tuple[DataFrame, list[_IndexLevel]]:
    """Build the Voronoi index, returning the sites assigned to leaf cells and the index levels."""
    sites_df = materialize(sites_df)
    leaf_dfs = []
    levels = []
    choose_pivots = partial(_choose_pivots, wanted=wanted, recall=recall, metric=metric)
    schema = "cell string, child int, pivot array<double>, reach double"
    while True:
        cell_sizes_df = sites_df.groupBy("cell").agg(F.count("*").alias("size"))
        oversized_df = materialize(cell_sizes_df.where(col("size") > CROWDED))
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, leaf_dfs, sites_df), levels
        random_value = uniform(array_min("ids"), seed + len(levels))
        population_df = sites_df.join(oversized_df, "cell").withColumn(
            "draw", random_value
        )
        sample_df = population_df.where(col("draw") * col("size") <= SAMPLE_SIZE)
        sample_df = sample_df.select("cell", "size", "draw", "vec")
        levels.append(
            _IndexLevel(
                oversized_df,
                materialize(map_groups(sample_df, ["cell"], choose_pivots, schema)),
            )
        )
        leaf_dfs.append(sites_df.join(oversized_df, "cell", "left_anti"))
        sites_df = materialize(
            _route_to_child_cells(sites_df, levels[-1], metric, follow_radius=False)
        )


def _build_probes(
    sites_df: DataFrame, levels: list[_IndexLevel], wanted: int, metric: Euclidean
) -> DataFrame:
    """Return one probe row per site and cell that may contain one of the site's neighbours."""
    add_radius = partial(_with_radius, wanted=wanted, metric=metric)
    probes_df = map_groups(sites_df, ["cell"], add_radius, _PROBE_SCHEMA)
    probes_df = materialize(
        probes_df.withColumn("cell", substring_index("cell", "/", 1))
    )
    leaf_dfs = []
    for level in levels:
        leaf_dfs.append(probes_df.join(level.crowded, "cell", "left_anti"))
        probes_df = materialize(
            _route_to_child_cells(probes_df, level, metric, follow_radius=True)
        )
    return reduce(DataFrame.unionByName, leaf_dfs, probes_df)


def _choose_pivots(
    sample: pa.Table, wanted: int, recall: float, metric: Euclidean
) -> Arrays:
    """Choose pivots that split a cell evenly, and the fraction of each site's radius to search."""
    vectors = metric.points_of(sample.sort_by("draw"))
    pivots = vectors[
        : min(MAX_PIVOTS, math.ceil(sample["size"][0].as_py() / CELL_SIZE))
    ]
    for _ in range(3):
        labels = _EUCLIDEAN.distances(vectors, pivots).argmin(axis=1)
        pivots = np.stack(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    # A cell needs enough sites to give each of them a finite radius.
    cell_sizes = np.bincount(
        _EUCLIDEAN.distances(vectors, pivots).argmin(axis=1), minlength=len(pivots)
    )
    pivots = pivots[cell_sizes >= min(wanted, cell_sizes.max())]
    if len(pivots) == 1:
        # No boundary separates these sites. Hash-partition them in two; probes search both halves.
        pivots = pivots[[0, 0]]
    radius_fraction = (
        1.0
        if recall >= 1
        else _calibrate_radius_fraction(vectors, pivots, wanted, recall)
    )
    return {
        "cell": pa.repeat(sample["cell"][0], len(pivots)),
        "child": np.arange(len(pivots)),
        "pivot": to_list_array(pivots),
        "reach": np.full(len(pivots), radius_fraction),
    }


def _calibrate_radius_fraction(
    vectors: np.ndarray, pivots: np.ndarray, wanted: int, recall: float
) -> float:
    """Return the fraction of the search radius that achieves ``recall`` on the sample.

    The estimate is conservative, as neighbours are closer in the full data than in the sample.
    """
    labels, lower_bounds = _cell_distance_bounds(vectors, pivots)
    distances = _EUCLIDEAN.distances(vectors[-CALIBRATION_SITES:], vectors)
    neighbours = top_k_smallest_indices(distances, wanted)
    radii = np.take_along_axis(distances, neighbours, axis=1).max(axis=1, keepdims=True)
    required_radii = np.take_along_axis(
        lower_bounds[-CALIBRATION_SITES:], labels[neighbours], axis=1
    )
    # Self-matches must not count towards recall.
    quantile = 1 - (1 - recall) * (wanted - 1) / wanted
    return float(np.quantile(required_radii / np.maximum(radii, _TIE_MARGIN), quantile))


def _cell_distance_bounds(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest pivot index and a lower bound on its distance to each cell."""
    origin = pivots.mean(axis=0)
    squared_distances = _EUCLIDEAN.distances(vectors - origin, pivots - origin) ** 2
    labels = squared_distances.argmin(axis=1)
    excess = squared_distances * (1 - 1e-9) - squared_distances.min(
        axis=1, keepdims=True
    )
    pivot_distances = _EUCLIDEAN.precise_distances(pivots, pivots)[labels]
    return labels, np.divide(
        excess, 2 * pivot_distances, out=np.zeros_like(excess), where=excess > 0
    )


def _route_to_child_cells(
    sites_df: DataFrame, level: _IndexLevel, metric: Euclidean, follow_radius: bool
) -> DataFrame:
    """Route each site of a split cell to its child cell.

    With ``follow_radius``, replicate the site to every child within its search radius instead.
    """

    def route_shard(shard: pa.Table, cell_pivots: pa.Table) -> Arrays:
        pivots = to_matrix(cell_pivots.sort_by("child")["pivot"])
        children, lower_bounds = _cell_distance_bounds(metric.points_of(shard), pivots)
        if follow_radius:
            radii = shard["radius"].to_numpy() * max(
                cell_pivots["reach"][0].as_py(), _TIE_MARGIN
            )
            rows, children = np.nonzero(lower_bounds <= radii[:, None])
            shard = shard.take(rows)
        elif np.array_equal(pivots[0], pivots[-1]):
            salted_keys = [
                f"{key}{cell_pivots['cell'][0]}" for key in shard["key"].to_pylist()
            ]
            children = pd.util.hash_array(np.array(salted_keys, object)) % 2
        child_paths = pa.array(
            [f"{cell_pivots['cell'][0]}/{child}" for child in range(len(pivots))]
        )
        return {name: shard[name] for name in shard.column_names} | {
            "cell": child_paths.take(children)
        }

    schema = _PROBE_SCHEMA if follow_radius else _SITE_SCHEMA
    shard_size = PROBES_PER_SHARD
    return apply_group_models(
        sites_df, level.pivots, level.crowded, "key", route_shard, schema, shard_size
    )


def _with_radius(cell: pa.Table, wanted: int, metric: Euclidean) -> Arrays:
    """Set each site's radius to cover its ``wanted`` nearest points in the cell, including ties."""
    vectors = metric.points_of(cell)
    site_indices = SetBatch.from_arrow(cell["ids"]).owners
    columns = {name: cell[name] for name in cell.column_names}
    if len(site_indices) < wanted:
        return columns
    vectors = vectors - np.median(vectors, axis=0)
    tiles = _EUCLIDEAN.tiled(vectors, vectors[site_indices])
    radii = np.concatenate(
        [np.partition(tile, wanted - 1)[:, wanted - 1] for tile in tiles]
    )
    return columns | {"radius": _add_tie_margin(radii)}


def _search_cell(
    visitors: pa.Table, cell: pa.Table, wanted: int, metric: Euclidean
) -> Arrays:
    """For each probe in ``visitors``, find the cell's ``wanted`` nearest points in its radius."""
    members = SetBatch.from_arrow(cell["ids"])
    queries = metric.points_of(visitors)
    targets = metric.points_of(cell)[members.owners]
    origin = np.median(targets, axis=0)
    radii = visitors["radius"].to_numpy()
    centred_targets = targets - origin
    kth = min(wanted, len(targets)) - 1
    matches = []
    for tile in tile_slices(len(queries), len(targets)):
        approx_distances = _EUCLIDEAN.distances(queries[tile] - origin, centred_targets)
        thresholds = np.minimum(
            _add_tie_margin(np.partition(approx_distances, kth)[:, kth]), radii[tile]
        )
        rows, columns = np.divmod(
            np.flatnonzero(approx_distances <= thresholds[:, None]), len(targets)
        )
        rows = rows + tile.start
        ids = members.items[columns]
        exact_distances = np.linalg.norm(queries[rows] - targets[columns], axis=1)
        order = np.lexsort((ids, exact_distances.round(TIE_DECIMALS), rows))
        top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < wanted]
        matches.append(
            (rows[top_indices], ids[top_indices], exact_distances[top_indices])
        )
    rows, ids, distances = map(np.concatenate, zip(*matches))
    return {
        "key": visitors["key"].take(rows),
        "neighbour_id": ids,
        "distance": distances,
    }


def _add_tie_margin(distances: np.ndarray) -> np.ndarray:
    return distances * (1 + 1e-8) + _TIE_MARGIN


def _expand_site_neighbours(
    keyed_df: DataFrame, sites_df: DataFrame, candidates_df: DataFrame, count: int
) -> DataFrame:
    """Expand each site's ranked neighbours to all of its points, excluding self-matches.

    A site with few points stores all of their IDs, so it is exploded without another shuffle.
    Only the remaining sites are reshuffled, for a skew join that can split heavily duplicated keys.
    """
    scored_df = candidates_df.withColumn("order", round_for_comparison("distance"))
    ranked_df = top_per_group(
        scored_df, ["key"], ["order", "neighbour_id"], count + 1, "place"
    )
    neighbours_df = ranked_df.groupBy("key").agg(
        sort_array(collect_list(struct("place", "neighbour_id", "distance"))).alias(
            "found"
        )
    )
    non_self_neighbours = F.slice(
        F.filter("found", lambda x: x["neighbour_id"] != col("id")), 1, count
    )
    group = (
        substring_index("cell", "/", 1)
        .cast(keyed_df.schema["group"].dataType)
        .alias("group")
    )
    neighbours_df = neighbours_df.join(sites_df.select("key", group, "ids"), "key")
    has_all_ids = size("ids") <= count
    duplicates_df = keyed_df.join(
        prepare_for_skew_join(neighbours_df.where(~has_all_ids).select("key", "found")),
        "key",
    )
    return (
        neighbours_df.where(has_all_ids)
        .select("group", explode("ids").alias("id"), "found")
        .union(duplicates_df.select("group", "id", "found"))
        .select("group", "id", posexplode(non_self_neighbours).alias("place", "other"))
        .withColumn("neighbour_rank", col("place") + 1)
        .select("group", "id", "neighbour_rank", "other.neighbour_id", "other.distance")
    )
