"""Aggregate events within a radius of each site without enumerating site-event pairs.

Spark partitions the globe into cubes and subdivides oversized cubes until each fits in a task.
A cube fully within a site's radius contributes its pre-aggregated totals, so a site is only sent
to the cubes on its circle's boundary. Each task applies the same pruning to bounding boxes of its
cube's points. The cost per site therefore scales with the boundary length, not the enclosed points.
"""

import sys
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.geo import chord_length, unit_vector
from daybook.functions.measures import totals
from daybook.operators.joins import join_per_key, union_by_name
from daybook.operators.maps import weighted_points
from daybook.session import materialize

# Maximum number of points per task, and the approximate limit on sites per task.
POINTS_PER_TASK = 100_000

# Initial cube edge length in radii, and the number of splits per axis for an oversized cube.
_CUBE_EDGE_IN_RADII = 8
_SPLITS_PER_AXIS = 4

# Unit vectors closer than this differ only by rounding error and can't be partitioned further.
_RESOLUTION = 1e-15

# Maximum number of positions per bounding box within a task.
_BOX_SIZE = 64

_AXES = ("x", "y", "z")
_SITE = ("latitude", "longitude", "n_here")
_WEIGHTS = ("n_near", "fatalities")

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nearby_event_totals(
    events: DataFrame, radius_km: float = 10.0, points_per_task: int = POINTS_PER_TASK
) -> DataFrame:
    """Count each precisely located site's rows, and the rows and fatalities within `radius_km`."""
    radius = max(chord_length(radius_km), _RESOLUTION)
    edge_length = radius * _CUBE_EDGE_IN_RADII
    is_site = F.count_if(F.col("geo_precision") == 1) > 0
    located = materialize(
        weighted_points(events, is_site.alias("is_site"))
    ).withColumns(
        unit_vector(F.col("latitude"), F.col("longitude"))
        | {"n_here": F.col("n_rows"), "n_near": F.col("n_rows")}
    )
    sites = _replicate_to_nearby_cubes(
        located.filter("is_site").select(*_SITE, *_AXES), edge_length, radius
    )
    points = located.select(*_AXES, *_WEIGHTS, _cube_id(edge_length).alias("cube"))

    contained, on_boundary = _classify_box_overlap(radius)
    contained_totals = []
    boundary_sites = []
    boundary_points = []
    while True:
        points = points.withColumns(
            {"parent": F.col("cube"), "cube": _cube_id(edge_length)}
        )
        cubes = materialize(_compute_cube_stats(points, points_per_task))
        pairs = sites.withColumnRenamed("cube", "parent").join(cubes, "parent")
        contained_totals.append(pairs.filter(contained).select(*_SITE, *_WEIGHTS))
        boundary_sites.append(
            pairs.filter(on_boundary & ~F.col("crowded")).select(*sites.columns)
        )
        oversized_cubes = cubes.filter("crowded").select("cube")
        if oversized_cubes.isEmpty():
            boundary_points.append(points)
            break
        boundary_points.append(points.join(oversized_cubes, "cube", "left_anti"))
        points = materialize(points.join(oversized_cubes, "cube", "left_semi"))
        sites = materialize(
            pairs.filter(on_boundary & F.col("crowded")).select(*sites.columns)
        )
        edge_length /= _SPLITS_PER_AXIS

    boundary_totals = _sum_nearby_per_cube(
        union_by_name(*boundary_sites),
        union_by_name(*boundary_points),
        radius,
        points_per_task,
    )
    return (
        union_by_name(boundary_totals, *contained_totals)
        .groupBy(*_SITE)
        .agg(*totals(*_WEIGHTS))
    )


def _cube_id(edge_length: float) -> Column:
    return F.xxhash64(
        F.lit(edge_length), *(F.floor(F.col(axis) / edge_length) for axis in _AXES)
    )


def _replicate_to_nearby_cubes(
    sites: DataFrame, edge_length: float, radius: float
) -> DataFrame:
    """Replicate each site to every `cube` within `radius` of it along each axis."""
    # Pad the radius so that rounding never excludes a cube the circle barely intersects.
    padded_radius = radius * (1 + 1e-6)
    index_cols = [f"cube_{axis}" for axis in _AXES]
    for axis, name in zip(_AXES, index_cols, strict=True):
        first, last = (
            F.floor((F.col(axis) + shift) / edge_length)
            for shift in (-padded_radius, padded_radius)
        )
        sites = sites.withColumn(name, F.explode(F.sequence(first, last)))
    return sites.withColumn("cube", F.xxhash64(F.lit(edge_length), *index_cols)).drop(
        *index_cols
    )


def _compute_cube_stats(points: DataFrame, points_per_task: int) -> DataFrame:
    """Compute each cube's totals, its points' bounding box, and whether it needs subdividing."""
    is_degenerate = (
        F.greatest(*(F.max(axis) - F.min(axis) for axis in _AXES)) < _RESOLUTION
    )
    return points.groupBy("parent", "cube").agg(
        *totals(*_WEIGHTS),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
        is_degenerate.alias("is_speck"),
        (~is_degenerate & (F.count("*") > points_per_task)).alias("crowded"),
    )


def _classify_box_overlap(radius: float) -> tuple[Column, Column]:
    """Return predicates for a cube's bounding box being fully or partly within a site's radius."""

    def within_radius(offsets: list[Column]) -> Column:
        return reduce(add, (offset * offset for offset in offsets)) <= radius**2

    axis_gaps = [
        (F.col(f"low_{ax}") - F.col(ax), F.col(ax) - F.col(f"high_{ax}"))
        for ax in _AXES
    ]
    intersects = within_radius([F.greatest(*gaps, F.lit(0.0)) for gaps in axis_gaps])
    covered = within_radius([F.least(*gaps) for gaps in axis_gaps])
    contained = intersects & (covered | F.col("is_speck"))
    return contained, intersects & ~contained


def _sum_nearby_per_cube(
    sites: DataFrame, points: DataFrame, radius: float, sites_per_task: int
) -> DataFrame:
    """For each site and cube, sum the weights of the cube's points within `radius`.

    A cube with many sites is salted across several tasks, with its points replicated to each.
    """

    def aggregate_cube(table: pa.Table) -> pa.Table:
        is_site = table["is_site"].to_numpy()
        site_rows = table.filter(is_site)
        point_rows = table.filter(~is_site)
        positions = _to_matrix(site_rows, _AXES), _to_matrix(point_rows, _AXES)
        sums = _sum_within_radius(*positions, _to_matrix(point_rows, _WEIGHTS), radius)
        return pa.table(
            [*site_rows.select(_SITE).columns, *sums.T], [*_SITE, *_WEIGHTS]
        )

    n_tasks = F.ceil(F.count("*") / sites_per_task).cast("int")
    task_counts = sites.groupBy("cube").agg(n_tasks.alias("n_tasks"))
    site_salt = F.array(F.pmod(F.hash(*_SITE), "n_tasks"))
    all_salts = F.sequence(F.lit(0), F.col("n_tasks") - 1)
    combined = union_by_name(
        sites.withColumn("is_site", F.lit(True)),
        points.select("cube", *_AXES, *_WEIGHTS, F.lit(False).alias("is_site")),
    )
    return (
        join_per_key(combined, task_counts, ["cube"])
        .withColumn(
            "task", F.explode(F.when(F.col("is_site"), site_salt).otherwise(all_salts))
        )
        .groupBy("cube", "task")
        .applyInArrow(aggregate_cube, combined.select(*_SITE, *_WEIGHTS).schema)
    )


def _to_matrix(table: pa.Table, columns: tuple[str, ...]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in columns])


def _split_into_boxes(positions: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    """Partition `indices` into spatial groups by recursive median splits on the longest axis."""
    if len(indices) <= _BOX_SIZE:
        return [indices]
    coords = positions[indices]
    halves = np.array_split(
        indices[coords[:, np.ptp(coords, axis=0).argmax()].argsort()], 2
    )
    return [box for half in halves for box in _split_into_boxes(positions, half)]


def _sum_within_radius(
    sites: np.ndarray, points: np.ndarray, weights: np.ndarray, radius: float
) -> np.ndarray:
    """For each site, sum each column of `weights` over the points within `radius` (inclusive)."""
    sums = np.zeros((len(sites), weights.shape[1]), np.int64)
    if not len(sites):
        return sums
    # Align one axis with the surface normal so that axis-aligned bounding boxes fit tightly.
    rotation = np.linalg.svd(points[:1]).Vh.T
    sites = (sites - points[0]) @ rotation
    points = (points - points[0]) @ rotation

    boxes = _split_into_boxes(points, np.arange(len(points)))
    order = np.concatenate(boxes)
    sizes = np.array([len(box) for box in boxes])
    points = points[order]
    weights = weights[order]
    starts = sizes.cumsum() - sizes
    low = np.minimum.reduceat(points, starts)
    high = np.maximum.reduceat(points, starts)
    box_totals = np.add.reduceat(weights, starts)
    # |s - p|^2 = -2 dot(s, p) + |s|^2 + |p|^2, so one matrix product gives the squared distances.
    site_terms = np.column_stack(
        [-2 * sites, np.square(sites).sum(axis=1), np.ones(len(sites))]
    )
    point_terms = np.column_stack(
        [points, np.ones(len(points)), np.square(points).sum(axis=1)]
    )

    for group in _split_into_boxes(sites, np.arange(len(sites))):
        below = low - sites[group].max(axis=0)
        above = sites[group].min(axis=0) - high
        intersects = (
            np.square(np.maximum(below, above).clip(min=0)).sum(axis=1) <= radius**2
        )
        contained = np.square(np.minimum(below, above)).sum(axis=1) <= radius**2
        boundary_indices = np.flatnonzero((intersects & ~contained).repeat(sizes))
        in_radius = site_terms[group] @ point_terms[boundary_indices].T <= radius**2
        sums[group] = contained @ box_totals + in_radius @ weights[
            boundary_indices
        ].astype(float)
    return sums
