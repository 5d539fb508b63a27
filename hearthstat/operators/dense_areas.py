"""Exact DBSCAN on a sphere, without materializing the pairs of neighbouring points.

Points are converted to 3D Cartesian coordinates, so the poles and the date line need no special
handling, and assigned to cubic grid cells whose diagonal is the radius (Gan and Tao, SIGMOD 2015).
All points in a cell are neighbours, so connected components are computed over cells rather than
points. Each point is joined to nearby cells in blocks of a few hundred points, which spreads a
dense cell over many tasks. A bounding box check often accepts or rejects a whole block without
computing pairwise distances.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.operators.components import label_components
from hearthstat.operators.joins import join_lookup, with_group_aggregates
from hearthstat.operators.staging import checkpoint, spread, stage

EARTH_RADIUS_KM = 6371.0
MIN_RADIUS_KM = 0.05

_POINTS_PER_BLOCK = 256
# A cell id packs three grid coordinates. The minimum radius keeps each within 20 bits.
_STRIDES = {"x": 1 << 42, "y": 1 << 21, "z": 1}
_NEIGHBOUR_CUBE_OFFSETS = [
    sum(step * stride for step, stride in zip(steps, _STRIDES.values(), strict=True))
    for steps in product(range(-2, 3), repeat=3)
]


def find_dense_areas(
    locations: DataFrame, key: str, radius_km: float, min_points: int
) -> DataFrame:
    """Cluster locations with DBSCAN, adding ``n_neighbours``, ``role`` and ``area`` columns.

    The input needs a unique ``key``, ``lat`` and ``lng``. A point counts as its own neighbour. It
    is "core" if it has at least ``min_points`` neighbours, otherwise "border" if any neighbour is
    core, otherwise "isolated". An area's id is the minimum key of its core points, and a border
    point is assigned the minimum area id among its core neighbours.
    """
    if radius_km < MIN_RADIUS_KM:
        raise ValueError(
            f"The radius must be at least {MIN_RADIUS_KM} km, not {radius_km}."
        )
    points = _assign_grid_cells(locations, key, radius_km)
    neighbour_counts = checkpoint(
        _count_neighbours_by_block(points, points)
        .groupBy(*points.columns)
        .agg(F.expr("sum(n_near) AS n_neighbours"))
        .withColumn("is_core", F.expr(f"n_neighbours >= {min_points}"))
    )
    core_points = neighbour_counts.where("is_core")
    edges = checkpoint(
        _count_neighbours_by_block(neighbour_counts, core_points)
        .where("n_near > 0")
        .select(key, "cube", "is_core", "near_cube")
    )
    core_cells = label_components(
        core_points.groupBy(F.expr("cube AS near_cube")).agg(
            F.min(key).alias("least_key")
        ),
        "near_cube",
        edges.where("is_core").selectExpr("cube AS a", "near_cube AS b"),
    )
    cell_areas = with_group_aggregates(
        checkpoint(core_cells), ["component"], F.expr("min(least_key) AS area")
    )
    point_areas = (
        join_lookup(edges, stage(cell_areas.select("near_cube", "area")), ["near_cube"])
        .groupBy(key)
        .agg(F.expr("min(area) AS area"))
    )
    role = F.expr("if(is_core, 'core', if(area IS NULL, 'isolated', 'border')) AS role")
    return neighbour_counts.join(point_areas, key, "left").select(
        *locations.columns, "n_neighbours", role, "area"
    )


def _assign_grid_cells(locations: DataFrame, key: str, radius_km: float) -> DataFrame:
    """Add each point's grid cell, block and 3D coordinates, scaled so that the radius is 1."""
    chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    cell_sql = " + ".join(
        f"floor({axis} * sqrt(3)) * {stride}" for axis, stride in _STRIDES.items()
    )
    points = checkpoint(
        spread(locations)
        .selectExpr(
            "*",
            f"cos(radians(lat)) * cos(radians(lng)) / {chord!r}D AS x",
            f"cos(radians(lat)) * sin(radians(lng)) / {chord!r}D AS y",
            f"sin(radians(lat)) / {chord!r}D AS z",
        )
        .withColumn("cube", F.expr(cell_sql))
    )
    n_blocks = F.expr(f"ceil(count(*) / {_POINTS_PER_BLOCK}) AS n_blocks")
    return with_group_aggregates(points, ["cube"], n_blocks).selectExpr(
        "* EXCEPT (n_blocks)", f"pmod(xxhash64({key}), n_blocks) AS block"
    )


def _count_neighbours_by_block(points: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count each point's neighbours (``n_near``) per ``candidates`` block in each ``near_cube``."""
    bbox = [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in _STRIDES
        for agg in ("min", "max")
    ]
    blocks = candidates.groupBy(
        F.expr("cube AS near_cube"), F.expr("block AS near_block")
    ).agg(F.expr("collect_list(struct(x, y, z)) AS members"), *bbox)

    def squared_distance_sql(delta_template: str) -> str:
        return " + ".join(f"pow({delta_template.format(axis)}, 2)" for axis in _STRIDES)

    n_near_sql = f"""CASE
        WHEN {squared_distance_sql("greatest({0} - min_{0}, max_{0} - {0})")} <= 1 THEN size(members)
        WHEN {squared_distance_sql("greatest(min_{0} - {0}, {0} - max_{0}, 0)")} > 1 THEN 0
        ELSE size(filter(members, member -> {squared_distance_sql("member.{0} - {0}")} <= 1))
    END AS n_near"""
    offsets_sql = ", ".join(f"{offset}L" for offset in _NEIGHBOUR_CUBE_OFFSETS)
    exploded_df = points.selectExpr(
        "*", f"explode(array({offsets_sql})) AS step"
    ).withColumn("near_cube", F.expr("cube + step"))
    return join_lookup(exploded_df, stage(blocks), ["near_cube"]).selectExpr(
        *points.columns, "near_cube", n_near_sql
    )
