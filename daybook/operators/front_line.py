"""Distance from events to the nearest recent battle, with no limit on the search radius.

This is a branch-and-bound nearest-neighbour search. The battles in each day's window are enclosed
in a bounding box, and boxes with too many points are subdivided. Each event site traverses the
boxes for its date, pruning any that are farther away than the nearest battle found so far. It is
then compared only with the battles in the few remaining boxes. Positions are unit vectors, so the
poles and the antimeridian need no special handling.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.defaults import HEADLINE_TYPES
from daybook.functions.geo import EARTH_RADIUS_KM, POSITION, has_position, unit_vector
from daybook.operators.joins import join_per_key
from daybook.session import materialize

HARM_TYPES = (HEADLINE_TYPES["explosions"], HEADLINE_TYPES["civilian_violence"])
MAX_POINTS_PER_BOX = 256
SPLITS_PER_AXIS = 4

_SITE = ("event_date", *POSITION)
_AXES = ("x", "y", "z")


def distance_to_fighting(
    events: DataFrame, window_days: int = 7, box_points: int = MAX_POINTS_PER_BOX
) -> DataFrame:
    """Return `HARM_TYPES` events with the great-circle `distance_km` to the nearest recent battle.

    Considers battles in a trailing window of `window_days`, including the event date. The distance
    is null if there are none. Rows without a date or valid coordinates are excluded.
    """
    valid_events = events.filter(F.col("event_date").isNotNull() & has_position())
    harm_events = valid_events.filter(F.col("event_type").isin(*HARM_TYPES))
    battles = valid_events.filter(F.col("event_type") == HEADLINE_TYPES["battles"])

    day = F.unix_date("event_date")
    points = battles.select(
        day.alias("day"), _position_vector().alias("battle")
    ).distinct()
    days_in_window = F.explode(F.sequence("day", F.col("day") + window_days - 1))
    points = (
        points.withColumn("day", days_in_window)
        .select(_box("day"), "battle")
        .distinct()
    )
    sites = harm_events.select(*_SITE).distinct()
    queries = sites.select(
        "*", _position_vector().alias("site"), F.lit(math.inf).alias("known"), _box(day)
    )

    chords = _squared_chords(queries, materialize(points), box_points)
    half_chord = F.least(F.sqrt(F.min("chord")) / 2, F.lit(1.0))
    distance = (2 * EARTH_RADIUS_KM * F.asin(half_chord)).alias("distance_km")
    nearest = chords.groupBy(*_SITE).agg(distance)
    return join_per_key(harm_events.drop("distance_km"), nearest, _SITE, "left")


def _squared_chords(
    queries: DataFrame, points: DataFrame, box_points: int
) -> DataFrame:
    """Return squared `chord` lengths from each site to candidate battles, including the nearest."""
    distances_by_level = []
    needs_split = F.col("n") > box_points
    while True:
        corners = (
            F.struct(*(agg_func(f"battle.{axis}").alias(axis) for axis in _AXES)).alias(
                name
            )
            for name, agg_func in (("low", F.min), ("high", F.max))
        )
        box_stats = F.count("*").alias("n"), F.min("battle").alias("sample"), *corners
        boxes = materialize(points.groupBy("box").agg(*box_stats))
        upper_bound = F.least(
            "known",
            F.min(_squared_distance_to_box("sample", "sample")).over(
                Window.partitionBy(*_SITE)
            ),
        )
        candidates = materialize(
            join_per_key(queries, boxes, ["box"])
            .withColumn("known", upper_bound)
            .filter(_squared_distance_to_box("low", "high") <= F.col("known"))
            .select(*queries.columns, "n")
        )
        leaf_points = join_per_key(
            points, boxes.filter(~needs_split).select("box"), ["box"]
        )
        pairs = join_per_key(candidates.filter(~needs_split), leaf_points, ["box"])
        distances_by_level.append(
            pairs.select(
                *_SITE, _squared_distance_to_box("battle", "battle").alias("chord")
            )
        )

        pending_queries = candidates.filter(needs_split).drop("n")
        if pending_queries.isEmpty():
            return reduce(DataFrame.unionByName, distances_by_level)
        boxes_to_split = boxes.join(pending_queries.select("box").distinct(), "box")
        parent_points = join_per_key(points, boxes_to_split, ["box"]).withColumnRenamed(
            "box", "parent"
        )
        points = materialize(
            parent_points.select(
                "parent", _box("parent", *map(_slab_index, _AXES)), "battle"
            )
        )
        children = points.select("parent", "box").distinct()
        queries = join_per_key(
            pending_queries.withColumnRenamed("box", "parent"), children, ["parent"]
        )
        queries = queries.drop("parent")
        points = points.drop("parent")


def _position_vector() -> Column:
    axes = unit_vector(*map(F.col, POSITION))
    return F.struct(*(value.alias(axis) for axis, value in axes.items()))


def _box(*parts: Column | str) -> Column:
    return F.concat_ws("/", *parts).alias("box")


def _slab_index(axis: str) -> Column:
    """Return the index of the equal-width slab along `axis` that holds a battle within its box."""
    low, high, coordinate = (F.col(name)[axis] for name in ("low", "high", "battle"))
    slab = F.floor(SPLITS_PER_AXIS * F.try_divide(coordinate - low, high - low))
    return F.least(slab, F.lit(SPLITS_PER_AXIS - 1))


def _squared_distance_to_box(low: str, high: str) -> Column:
    """Return the squared distance from the site to the box with corners `low` and `high`."""
    site = F.col("site")
    axis_distances = (
        F.greatest(
            F.col(low)[axis] - site[axis], site[axis] - F.col(high)[axis], F.lit(0.0)
        )
        for axis in _AXES
    )
    return sum(distance * distance for distance in axis_distances)
