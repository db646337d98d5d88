"""Map aggregations for large event sets: tiles, samples, hotspot clusters and k-means centres."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.geo import has_position, is_on_map, tile_x, tile_y
from daybook.functions.measures import row_and_fatality_aggregates, totals
from daybook.operators.components import connected_components
from daybook.operators.joins import join_per_key, top_per_group
from daybook.schema import DOUBLE, INT, LONG, build_schema
from daybook.session import materialize, scratch, small_frame

CENTRE_SCHEMA = build_schema(
    centre=INT, latitude=DOUBLE, longitude=DOUBLE, n_rows=LONG, fatalities=LONG
)

# A cluster centre's latitude and longitude, and the row count and fatalities assigned to it.
Centre = tuple[float, float, int, int]


def map_tile_totals(events: DataFrame, zooms: Sequence[int] = (6, 9, 12)) -> DataFrame:
    """Compute row count, fatalities and mean position per zoom, Web Mercator tile and event type.

    Events are only aggregated at the highest zoom; lower zooms are rolled up from those tiles.
    """
    max_zoom = max(zooms)
    sum_cols = ("n_rows", "fatalities", "latitude", "longitude")
    tiles = (
        events.filter(is_on_map())
        .groupBy(
            tile_x(F.col("longitude"), max_zoom).alias("x"),
            tile_y(F.col("latitude"), max_zoom).alias("y"),
            "event_type",
        )
        .agg(*row_and_fatality_aggregates(), *totals("latitude", "longitude"))
    )
    tile_keys = [
        F.struct(
            F.lit(zoom).alias("zoom"),
            F.shiftright("x", max_zoom - zoom).alias("tile_x"),
            F.shiftright("y", max_zoom - zoom).alias("tile_y"),
        )
        for zoom in sorted(set(zooms))
    ]
    return (
        tiles.select(F.inline(F.array(*tile_keys)), "event_type", *sum_cols)
        .groupBy("zoom", "tile_x", "tile_y", "event_type")
        .agg(*totals(*sum_cols))
        .withColumns(
            {name: F.col(name) / F.col("n_rows") for name in ("latitude", "longitude")}
        )
    )


def map_sample(
    events: DataFrame, group_size: int = 20, seed: int = 0, n_cells: int = 1_024
) -> DataFrame:
    """Uniformly sample up to `group_size` events per day and type, with sampling weights.

    Rows are hashed into `n_cells` cells per group, which are counted map-side before any shuffle.
    Sample slots are allocated to cells at random, weighted by count, and only the selected cells'
    rows are then read and sampled. All randomness comes from hashing the rows and the seed, so the
    sample is deterministic regardless of input order or task retries.
    """
    group_cols = ("event_date", "event_type")
    value_cols = ("data_id", "latitude", "longitude", "fatalities")
    cell_key = (*group_cols, "cell")
    eligible = (
        events.dropna(subset=["event_date"])
        .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .withColumn("cell", F.pmod(F.xxhash64(*value_cols), F.lit(n_cells)))
    )
    cell_counts = materialize(eligible.groupBy(*cell_key).count())
    group_counts = cell_counts.groupBy(*group_cols).agg(F.sum("count").alias("n_rows"))
    slots = _sample_weighted_rows(
        cell_counts, group_cols, ["cell"], group_size, seed
    ).withColumnRenamed("rank", "slot")
    slots = materialize(
        join_per_key(slots, group_counts, group_cols).withColumn(
            "rank", F.col("copy") + 1
        )
    )

    candidates = join_per_key(eligible, slots.select(*cell_key), cell_key, "left_semi")
    sampled = _sample_weighted_rows(
        candidates.groupBy(*cell_key, *value_cols).count(),
        cell_key,
        value_cols,
        group_size,
        seed,
    )
    weight = F.col("n_rows") / F.least("n_rows", F.lit(group_size))
    filled_slots = join_per_key(sampled, slots.drop("copy"), [*cell_key, "rank"])
    return filled_slots.select(*group_cols, "slot", weight.alias("weight"), *value_cols)


def _sample_weighted_rows(
    row_counts: DataFrame,
    group_cols: Sequence[str],
    keys: Sequence[str],
    k: int,
    seed: int,
) -> DataFrame:
    """Uniformly sample up to `k` items per group, treating each row as `count` copies.

    Each copy gets a random arrival time, and the earliest are selected and numbered by `rank`.
    Only the first `k` arrivals of each row are generated, indexed from 0 by `copy`.
    """
    n_copies = F.col("count")

    def interarrival_time(n_arrived: Column) -> Column:
        """Return the exponentially distributed time until the next remaining copy arrives."""
        null_flags = [F.col(name).isNull() for name in keys]
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), n_arrived, *group_cols, *keys, *null_flags), 11
        )
        return -F.ln((bits + 0.5) / 2**53) / (n_copies - n_arrived)

    arrival_time = F.aggregate(
        F.sequence(F.lit(0), F.col("copy")),
        F.lit(0.0),
        lambda acc, i: acc + interarrival_time(i),
    )
    copy_indices = F.sequence(F.lit(0), F.least(n_copies, F.lit(k)).cast("int") - 1)
    exploded = row_counts.withColumn("copy", F.explode(copy_indices))
    arrivals = exploded.select(
        *group_cols, *keys, "copy", arrival_time.alias("arrival")
    )
    return top_per_group(arrivals, group_cols, ["arrival", *keys, "copy"], k).drop(
        "arrival"
    )


def hotspot_clusters(
    events: DataFrame, cells_per_degree: int = 10, min_rows: int = 2
) -> DataFrame:
    """Find spatiotemporal clusters of adjacent active cells, each identified by its first cell.

    A cell is one grid square on one day, and is active if it has at least `min_rows` rows. Active
    cells are adjacent if they differ by at most one in each of day, grid row and grid column.
    """
    # Encode each cell as an id that sorts by day, row, column. The margin prevents wraparound.
    y_margin = 90 * cells_per_degree + 1
    x_margin = 180 * cells_per_degree + 1
    row_stride = 2 * x_margin + 1
    day_stride = (2 * y_margin + 1) * row_stride
    cell_y = F.floor(F.col("latitude") * cells_per_degree)
    cell_x = F.floor(F.col("longitude") * cells_per_degree)
    day = F.unix_date("event_date").cast("long")
    cell_id = day * day_stride + (cell_y + y_margin) * row_stride + cell_x + x_margin
    cells = materialize(
        events.filter(F.col("event_date").isNotNull() & has_position())
        .groupBy(cell_id.alias("node"), "event_date")
        .agg(*row_and_fatality_aggregates())
        .filter(F.col("n_rows") >= min_rows)
    )

    deltas = (-1, 0, 1)
    offsets = [
        d * day_stride + y * row_stride + x
        for d in deltas
        for y in deltas
        for x in deltas
    ]
    neighbour_id = F.explode(
        F.array(*(F.col("node") + offset for offset in offsets if offset > 0))
    )
    candidate_edges = cells.select(F.col("node").alias("a"), neighbour_id.alias("b"))
    edges = candidate_edges.join(
        cells.select(F.col("node").alias("b")), "b", "left_semi"
    )

    clusters = (
        connected_components(cells, edges)
        .groupBy("component")
        .agg(
            F.min("node").alias("first_cell"),
            F.min("event_date").alias("start_date"),
            F.max("event_date").alias("end_date"),
            F.count("*").alias("n_cells"),
            *totals("n_rows", "fatalities"),
        )
    )
    grid_index = F.pmod("first_cell", F.lit(day_stride))
    return clusters.select(
        "start_date",
        (F.floor(grid_index / row_stride) - y_margin).cast("int").alias("cell_y"),
        (grid_index % row_stride - x_margin).cast("int").alias("cell_x"),
        "end_date",
        "n_cells",
        "n_rows",
        "fatalities",
    )


def weighted_points(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate row count, fatalities and any `extra_aggs` per distinct valid position."""
    located = events.filter(has_position())
    return located.groupBy("latitude", "longitude").agg(
        *row_and_fatality_aggregates(), *extra_aggs
    )


def activity_centres(events: DataFrame, k: int = 8, iterations: int = 10) -> DataFrame:
    """Find `k` centres by k-means on unprojected degrees, seeded with the most frequent points.

    Events are aggregated to weighted points once. Each iteration scans those without a join and
    returns one row per centre. The centre of an empty cluster keeps its position. Stops early on
    convergence, since further iterations would not change the result.
    """
    spark = events.sparkSession
    with scratch(spark):
        points = materialize(weighted_points(events))
        seeds = points.orderBy(F.desc("n_rows"), "latitude", "longitude").take(k)
        centres = [(seed.latitude, seed.longitude, 0, 0) for seed in seeds]
        for _ in range(iterations if centres else 0):
            previous_centres, centres = centres, _update_centres(points, centres)
            if centres == previous_centres:
                break
    rows = [(centre_id, *centre) for centre_id, centre in enumerate(centres, start=1)]
    return small_frame(spark, rows, CENTRE_SCHEMA)


def _update_centres(points: DataFrame, centres: list[Centre]) -> list[Centre]:
    """Run one k-means iteration. Distance ties go to the centre with the lowest index."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    n_rows = F.col("n_rows")
    offsets = [(latitude - y, longitude - x) for y, x, *_ in centres]
    squared_distances = F.array(*(dy * dy + dx * dx for dy, dx in offsets))
    nearest_index = (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    )
    cluster_stats = points.groupBy(nearest_index).agg(
        F.sum(latitude * n_rows) / F.sum(n_rows),
        F.sum(longitude * n_rows) / F.sum(n_rows),
        *totals("n_rows", "fatalities"),
    )
    updated = {index: tuple(centre) for index, *centre in cluster_stats.collect()}
    return [
        updated.get(index, (y, x, 0, 0)) for index, (y, x, *_) in enumerate(centres)
    ]
