"""Tests for graph, proximity, sampling and clustering operators against brute-force references."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.operators import actors, maps
from daybook.operators.components import connected_components
from daybook.operators.proximity import nearby_event_totals
from daybook.schema import LONG, build_schema
from daybook.session import small_frame
from tests.builders import bag, make_events, jan


def reference_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            small, large = sorted((groups[a], groups[b]), key=len)
            large |= small
            groups.update(dict.fromkeys(small, large))
    return {
        frozenset(group)
        for group in {id(group): group for group in groups.values()}.values()
    }


def test_connected_components_handles_chains_hubs_and_isolated_nodes_in_small_batches(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng = random.Random(5)
    chain = [(node, node + 1) for node in range(1_500)]
    hub = [(2_000, node) for node in range(2_001, 2_600)]
    sparse = [
        (rng.randrange(3_000, 4_000), rng.randrange(3_000, 4_000)) for _ in range(500)
    ]
    edges = chain + hub + sparse + [(5, 5), (6, 5)]
    nodes = range(4_000)

    components_df = connected_components(
        spark.range(len(nodes)).withColumnRenamed("id", "node"),
        small_frame(spark, edges, build_schema(a=LONG, b=LONG)),
        edges_per_merge=50,
    )
    members = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert {frozenset(group) for _, group in members} == reference_components(
        nodes, edges
    )
    assert all(component in group for component, group in members)


def test_actor_rank_matches_dense_pagerank(spark):
    edges = [("a", "b")] * 3
    edges += [("a", "c"), ("b", "c"), ("c", "a"), ("d", "e"), ("c", "e"), ("f", "a")]
    names = sorted({name for edge in edges for name in edge})
    weights = np.array(
        [[edges.count((source, target)) for target in names] for source in names], float
    )
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(names), 1 / len(names))
    for _ in range(9):
        scores = 0.15 / len(names) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    rows = [{"actor1": a, "actor2": b} for a, b in [*edges, ("g", "g"), ("h", None)]]
    ranks_df = actors.actor_rank(make_events(spark, rows), iterations=9)
    assert {row.actor: row.score for row in ranks_df.collect()} == pytest.approx(
        dict(zip(names, scores))
    )


def distance_km(point_a, point_b):
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(haversine))


@pytest.mark.parametrize("points_per_task", [60, 100_000])
def test_nearby_totals_handle_dense_clusters_poles_and_antimeridian(
    spark, points_per_task
):
    rng = random.Random(2)
    points = [(48 + rng.gauss(0, 0.06), 37 + rng.gauss(0, 0.09)) for _ in range(400)]
    points += [(90 - rng.random() / 8, rng.uniform(-180, 180)) for _ in range(60)]
    points += [
        (rng.gauss(0, 0.05), (rng.gauss(0, 0.05)) % 360 - 180) for _ in range(60)
    ]
    # Exceed the per-task limit with south pole coordinates that spatial partitioning cannot split.
    points += [(-90.0, float(lon)) for lon in range(70)]
    rows = [
        {
            "latitude": lat,
            "longitude": lon,
            "geo_precision": rng.choice([1, 2]),
            "fatalities": fatalities,
        }
        for lat, lon in points + points[:50]
        for fatalities in [rng.choice([None, 1, 5])]
    ]

    expected = set()
    for site in {
        (row["latitude"], row["longitude"]) for row in rows if row["geo_precision"] == 1
    }:
        nearby_rows = [
            row
            for row in rows
            if distance_km(site, (row["latitude"], row["longitude"])) <= 10
        ]
        n_at_site = sum((row["latitude"], row["longitude"]) == site for row in rows)
        expected.add(
            (
                *site,
                n_at_site,
                len(nearby_rows),
                sum(row["fatalities"] or 0 for row in nearby_rows),
            )
        )
    assert (
        set(bag(nearby_event_totals(make_events(spark, rows), 10, points_per_task)))
        == expected
    )


def make_geolocated_event(day, data_id, **columns):
    return {
        "event_date": day,
        "data_id": data_id,
        "latitude": 1.0,
        "longitude": 2.0,
    } | columns


def test_map_sample_assigns_slots_and_weights_per_group(spark):
    rows = [make_geolocated_event(jan(1), str(i)) for i in range(10)] + [
        make_geolocated_event(jan(2), None)
    ] * 9
    rows += [make_geolocated_event(jan(2), "a", event_type="Battles")] * 2
    rows += [
        make_geolocated_event(None, "no day"),
        make_geolocated_event(jan(3), "nowhere", latitude=None),
    ]
    sample_df = maps.map_sample(make_events(spark, rows), group_size=4)
    assert set(bag(sample_df, "event_date", "event_type", "slot", "weight")) == {
        *((jan(1), None, slot, 2.5) for slot in (1, 2, 3, 4)),
        *((jan(2), None, slot, 2.25) for slot in (1, 2, 3, 4)),
        *((jan(2), "Battles", slot, 1.0) for slot in (1, 2)),
    }
    assert bag(sample_df, "event_date", "data_id") <= Counter(
        (row["event_date"], row["data_id"]) for row in rows
    )


def test_map_sample_depends_on_seed_but_not_row_order(spark):
    rows = [make_geolocated_event(jan(1 + i % 3), str(i % 70)) for i in range(300)]
    sample = bag(maps.map_sample(make_events(spark, rows), seed=1))
    assert (
        bag(maps.map_sample(make_events(spark, rows[::-1]).repartition(5), seed=1))
        == sample
    )
    assert bag(maps.map_sample(make_events(spark, rows), seed=2)) != sample


def test_map_sample_is_uniform_over_rows_including_duplicates(spark):
    group = [make_geolocated_event(jan(1), "copied")] * 6 + [
        make_geolocated_event(jan(1), str(i)) for i in range(4)
    ]
    rows = [row | {"event_type": str(i)} for i in range(1_000) for row in group]
    sample_counts = bag(
        maps.map_sample(make_events(spark, rows), group_size=3), "data_id"
    )
    assert sample_counts["copied",] == pytest.approx(1_800, abs=110)
    assert all(sample_counts[str(i),] == pytest.approx(300, abs=60) for i in range(4))


def test_activity_centres_with_fewer_points_than_clusters(spark):
    rows = [make_geolocated_event(jan(1), "a", fatalities=2)] * 2 + [
        make_geolocated_event(jan(1), "b", latitude=-3.5)
    ]
    assert set(bag(maps.activity_centres(make_events(spark, rows)))) == {
        (1, 1.0, 2.0, 2, 4),
        (2, -3.5, 2.0, 1, 0),
    }
