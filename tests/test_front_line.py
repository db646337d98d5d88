"""Tests for nearest-battle distances against a brute-force haversine reference."""

import random
from math import asin, cos, radians, sin, sqrt

import pytest

from daybook.operators.front_line import HARM_TYPES, distance_to_fighting
from tests.builders import bag, make_events, jan


def haversine(a, b):
    half_dlat, half_dlon = (
        radians(a[axis] - b[axis]) / 2 for axis in ("latitude", "longitude")
    )
    cos_lat_product = cos(radians(a["latitude"])) * cos(radians(b["latitude"]))
    return (
        2
        * 6371
        * asin(
            min(1, sqrt(sin(half_dlat) ** 2 + cos_lat_product * sin(half_dlon) ** 2))
        )
    )


@pytest.mark.parametrize("box_points", [1_000, 12])
def test_nearest_battle_distance_handles_clusters_outliers_poles_and_antimeridian(
    spark, box_points
):
    rng = random.Random(1)
    points = [(rng.gauss(48, 0.05), rng.gauss(37, 0.05)) for _ in range(300)]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    points += [(0.0, 179.9), (0.0, -179.9), (90.0, 0.0), (90.0, 77.0)] * 8
    events = [
        {
            "data_id": str(i),
            "event_type": "Battles" if i % 2 else rng.choice(HARM_TYPES),
            "event_date": jan(rng.randint(3, 8) if i % 2 else rng.randint(1, 16)),
        }
        | dict(zip(("latitude", "longitude"), rng.choice(points)))
        for i in range(900)
    ]

    def nearest_battle_distance(event):
        recent_battles = (
            b
            for b in events[1::2]
            if 0 <= (event["event_date"] - b["event_date"]).days < 7
        )
        return min(
            (haversine(event, battle) for battle in recent_battles), default=None
        )

    distances_df = distance_to_fighting(
        make_events(spark, events), box_points=box_points
    )
    actual = dict(bag(distances_df, "data_id", "distance_km").keys())
    assert actual == pytest.approx(
        {e["data_id"]: nearest_battle_distance(e) for e in events[::2]}, abs=1e-8
    )
    assert {0, None} < set(actual.values())
