"""Tests for imputing invalid coordinates from each location's modal point, using synthetic data."""

import math

import pytest
from pyspark.sql.types import StructType

from daybook.operators.places import repair_positions
from daybook.session import small_frame

EVENT_LOCATION_SCHEMA = (
    "n int, iso int, admin1 string, admin2 string, location string, "
    "latitude double, longitude double"
)
ONE_DEGREE_KM = 6371 * math.pi / 180


def test_repair_imputes_invalid_coordinates_and_is_idempotent(spark):
    cases = [
        (("North", "Mill", 1.0, 0.0), (1.0, 0.0, "given", ONE_DEGREE_KM)),
        (("North", "Mill", 0.0, 0.0), (0.0, 0.0, "given", 0.0)),
        (("North", "Mill", math.nan, 5.0), (0.0, 0.0, "place", None)),
        ((None, "Mill", 90.0, 180.0), (90.0, 180.0, "given", 0.0)),
        ((None, "Mill", 3.0, None), (90.0, 180.0, "place", None)),
        (("North", "Ford", 91.0, 0.0), (None, None, "none", None)),
        (("North", None, 2.0, 2.0), (2.0, 2.0, "given", None)),
        (("North", None, None, None), (None, None, "none", None)),
    ]
    rows = [(n, 804, None, *inputs) for n, (inputs, _) in enumerate(cases)]
    repaired_df = repair_positions(
        small_frame(spark, rows, StructType.fromDDL(EVENT_LOCATION_SCHEMA))
    )
    actual = sorted(repaired_df.collect())
    assert [row[:5] for row in actual] == [row[:5] for row in rows]
    assert [row[5:] for row in actual] == [pytest.approx(row) for _, row in cases]
    assert [row[:7] for row in sorted(repair_positions(repaired_df).collect())] == [
        row[:7] for row in actual
    ]
