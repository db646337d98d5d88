"""Tests for standardizing name variants to a canonical spelling."""

import pytest

from daybook.cli import main
from daybook.operators import joins
from daybook.operators.spellings import find_replacements
from tests.builders import bag, make_events


@pytest.mark.parametrize("max_broadcast", [100, 0])
def test_standardizes_to_most_frequent_spelling(
    spark, store, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_broadcast)
    columns = "notes", "event_type", "actor1", "assoc_actor_2"
    cases = {
        ("a", "unit a", " Unit  A", " Unit  A"): (
            "a",
            "UNIT A",
            " Unit  A",
            " Unit  A",
            1,
        ),
        ("b", "UNIT A", "unit a", "  "): ("b", "UNIT A", " Unit  A", None, 2),
        ("c", "", "É", "é"): ("c", None, "É", "é", 1),
        ("d", None, "unit\ta", None): ("d", None, "unit\ta", None, 0),
    }
    store.events.append(make_events(spark, [dict(zip(columns, row)) for row in cases]))
    assert (
        main(
            ["standardize", f"--store={tmp_path}/store", f"--output={tmp_path}/to"],
            spark,
        )
        == 0
    )

    standardized_df = spark.read.parquet(f"{tmp_path}/to/events")
    assert bag(standardized_df, *columns, "n_changed") == dict.fromkeys(
        cases.values(), 1
    )
    assert set(bag(spark.read.parquet(f"{tmp_path}/to/replacements"))) == {
        ("event_type", "unit a", "UNIT A"),
        ("event_type", "", None),
        ("actors", "unit a", " Unit  A"),
        ("actors", "  ", None),
    }
    assert find_replacements(standardized_df).collect() == []
