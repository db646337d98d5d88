"""Impute missing or invalid event coordinates from each place's most frequent position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.geo import POSITION, distance_km, has_position
from daybook.operators.joins import join_per_key
from daybook.schema import DOUBLE, EVENT_SCHEMA, STRING, concat_schemas, build_schema
from daybook.session import materialize

PLACE_KEY = ("iso", "admin1", "admin2", "location")
REPAIRED_SCHEMA = concat_schemas(
    EVENT_SCHEMA, build_schema(origin=STRING, offset_km=DOUBLE)
)


def most_frequent_positions(events: DataFrame) -> DataFrame:
    """Return each place's most frequent valid position as `_point`, taking the lowest on ties.

    `location` must be non-null. Nulls in the other key columns are grouped like any other value.
    """
    located = events.filter(has_position() & F.col("location").isNotNull())
    most_frequent = F.min(F.struct((-F.col("count")).alias("rarity"), *POSITION))
    counts = located.groupBy(*PLACE_KEY, *POSITION).count()
    return counts.groupBy(*PLACE_KEY).agg(
        most_frequent.dropFields("rarity").alias("_point")
    )


def repair_positions(events: DataFrame) -> DataFrame:
    """Impute missing or invalid positions and record each position's source in `origin`.

    A valid position is kept ('given'), with its distance from the place's most frequent position
    as `offset_km`. Any other is replaced by the place's position ('place'), or by null if there
    is none ('none'). Repairing the result again leaves all positions unchanged.
    """
    place_point = F.col("_point")
    event_point = F.struct(*POSITION)
    position = F.when(has_position(), event_point).otherwise(place_point)
    origin = (
        F.when(has_position(), "given")
        .when(place_point.isNotNull(), "place")
        .otherwise("none")
    )
    # Materialize for size statistics, so a small lookup is broadcast and wide rows aren't shuffled.
    joined = join_per_key(
        events, materialize(most_frequent_positions(events)), PLACE_KEY, "left"
    )
    return joined.withColumns(
        {
            **{axis: position[axis] for axis in POSITION},
            "origin": origin,
            "offset_km": F.when(has_position(), distance_km(event_point, place_point)),
        }
    ).drop("_point")
