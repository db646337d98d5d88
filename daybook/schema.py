"""Schemas for the event table and its inputs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas in order."""
    return StructType([field for schema in schemas for field in schema])


# Typed event schema. Column order matches the feed.
EVENT_SCHEMA = build_schema(
    data_id=STRING,
    iso=STRING,
    event_id_cnty=STRING,
    event_id_no_cnty=STRING,
    event_date=DATE,
    year=INT,
    time_precision=INT,
    event_type=STRING,
    sub_event_type=STRING,
    actor1=STRING,
    assoc_actor_1=STRING,
    inter1=INT,
    actor2=STRING,
    assoc_actor_2=STRING,
    inter2=INT,
    interaction=INT,
    region=STRING,
    country=STRING,
    admin1=STRING,
    admin2=STRING,
    admin3=STRING,
    location=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    geo_precision=INT,
    source=STRING,
    source_scale=STRING,
    notes=STRING,
    fatalities=INT,
    upload_date=TIMESTAMP,
    iso3=STRING,
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

# Business key, stable across corrections. A corrected event may get a new data_id.
EVENT_ID = "event_id_cnty"

# Feed field names match the event column names, with one exception.
RENAMED_FIELDS = {"timestamp": "upload_date"}
FEED_FIELDS = tuple(
    "timestamp" if name == "upload_date" else name for name in EVENT_COLUMNS
)
FEED_SCHEMA = build_schema(**dict.fromkeys(FEED_FIELDS, STRING))

# A raw, untyped record from the feed's weekly updates.
RECORD_SCHEMA = concat_schemas(
    build_schema(record_id=LONG, batch_date=DATE), FEED_SCHEMA
)

# A stored feed response. A request is keyed by feed, country and date, and has one or more pages.
RESPONSE_SCHEMA = build_schema(
    response_id=LONG,
    feed_id=LONG,
    request_date=DATE,
    iso=INT,
    page=INT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)
REQUEST_KEY = ("feed_id", "iso", "request_date")

# A task attempt from the scheduler log.
ATTEMPT_SCHEMA = build_schema(
    attempt_id=LONG,
    run_date=DATE,
    task=STRING,
    try_number=INT,
    state=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
)

# A date range requested by a dashboard user.
RANGE_REQUEST_SCHEMA = build_schema(
    request_id=LONG, requested_at=TIMESTAMP, start_date=DATE, end_date=DATE
)

WATCHLIST_SCHEMA = build_schema(label=STRING, pattern=STRING)
