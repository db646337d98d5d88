"""Test data builders. All events, names and notes in the tests are synthetic."""

import json
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

from daybook.schema import EVENT_SCHEMA, RECORD_SCHEMA, RESPONSE_SCHEMA
from daybook.session import small_frame


def jan(day):
    return date(2023, 1, day)


def at(seconds):
    return datetime.fromtimestamp(seconds, UTC)


def frame(spark, schema, rows):
    """Build a DataFrame from dicts, filling missing columns with null."""
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, unknown_columns
    return small_frame(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_events(spark, rows):
    return frame(spark, EVENT_SCHEMA, rows)


def make_records(spark, rows, first_id=1):
    """Build a DataFrame of raw records with sequential IDs."""
    rows_with_ids = [
        {"record_id": record_id, "batch_date": jan(31)} | row
        for record_id, row in enumerate(rows, start=first_id)
    ]
    return frame(spark, RECORD_SCHEMA, rows_with_ids)


def make_raw_record(event_id, event_date, timestamp="100", **overrides):
    """Build a raw record that passes validation unless `overrides` make it invalid."""
    coordinates = {"latitude": "48.5", "longitude": "37.25"}
    version_fields = {
        "event_id_cnty": event_id,
        "event_date": str(event_date),
        "timestamp": timestamp,
    }
    return version_fields | coordinates | overrides


def body(*records):
    return json.dumps({"success": True, "data": list(records)})


def page(day, n_records, page_number=1, **overrides):
    """Build a valid response page whose records are all dated on the requested day."""
    records = [
        {"data_id": f"{page_number}-{index}", "event_date": str(day)}
        for index in range(n_records)
    ]
    return {
        "request_date": day,
        "page": page_number,
        "body": body(*records),
    } | overrides


def make_responses(spark, rows, first_id=1):
    """Build responses with IDs in arrival order, defaulting to page 1, feed 1 and country 804."""
    defaults = {
        "feed_id": 1,
        "iso": 804,
        "page": 1,
        "request_date": jan(5),
        "fetched_at": at(0),
    }
    rows_with_ids = [
        defaults | {"response_id": response_id} | row
        for response_id, row in enumerate(rows, start=first_id)
    ]
    return frame(spark, RESPONSE_SCHEMA, rows_with_ids)


def bag(df, *columns):
    """Collect `df`, or only the given columns, as an unordered multiset of row tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))


def list_data_files(table):
    """Return the visible Parquet files of a date-partitioned table, relative to its root."""
    root = Path(table.path.removeprefix("file:"))
    return {
        str(path.relative_to(root)) for path in root.glob(f"{table.by}=*/*.parquet")
    }


def get_physical_plan(df):
    """Return the physical plan as a string. After an action, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_events(df):
    """Execute `df` and count the records written by shuffles that include the `notes` column."""

    def count_shuffled(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffled(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffled(node.plan())
        children = node.children()
        child_total = sum(
            count_shuffled(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() == "Exchange" and "notes" in node.schema().catalogString():
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    df.collect()
    return count_shuffled(df._jdf.queryExecution().executedPlan())
