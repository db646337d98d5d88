"""Tests for parsing response bodies, including deliberately malformed ones."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybook.operators.validation import feed_field_census
from daybook.plans.batches import append_responses
from daybook.plans.daily_load import ingest_day
from daybook.schema import FEED_FIELDS, FEED_SCHEMA, RECORD_SCHEMA
from daybook.sources import envelope
from daybook.sources.json_files import read_json, write_json
from tests.builders import (
    bag,
    body,
    jan,
    page,
    get_physical_plan,
    make_records,
    make_responses,
)

UNUSABLE_BODIES = [
    None,
    "",
    "<html>",
    '{"error":"x"}',
    '{"Data":[]}',
    '{"data":null}',
    '{"data":""}',
    '{"data":{}}',
    '{"data":[null]}',
    '{"data":[{},3]}',
    '{"data":[[{}]]}',
    '{"data":[{"a":1}',
    '{"data":[{"a":1}],"count":',
    '{"data":[{"a":NaN}]}',
    '{"data":[{"a":01.5}]}',
    '{"data":[{},]}',
    "{'data':[]}",
    '[{"data":[]}]',
    '{"data":[]} trailing',
    '{"data":[]}]}',
    '{"data":[]},{"data":[]}',
    '{"data":[{"data_id":"1"}]}],"closed":true} junk',
]


def test_unusable_bodies_are_not_classified_as_empty_pages(spark):
    responses = make_responses(
        spark, [{"body": text} for text in [*UNUSABLE_BODIES, ' {"data" : [ ] }\n']]
    )
    state_counts = bag(envelope.classify_pages(responses), "state", "n_records")
    assert state_counts == {("unusable", None): len(UNUSABLE_BODIES), ("empty", 0): 1}
    assert set(bag(envelope.get_unusable_responses(responses), "body")) == {
        (text,) for text in UNUSABLE_BODIES
    }
    assert envelope.explode_records(responses).count() == 0


def test_classifies_pages_relative_to_page_size(spark):
    responses = make_responses(
        spark, [page(jan(5), n_records) for n_records in (0, 1, 2, 3, 4)]
    )
    assert dict(
        bag(
            envelope.classify_pages(responses, page_size=3), "n_records", "state"
        ).keys()
    ) == {
        0: "empty",
        1: "partial",
        2: "partial",
        3: "full",
        4: "full",
    }


def test_preserves_unquoted_numbers_verbatim(spark):
    text = (
        '{"took":0.50,"data":[{"notes":"say \\"a\\":1.50, \\\\","latitude" : 48.50,'
        '"fatalities":1e2,"inter1":-0,"data_id":123456789012345678901234567890,'
        '"iso":null,"year":true}]}'
    )
    records = envelope.explode_records(make_responses(spark, [{"body": text}]))
    fields = ("notes", "latitude", "fatalities", "inter1", "data_id", "iso", "year")
    assert list(bag(records, *fields)) == [
        (
            'say "a":1.50, \\',
            "48.50",
            "1e2",
            "-0",
            "123456789012345678901234567890",
            None,
            "true",
        )
    ]


def test_parses_large_page_ending_in_unquoted_decimal(spark):
    records = [{"notes": 'a \\ "b": 1.5 ' * 2_000}] * 40 + [{"latitude": 1.25}]
    exploded_df = envelope.explode_records(
        make_responses(spark, [{"body": body(*records)}])
    )
    assert bag(exploded_df, "notes", "latitude") == {
        (records[0]["notes"], None): 40,
        (None, "1.25"): 1,
    }


NUMBERS = st.integers() | st.floats(allow_nan=False, allow_infinity=False)
VALUES = st.none() | st.text(max_size=8) | NUMBERS
RECORDS = st.lists(
    st.dictionaries(st.sampled_from([*FEED_FIELDS[:4], "notes", "x"]), VALUES),
    max_size=4,
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(RECORDS, st.booleans(), st.sampled_from([None, 2])),
        min_size=20,
        max_size=20,
    )
)
def test_records_match_python_json_parser(spark, pages):
    bodies = [
        json.dumps({"data": data}, ensure_ascii=ensure_ascii, indent=indent)
        for data, ensure_ascii, indent in pages
    ]
    expected = {
        (response_id, position, *map(record.get, FEED_FIELDS))
        for response_id, text in enumerate(bodies, start=1)
        for position, record in enumerate(
            json.loads(text, parse_int=str, parse_float=str)["data"], 1
        )
    }
    responses = make_responses(spark, [{"body": text} for text in bodies])
    assert set(bag(envelope.explode_records(responses))) == expected


def test_numbers_in_nested_values_remain_unquoted(spark):
    text = '{"data":[{"notes":{"k":1.50,"s":"2.0"},"latitude":1.50,"x":[{"y":-0}]}]}'
    responses = make_responses(spark, [{"body": text}])
    expected = ('{"k":1.50,"s":"2.0"}', "1.50")
    assert list(bag(envelope.explode_records(responses), "notes", "latitude")) == [
        expected
    ]
    parsed = envelope.parse_responses(responses).first()
    assert (parsed.known.notes, parsed.known.latitude) == expected
    assert parsed.unknown == [("x", '[{"y":-0}]')]


def test_duplicate_json_key_counts_once_and_keeps_last_value(spark):
    responses = make_responses(
        spark, [{"body": '{"data":[{"notes":"","notes":"b","x":"1","x":"2"}]}'}]
    )
    field_stats = bag(
        feed_field_census(responses), "field", "n_records", "n_blank", "n_absent"
    )
    assert set(field_stats) == {("notes", 1, 0, 0), ("x", 1, 0, 0)}
    parsed = envelope.parse_responses(responses).first()
    assert (
        parsed.known.notes == envelope.explode_records(responses).first().notes == "b"
    )
    assert parsed.unknown == [("x", "2")]


def test_preserves_unknown_field_values_on_name_collision(spark, store):
    record = {
        "tags": "a",
        "Tags": "b",
        "position": "c",
        "NOTES": "d",
        "": "e",
        "x.y": "f",
        "notes": "g",
        "upload_date": "h",
        "Tags_1331275b": "i",
    }
    unknown_fields = append_responses(
        store, make_responses(spark, [{"body": body(record)}])
    )
    assert set(unknown_fields) == set(record) - {"notes"}
    row = store.read_by_name().first().asDict()
    assert (row["tags"], row["x.y"], row["notes"], row["position"]) == (
        "a",
        "f",
        "g",
        "c",
    )
    column_mapping = store.events.columns_for(unknown_fields)
    assert {field: row[column] for field, column in column_mapping.items()} | {
        "notes": "g"
    } == record


@pytest.mark.parametrize("first", ["Tags", "tags"])
@pytest.mark.parametrize("daily", [False, True])
def test_column_mapping_is_stable_across_loads_in_either_field_order(
    spark, store, first, daily
):
    records_by_day = {
        5: {first: f"{first} 5"},
        6: {"Tags": "Tags 6", "tags": "tags 6", "position": "p"},
    }
    for day, record in records_by_day.items():
        response_row = {
            "request_date": jan(day),
            "body": body(record | {"event_date": str(jan(day))}),
        }
        responses = make_responses(spark, [response_row])
        (
            ingest_day(responses, store, jan(day + 10))
            if daily
            else append_responses(store, responses)
        )
    column_mapping = store.events.columns_for(["Tags", "tags", "position"])
    assert (column_mapping[first], column_mapping["position"]) == (first, "position")
    for field in ("Tags", "tags"):
        stored_values = {
            value for (value,) in bag(store.read_by_name(), column_mapping[field])
        } - {None}
        assert stored_values == {
            record[field] for record in records_by_day.values() if field in record
        }


def test_filtering_on_record_count_does_not_reparse_body(
    spark, configure, sample_folder
):
    configure({"spark.sql.maxToStringFields": 1_000})
    responses = spark.read.parquet(f"{sample_folder}/feed_pages.parquet")
    filtered_df = envelope.classify_pages(responses).filter(F.col("n_records") > 1)
    assert get_physical_plan(filtered_df).count("from_json") == 1


def test_json_files_round_trip(spark, tmp_path):
    records = make_records(
        spark,
        [
            {
                "notes": 'a "b" \\ c\r\nd é😀\x00',
                "year": "2022",
                "event_date": "2022-01-05",
            },
            {"notes": "", "timestamp": "2022-01-05T10:00:00", "latitude": "1e2"},
            {},
        ],
    ).drop("batch_date")
    path = str(tmp_path / "records")
    write_json(records, path)
    assert bag(read_json(spark, path), *records.columns) == bag(records)
    assert bag(read_json(spark, path, records.schema)) == bag(records)
    assert read_json(spark, path, FEED_SCHEMA).columns == RECORD_SCHEMA.names[2:]


def test_read_json_fails_on_malformed_line(spark, tmp_path):
    (tmp_path / "records.json").write_text('{"notes": "whole"}\n{"notes": "cut o\n')
    with pytest.raises(Exception, match="(?i)malformed"):
        read_json(spark, str(tmp_path), FEED_SCHEMA).collect()
