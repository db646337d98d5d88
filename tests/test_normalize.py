"""Tests for parsing and normalizing raw records. The malformed values are synthetic."""

import math
import re
from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybook.functions import parsing
from daybook.operators.joins import union_by_name
from daybook.operators.normalize import blank_to_null, normalize_events
from daybook.operators.validation import validate_records
from daybook.schema import EVENT_COLUMNS, EVENT_SCHEMA, INT, STRING, build_schema
from daybook.session import small_frame
from tests.builders import at, bag, jan, make_raw_record, make_records

PARSER_CASES = {
    parsing.parse_date: {
        "2024-01-05": date(2024, 1, 5),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(
            ["", "2024-02-30", "2024-1-5", "2024-01-05 10:00:00", "2024-01-05\n"]
        ),
    },
    parsing.cast_int: {
        **dict.fromkeys(["7", " 7 ", "+7", "7.9", "7.", "\t007\n"], 7),
        "-3.7": -3,
        "-2147483648": -(2**31),
        **dict.fromkeys(["", " ", "abc", "1e2", ".5", "1,200", "2147483648", "٣"]),
    },
    parsing.cast_double: {
        **dict.fromkeys(["48.5", "4.85e1", " 485E-1 "], 48.5),
        **dict.fromkeys(["", "48,5", "NaN", "Infinity", "1e999", "5d", "0x1p3"]),
    },
    parsing.parse_epoch: {
        "0": at(0),
        " 253402300799 ": at(253402300799),
        **dict.fromkeys(
            ["", "-5", "1.5", "1670000000000", "9223372036854775807", "9" * 30]
        ),
    },
    parsing.epoch_to_text: {
        "1704067200": "2024-01-01 00:00:00",
        "253402300799": "9999-12-31 23:59:59",
        "abc": None,
    },
    parsing.parse_timestamp: {
        "2024-01-01 00:00:00": at(1704067200),
        **dict.fromkeys(["", "2024-01-01 25:00:00", "2024-01-01"]),
    },
    parsing.extract_year: {
        **dict.fromkeys(["2022", " 2022 ", "2022-06-01"], 2022),
        **dict.fromkeys(["", "22", "20222", "2022-06", "2022-02-30"]),
    },
}


def run_conversion(spark, convert, texts):
    df = small_frame(
        spark, [[text] for text in texts], build_schema(text=STRING)
    ).repartition(1)
    return dict(bag(df.select("text", convert(F.col("text")).alias("value"))).keys())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("convert", PARSER_CASES, ids=lambda convert: convert.__name__)
def test_parsers_handle_malformed_values_regardless_of_ansi_mode_and_timezone(
    spark, configure, convert, ansi
):
    configure(
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    expected = PARSER_CASES[convert] | {None: None}
    assert run_conversion(spark, convert, expected) == expected


def reference_parse_int(text):
    match = re.fullmatch(r"\s*([+-]?\d+)(\.\d*)?\s*", text, re.ASCII)
    return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None


def reference_parse_double(text):
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.text("0123456789+-.eE, \t\nd", max_size=12), min_size=150, max_size=150)
)
def test_numeric_casts_match_python_reference(spark, texts):
    assert run_conversion(spark, parsing.cast_int, texts) == {
        text: reference_parse_int(text) for text in texts
    }
    assert run_conversion(spark, parsing.cast_double, texts) == {
        text: reference_parse_double(text) for text in texts
    }


def test_blank_to_null_replaces_only_empty_strings(spark):
    df = small_frame(
        spark, [("", 0), (" ", 1), ("null", 2)], build_schema(text=STRING, number=INT)
    )
    cleaned_df = blank_to_null(df)
    assert set(bag(cleaned_df)) == {(None, 0), (" ", 1), ("null", 2)}
    assert bag(blank_to_null(cleaned_df)) == bag(cleaned_df)


def test_missing_columns_are_null_and_unknown_columns_pass_through(spark):
    schema = build_schema(
        fatalities=INT, **{"a.b`c": STRING, "Notes": STRING, "upload_date": STRING}
    )
    normalized_df = normalize_events(
        small_frame(spark, [(3, "", "shouted", "soon")], schema)
    )
    assert normalized_df.dtypes[:31] == [
        (f.name, f.dataType.simpleString()) for f in EVENT_SCHEMA
    ]
    row = normalized_df.first().asDict()
    known_fields = {name: row.pop(name) for name in EVENT_COLUMNS}
    assert known_fields == dict.fromkeys(EVENT_COLUMNS) | {"fatalities": 3}
    assert row.pop("a.b`c") is None
    assert {name.rpartition("_")[0]: value for name, value in row.items()} == {
        "Notes": "shouted",
        "upload_date": "soon",
    }


def test_union_by_name_preserves_values_of_mixed_types(spark):
    left_df = small_frame(spark, [(1, "x")] * 2, build_schema(a=INT, b=STRING))
    right_df = small_frame(spark, [("y", "many")], build_schema(c=STRING, a=STRING))
    assert bag(union_by_name(left_df, right_df)) == {
        ("1", "x", None): 2,
        ("many", None, "y"): 1,
    }


def test_validation_keeps_valid_records_and_quarantines_invalid_with_all_reasons(spark):
    records_df = make_records(
        spark,
        [
            make_raw_record(
                "A", jan(5), fatalities="", year="2023", latitude="90", longitude="-180"
            ),
            make_raw_record("B", jan(5), fatalities="1e2", year="2022"),
            make_raw_record(
                "", "2023-1-5", timestamp="-5", fatalities="-1", latitude="481.5"
            ),
        ],
    )
    valid_df, invalid_df = validate_records(records_df)
    assert bag(valid_df, "record_id", "event_date") == {(1, jan(5)): 1}
    assert set(bag(invalid_df, "record_id", "fatalities", "reasons")) == {
        (2, "1e2", "bad_fatalities,year_mismatch"),
        (3, "-1", "no_id,bad_date,bad_upload,bad_fatalities,bad_position"),
    }
