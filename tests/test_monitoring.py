"""Tests for feed fault detection and dashboard staleness."""

from datetime import UTC, date, datetime

from daybook.cli import main
from daybook.operators.faults import classify_responses
from daybook.operators.staleness import compute_staleness
from daybook.plans.batches import record_faults
from daybook.schema import ATTEMPT_SCHEMA, RANGE_REQUEST_SCHEMA
from daybook.session import small_frame
from tests.builders import bag, make_events, jan, page, make_responses

# Deliberately invalid (status, body) responses, keyed by expected classification.
FAILURE_CASES = {
    "timeout": [(None, None)],
    "http_error": [(503, None), (199, '{"error":1}'), (300, "")],
    "empty_body": [(200, None), (None, ""), (299, " \t\r\n")],
    "cut_off": [
        (200, text)
        for text in ("\n{", '{"error":1', '{"data":[]}x', "{},{}", "{'a':1}")
    ],
    "feed_error": [
        (200, '{"error":false}'),
        (None, '{"data":{},"error":{"code":[7]}}'),
    ],
    "not_json": [
        (200, text) for text in ("<html>", "\x0c", "[", "1,2", "1],[2", "NaN", '"a')
    ],
    "data_missing": [
        (200, "{}"),
        (200, '{"data":null,"error":null,"Error":1,"a":{"data":[]}}'),
    ],
    "wrong_shape": [
        (200, text) for text in ("null", "7", '[{"error":1}]', '{"data":[1]}')
    ],
    None: [(500, '{"data":[],"error":"ignored"}')],
}


def test_responses_are_classified_by_first_matching_rule(spark):
    cases = {
        (*response, problem): 1
        for problem, responses in FAILURE_CASES.items()
        for response in responses
    }
    rows = [{"http_status": status, "body": body} for status, body, _ in cases]
    classified_df = classify_responses(make_responses(spark, rows)).orderBy(
        "response_id"
    )
    assert [row.problem for row in classified_df.collect()] == [
        problem for *_, problem in cases
    ]


def test_faults_are_stored_once_and_resolved_by_later_response(spark, tmp_path):
    responses = [{}, page(jan(5), 0), {}, {"feed_id": 2}, {"body": "<html>", "page": 2}]
    make_responses(spark, responses).write.parquet(f"{tmp_path}/responses")
    alerts_df = record_faults(
        spark.read.parquet(f"{tmp_path}/responses"), f"{tmp_path}/output"
    )
    assert set(bag(alerts_df.drop("fetch_date"))) == {
        ("timeout", "outage", 3, 2, 1, 2, 0.6),
        ("not_json", "format", 1, 1, 5, 1, 0.2),
    }
    path_args = [f"--{name}={tmp_path}/{name}" for name in ("responses", "output")]
    assert main(["faults", *path_args], spark) == 1
    stored_faults = bag(spark.read.parquet(f"{tmp_path}/output"), "body", "cause")
    assert stored_faults == {(None, "outage"): 3, ("<html>", "format"): 1}


def test_date_is_missing_until_catalog_refresh_started_after_ingest_completes(spark):
    def make_timestamp(day, hour):
        return datetime(2023, 1, day, hour, tzinfo=UTC)

    attempts = [
        (jan(11), "ingest", "success", make_timestamp(12, 1), make_timestamp(12, 2)),
        (jan(11), "catalog", "success", make_timestamp(12, 2), make_timestamp(12, 3)),
        (jan(12), "ingest", "success", make_timestamp(13, 1), make_timestamp(13, 4)),
        (jan(12), "catalog", "success", make_timestamp(13, 3), make_timestamp(13, 5)),
        (jan(13), "ingest", "failed", make_timestamp(14, 1), make_timestamp(14, 2)),
        (jan(14), "catalog", "success", make_timestamp(15, 1), make_timestamp(15, 2)),
    ]
    attempts = [
        (n, run_date, task, 1, *rest)
        for n, (run_date, task, *rest) in enumerate(attempts)
    ]
    expected_by_request = {
        (make_timestamp(12, 2), jan(1), jan(31)): (1, 1, jan(1), 1, 1),
        (make_timestamp(12, 3), jan(1), jan(31)): (1, 0, None, 0, 0),
        (make_timestamp(15, 1), jan(1), jan(31)): (4, 3, jan(2), 3, 7),
        (make_timestamp(15, 2), jan(1), jan(31)): (4, 2, jan(3), 1, 3),
        (make_timestamp(31, 0), jan(7), jan(9)): (3, 3, jan(7), 0, 0),
        (make_timestamp(31, 0), date.min, jan(1)): (94, 93, date(2022, 9, 30), 0, 0),
        (make_timestamp(15, 2), jan(3), jan(2)): (0, 0, None, 0, 0),
        (make_timestamp(15, 2), jan(1), None): (0, 0, None, 0, 0),
    }
    staleness_df = compute_staleness(
        small_frame(
            spark,
            [(n, *request) for n, request in enumerate(expected_by_request)],
            RANGE_REQUEST_SCHEMA,
        ),
        small_frame(spark, attempts, ATTEMPT_SCHEMA),
        make_events(
            spark, [{"event_date": jan(day), "fatalities": day} for day in (1, 2, 2, 3)]
        ),
    )
    assert [row[1:] for row in sorted(bag(staleness_df))] == list(
        expected_by_request.values()
    )
