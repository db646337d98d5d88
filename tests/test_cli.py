"""End-to-end CLI tests, from saved responses to a report."""

from functools import partial
from pathlib import Path

import pytest

from daybook import cli
from daybook.cli import QUERIES, main
from daybook.plans.report import latest_report
from daybook.schema import ATTEMPT_SCHEMA
from daybook.sources.http_feed import FeedClient, get_landing_table
from tests.builders import (
    bag,
    frame,
    jan,
    page,
    make_raw_record,
    make_records,
    make_responses,
)


def read_published_dataset(spark, folder, dataset):
    return spark.read.parquet(f"{latest_report(spark, str(folder))}/{dataset}")


def test_pipeline_from_initial_load_to_report(spark, store, tmp_path):
    def write_parquet(name, df):
        df.write.parquet(str(tmp_path / name))
        return tmp_path / name

    def run_cli(*args):
        return main([str(arg) for arg in args], spark)

    response_rows = [
        page(jan(5), 3),
        page(jan(6), 2),
        {"request_date": jan(7), "body": "<html>"},
    ]
    responses_path = tmp_path / "responses"
    get_landing_table(spark, str(responses_path)).append(
        make_responses(spark, response_rows)
    )
    records_path = write_parquet(
        "records",
        make_records(
            spark,
            [make_raw_record("A", jan(5), fatalities="4"), make_raw_record("", jan(5))],
        ),
    )
    attempts_path = write_parquet("attempts", frame(spark, ATTEMPT_SCHEMA, []))
    store_args = ("--store", tmp_path / "store", "--name", store.name)
    load_args = ("--responses", responses_path, *store_args)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())

    assert run_cli("ingest", *load_args, "2023-01-15") == 0
    assert (
        run_cli(
            "backfill",
            *load_args,
            "--first-run",
            "2023-01-15",
            "--last-run",
            "2023-01-16",
        )
        == 0
    )
    assert (
        run_cli(
            "catch-up",
            *load_args,
            "--first-run",
            "2023-01-17",
            "--last-run",
            "2023-01-17",
        )
        == 1
    )
    range_args = ("--first-run", "2023-01-16", "--last-run", "2023-01-16")
    assert run_cli("resume", *load_args, *range_args, "--attempts", attempts_path) == 0
    assert (
        run_cli("summarize", *store_args)
        == run_cli("merge", *store_args, "--records", records_path)
        == 0
    )
    assert bag(store.summary.read(), "event_date", "n_rows") == {
        (jan(5), 4): 1,
        (jan(6), 2): 1,
    }
    assert (
        run_cli("append", *store_args, "--records", records_path)
        == run_cli("compact", *store_args)
        == 0
    )
    assert store.read_by_name().count() == 7

    as_of_args = ("--as-of", "2023-01-16")
    assert (
        run_cli(
            "report",
            "--table",
            store.name,
            *as_of_args,
            "--output",
            tmp_path / "report",
        )
        == 0
    )
    assert read_published_dataset(spark, tmp_path / "report", "headline").first() == (
        1,
        4,
        8,
        0,
        0,
        0,
    )
    assert run_cli("repair", *store_args, "--output", tmp_path / "repaired") == 0
    assert spark.read.parquet(str(tmp_path / "repaired")).count() == 6
    first_run_args = ("--first-run", "2023-01-15")
    for _ in range(2):
        assert (
            run_cli(
                "publish",
                *load_args,
                *first_run_args,
                *as_of_args,
                "--output",
                tmp_path / "p",
            )
            == 0
        )
        assert read_published_dataset(spark, tmp_path / "p", "points").count() == 3
        assert read_published_dataset(spark, tmp_path / "p", "headline").first() == (
            1,
            3,
            0,
            0,
            0,
            0,
        )

    assert (
        run_cli(
            "stream",
            "requests",
            "--input",
            responses_path,
            "--output",
            tmp_path / "tracker",
        )
        == 0
    )
    assert bag(
        spark.read.parquet(str(tmp_path / "tracker" / "status")), "complete"
    ) == {
        (True,): 2,
        (False,): 1,
    }
    assert set(checkpoint_dir.iterdir()) == checkpoints_before


def test_run_refetches_feed_and_fails_while_any_day_is_incomplete(
    spark, store, tmp_path, monkeypatch
):
    bodies = {str(day): page(day, 2)["body"] for day in (jan(5), jan(6))}

    def run_cli(*args, available_days):
        def fake_transport(url, timeout):
            days = [day for day in available_days if day in url]
            return (200, bodies[days[0]]) if days else (None, None)

        monkeypatch.setattr(
            cli,
            "FeedClient",
            partial(FeedClient, retry_wait=0, transport=fake_transport),
        )
        feed_args = (
            "--url",
            "https://feed.example.org",
            "--responses",
            tmp_path / "responses",
        )
        return main(
            [str(arg) for arg in (*args, *feed_args, "--first-run", "2023-01-15")],
            spark,
        )

    load_args = (
        "run",
        "2023-01-16",
        "--store",
        tmp_path / "store",
        "--name",
        store.name,
    )
    assert (
        run_cli(
            *load_args, "--output", tmp_path / "reports", available_days=["2023-01-05"]
        )
        == 1
    )
    assert bag(store.read_by_name(), "event_date") == {(jan(5),): 2}
    assert (
        read_published_dataset(spark, tmp_path / "reports", "about")
        .first()
        .last_updated
        == "06 January, 2023"
    )
    assert (
        run_cli(*load_args, available_days=list(bodies)) == 0
        and store.read_by_name().count() == 4
    )

    assert run_cli("fetch", "--last-run", "2023-01-16", available_days=[]) == 1
    assert (
        run_cli("fetch", "--last-run", "2023-01-16", available_days=list(bodies)) == 0
    )
    id_counts = bag(
        get_landing_table(spark, str(tmp_path / "responses")).read(), "response_id"
    )
    assert len(id_counts) == id_counts.total() == 3 + 2 + 4 + 2


def test_rejects_reversed_date_range_before_starting_spark(capsys):
    range_args = ["--first-run", "2023-01-15", "--last-run", "2023-01-10"]
    with pytest.raises(SystemExit, match="2"):
        main(["backfill", "--responses", "unused", "--store", "unused", *range_args])
    assert "--last-run is before --first-run" in capsys.readouterr().err


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}: {query.__doc__}" in help_text for name, query in QUERIES.items()
    )


def test_builtin_query_writes_results(spark, sample_folder, tmp_path):
    output_path = str(tmp_path / "result")
    command = [
        "query",
        "coverage_gaps",
        "--tables",
        sample_folder,
        "--output",
        output_path,
    ]
    assert main(command, spark) == 0
    assert spark.read.parquet(output_path).count() > 0
