"""Compare each built-in query with exact results against its reference SQL on three datasets."""

import importlib

import pytest

from daybook.cli import QUERIES
from tests.builders import get_physical_plan
from tests.comparison import assert_matches_sql

# Sampled, approximate and model-based results are covered by the operator tests instead.
QUERIES_WITHOUT_SQL = {
    name
    for name, query in QUERIES.items()
    if name == "map_sample" or query.__module__.endswith("estimates")
}
QUERIES_WITH_SQL = sorted(set(QUERIES) - QUERIES_WITHOUT_SQL)
EXPECTED_EMPTY_INPUT_ROWS = {"approx_distinct_by_province": [(None, None, 0, 0, 0, 0)]}


def get_reference_sql(name):
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_folder, written_plans, name):
    result_df = QUERIES[name](spark, sample_folder)
    assert_matches_sql(result_df, get_reference_sql(name), sample_folder)
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert not any(
            slow_operator in plan
            for plan in [*written_plans, get_physical_plan(result_df)]
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_utc_offset(
    spark, configure, odd_folder, name
):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    assert_matches_sql(
        QUERIES[name](spark, odd_folder), get_reference_sql(name), odd_folder
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_folder), get_reference_sql(name), empty_folder
    )


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_estimates_run_on_edge_case_and_empty_tables(
    spark, odd_folder, empty_folder, name
):
    edge_case_df = QUERIES[name](spark, odd_folder)
    empty_df = QUERIES[name](spark, empty_folder)
    assert edge_case_df.dtypes == empty_df.dtypes
    assert edge_case_df.collect()
    assert [tuple(row) for row in empty_df.collect()] == EXPECTED_EMPTY_INPUT_ROWS.get(
        name, []
    )
