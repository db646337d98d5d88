"""Classification of feed faults as outages or format changes, with daily alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import utc_day
from daybook.operators.joins import join_per_key
from daybook.schema import (
    DATE,
    REQUEST_KEY,
    RESPONSE_SCHEMA,
    STRING,
    concat_schemas,
    build_schema,
)
from daybook.sources.envelope import count_records, is_valid_json

FAULT_SCHEMA = concat_schemas(
    RESPONSE_SCHEMA, build_schema(problem=STRING, cause=STRING, fetch_date=DATE)
)

# These problems are transient. All others require a change to the code that reads the feed.
OUTAGE_PROBLEMS = ("timeout", "http_error", "empty_body", "cut_off", "feed_error")

_PAGE_KEY = [*REQUEST_KEY, "page"]
_JSON_SPACE = r"\A[ \t\n\r]*+"


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add `fetch_date` to every response and classify unusable ones by `problem` and `cause`.

    Usable responses, including empty pages, get a null `problem`, `cause` and `body`. Callers
    should persist the result.
    """
    is_unusable = F.col("n_records").isNull()
    classified = count_records(responses).withColumns(
        {
            "problem": F.when(is_unusable, _classify_problem()),
            "body": F.when(is_unusable, F.col("body")),
        }
    )
    cause = F.when(F.col("problem").isin(*OUTAGE_PROBLEMS), "outage").when(
        is_unusable, "format"
    )
    enriched = classified.withColumns(
        {"cause": cause, "fetch_date": utc_day(F.col("fetched_at"))}
    )
    return enriched.select(*FAULT_SCHEMA.names)


def fault_alerts(classified: DataFrame) -> DataFrame:
    """Aggregate classified responses into one alert per fetch date and problem.

    `n_unresolved` counts faults with no later usable response for the same page, and `share` is
    the fault count as a fraction of all responses that day.
    """
    is_fault = F.col("problem").isNotNull()
    latest_successes = (
        classified.filter(~is_fault)
        .groupBy(*_PAGE_KEY)
        .agg(F.max("response_id").alias("last_good"))
    )
    is_unresolved = F.coalesce(F.col("last_good") < F.col("response_id"), F.lit(True))
    alerts = (
        join_per_key(classified.filter(is_fault), latest_successes, _PAGE_KEY, "left")
        .groupBy("fetch_date", "problem", "cause")
        .agg(
            F.count("*").alias("n_responses"),
            F.count_distinct("feed_id").alias("n_feeds"),
            F.min("response_id").alias("first_response_id"),
            F.count_if(is_unresolved).alias("n_unresolved"),
        )
    )
    with_totals = join_per_key(
        alerts, classified.groupBy("fetch_date").count(), ["fetch_date"]
    )
    return with_totals.select(
        *alerts.columns, F.try_divide("n_responses", "count").alias("share")
    )


def _classify_problem() -> Column:
    """Return the first matching problem category for an unusable response."""
    status, body = F.col("http_status"), F.col("body")
    is_valid = is_valid_json(body)
    starts_with_brace = body.rlike(_JSON_SPACE + r"\{")
    envelope = F.from_json(body, build_schema(error=STRING, data=STRING))
    return (
        F.when(status.isNull() & body.isNull(), "timeout")
        .when(~status.between(200, 299), "http_error")
        .when(body.isNull() | body.rlike(_JSON_SPACE + r"\z"), "empty_body")
        .when(~is_valid, F.when(starts_with_brace, "cut_off").otherwise("not_json"))
        .when(starts_with_brace & envelope["error"].isNotNull(), "feed_error")
        .when(starts_with_brace & envelope["data"].isNull(), "data_missing")
        .otherwise("wrong_shape")
    )
