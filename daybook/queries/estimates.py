"""Approximate aggregation and machine learning queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.models import event_type, fatality_risk, forecast, topics
from daybook.operators import sketches
from daybook.queries.scenario import HOLDOUT_START_DATE, incidents
from daybook.session import materialize, new_work_path
from daybook.sources.tables import read_table

LAST_DAY_OF_2022 = date(2022, 12, 31)


def _train_test_split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    events = incidents(spark, folder)
    is_holdout = F.col("event_date") >= HOLDOUT_START_DATE
    return events.filter(~is_holdout), events.filter(is_holdout)


def approx_range_events(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the event count for each requested range using only materialized daily sketches."""
    daily_sketches = materialize(sketches.daily_sketches(incidents(spark, folder)))
    return sketches.estimate_ranges(
        read_table(spark, folder, "range_requests"), daily_sketches
    )


def approx_distinct_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct event, location and initiator counts per province and month."""
    return sketches.distinct_by_province(incidents(spark, folder))


def approx_upload_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate upload lag quantiles for each event type."""
    return sketches.upload_lag_quantiles(incidents(spark, folder))


def approx_frequent_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Find locations that account for roughly 0.4% or more of events."""
    events_with_location = incidents(spark, folder).filter(
        F.col("location").isNotNull()
    )
    return sketches.frequent_values(events_with_location, ["admin1", "location"])


def event_type_from_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model, save it with its accuracy, and predict event types from holdout notes."""
    train_df, test_df = _train_test_split(spark, folder)
    path = new_work_path(spark, "event-type-model")
    event_type.EventTypeModel.fit(train_df).save(spark, path)
    model = event_type.EventTypeModel.load(spark, path)
    event_type.accuracy(model, test_df).write.json(f"{path}/quality")
    return event_type.predict_event_types(model, test_df)


def fatal_event_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model, save it with its metrics, and predict fatality risk per holdout event group."""
    train_df, test_df = _train_test_split(spark, folder)
    path = new_work_path(spark, "fatality-risk-model")
    fatality_risk.FatalityRiskModel.fit(train_df).save(spark, path)
    model = fatality_risk.FatalityRiskModel.load(spark, path)
    fatality_risk.quality(model, test_df).write.json(f"{path}/quality")
    return fatality_risk.predict_fatality_risk(model, test_df)


def province_event_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each province's forecast and actuals for the first two weeks of 2023."""
    return forecast.forecast_provinces(incidents(spark, folder), LAST_DAY_OF_2022)


def note_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Extract topics from event notes and return each topic's monthly share."""
    return topics.note_topics(incidents(spark, folder))
