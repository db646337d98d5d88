"""Tests for sketch error bounds and model performance on holdout data."""

import bisect
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from daybook.models import event_type, fatality_risk, forecast, topics
from daybook.operators import sketches
from daybook.queries import estimates
from daybook.queries.scenario import HOLDOUT_START_DATE
from daybook.schema import RANGE_REQUEST_SCHEMA
from daybook.sources.tables import read_table
from tests.builders import bag, make_events, frame, jan
from tests.comparison import run_sql


def assert_close_count(estimate, true_count):
    assert abs(estimate - true_count) <= (
        max(0.05 * true_count, 2) if true_count else 0
    )


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def fetch_sql_rows(sql, folder):
    return [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]


def test_range_estimates(spark, folder):
    exact_sql = """
        SELECT request_id, count(event_date), count(DISTINCT data_id)
        FROM range_requests LEFT JOIN incidents ON event_date BETWEEN start_date AND end_date
        GROUP BY request_id
    """
    actual = sorted(estimates.approx_range_events(spark, folder).collect())
    for row, (request_id, n_rows, n_ids) in zip(
        actual, sorted(fetch_sql_rows(exact_sql, folder)), strict=True
    ):
        assert (row.request_id, row.n_rows) == (request_id, n_rows)
        assert_close_count(row.approx_events, n_ids)


def test_range_estimates_count_each_day_once_and_stay_accurate_at_scale(spark):
    first_date = date(1962, 1, 1)
    n_days = 4_000
    rows_per_day = 50
    date_col = F.date_add(F.lit(first_date), (F.col("id") / rows_per_day).cast("int"))
    events_df = spark.range(n_days * rows_per_day).select(
        date_col.alias("event_date"), F.hex("id").alias("data_id")
    )
    rng = random.Random(4)
    ranges = [sorted(rng.randrange(n_days) for _ in range(2)) for _ in range(60)]
    ranges += [
        (start, start + length) for start in range(2_918, 2_926) for length in range(9)
    ]
    requests = [
        {
            "request_id": request_id,
            "start_date": first_date + timedelta(start),
            "end_date": first_date + timedelta(end),
        }
        for request_id, (start, end) in enumerate(ranges)
    ]
    sketches_df = sketches.daily_sketches(events_df)
    estimates_df = sketches.estimate_ranges(
        frame(spark, RANGE_REQUEST_SCHEMA, requests), sketches_df
    )
    for row in estimates_df.collect():
        start, end = ranges[row.request_id]
        assert row.n_rows == (end - start + 1) * rows_per_day
        assert_close_count(row.approx_events, row.n_rows)


def test_distinct_counts_by_province(spark, folder):
    exact_sql = """
        SELECT admin1, month, count(*), count(DISTINCT data_id), count(DISTINCT location),
               count(DISTINCT actor1)
        FROM (SELECT *, date_trunc('month', event_date)::DATE AS month FROM incidents)
        WHERE admin1 IS NOT NULL AND month IS NOT NULL GROUP BY CUBE (admin1, month)
    """
    expected = {row[:3]: row[3:] for row in fetch_sql_rows(exact_sql, folder)}
    actual = {
        row[:3]: row[3:]
        for row in estimates.approx_distinct_by_province(spark, folder).collect()
    }
    assert actual.keys() == expected.keys()
    for key, true_counts in expected.items():
        for estimate, true_count in zip(actual[key], true_counts):
            assert_close_count(estimate, true_count)


def test_lag_quantiles(spark, folder):
    lags = defaultdict(list)
    exact_sql = """
        SELECT event_type, floor(epoch(upload_date))::BIGINT - epoch(event_date)::BIGINT AS lag
        FROM incidents WHERE lag IS NOT NULL ORDER BY lag
    """
    for type_name, lag in fetch_sql_rows(exact_sql, folder):
        lags[type_name].append(lag)
    actual = estimates.approx_upload_lag_quantiles(spark, folder).collect()
    assert {row.event_type: row.n_rows for row in actual} == {
        name: len(lags[name]) for name in lags
    }
    for row in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
            lower_rank = bisect.bisect_left(lags[row.event_type], value)
            upper_rank = bisect.bisect_right(lags[row.event_type], value)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.002) * row.n_rows + 1
            assert upper_rank >= (quantile - 0.002) * row.n_rows - 1


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    n_rows = 300_000
    bucket = F.col("id") % 1_000
    repeated_location = (
        F.when(bucket < 330, "third")
        .when(bucket < 335, "just enough")
        .when(bucket < 337, "too few")
    )
    df = spark.range(0, n_rows, 1, 6).select(
        F.when(bucket >= 300, "P").alias("admin1"),
        F.coalesce(repeated_location, F.hex("id")).alias("location"),
    )
    actual = sketches.frequent_values(df, ["admin1", "location"]).collect()
    expected = {
        (None, "third"): 90_000,
        ("P", "third"): 9_000,
        ("P", "just enough"): 1_500,
    }
    assert {row[:2]: row.approx_rows for row in actual} == pytest.approx(
        expected, abs=0.0005 * n_rows
    )
    assert {row.total_rows for row in actual} == {n_rows}


@pytest.fixture
def earlier_and_later(spark, sample_folder):
    events_df = read_table(spark, sample_folder, "incidents")
    is_holdout = F.col("event_date") >= HOLDOUT_START_DATE
    return events_df.filter(~is_holdout), events_df.filter(is_holdout)


def test_event_type_model_beats_majority_class_baseline(
    spark, earlier_and_later, tmp_path
):
    train_df, holdout_df = earlier_and_later
    fitted_model = event_type.EventTypeModel.fit(train_df)
    fitted_model.save(spark, str(tmp_path))
    model = event_type.EventTypeModel.load(spark, str(tmp_path))
    predictions = dict(
        bag(
            event_type.predict_event_types(model, holdout_df), "notes", "predicted_type"
        ).keys()
    )

    holdout_rows = holdout_df.select("notes", "event_type").dropna().collect()
    (majority_class,), _ = bag(train_df, "event_type").most_common(1)[0]
    accuracy = sum(predictions[notes] == label for notes, label in holdout_rows) / len(
        holdout_rows
    )
    assert accuracy >= 0.2 + sum(
        label == majority_class for _, label in holdout_rows
    ) / len(holdout_rows)
    assert event_type.accuracy(model, holdout_df).first() == (
        len(holdout_rows),
        pytest.approx(accuracy),
    )

    refitted_model = event_type.EventTypeModel.fit(train_df.repartition(3))
    unlabeled_df = holdout_df.withColumn("event_type", F.lit(None).cast("string"))
    refit_predictions_df = event_type.predict_event_types(refitted_model, unlabeled_df)
    assert (
        dict(bag(refit_predictions_df, "notes", "predicted_type").keys()) == predictions
    )


@pytest.mark.parametrize("types", [[], ["Battles"]])
def test_event_type_model_with_empty_or_single_class_training_data(spark, types):
    model = event_type.EventTypeModel.fit(
        make_events(spark, [{"notes": "a", "event_type": t} for t in types])
    )
    predictions_df = event_type.predict_event_types(
        model, make_events(spark, [{"notes": ""}, {"notes": "b"}, {}])
    )
    assert bag(predictions_df, "predicted_type") == {(types[0] if types else None,): 2}


def test_risk_model_auc_and_calibration_on_holdout(spark, earlier_and_later, tmp_path):
    train_df, holdout_df = earlier_and_later
    fatality_risk.FatalityRiskModel.fit(train_df).save(spark, str(tmp_path))
    model = fatality_risk.FatalityRiskModel.load(spark, str(tmp_path))
    probabilities = {
        row[:4]: row.probability
        for row in fatality_risk.predict_fatality_risk(model, holdout_df).collect()
    }

    scores = {True: [], False: []}
    labeled_df = holdout_df.select(*fatality_risk.INPUTS, "fatalities").dropna(
        subset="fatalities"
    )
    for row in labeled_df.collect():
        scores[row.fatalities > 0].append(probabilities[row[:4]])
    pos_scores = scores[True]
    neg_scores = sorted(scores[False])
    twice_u_statistic = sum(
        bisect.bisect_left(neg_scores, score) + bisect.bisect_right(neg_scores, score)
        for score in pos_scores
    )
    auc = twice_u_statistic / 2 / len(pos_scores) / len(neg_scores)
    n_rows = len(pos_scores) + len(neg_scores)
    assert auc >= 0.72
    assert abs(sum(pos_scores + neg_scores) - len(pos_scores)) / n_rows <= 0.05

    metrics = fatality_risk.quality(model, holdout_df).first()
    assert (metrics.n_rows, metrics.auc) == (n_rows, pytest.approx(auc, abs=0.002))


@pytest.mark.parametrize(
    ("tolls", "low", "high"), [([], 0.5, 0.5), ([0, 0], 0, 0.5), ([1, 4], 0.5, 1)]
)
def test_risk_model_with_empty_or_single_class_training_data(spark, tolls, low, high):
    model = fatality_risk.FatalityRiskModel.fit(
        make_events(spark, [{"fatalities": fatalities} for fatalities in tolls])
    )
    predictions_df = fatality_risk.predict_fatality_risk(
        model, make_events(spark, [{"admin1": "new"}])
    )
    assert low <= predictions_df.first().probability <= high


def test_risk_model_fits_after_logged_write_in_same_session(spark, store):
    store.events.writes.version()
    store.events.append(make_events(spark, [{"fatalities": 0}, {"fatalities": 2}]))
    model = fatality_risk.FatalityRiskModel.fit(store.events.read())
    (prediction,) = fatality_risk.predict_fatality_risk(
        model, store.events.read()
    ).collect()
    assert prediction.probability == pytest.approx(0.5, abs=0.01)


def test_forecast_is_competitive_with_baseline_without_data_leakage(
    spark, sample_folder
):
    forecast_df = estimates.province_event_forecast(spark, sample_folder)
    exact_sql = """
        SELECT admin1, event_date, count(DISTINCT data_id) FROM incidents
        WHERE admin1 IS NOT NULL AND event_date IS NOT NULL AND data_id IS NOT NULL GROUP BY ALL
    """
    counts = Counter(
        {row[:2]: row[2] for row in fetch_sql_rows(exact_sql, sample_folder)}
    )
    loaded_dates = {day for _, day in counts}
    december_dates = [
        day for day in loaded_dates if (day.year, day.month) == (2022, 12)
    ]
    rows = forecast_df.collect()
    assert {row[:2] for row in rows} == {
        (province, jan(day))
        for province, event_date in counts
        if event_date.year == 2022
        for day in range(1, 15)
    }
    for row in rows:
        assert row.actual == counts[row[:2]] and row.forecast >= 0
        assert row.baseline == pytest.approx(
            sum(counts[row.admin1, day] for day in december_dates) / len(december_dates)
        )
    eval_rows = [row for row in rows if row.event_date in loaded_dates]
    forecast_error = sum((row.forecast - row.actual) ** 2 for row in eval_rows)
    assert forecast_error <= 1.25 * sum(
        (row.baseline - row.actual) ** 2 for row in eval_rows
    )

    history_df = read_table(spark, sample_folder, "incidents").filter(
        "event_date < '2023-01-01'"
    )
    history_only_forecast_df = forecast.forecast_provinces(
        history_df, estimates.LAST_DAY_OF_2022
    )
    assert {
        row[:2]: row.forecast for row in history_only_forecast_df.collect()
    } == pytest.approx({row[:2]: row.forecast for row in rows})


def test_forecast_learns_weekly_seasonality_and_skips_missing_dates(spark):
    days = [
        date(2022, 10, 3) + timedelta(offset)
        for offset in range(84)
        if offset not in (79, 80)
    ]
    rows = [
        {"admin1": "P", "event_date": day, "data_id": str(i)}
        for day in days
        for i in range(20 if day.weekday() >= 5 else 60)
    ]
    forecast_df = forecast.forecast_provinces(
        make_events(spark, rows), days[-1], horizon_days=7
    )
    for row in forecast_df.collect():
        assert row.forecast == pytest.approx(
            20 if row.event_date.weekday() >= 5 else 60, rel=0.15
        )


def test_topic_model_recovers_synthetic_topics_and_drift(spark):
    vocabularies = [
        [f"{stem}{letter}" for letter in "abcdefghijklmnopqrst"]
        for stem in ("power", "rail", "farm")
    ]
    weights_by_month = {date(2023, 1, 1): [6, 3, 1], date(2023, 2, 1): [1, 3, 6]}
    rng = random.Random(6)
    rows = []
    for month, weights in weights_by_month.items():
        for vocabulary in rng.choices(vocabularies, weights, k=600):
            action = rng.choice("uvwxyzq") * 5
            location = rng.choice("klmnopq") * 6
            notes = f"Entry: they {action} {location} and the {' '.join(rng.sample(vocabulary, 6))}."
            rows.append(
                {
                    "event_date": month,
                    "sub_event_type": action,
                    "location": location,
                    "notes": notes,
                }
            )

    actual = topics.note_topics(make_events(spark, rows), n_topics=3).collect()
    assert len(actual) == 6
    for row in actual:
        words = set(row.top_words.split(", "))
        (index,) = [
            index
            for index, vocabulary in enumerate(vocabularies)
            if words <= set(vocabulary)
        ]
        assert row.share == pytest.approx(
            weights_by_month[row.month][index] / 10, abs=0.08
        )
    for month in weights_by_month:
        assert sum(row.share for row in actual if row.month == month) == pytest.approx(
            1
        )
        assert sum(row.n_notes for row in actual if row.month == month) == 600


def test_topic_model_uses_all_words_and_notes_regardless_of_partitioning(spark):
    # Use enough rare words to exceed a fixed-size vocabulary, and include notes that contain
    # only stop words.
    rare_words = ["".join(letters) for letters in product("bcdfghjklmnpqr", repeat=3)]
    stems = ["power", "rail", "farm", "school", "water", "clinic"]
    rows = [
        {"event_date": date(2023, 3, 1), "notes": f"x{word} {stems[i % 6]}"}
        for i, word in enumerate(rare_words * 3)
    ]
    rows += [{"event_date": date(2023, 3, 1), "notes": "and the"}] * 5
    events_df = make_events(spark, rows)
    assert (
        topics.build_topic_vocabulary(topics.build_word_bags(events_df)).count()
        > len(rare_words)
        > 2_000
    )
    single_partition, multi_partition = (
        bag(topics.note_topics(events_df.repartition(n), 3, iterations=2))
        for n in (1, 8)
    )
    assert single_partition == multi_partition and sum(
        n_notes for _, _, _, n_notes, _ in single_partition
    ) == len(rows)
    assert [
        n_notes for _, topic, _, n_notes, _ in single_partition if topic is None
    ] == [5]
