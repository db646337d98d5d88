"""Data quality checks for feed records: rule violations, conversion failures and schema drift."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.geo import has_position
from daybook.functions.measures import total
from daybook.functions.text import quoted
from daybook.operators.normalize import CONVERSIONS, normalize_events
from daybook.schema import EVENT_ID, FEED_FIELDS
from daybook.session import materialize
from daybook.sources.envelope import MAP_RECORD_TYPE, with_records


def _is_missing(raw: Column) -> Column:
    return raw.isNull() | (raw == "")


def _rule_violations() -> dict[str, Column]:
    """Map rule names to violation predicates on a typed record with its original in `_raw`."""
    fatalities = F.col("fatalities")
    unparseable_fatalities = fatalities.isNull() & ~_is_missing(
        F.col("_raw.fatalities")
    )
    return {
        "no_id": F.col(EVENT_ID).isNull(),
        "bad_date": F.col("event_date").isNull(),
        "bad_upload": F.col("upload_date").isNull(),
        "bad_fatalities": (fatalities < 0) | unparseable_fatalities,
        "bad_position": ~has_position().eqNullSafe(True),
        "year_mismatch": F.col("year") != F.year("event_date"),
    }


def validate_records(
    records: DataFrame, rules: Collection[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split raw records into typed valid records and raw invalid records with their `reasons`.

    `reasons` is a comma-separated list of violated rules; `rules` selects a subset to check.
    Each record appears in exactly one of the two results.
    """
    raw_record = F.struct(*map(quoted, records.columns))
    typed = normalize_events(records.withColumn("_raw", raw_record))
    predicates = _rule_violations()
    violations = [
        F.when(predicates[rule], rule)
        for rule in (predicates if rules is None else rules)
    ]
    # Using a generator makes Spark compute `reasons` once instead of inlining it into the filters.
    validated = typed.select(
        "*", F.explode(F.array(F.concat_ws(",", *violations))).alias("reasons")
    )
    valid = validated.filter(F.col("reasons") == "").drop("_raw", "reasons")
    return valid, validated.filter(F.col("reasons") != "").select("_raw.*", "reasons")


def conversion_loss_profile(records: DataFrame, by: str = "batch_date") -> DataFrame:
    """Count missing, unconvertible and valid values per batch and typed field.

    `example` is the smallest raw value that failed conversion, as a sample of what the feed sent.
    """
    field_checks = []
    for field, convert in CONVERSIONS.items():
        raw = F.col(field)
        invalid_value = F.when(~_is_missing(raw) & convert(raw).isNull(), raw)
        field_checks.append(
            F.struct(
                F.lit(field).alias("field"),
                _is_missing(raw).alias("missing"),
                invalid_value.alias("lost"),
            )
        )
    # Pre-aggregate to shrink the input to the string minimum, which needs a sort-based aggregate.
    is_missing = F.col("missing")
    invalid_value = F.col("lost")
    count = F.col("count")
    return (
        records.select(by, F.inline(F.array(*field_checks)))
        .groupBy(by, "field", "missing", "lost")
        .count()
        .groupBy(by, "field")
        .agg(
            total(F.when(is_missing, count)).alias("n_missing"),
            total(F.when(invalid_value.isNotNull(), count)).alias("n_invalid"),
            total(F.when(~is_missing & invalid_value.isNull(), count)).alias("n_valid"),
            F.min(invalid_value).alias("example"),
        )
    )


def _deduplicate_fields(record: Column) -> Column:
    """Return a record's map entries, keeping the last value of any duplicate JSON key."""
    keys = F.map_keys(record)
    entries = F.map_entries(record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def feed_field_census(responses: DataFrame) -> DataFrame:
    """Profile each field in usable responses: present, blank and absent counts, and dates seen."""
    records = with_records(responses, MAP_RECORD_TYPE).select(
        "request_date", F.explode("records").alias("record")
    )
    # Add a sentinel entry with a null key to each record, so the same pass counts the records.
    sentinel = F.array(
        F.struct(*(F.lit(None).cast("string").alias(n) for n in ("key", "value")))
    )
    entries = F.concat(_deduplicate_fields(F.col("record")), sentinel)
    entries = records.select("request_date", F.inline(entries))
    field_stats = materialize(
        entries.groupBy(F.col("key").alias("field")).agg(
            F.count("*").alias("n_records"),
            F.count_if(_is_missing(F.col("value"))).alias("n_blank"),
            F.min("request_date").alias("first_date"),
            F.max("request_date").alias("last_date"),
        )
    )
    total_records = (
        field_stats.filter(F.col("field").isNull()).agg(total("n_records")).scalar()
    )
    return field_stats.filter(F.col("field").isNotNull()).select(
        "field",
        "n_records",
        "n_blank",
        (total_records - F.col("n_records")).alias("n_absent"),
        "first_date",
        "last_date",
        F.col("field").isin(*FEED_FIELDS).alias("known"),
    )
