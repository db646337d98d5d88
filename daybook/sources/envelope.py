"""Validate the JSON envelope of feed responses and extract their records.

A response is usable if its body is one JSON object whose `data` member is an array of objects.
The HTTP status is not a reliable signal: the feed also sends errors and truncated bodies with a 200.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, MapType, StructType

from daybook.defaults import PAGE_SIZE
from daybook.functions.parsing import null_if_blank
from daybook.schema import FEED_FIELDS, FEED_SCHEMA, STRING, build_schema

# A record as a map of field name to string value, for when the schema isn't known in advance.
MAP_RECORD_TYPE = MapType(STRING, STRING)

# Random token that marks content inserted by this module and won't collide with a response body.
_SENTINEL = uuid.uuid4().hex

# SQL expression that looks up a field in a record's parallel `keys` and `values` arrays.
_FIELD_LOOKUP_TEMPLATE = "get(values, int(array_position(keys, '{0}')) - 1) AS {0}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# Spark reformats unquoted numbers when reading them as strings, so 1e2 would become "100.0". To
# preserve them, they are quoted and prefixed with the sentinel, which is stripped after parsing.
# The second pattern skips whole string literals, so it never alters their content; it only runs on
# the rare bodies that match the cheap first pattern.
_REFORMATTABLE_NUMBER_PATTERN = r":\s*+(?:-0|-?+\d++[.eE])"
_UNQUOTED_NUMBER_PATTERN = (
    r'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+-?\d))*+:\s*+)'
    r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)"
)


def parse_records(body: Column, record_type: DataType) -> Column:
    """Parse `body` into an array of records, or null if the response is unusable.

    Spark ignores anything after the first JSON value, so the body is parsed inside a wrapper whose
    final sentinel member is only reached if there is no trailing content.
    """
    wrapper_schema = build_schema(
        bodies=ArrayType(build_schema(data=ArrayType(record_type))),
        unparsed=STRING,
        **{_SENTINEL: BooleanType()},
    )
    wrapped = F.concat(F.lit('{"bodies":['), body, F.lit(f'],"{_SENTINEL}":true}}'))

    def extract_if_valid(parsed: Column) -> Column:
        records = F.get(parsed["bodies"], 0)["data"]
        is_well_formed = parsed["unparsed"].isNull() & parsed[_SENTINEL]
        all_objects = F.forall(records, lambda record: record.isNotNull())
        return F.when(
            is_well_formed & (F.size(parsed["bodies"]) == 1) & all_objects, records
        )

    # Bind the result to a lambda argument so the body is parsed once rather than once per check.
    return F.transform(
        F.array(F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)),
        extract_if_valid,
    )[0]


def is_valid_json(body: Column) -> Column:
    """Check that `body` is exactly one JSON value by requiring a sentinel to directly follow it."""
    wrapped = F.concat(F.lit("["), body, F.lit(f',"{_SENTINEL}"]'))
    values = F.from_json(wrapped, ArrayType(STRING), _STRICT_JSON_OPTIONS)
    return F.get(values, 1).eqNullSafe(_SENTINEL)


def with_records(responses_df: DataFrame, record_type: DataType) -> DataFrame:
    """Add a parsed `records` column, which is null for unusable responses.

    The column is produced by a generator because Catalyst would inline a plain expression into
    every downstream filter on it, parsing each body again.
    """
    records = parse_records(F.col("body"), record_type)
    return responses_df.select("*", F.explode(F.array(records)).alias("records"))


def count_records(responses_df: DataFrame) -> DataFrame:
    """Add `n_records`, null for unusable responses, without materializing field values."""
    parsed_df = with_records(responses_df, StructType())
    return parsed_df.withColumn("n_records", F.array_size("records")).drop("records")


def classify_pages(responses_df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Classify each response as 'unusable', 'empty', 'partial' or 'full'."""
    n_records = F.col("n_records")
    state = (
        F.when(n_records.isNull(), "unusable")
        .when(n_records == 0, "empty")
        .when(n_records < page_size, "partial")
        .otherwise("full")
    )
    return count_records(responses_df).select(
        "response_id", "request_date", "page", "n_records", state.alias("state")
    )


def get_unusable_responses(responses_df: DataFrame) -> DataFrame:
    """Return unusable responses with the failure reason in `problem`. Empty pages are usable."""
    return with_failure_reason(
        count_records(responses_df).filter(F.col("n_records").isNull())
    ).drop("n_records")


def with_failure_reason(unusable_df: DataFrame) -> DataFrame:
    """Add a `problem` column with the failure reason for each unusable response."""
    body = F.col("body")
    failure_reason = (
        F.when(body.isNull(), "no answer")
        .when(body.rlike(r"\A\s*+\z"), "blank body")
        .when(~body.rlike(r"\A\s*+\{"), "not a JSON object")
        .when(F.json_object_keys(body).isNull(), "broken JSON")
        .otherwise("no record array")
    )
    return unusable_df.withColumn("problem", failure_reason)


def explode_records(
    responses_df: DataFrame, keep_cols: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Explode usable responses into one row per record.

    Each row has the response's `keep_cols`, the record's 1-based `position`, and the known fields
    as strings. Numbers keep their original formatting; JSON nulls and missing fields are null.
    """
    parsed_df = _with_lossless_records(responses_df, FEED_SCHEMA)
    exploded_df = parsed_df.select(
        *keep_cols, F.posexplode("records").alias("index", "record")
    )
    return exploded_df.select(
        *keep_cols, (F.col("index") + 1).alias("position"), "record.*"
    )


def parse_responses(responses_df: DataFrame, **summaries: Column) -> DataFrame:
    """Parse each body once and extract everything a load needs. Materialize the result.

    Returns one row per record, or one row with a null `position` for a response with no records.
    Each row has the response columns, a `known` struct of string fields, and the remaining fields
    as entries in `unknown`. The `body` is kept only if it is unusable. A response's first row is
    flagged `is_first` and also has `n_records`, `unknown_fields`, and the `summaries` computed
    over its `records` array.
    """
    known_fields = F.split(F.lit(",".join(FEED_FIELDS)), ",")
    records = F.col("records")
    summary_cols = summaries | {
        "n_records": F.array_size(records),
        "unknown_fields": F.array_except(
            F.flatten(F.transform(records, F.map_keys)), known_fields
        ),
    }
    unusable_body = F.when(records.isNull(), F.col("body"))
    summarized_df = _with_lossless_records(responses_df, MAP_RECORD_TYPE).withColumns(
        summary_cols | {"body": unusable_body}
    )
    passthrough_cols = [*responses_df.columns, *summary_cols]
    exploded_df = summarized_df.select(
        *passthrough_cols, F.posexplode_outer(records).alias("index", "record")
    )
    # Reverse the entries so that duplicate keys in a record resolve to the last value.
    exploded_df = exploded_df.select(
        *passthrough_cols,
        "index",
        F.reverse(F.map_keys("record")).alias("keys"),
        F.reverse(F.map_values("record")).alias("values"),
    )

    def get_field_value(field: Column) -> Column:
        return F.get("values", F.array_position("keys", field).cast("int") - 1)

    is_first = F.coalesce(F.col("index") == 0, F.lit(True))
    unknown_entries = F.transform(
        F.array_except("keys", known_fields),
        lambda field: F.struct(
            field.alias("field"), get_field_value(field).alias("value")
        ),
    )
    return exploded_df.select(
        *responses_df.columns,
        is_first.alias("is_first"),
        *(F.when(is_first, F.col(name)).alias(name) for name in summary_cols),
        (F.col("index") + 1).alias("position"),
        F.expr(
            f"struct({', '.join(map(_FIELD_LOOKUP_TEMPLATE.format, FEED_FIELDS))})"
        ).alias("known"),
        unknown_entries.alias("unknown"),
    )


def get_unknown_fields(parsed_df: DataFrame) -> list[str]:
    """Return the sorted field names in the parsed responses that are not in `FEED_FIELDS`."""
    names_df = parsed_df.select(F.explode("unknown_fields")).distinct()
    return sorted(name for (name,) in names_df.collect())


def extract_unknown_values(
    column_mapping: Mapping[str, str], blank_is_null: bool = True
) -> list[Column]:
    """Extract each unknown field's value from parsed records, aliased to its mapped column name."""
    entries = F.col("unknown")
    values = []
    for field, column in column_mapping.items():
        value = F.get(
            entries["value"], F.array_position(entries["field"], field).cast("int") - 1
        )
        values.append((null_if_blank(value) if blank_is_null else value).alias(column))
    return values


def _with_lossless_records(responses_df: DataFrame, record_type: DataType) -> DataFrame:
    """Like `with_records`, but preserve the original formatting of unquoted numbers."""
    body = F.col("body")
    marked_body = F.regexp_replace(body, _UNQUOTED_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"')
    # Strip the sentinel from each number. Inside nested values, also strip the added quotes.
    strip_sentinel = (
        f"""regexp_replace({{}}, '"{_SENTINEL}([^"]*+)"|^{_SENTINEL}', '$1')""".format
    )
    if isinstance(record_type, StructType):
        field_exprs = (
            f"{strip_sentinel(f'record.{name}')} AS {name}"
            for name in record_type.names
        )
        restore_expr = f"struct({', '.join(field_exprs)})"
    else:
        restore_expr = (
            f"transform_values(record, (name, value) -> {strip_sentinel('value')})"
        )

    has_marks = F.col("has_marks")
    records = parse_records(F.when(has_marks, marked_body).otherwise(body), record_type)
    restored = F.when(
        has_marks, F.expr(f"transform(records, record -> {restore_expr})")
    )
    return (
        responses_df.withColumn("has_marks", body.rlike(_REFORMATTABLE_NUMBER_PATTERN))
        .select("*", F.explode(F.array(records)).alias("records"))
        .withColumn("records", restored.otherwise(F.col("records")))
    )
