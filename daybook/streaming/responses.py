"""Streaming jobs that process landed feed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from daybook.defaults import PAGE_SIZE
from daybook.functions.text import quoted
from daybook.plans.batches import append_new_rows, typed_records
from daybook.schema import (
    DATE,
    EVENT_SCHEMA,
    INT,
    LONG,
    RESPONSE_SCHEMA,
    STRING,
    concat_schemas,
    build_schema,
)
from daybook.session import materialize, run_concurrently
from daybook.sources.catalog import refresh_catalog
from daybook.sources.day_table import DayTable, table_scan
from daybook.sources.envelope import (
    parse_responses,
    get_unknown_fields,
    with_failure_reason,
)
from daybook.sources.files import JsonSidecar
from daybook.sources.paging import get_page_sizes, get_request_progress
from daybook.sources.tables import repartition_if_needed
from daybook.streaming.runner import for_each_batch

INGESTED_SCHEMA = concat_schemas(
    build_schema(response_id=LONG, position=INT), EVENT_SCHEMA
)
UNUSABLE_SCHEMA = concat_schemas(RESPONSE_SCHEMA, build_schema(problem=STRING))

_REQUEST_KEY_SCHEMA = build_schema(feed_id=LONG, iso=INT, request_date=DATE)
PAGE_SIZES_SCHEMA = concat_schemas(
    _REQUEST_KEY_SCHEMA, build_schema(page=INT, response_id=LONG, n_records=INT)
)
STATUS_SCHEMA = concat_schemas(
    _REQUEST_KEY_SCHEMA,
    build_schema(
        complete=BooleanType(),
        needed_page=INT,
        n_pages=INT,
        n_records=LONG,
        n_responses=LONG,
    ),
)


class IncrementalIngest:
    """Appends the records of every valid response to `<root>/events`, exactly once.

    New feed fields are added to the schema as string columns, and to the catalog if the table has
    a `name`. Invalid responses are written to `<root>/unusable`. Each body is parsed once for both
    tables. The batch id is recorded before writing, so only a batch replayed after an interruption
    has to be deduplicated against existing rows.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.name = name
        self.checkpoint = f"{root}/progress/stream"
        self.begun = JsonSidecar(spark, f"{root}/progress/begun")
        self.events = DayTable(spark, f"{root}/events", INGESTED_SCHEMA)
        self.unusable = DayTable(
            spark, f"{root}/unusable", UNUSABLE_SCHEMA, by="request_date"
        )

    def run(self, responses: DataFrame) -> None:
        """Process the responses that have arrived since the last run."""
        for_each_batch(responses, self.checkpoint, self.handle)

    def handle(self, responses: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently."""
        parsed_df = materialize(
            parse_responses(repartition_if_needed(responses, "response_id")), self.spark
        )
        extra_cols = self.events.columns_for(get_unknown_fields(parsed_df))
        events = typed_records(
            parsed_df, extra_cols, leading=["response_id", "position"]
        )
        is_unusable = F.col("is_first") & F.col("n_records").isNull()
        unusable_df = with_failure_reason(
            parsed_df.filter(is_unusable).select(*RESPONSE_SCHEMA.names)
        )

        if self.begun.read() == batch_id:
            append_new_rows(self.events, events, ["response_id", "position"])
            append_new_rows(self.unusable, unusable_df, ["response_id"])
        else:
            self.begun.write(batch_id)
            with self.events.tuned():
                run_concurrently(
                    self.spark,
                    lambda: self.events.append(events),
                    lambda: self.unusable.append(unusable_df, layout=lambda df: df),
                )
        if self.name:
            schema_change_days = self.events.days_of(events) if extra_cols else ()
            refresh_catalog(self.events, self.name, changed=schema_change_days)

    def new_values(self) -> DataFrame:
        """Unpivot the catalog table's added feed fields to one row per record and non-null value.

        A record with no such values appears once, with `field` and `value` both null.
        """
        refresh_catalog(self.events, self.name, changed=())
        entries = [
            F.struct(F.lit(field).alias("field"), F.col(quoted(column)).alias("value"))
            for field, column in self.events.field_columns().items()
        ]
        entry_array = F.array(*entries).cast("array<struct<field:string,value:string>>")
        non_null_entries = F.inline_outer(
            F.filter(entry_array, lambda entry: entry.value.isNotNull())
        )
        events = table_scan(self.spark, self.name)
        return events.select(
            "response_id", "position", non_null_entries, "data_id", "event_date"
        )


class RequestTracker:
    """Tracks each request's completion status and next needed page in `<root>/status`.

    Each body is parsed once into a ledger of page sizes. Each batch then recomputes the status of
    the affected dates from the ledger, so responses may arrive in any order.
    """

    def __init__(self, spark: SparkSession, root: str, page_size: int = PAGE_SIZE):
        self.spark = spark
        self.checkpoint = f"{root}/progress"
        self.page_size = page_size
        self.ledger = DayTable(
            spark, f"{root}/pages", PAGE_SIZES_SCHEMA, by="request_date"
        )
        self.status = DayTable(
            spark, f"{root}/status", STATUS_SCHEMA, by="request_date"
        )

    def run(self, responses: DataFrame) -> None:
        """Process the responses that have arrived since the last run."""
        for_each_batch(responses, self.checkpoint, self.handle)

    def handle(self, responses: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently."""
        sizes_df = materialize(
            get_page_sizes(repartition_if_needed(responses, "response_id")), self.spark
        )
        affected_days = append_new_rows(self.ledger, sizes_df, ["response_id"])
        self.status.replace(
            get_request_progress(self.ledger.read(affected_days), self.page_size)
        )
