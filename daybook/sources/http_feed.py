"""Fetch paginated responses from the live HTTP feed, running requests in parallel."""

import json
import sys
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.defaults import (
    COUNTRY,
    PAGE_SIZE,
    REQUEST_RETRIES,
    REQUEST_TIMEOUT_SECONDS,
)
from daybook.functions.dates import days_between
from daybook.schema import REQUEST_KEY, RESPONSE_SCHEMA
from daybook.sources.day_table import DayTable
from daybook.sources.files import JsonSidecar

# Takes a URL and a timeout in seconds; returns (status, body), or (None, None) on no response.
Transport = Callable[[str, float], tuple[int | None, str | None]]

# Approximate size, in characters, of each batch of responses yielded to Spark.
_BATCH_CHARACTERS = 8 << 20

# Size of the id range that monotonically_increasing_id() assigns to each partition.
_IDS_PER_TASK = 1 << 33

_ANSWER_SCHEMA = StructType(
    [column for column in RESPONSE_SCHEMA if column.name != "response_id"]
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Send a GET request. Failures are returned, not raised, to avoid leaking the API key."""
    try:
        try:
            response = urlopen(url, timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except (OSError, HTTPException, ValueError):
        return None, None


@dataclass(frozen=True)
class FeedClient:
    """HTTP client for the feed, with pagination and retries.

    `url` may contain a `{feed_id}` placeholder to support multiple feeds. `credentials` are sent as
    query parameters and never appear in rows, query plans or messages. `max_pages` guards against
    endless pagination: reaching it on a full page fails the job rather than truncating the results.
    """

    url: str
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    page_size: int = PAGE_SIZE
    timeout: float = REQUEST_TIMEOUT_SECONDS
    retries: int = REQUEST_RETRIES
    retry_wait: float = 5.0
    max_pages: int | None = None
    transport: Transport = http_get

    def answers(self, feed_id: int, iso: int, request_date: date) -> Iterator[dict]:
        """Yield a request's responses, including failed attempts, until a short or failed page."""
        request = {"feed_id": feed_id, "iso": iso, "request_date": request_date}
        page = 1
        while True:
            query = {"event_date": request_date.isoformat(), "iso": iso, "page": page}
            url = self._url(feed_id, query)
            for attempt in range(self.retries + 1):
                if attempt:
                    time.sleep(self.retry_wait)
                status, body = self.transport(url, self.timeout)
                response = {
                    "fetched_at": datetime.now(UTC),
                    "http_status": status,
                    "body": body,
                }
                yield request | {"page": page} | response
                n_records = _count_records(body)
                if n_records is not None:
                    break
            if n_records is None or n_records < self.page_size:
                return
            if page == self.max_pages:
                raise RuntimeError(
                    f"Feed {feed_id} still has more after page {page} of {query}."
                )
            page += 1

    def _url(self, feed_id: int, query: Mapping[str, object]) -> str:
        base = self.url.replace("{feed_id}", str(feed_id))
        return (
            base
            + ("&" if "?" in base else "?")
            + urlencode({**self.credentials, **query})
        )


def _count_records(body: str | None) -> int | None:
    try:
        records = json.loads(body)["data"]
    except (TypeError, ValueError, KeyError, RecursionError):
        return None
    is_valid = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return len(records) if is_valid else None


def build_feed_requests(
    spark: SparkSession,
    first_day: date,
    last_day: date,
    feed_ids: Iterable[int] = (1,),
    country: int = COUNTRY,
) -> DataFrame:
    """Build one request row per feed and date."""
    offsets = spark.range(len(days_between(first_day, last_day)))
    return offsets.select(
        F.explode(F.lit(list(feed_ids)).cast("array<bigint>")).alias("feed_id"),
        F.lit(country).alias("iso"),
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("request_date"),
    )


def fetch(requests: DataFrame, client: FeedClient, connections: int) -> DataFrame:
    """Fetch the responses to `requests` using at most `connections` concurrent tasks.

    Every action on the result calls the feed again; use `land_responses` to store them once.
    """
    arrow_schema = to_arrow_schema(_ANSWER_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for batch in batches:
            for request in batch.to_pylist():
                for response in client.answers(**request):
                    buffer.append(response)
                    buffered_chars += len(response["body"] or "") + 100
                    if buffered_chars >= _BATCH_CHARACTERS:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_chars = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    # Range partitioning clusters requests by date for fewer files, but can split a skewed date.
    sort_cols = ("request_date", "feed_id", "iso")
    partitioned_df = (
        requests.select(*REQUEST_KEY)
        .distinct()
        .repartitionByRange(connections, *sort_cols)
    )
    return partitioned_df.sortWithinPartitions(*sort_cols).mapInArrow(
        fetch_partition, _ANSWER_SCHEMA
    )


def get_landing_table(spark: SparkSession, path: str) -> DayTable:
    """Return the landing table of raw responses, partitioned by request date."""
    return DayTable(spark, path, RESPONSE_SCHEMA, by="request_date")


def land_responses(
    requests: DataFrame,
    client: FeedClient,
    landing_table: DayTable,
    connections: int = 8,
) -> DataFrame:
    """Fetch `requests`, append all responses (valid or not) to `landing_table`, and return them.

    New responses get higher ids than all stored ones and so supersede them. Each fetch reserves an
    id range in a sidecar file, so only the first has to scan other partitions for the maximum id.
    Responses are written without a shuffle, so losing an executor only repeats its own requests.
    """
    days = landing_table.days_of(requests)
    id_sidecar = JsonSidecar(landing_table.spark, f"{landing_table.path}/_ids")
    max_reserved_id = id_sidecar.read(0)
    max_stored_id = (
        landing_table.read(days if max_reserved_id else None)
        .agg(F.max("response_id"))
        .first()[0]
    )
    max_id = max(max_reserved_id, max_stored_id or 0)
    id_sidecar.write(max_id + connections * _IDS_PER_TASK)

    response_id = F.monotonically_increasing_id() + max_id + 1
    responses = fetch(requests, client, connections).withColumn(
        "response_id", response_id
    )
    landing_table.append(responses.select(*RESPONSE_SCHEMA.names), layout=lambda df: df)
    return landing_table.read(days).where(F.col("response_id") > max_id)
