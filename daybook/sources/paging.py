"""Replay client pagination over stored responses, stopping at the first page that isn't full.

Pagination is resolved for all requests at once using aggregations and a single join, so even a
request with millions of pages is never collected into one task.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.defaults import COUNTRY, PAGE_SIZE
from daybook.functions.dates import is_in_dates
from daybook.functions.measures import total
from daybook.operators.joins import join_per_key
from daybook.schema import REQUEST_KEY
from daybook.session import materialize
from daybook.sources.envelope import count_records
from daybook.sources.tables import repartition_if_needed


def filter_responses(
    responses: DataFrame, days: Iterable[date], country: int = COUNTRY
) -> DataFrame:
    """Filter responses by country and request date. Both predicates are pushed down to the scan."""
    return responses.filter(
        (F.col("iso") == country) & is_in_dates("request_date", days)
    )


def get_page_sizes(responses: DataFrame) -> DataFrame:
    """Return each response's pagination metadata: request key, page, id and `n_records`."""
    return count_records(responses).select(
        *REQUEST_KEY, "page", "response_id", "n_records"
    )


def _mark_requested_pages(
    sizes_df: DataFrame, page_size: int, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each page's latest response, with `asked` set if paginating from page 1 reaches it.

    Pagination stops at the first page that isn't full. That page either has a response, follows one
    that does, or is page 1, so placeholder rows for the last two cases expose missing pages.
    """
    page = F.col("page")
    candidates = F.array_distinct(F.array(page, F.try_add(page, F.lit(1)), F.lit(1)))
    has_response = F.col("candidate") == page
    response_id = F.when(has_response, F.col("response_id"))
    pages = (
        sizes_df.withColumn("candidate", F.explode(candidates))
        .groupBy(*REQUEST_KEY, "candidate")
        .agg(
            F.max(response_id).alias("response_id"),
            *(
                F.max_by(name, response_id).alias(name)
                for name in ("n_records", *extra_cols)
            ),
            F.count_if(has_response).alias("n_responses"),
        )
        .withColumnRenamed("candidate", "page")
    )
    is_full = F.coalesce(F.col("n_records") >= page_size, F.lit(False))
    end_pages = pages.groupBy(*REQUEST_KEY).agg(
        F.min(F.when((page >= 1) & ~is_full, page)).alias("end")
    )
    outcome = (
        F.when(is_full, "full")
        .when(F.col("n_records").isNull(), "failed")
        .otherwise("last")
    )
    return join_per_key(pages, end_pages, REQUEST_KEY).withColumns(
        {"asked": page.between(1, F.col("end")), "outcome": outcome}
    )


def resolve_pagination(
    sizes_df: DataFrame, page_size: int = PAGE_SIZE, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per requested page, with its latest response and `outcome`.

    The outcome is 'full' if pagination continues, 'last' for a short or empty page, and 'failed'
    for a missing or invalid one. `sizes_df` is read twice, so pass the materialized result of
    `get_page_sizes`. Columns in `extra_cols` are passed through from the latest response.
    """
    requested_pages = _mark_requested_pages(sizes_df, page_size, extra_cols).filter(
        "asked"
    )
    return requested_pages.select(
        *REQUEST_KEY, "page", "response_id", "n_records", "outcome", *extra_cols
    )


def get_request_progress(sizes_df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return one row per request with its completion status and the next page needed, if any."""
    is_failed = F.col("asked") & (F.col("outcome") == "failed")
    is_successful = F.col("asked") & (F.col("outcome") != "failed")
    return (
        _mark_requested_pages(sizes_df, page_size)
        .groupBy(*REQUEST_KEY)
        .agg(
            (F.count_if(is_failed) == 0).alias("complete"),
            F.min(F.when(is_failed, F.col("page"))).alias("needed_page"),
            F.count_if(is_successful).cast("int").alias("n_pages"),
            total(F.when(is_successful, F.col("n_records"))).alias("n_records"),
            total("n_responses").alias("n_responses"),
        )
    )


def scan_feed_pages(
    responses: DataFrame,
    days: Iterable[date],
    country: int = COUNTRY,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Run `resolve_pagination` on every feed's requests for the given country and dates."""
    filtered_df = repartition_if_needed(
        filter_responses(responses, days, country), "response_id"
    )
    return resolve_pagination(materialize(get_page_sizes(filtered_df)), page_size).drop(
        "iso"
    )
