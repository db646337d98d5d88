"""End-to-end pipeline from the live feed to the event table, catalog and report."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.plans.daily_load import LoadSettings, catch_up
from daybook.plans.report import Report, publish
from daybook.session import materialize
from daybook.sources.day_table import DayTable
from daybook.sources.http_feed import FeedClient, build_feed_requests, land_responses
from daybook.sources.paging import get_page_sizes, get_request_progress
from daybook.sources.store import EventStore


@dataclass(frozen=True)
class LiveFeed:
    """Fetches feed responses into a landing table, using at most `connections` at a time.

    If the feeds don't all cover every day, set `offered` instead of `feed_ids`. It lists the
    `feed_id`, `iso` and `request_date` of each available request.
    """

    client: FeedClient
    landing: DayTable
    feed_ids: Sequence[int] = (1,)
    connections: int = 8
    offered: DataFrame | None = None

    def fetch(
        self, first_run: date, last_run: date, settings: LoadSettings
    ) -> DataFrame:
        """Fetch fresh data for a range of run dates and return the newly landed responses."""
        date_range = settings.day_of(first_run), settings.day_of(last_run)
        if self.offered is None:
            requests = build_feed_requests(
                self.landing.spark, *date_range, self.feed_ids, settings.country
            )
        else:
            is_in_scope = F.col("request_date").between(*date_range) & (
                F.col("iso") == settings.country
            )
            requests = self.offered.filter(is_in_scope)
        return land_responses(requests, self.client, self.landing, self.connections)


def incomplete_requests(responses: DataFrame, page_size: int) -> DataFrame:
    """Return the incomplete requests in `responses` and the page that each is missing."""
    return get_request_progress(
        materialize(get_page_sizes(responses)), page_size
    ).filter("NOT complete")


def fetch_load_publish(
    feed: LiveFeed,
    store: EventStore,
    first_run: date,
    last_run: date,
    settings: LoadSettings = LoadSettings(),
    output: str | None = None,
    as_of: date | None = None,
    raw_table: bool = False,
) -> tuple[DataFrame, Report | None]:
    """Fetch and load a range of run dates, then `publish` to `output` if it is set.

    Returns the `catch_up` run results and the report for `as_of`, which defaults to the day after
    the last run. A failed day blocks neither the other days nor the report. Only responses fetched
    by this call are loaded, so a retry queries the feed again and a partition never mixes pages
    from different fetches.
    """
    runs = catch_up(
        feed.fetch(first_run, last_run, settings), store, first_run, last_run, settings
    )
    as_of = as_of or last_run + timedelta(days=1)
    return runs, publish(store, as_of, output, raw_table) if output else None
