"""Tests for pagination over stored responses and in the HTTP feed client."""

import io
import random
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from daybook.sources import http_feed
from daybook.sources.http_feed import (
    FeedClient,
    build_feed_requests,
    land_responses,
    get_landing_table,
)
from daybook.sources.paging import (
    scan_feed_pages,
    resolve_pagination,
    get_page_sizes,
    get_request_progress,
)
from tests.builders import bag, body, jan, page, get_physical_plan, make_responses

# Dummy credentials for testing.
CREDENTIALS = {"key": "s3cret &key", "email": "analyst@example.org"}


def reference_pagination(responses, page_size):
    """Yield the pages a client would request, given (page, n_records) pairs in arrival order."""
    latest_by_page, page_number = dict(responses), 1
    while (
        n_records := latest_by_page.get(page_number)
    ) is not None and n_records >= page_size:
        yield page_number, n_records, "full"
        page_number += 1
    yield page_number, n_records, "failed" if n_records is None else "last"


def test_pagination_matches_sequential_reference_on_random_requests(spark):
    rng = random.Random(7)
    responses_by_feed = {
        feed_id: [
            (
                rng.choice([0, 1, 1, 2, 2, 3, 4, 2**31 - 1]),
                rng.choice([None, 0, 1, 2, 2, 2, 3]),
            )
            for _ in range(rng.randint(1, 9))
        ]
        for feed_id in range(300)
    }
    rows = [
        page(jan(5), n_records or 0, page_number, feed_id=feed_id)
        | ({"body": "?"} if n_records is None else {})
        for feed_id, responses in responses_by_feed.items()
        for page_number, n_records in responses
    ]
    page_sizes_df = get_page_sizes(make_responses(spark, rows))
    expected = {
        feed_id: list(reference_pagination(responses, 2))
        for feed_id, responses in responses_by_feed.items()
    }

    actual = bag(
        resolve_pagination(page_sizes_df, 2), "feed_id", "page", "n_records", "outcome"
    )
    assert actual == {
        (feed_id, *page_result): 1
        for feed_id, pages in expected.items()
        for page_result in pages
    }
    for row in get_request_progress(page_sizes_df, 2).collect():
        valid_page_sizes = [
            n_records
            for _, n_records, outcome in expected[row.feed_id]
            if outcome != "failed"
        ]
        assert row.complete == (len(valid_page_sizes) == len(expected[row.feed_id]))
        assert row.needed_page == (None if row.complete else len(valid_page_sizes) + 1)
        assert (row.n_pages, row.n_records) == (
            len(valid_page_sizes),
            sum(valid_page_sizes),
        )
        assert row.n_responses == len(responses_by_feed[row.feed_id])


def test_scan_filters_by_date_and_country(spark):
    rows = [
        page(jan(5), 2),
        page(jan(8), 1, 2),
        page(jan(5), 1, 2, iso=901),
        page(jan(6), 1),
    ]
    pages_df = scan_feed_pages(
        make_responses(spark, rows), [jan(5), jan(6)], country=804, page_size=2
    )
    assert set(bag(pages_df, "request_date", "page", "response_id", "outcome")) == {
        (jan(5), 1, 1, "full"),
        (jan(5), 2, None, "failed"),
        (jan(6), 1, 4, "last"),
    }


def make_stub_client(*responses, **options):
    """Return a client whose stub transport replays `responses` in order, and its call log."""
    calls, remaining = [], list(responses)

    def transport(url, timeout):
        calls.append((dict(parse_qsl(urlsplit(url).query)), timeout))
        response = remaining.pop(0)
        return (200, body(*[{}] * response)) if isinstance(response, int) else response

    options = {"retry_wait": 0, "transport": transport} | options
    return FeedClient("https://feed.example.org/read", CREDENTIALS, **options), calls


@pytest.mark.parametrize(
    ("answers", "pages"),
    [
        ([0], [1]),
        ([499], [1]),
        ([500, 0], [1, 2]),
        ([500, 500, 200], [1, 2, 3]),
        ([(None, None), 500, (200, '{"data":null}'), 1], [1, 1, 2, 2]),
        ([500, (502, "<html>"), (200, "")], [1, 2, 2]),
    ],
)
def test_client_paginates_single_date_until_partial_page_and_retries_once(
    answers, pages
):
    client, calls = make_stub_client(*answers)
    assert [response["page"] for response in client.answers(1, 804, jan(5))] == pages
    query = CREDENTIALS | {"event_date": "2023-01-05", "iso": "804"}
    assert calls == [(query | {"page": str(page_number)}, 30) for page_number in pages]


def test_exceeding_max_pages_raises_without_leaking_api_key():
    client, _ = make_stub_client(500, 500, 500, max_pages=2)
    with pytest.raises(RuntimeError) as exc_info:
        list(client.answers(1, 804, jan(5)))
    assert "s3cret" not in str(exc_info.value) + repr(client)


def test_http_get_returns_body_on_http_error_and_none_on_timeout(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO("später".encode())
        )

    def raise_timeout(url, timeout):
        raise TimeoutError(url)

    monkeypatch.setattr(http_feed, "urlopen", raise_http_error)
    assert http_feed.http_get("https://feed.example.org", 30) == (429, "später")
    monkeypatch.setattr(http_feed, "urlopen", raise_timeout)
    assert http_feed.http_get("https://feed.example.org", 30) == (None, None)


def test_landing_rerun_supersedes_earlier_responses(spark, tmp_path):
    def make_client(n_records):
        def transport(url, timeout):
            page_number = int(dict(parse_qsl(urlsplit(url).query))["page"])
            if "/feeds/2?" in url and n_records < 5:
                return 502, "<html>"
            return (
                200,
                '{"data":['
                + ",".join(["{}"] * min(2, n_records - 2 * (page_number - 1)))
                + "]}",
            )

        url = "https://feed.example.org/feeds/{feed_id}"
        return FeedClient(
            url, CREDENTIALS, page_size=2, retry_wait=0, transport=transport
        )

    landing_table = get_landing_table(spark, str(tmp_path / "landing"))
    requests_df = build_feed_requests(spark, jan(5), jan(7), feed_ids=[1, 2])

    def get_progress():
        return bag(
            get_request_progress(get_page_sizes(landing_table.read()), 2),
            "feed_id",
            "complete",
            "n_records",
        )

    land_responses(requests_df, make_client(4), landing_table, connections=3)
    assert get_progress() == {(1, True, 4): 3, (2, False, 0): 3}
    land_responses(requests_df, make_client(5), landing_table, connections=2)
    assert get_progress() == {(1, True, 5): 3, (2, True, 5): 3}

    assert landing_table.days() == {jan(5), jan(6), jan(7)}
    assert set(bag(landing_table.read(), "response_id").values()) == {1}
    assert "s3cret" not in str(bag(landing_table.read())) + get_physical_plan(
        http_feed.fetch(requests_df, make_client(1), 2)
    )
