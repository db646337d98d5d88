"""Default settings for the feed, the daily load and the dashboard."""

from datetime import date

# Feed settings: numeric ISO code of the country to load, page size, request timeout and retries.
COUNTRY = 804
PAGE_SIZE = 500
REQUEST_TIMEOUT_SECONDS = 30
REQUEST_RETRIES = 1

# Schedule settings: first run date, and the lag that allows a day's events to be published.
FIRST_RUN = date(2022, 10, 10)
LOAD_LAG_DAYS = 10

# Dashboard date range: the start date, and how many days the end date lags behind today.
FIRST_PUBLISHED_DAY = date(2022, 2, 24)
PUBLICATION_LAG_DAYS = 11

# Maps headline metric names to the event types they count.
HEADLINE_TYPES = {
    "explosions": "Explosions/Remote violence",
    "battles": "Battles",
    "civilian_violence": "Violence against civilians",
}

# Maps each side compared on the dashboard to the pattern matched against the initiator's name.
SIDES = {"Russia": "Russia", "Ukraine": "Ukraine"}

# Added to the fatality count to size a map marker, so that zero-fatality events stay visible.
MARKER_OFFSET = 10
