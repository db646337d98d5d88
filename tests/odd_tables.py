"""Small synthetic input tables of edge cases, with low cardinality to produce many ties."""

import json
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from daybook.schema import FEED_FIELDS
from daybook.sources.tables import SCHEMAS, get_table_path

# Covers both ends of the published range, the reloaded month, the busiest day and the year boundary.
DAYS = [
    date.fromisoformat(text)
    for text in (
        "2021-12-31 2022-02-23 2022-02-25 2022-02-26 2022-10-31 2022-11-01 2022-11-02 2022-11-05 "
        "2022-11-30 2022-12-01 2022-12-31 2023-01-01 2023-01-05 2023-01-08 2023-01-10 2023-01-31"
    ).split()
]
SUMMER = [date(2022, 7, 1) + timedelta(days=offset) for offset in range(18)]
REQUEST_DAYS = [
    date(2022, 9, 29),
    date(2022, 11, 5),
    date(2022, 11, 7),
    *DAYS[9:13],
    DAYS[-1],
]

TYPES = [
    "Battles",
    "Battles ",
    "battles",
    "Explosions/Remote violence",
    "Violence against civilians",
    "",
]
ACTORS = [
    "Unit of Russia",
    "unit of russia",
    "Russia-Ukraine Group",
    "Ukraine (East)",
    "",
    "é",
    "😀",
    "￮",
]
PLACES = ["North", "north", "", "Nörth"]
NOTES = [
    "POWER-line and power  line, but no powerline",
    "bridge bridge_bridge ébridge 𝒜bridge bridge9 substation.",
    'a "quote", a \\ and\na line break',
    "x " * 20_000 + "Bridge",
    "",
]
SOURCES = ["A;B", " A ; A;", ";", "a", "\tA", "B"]
POSITIONS = [
    (48.5, 37.25),
    (48.55, 37.25),
    (48.6, 37.35),
    (48.59, 37.25),
    (0.01, 179.99),
    (0.01, -179.99),
    (0.0, 180.0),
    (0.0, -180.0),
    (89.99, 10.0),
    (89.97, -170.0),
    (90.0, 0.0),
    (85.0, 0.3),
    (-85.0, -0.05),
    (-0.05, -0.05),
    (481.5, 30.0),
    (48.5, None),
    (float("nan"), 1.0),
]
FATALITY_COUNTS = [0, 0, 1, 1, 3, -2, 2**31 - 1, -(2**31)]
EPOCH_SECONDS = [
    0,
    1_667_260_799,
    1_667_260_800,
    1_668_000_000,
    1_672_531_200,
    1_690_000_000,
]

RAW_VALUES = {
    "event_date": [
        *map(str, DAYS * 3),
        "2022-02-30",
        "2023-1-5",
        " 2022-12-01",
        "0000-01-01",
    ],
    "timestamp": [
        *map(str, EPOCH_SECONDS * 3),
        " +7 ",
        "-5",
        "1.5",
        "253402300799",
        "253402300800",
    ],
    "year": ["2022", "2023", " 2022 ", "22", "2022-06-01", "2022-13-01"],
    "fatalities": [
        "0",
        "1",
        " 7 ",
        "7.9",
        "-3.7",
        "3.",
        ".5",
        "1e2",
        "2147483647",
        "2147483648",
    ],
    "inter1": ["1", "+2", "02", "abc", " ", "٣"],
    "latitude": [
        "48.5",
        "4.85e1",
        "48,5",
        "481.5",
        "-90",
        "1e999",
        "NaN",
        "5d",
        ".5",
        "0x1p3",
    ],
    "longitude": ["37.25", " 37. ", "180", "-180.01", "Infinity"],
    "event_type": TYPES,
    "actor1": ACTORS,
    "notes": [*NOTES[:3], "null", " "],
}

# Deliberately malformed response bodies.
BAD_BODIES = [
    None,
    "",
    " ",
    "<html>",
    '{"error":"x"}',
    '{"data":null}',
    '{"data":[{"a":"b"}',
    '{"data":[null]}',
    '{"data":[{},1]}',
    '{"data":{}}',
    '[{"data":[]}]',
]


def generate_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def nullable_choice(values, null_rate=0.12):
        return None if rng.random() < null_rate else rng.choice(values)

    def random_timestamp(values=EPOCH_SECONDS):
        seconds = nullable_choice(values)
        return None if seconds is None else datetime.fromtimestamp(seconds, UTC)

    def make_event(days):
        latitude, longitude = rng.choice(POSITIONS)
        return {
            "data_id": nullable_choice([*map(str, range(60)), ""]),
            "event_id_cnty": nullable_choice(
                [f"E{i}" for i in range(80)] + ["HOT"] * 40
            ),
            "event_date": nullable_choice(days, 0.05),
            "upload_date": random_timestamp(),
            "event_type": nullable_choice(TYPES),
            "sub_event_type": nullable_choice(["a", "b"]),
            "actor1": nullable_choice(ACTORS + [f"Watch {i}" for i in range(12)]),
            "actor2": nullable_choice(
                ACTORS[:4] + [f"Watch {i}" for i in range(30)], 0.7
            ),
            **{
                level: nullable_choice(PLACES)
                for level in ("admin1", "admin2", "admin3", "location")
            },
            "latitude": latitude,
            "longitude": longitude,
            "geo_precision": nullable_choice([1, 2]),
            "source": nullable_choice(SOURCES),
            "notes": rng.choices([*NOTES, None], [9, 9, 9, 1, 3, 3])[0],
            "fatalities": nullable_choice(FATALITY_COUNTS),
        }

    def make_record():
        record = {
            field: nullable_choice([*values, ""])
            for field, values in RAW_VALUES.items()
        }
        ids = [f"E{i}" for i in range(60, 110)] + ["HOT"] * 25 + [""]
        return record | {
            "event_id_cnty": nullable_choice(ids),
            "data_id": nullable_choice([*map(str, range(40)), ""]),
        }

    def make_body(day, n_records):
        if n_records > 100:
            return json.dumps(
                {"data": [{"event_date": str(day), "inter2": 4}] * n_records}
            )
        records = [
            make_record()
            | {"event_date": nullable_choice([str(day)] * 4 + ["2022-11-05"])}
            for _ in range(n_records)
        ]
        for record in records:
            record.pop(rng.choice(FEED_FIELDS), None)
            if day.year == 2023:
                record[rng.choice(["tags", "Review State"])] = nullable_choice(
                    ["x", "", 5]
                )
        return json.dumps({"data": records, "count": 1.5}, indent=rng.choice([None, 1]))

    incidents = [make_event(DAYS) for _ in range(320)]
    incidents += [make_event(SUMMER + SUMMER[-1:] * 6) for _ in range(150)]
    incidents += rng.choices(incidents, k=80) + incidents[:1] * 60
    incidents += [row | {"event_id_cnty": "TWIN"} for row in rng.sample(incidents, 12)]

    records = [make_record() for _ in range(300)]
    records += rng.choices(records, k=40)
    batch_dates = [date(2022, 12, 27) + timedelta(weeks=week) for week in range(5)]

    # Each scenario lists a request's (page, record count) in arrival order; None is an unusable response.
    valid_scenarios = [
        [(1, 3)],
        [(1, 0)],
        [(1, None), (1, 4)],
        [(2, 2), (1, 500), (4, 1)],
        [(1, 5), (0, 1), (1, 2)],
    ]
    failure_scenarios = [
        [(1, 500)],
        [(2, 3)],
        [(1, 3), (1, None)],
        [(1, 501), (2, None), (3, 1)],
        [(-1, 1)],
    ]
    pages = []
    for day in REQUEST_DAYS:
        for feed_id, iso in ((1, 804), (2, 804), (1, 901)):
            allow_failure = iso != 804 or day in (DAYS[9], DAYS[10])
            for page_number, n_records in rng.choice(
                valid_scenarios + failure_scenarios * 2 * allow_failure
            ):
                text = (
                    rng.choice(BAD_BODIES)
                    if n_records is None
                    else make_body(day, n_records)
                )
                pages.append(
                    {
                        "feed_id": feed_id,
                        "iso": iso,
                        "request_date": day,
                        "page": page_number,
                        "body": text,
                    }
                )
    pages += [
        pages[0] | {"feed_id": 3, "iso": 902, "body": text} for text in BAD_BODIES
    ]

    date_bounds = DAYS + [
        date(1969, 12, 31),
        date(2022, 2, 24),
        date(2022, 7, 9),
        date(9999, 12, 31),
    ]
    run_dates = [day + timedelta(days=10) for day in REQUEST_DAYS]
    return {
        "incidents": rng.sample(incidents, len(incidents)),
        "feed_records": [
            row | {"record_id": i, "batch_date": rng.choice(batch_dates)}
            for i, row in enumerate(records)
        ],
        "feed_pages": [
            row | {"response_id": i, "fetched_at": datetime(2023, 1, 1, 3, tzinfo=UTC)}
            for i, row in enumerate(pages)
        ],
        "range_requests": [
            {
                "request_id": i,
                "requested_at": datetime.fromtimestamp(rng.choice(EPOCH_SECONDS), UTC),
                "start_date": rng.choice(date_bounds),
                "end_date": nullable_choice(date_bounds),
            }
            for i in range(150)
        ],
        "task_attempts": [
            {
                "attempt_id": i,
                "run_date": rng.choice(run_dates),
                "task": rng.choice(["ingest", "catalog", "Ingest"]),
                "try_number": 1,
                "state": rng.choice(["success"] * 4 + ["failed", "running", "Success"]),
                "started_at": datetime(2023, 1, 1, tzinfo=UTC),
            }
            for i in range(40)
        ],
        "actor_watchlist": [
            {"label": label, "pattern": pattern}
            for label, pattern in [
                ("Russia", "Russia"),
                ("Russia", "Russia"),
                ("Russia", "of R"),
                ("All", ""),
                ("Literal", "(East"),
                ("Literal", ".*"),
                ("Wide", "😀"),
                ("Wide", "é"),
                ("Nobody", "a pattern that is longer than any name"),
                ("Also", "Russia"),
            ]
        ],
    }


def write(folder, tables, leave_out=None):
    """Write every input except `leave_out` to `folder` as Parquet, empty if absent from `tables`."""
    for name in SCHEMAS.keys() - {leave_out}:
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(SCHEMAS[name])
        )
        pq.write_table(table, get_table_path(str(folder), name))
    return str(folder)
