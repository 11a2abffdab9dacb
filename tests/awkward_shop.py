"""Generate a small edge-case shop dataset, sampling from small value pools to force collisions.

All people, addresses and malformed values are synthetic test data.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

from shoptrail.sources.catalog import (
    ALL_SOURCES,
    IDENTIFIES,
    ORDERS,
    PAGES,
    TRACKS,
    Source,
)
from tests.support import utc, write_tables

_ROW_COUNTS = {PAGES: 900, TRACKS: 900, ORDERS: 300, IDENTIFIES: 200}

_DAYS = "1969-12-31 2023-09-30 2023-10-29 2023-11-27 2023-12-24 2023-12-31 2024-01-07 2024-01-29".split()

# Offsets in seconds from 23:00 that fall on, just before and just after the queries' time boundaries.
_SECONDS = [0, 0, 0, 1, 59, 60, 1799, 1800, 1801, 3599, 3600, 3601, 5402, 7201]

_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "1704067200",
    "01/02/2024 10:00",
    "2023-11-31 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 10:00:60",
    "0000-00-00 00:00:00",
    "2024-01-05",
    "2024-1-5 1:2:3",
    " 2024-01-05 10:00:00",
    "2024-01-05 10:00:00\n",
    "2024-01-05T23:30:00Z",
    "2024-01-05 23:30:00-05:30",
    "2024-01-05 10:00:00.1234567",
    "٢٠٢٤-01-05 10:00:00",
]

_ARRIVAL_TIMES = "2023-08-15 2023-11-01 2023-12-31T23:59:59.999999 2024-01-01 2024-01-08 2024-01-31".split()

_VALUE_POOLS = {
    "page_url": [
        None,
        "",
        "/",
        "/a",
        "/A",
        "/b?x=1#y",
        "/b#y?x=1",
        "https://shop.example",
        "https://shop.example?next=/a",
        "http://shop.example:8080/a",
        "ftp://shop.example/a",
        "not a, url",
        "/c%20d/é",
        "/line\nbreak?x",
        "/" + "long" * 2_500,
    ],
    "context_campaign_source": [
        None,
        None,
        None,
        "mail",
        "Mail",
        "ads",
        "",
        "é",
        "(direct)",
        "win",
    ],
    "context_device_type": [None, "mobile", "desktop", ""],
    "event_name": [
        None,
        "page_view",
        "Search",
        "Product Viewed",
        "Product Viewed",
        "Product Viewed ",
        "Add To Cart",
        "Add To Cart",
        "Checkout Started",
        "Coupon Applied",
    ],
    "product_id": [None, "", "007", "7", "é", "😀", "￮", *"ABCDEFGHIJKL"],
    "search_text": [
        None,
        "",
        " \t",
        "Lamp",
        " lamp ",
        "red\r\n lamp",
        "RED  LAMP",
        "CAFÉ",
        'a "big", one',
    ],
    "order_value": [
        None,
        "0",
        "-9.26",
        " 55.81 ",
        "8.701e+01",
        "12,45",
        "$8",
        "10",
        "10",
        ".5",
        "5.",
        "+3",
    ],
    "items_purchased": [
        None,
        "1",
        "2",
        "3.7",
        "-1.9",
        " 2 ",
        "-.5",
        "two",
        "NaN",
        "1e2",
        "2147483648",
    ],
    "full_name": [
        None,
        "Ann",
        " Ann ",
        "Doe, Jo",
        'Jo "JJ"\r\nDoe\n\nJr',
        "back\\slash",
    ],
    "country": [None, "DE", "de", "#1"],
    "loyalty_tier": [None, "gold", "gold", "Gold", "basic", ""],
}


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write the edge-case tables and return their directory path."""
    rng = random.Random(seed)
    tables = {
        source.table: _generate_deliveries(rng, source, count)
        for source, count in _ROW_COUNTS.items()
    }
    for index, value in enumerate(["NaN", "Infinity", "-Infinity"]):
        order = {
            "user_id": f"rich-{index}",
            "order_id": f"r{index}",
            "order_value": value,
        }
        order |= {
            "timestamp": f"2023-08-0{index + 1} 12:00:00",
            "message_id": -index - 1,
        }
        tables[ORDERS.table].append(order)
    identities = [
        ("3", None),
        ("3", ""),
        ("", "zoË5@example.test"),
        (" 8", "nobody"),
        ("09", None),
        (None, None),
    ]
    requests = [{"user_id": user_id, "email": email} for user_id, email in identities]
    return write_tables(
        folder, **tables, export_files=_generate_objects(rng), erasure_requests=requests
    )


def _generate_message(rng: random.Random, source: Source) -> dict:
    user_id = (
        0 if rng.random() < 1 / 3 else rng.randrange(45 if source == ORDERS else 40)
    )
    session_index = rng.randrange(3)
    day = (
        rng.choice(_DAYS)
        if user_id == 0
        else _DAYS[(user_id + session_index) % len(_DAYS)]
    )
    event_time = datetime.fromisoformat(f"{day} 23:00") + timedelta(
        seconds=rng.choice(_SECONDS)
    )
    email = f"Zoë{user_id}@example.test"
    values = {
        "anonymous_id": rng.choice([None, "", *[f"device-{user_id // 2}"] * 6]),
        "user_id": rng.choice(
            [None, "", f" {user_id}", f"{user_id}||", *[f"{user_id}"] * 12]
        ),
        "email": rng.choice(
            [None, "", f'"a,\r\nb"{user_id} ', email.upper(), *[email] * 12]
        ),
        "context_session_id": rng.choice(
            [None, "", *[f"visit-{user_id}-{user_id and session_index}"] * 12]
        ),
        "timestamp": (
            rng.choice(_EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.12
            else str(event_time)
        ),
        "order_id": rng.choice([None, "", *[f"order-{rng.randrange(150)}"] * 10]),
        **{name: rng.choice(pool) for name, pool in _VALUE_POOLS.items()},
    }
    return {name: values[name] for name in source.text_columns}


def _generate_deliveries(rng: random.Random, source: Source, count: int) -> list[dict]:
    """Generate messages with exact duplicates, late redeliveries and redeliveries with changed payloads."""
    rows = []
    for message_id in range(count):
        received_at, redelivered_at = map(utc, rng.sample(_ARRIVAL_TIMES, 2))
        row = {
            **_generate_message(rng, source),
            "message_id": message_id,
            "received_at": received_at,
        }
        redelivered = {**row, "received_at": redelivered_at}
        modified = {**redelivered, **_generate_message(rng, source)}
        rows += [row, *rng.choice([[], [], [], [], [row], [redelivered], [modified]])]
    if source == PAGES:
        crawler = {"anonymous_id": "crawler", "context_session_id": "crawl"}
        for index in range(70):
            event_time = datetime(2024, 1, 2, 9, 59, 40) + timedelta(seconds=2 * index)
            page = {
                "message_id": count + index,
                "timestamp": str(event_time),
                "page_url": f"/p/{index}",
            }
            rows.append(crawler | page)
    rng.shuffle(rows)
    return rows


def _generate_objects(rng: random.Random) -> list[dict]:
    files = {
        "pages_old/archive.csv": _generate_csv(rng, PAGES),
        "pages.txt": "é",
        "Pages/upper.csv": "",
    }
    for source in ALL_SOURCES:
        folder = source.export_folder
        for day in range(1, 5):
            files[f"{folder}/2024-01-0{day}/part {day}+%20[a].csv"] = _generate_csv(
                rng, source
            )
        files |= {
            f"{folder}/deep/er/copy (1).csv": files[
                f"{folder}/2024-01-01/part 1+%20[a].csv"
            ],
            f"{folder}/lacking.csv": _generate_csv(
                rng, source, without=("email", "anonymous_id")
            ),
            f"{folder}/header-only.csv": ",".join(
                [*source.text_columns, "never_filled"]
            ),
            f"{folder}/empty.csv": "",
            f"{folder}/blank.csv": "\r\n\n",
            f"{folder}/stray.csv.tmp": _generate_csv(rng, source),
        }
        edge_case_names = (
            "_b.csv",
            ".c.csv",
            "_late/d.csv",
            "2024-01-05T10:00.csv",
            "10:00/e.csv",
            "_by=hand/f.csv",
        )
        files |= {
            f"{folder}/{name}": _generate_csv(rng, source) for name in edge_case_names
        }
    files |= {
        f"uploads/by hand {n}.csv": _generate_csv(rng, IDENTIFIES, multiline=True)
        for n in range(3)
    }
    files["uploads/empty.csv"] = ""
    return [
        {
            "object_name": name,
            "updated_at": utc(rng.choice(_ARRIVAL_TIMES)),
            "content": content,
        }
        for name, content in files.items()
    ]


def _generate_csv(
    rng: random.Random, source: Source, without: tuple = (), multiline: bool = False
) -> str:
    """Generate CSV text with shuffled columns, blank lines and rows with too few or too many fields."""
    columns = [
        name for name in (*source.text_columns, "app.build no") if name not in without
    ]
    rng.shuffle(columns)
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerows([[]] * rng.randrange(2) + [columns])
    translation_table = str.maketrans("", "", "" if multiline else '"\r\n')
    for _ in range(25):
        message = {
            **_generate_message(rng, source),
            "app.build no": str(rng.randrange(2**33)),
        }
        fields = [
            (message[name] or "").translate(translation_table) for name in columns
        ]
        writer.writerow(
            rng.choice([[], fields[:3], [*fields, "surplus", "more"], *[fields] * 7])
        )
    return buffer.getvalue()
