"""Generate small exports for tests. All users, addresses and URLs are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from clickloom.config import SIGNUP_FUNNEL
from clickloom.functions.time import DAY, HOUR, MICROSECOND, MINUTE
from clickloom.sources import schemas

Rows = Sequence[Mapping[str, Any]]

FIRST_SYNC = datetime(2024, 1, 2)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_PROPERTIES = {
    "view_offer": {"offer_code": "string"},
    "start_signup": {"form_name": "string"},
    "submit_details": {"form_name": "string", "invalid_fields": "int"},
    "complete_signup": {"offer_code": "string", "form_name": "string"},
}
_COLUMNS = {
    source.name: source.columns
    for source in (*schemas.TRACKER_SOURCES, schemas.FUNNEL_STEPS)
} | {
    name: {**schemas.event_table(name).columns, **properties}
    for name, properties in _PROPERTIES.items()
}


def write_exports(folder: Path, part: int = 0, **tables: Rows) -> str:
    """Write one Parquet part file per export in ``folder``. Omitted tables get no rows, and omitted values are null."""
    for name, columns in _COLUMNS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[sql_type] for column, sql_type in columns.items()}
        )
        rows = [{"synced_at": FIRST_SYNC, **row} for row in tables.get(name, ())]
        # Write to a hidden file and rename it, so a stream watching the folder never reads a partial file.
        temp_path = folder / f"{name}.parquet" / ".unfinished"
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
        temp_path.rename(temp_path.with_name(f"part-{part}.parquet"))
    return str(folder)


# The malformed URLs, invalid escapes and near-miss names below are intentional.
_SOURCES = ["web"] * 6 + ["ios"] * 3 + ["Web", "web ", "unknown", "a_1", "", None]
_EDGE_CASE_EVENT_NAMES = ["View_Offer", "é", "😀", "\uffee", "", None]
_EVENT_NAMES = [
    *SIGNUP_FUNNEL.event_names * 3,
    "log_in",
    "share_link",
    "sessions",
    *_EDGE_CASE_EVENT_NAMES,
]
_VALUES = {
    "device_type": ["Desktop", "Mobile", None],
    "country": ["Peru", "Côte d'Ivoire", "", None],
    "ip": ["192.0.2.1", "2001:db8::1", None],
    "landing_page": [f"https://shop.example/{page}" for page in "abcdefghijk😀\uffee"]
    + [None],
    "referrer": [
        *(
            "https://WWW.Search.example/?q=1",
            "http://www.www.example:80",
            "app+x://News.example#a",
        ),
        *(
            "https://a\n.example",
            "https://www./",
            "https:///x",
            "1http://a.example",
            " https://a.example",
        ),
        *("a.example", "", None),
    ],
    "landing_page_query": [
        *(
            "?utm_source=a+b&utm_medium=%C3%A9&utm_source=second",
            "utm_term=%2541&utm_content=x=y",
            "??utm_source=a",
        ),
        *(
            "?utm_source=&utm_source=b",
            "?UTM_source=a&xutm_medium=b",
            "?utm_source=100%+off&utm_medium=%FF+x",
        ),
        *(
            "?utm_source=%EF%BF%BD+a&utm_term=%ED%A0%80&utm_content=%+1",
            "?utm_campaign=a\nb%0A",
            "",
            None,
        ),
    ],
    "utm_source": ["Mail", " mail ", "a b", "ÉTÉ", " ", "", None, None],
    "utm_medium": ["cpc", "CPC", "email", "é", "(none)", "start", "", None, None],
    "utm_campaign": ["spring", "Spring\t", None],
    "view_controller": ["Home", "home", "Slip", "", None],
    "offer_code": ["TEN", "", None],
    "form_name": ["short", "long", None],
    "invalid_fields": [0, 2, None],
}
_IDENTITIES = ["ann", "ann", "Ann", "bo", "cy", "di", "null", "NULL", "null ", "", None]
_GAP_LIMITS = [MINUTE, 5 * MINUTE, 30 * MINUTE]
_EVENT_GAPS = [
    limit + MICROSECOND * offset for limit in _GAP_LIMITS for offset in (-1, 0, 1)
] + [timedelta(0), MINUTE / 3] * 3
_VISIT_GAPS = [
    timedelta(0),
    4 * MINUTE,
    2 * HOUR,
    DAY,
    DAY + MICROSECOND,
    7 * DAY,
    30 * DAY,
]
_LOAD_DELAYS = [HOUR] * 12 + [-HOUR, 3 * HOUR, DAY, 2 * DAY, 20 * DAY]
_FUNNELS = [
    *(
        ("signup", step.event_name, step.position, step.is_conversion)
        for step in SIGNUP_FUNNEL.steps
    ),
    *(
        ("social", "log_in", 1, False),
        ("social", "é", 1, False),
        ("social", "share_link", 3, True),
    ),
    *(
        ("social", "view_offer", 4, True),
        ("social", "never_sent", 7, False),
        ("unused", "never_sent", 2, True),
    ),
    *(
        ("deposit", "log_in", 0, False),
        ("deposit", "", 2, False),
        ("slip", "share_link", 0, True),
    ),
    *(
        ("slip", "é", 2, False),
        ("slip", "view_offer", 2, True),
        ("slip", "never_sent", 5, False),
    ),
]


def generate_edge_case_exports(
    seed: int, num_visits: int = 260
) -> dict[str, list[dict[str, Any]]]:
    """Generate random exports with a high density of edge cases.

    The data covers ties, gaps at and around every threshold, nulls, duplicate deliveries, late- and early-arriving rows,
    extreme IDs, migration cycles, timestamps skipped by daylight saving, and one skewed account with a third of all visits.
    """
    rng = random.Random(seed)
    tables: dict[str, list[dict[str, Any]]] = defaultdict(list)
    user_ids = [7, 0, -1, -(2**63), 2**63 - 1, *(_random_id(rng) for _ in range(30))]
    start_times = {
        user_id: [datetime(2024, 3, 10, 1, 45), datetime(2024, 3, 24, 23, 30)]
        for user_id in user_ids
    }
    for _ in range(num_visits):
        user_id = user_ids[0] if rng.random() < 1 / 3 else rng.choice(user_ids)
        start = rng.choice(start_times[user_id]) + rng.choice([-1, 1]) * rng.choice(
            _VISIT_GAPS
        )
        if rng.random() < 0.3 or start > datetime(2024, 4, 1):
            start = datetime(2024, 1, 20) + 5 * MINUTE * rng.randrange(20_000)
        start_times[user_id].append(start)
        _add_visit(rng, tables, user_ids, user_id, start)

    def random_time() -> datetime | None:
        return rng.choice(
            [
                datetime(2024, 1, 1),
                datetime(2024, 2, 1),
                datetime(2024, 3, 31, 12),
                None,
            ]
        )

    def random_sync_time() -> datetime:
        return datetime(2024, 3, 30) - DAY * rng.randrange(40)

    for user_id in user_ids[:-3]:
        timestamps = {
            "joindate": random_time(),
            "last_modified": random_time(),
            "synced_at": random_sync_time(),
        }
        email = _maybe_null(rng, f"{user_id}@mail.example", 0.3)
        tables["raw_users"].append(
            {
                "user_id": user_id,
                "identity": rng.choice(_IDENTITIES),
                "email": email,
                **timestamps,
            }
        )
    for _ in range(36):
        ids = {
            column: rng.choice([*user_ids[:24], 99, None])
            for column in ("from_user_id", "to_user_id")
        }
        tables["user_migrations"].append(
            {**ids, "time": random_time(), "synced_at": random_sync_time()}
        )
    for name in sorted(tables.keys() - {"raw_users"}):
        tables[name] += rng.choices(tables[name], k=len(tables[name]) // 8)
        rng.shuffle(tables[name])
    tables["funnel_steps"] = [
        dict(zip(schemas.FUNNEL_STEPS.columns, step, strict=True)) for step in _FUNNELS
    ]
    return dict(tables)


def _add_visit(
    rng: random.Random,
    tables: dict[str, list],
    user_ids: list[int],
    user_id: int,
    start: datetime,
) -> None:
    session_id = _random_id(rng)
    source = rng.choice(_SOURCES)
    delay = rng.choice(_LOAD_DELAYS)

    def make_row(time: datetime) -> dict[str, Any]:
        return {name: rng.choice(values) for name, values in _VALUES.items()} | {
            "event_id": _random_id(rng),
            "user_id": (
                user_id
                if rng.random() < 0.94
                else rng.choice([rng.choice(user_ids), None])
            ),
            "session_id": _maybe_null(rng, session_id),
            "time": _maybe_null(rng, time),
            "library": _maybe_null(rng, source),
            "synced_at": time
            + (delay if rng.random() < 0.9 else rng.choice(_LOAD_DELAYS)),
        }

    def add_event(name: str | None, time: datetime) -> None:
        event = make_row(time) | {"event_table_name": name}
        if rng.random() < 0.96:
            tables["all_events"].append(event)
        if name in _COLUMNS and rng.random() < 0.96:
            tables[name].append(event | {"library": _maybe_null(rng, event["library"])})

    if rng.random() < 0.95:
        session = make_row(start) | {
            "session_id": session_id,
            "time": _maybe_null(rng, start, 0.1),
        }
        tables["raw_sessions"].append(session)
    time = start
    for _ in range(rng.randrange(1, 7)):
        add_event("pageviews", time)
        gap = rng.choice(_EVENT_GAPS)
        for _ in range(rng.randrange(4)):
            add_event(
                rng.choice(_EVENT_NAMES),
                time + rng.choice([*_EVENT_GAPS, gap / 2, -MICROSECOND]),
            )
        time += gap


def _random_id(rng: random.Random) -> int:
    return rng.choice([-1, 1]) * rng.getrandbits(rng.choice([30, 45, 62]))


def _maybe_null(rng: random.Random, value: Any, null_probability: float = 0.04) -> Any:
    return None if rng.random() < null_probability else value
