"""Generate random timing tables that are far dirtier than any real feed.

All data is synthetic, including the malformed response bodies. Values have low cardinality, so
ties, duplicate keys and boundary cases are common. The data is also skewed: one session holds a
third of all rows.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from random import Random

from tests.builders import at

NAMES = [
    "Zoë AL",
    "Zoe\u0308 AL",
    "zoë  al ",
    "Bo BEX",
    "BO BEX",
    "Cy",
    "Di",
    "\U0001f3c1 Ed",
    "\uff25d",
    "",
    " ",
]
TEAMS = ["Red", "Red ", "Blue", "Green", "Ünder"]
DATES = [
    "{year}-03-{day:02}T10:00:00+02:00",
    "{year}-03-{day:02}T08:00:00Z",
    "{year}-03-{day:02} 08:00:00",
    "{year}-03-{day:02}T08:00:00.250000-03:30",
    "{year}-02-30T08:00:00Z",
    "TBC",
    "",
]
MALFORMED_BODIES = [
    '{"detail": "busy"}',
    "<html></html>",
    "",
    None,
    '[{"a": 1}, {"a"',
    "[1, 2]",
    '[{"a": 1}] x',
    "[null]",
]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in a data folder, keyed by table name."""
    rng = Random(seed)
    choice, randint = rng.choice, rng.randint

    def sample_session_key() -> int:
        return 1 if rng.random() < 1 / 3 else randint(2, 13)

    def sample_driver_key() -> dict:
        session_key = sample_session_key()
        return {
            "session_key": session_key,
            "driver_number": randint(1, 30 if session_key == 1 else 7),
        }

    def add_nulls_and_duplicates(rows: list[dict]) -> list[dict]:
        rows_with_nulls = [
            {
                k: None if k != "received_at" and rng.random() < 0.04 else v
                for k, v in r.items()
            }
            for r in rows
        ]
        return rows_with_nulls + rng.choices(
            rows_with_nulls, k=len(rows_with_nulls) // 8
        )

    def make_session_row(session_key: int) -> dict:
        year = choice([2023, 2024, 2024, 2025])
        return {
            "session_key": session_key,
            "meeting_key": randint(1, 6),
            "year": year,
            "session_type": (
                "Race"
                if session_key == 1
                else choice(["Race"] * 6 + ["race", "Qualifying"])
            ),
            "circuit_short_name": choice(["Alpha", "Alpha", "ALPHA", "Beta"]),
            "location": choice(["North", "South"]),
            "country_name": choice(["Northland", "Southland"]),
            "date_start": choice(DATES + DATES[:4]).format(
                year=year, day=randint(1, 2)
            ),
            "date_end": choice(DATES).format(year=year, day=3),
            "session_name": choice(["Race", "Sprint"]),
        }

    def make_lap_row() -> dict:
        lap_number = choice(
            [-1, 0, 4294967295, *range(1, 13), *range(1, 13), *range(1, 13)]
        )
        sector_times = [
            choice([0.0, 29.999, 30.0, 30.0, 30.001, 30.1, 30.2, 32.1])
            for _ in range(3)
        ]
        duration = choice(
            [None, 0.0, -1.0, 96.3, 108.0, 1500.5, *[round(sum(sector_times), 3)] * 12]
        )
        return {
            **sample_driver_key(),
            "lap_number": lap_number,
            **{
                f"duration_sector_{sector}": sector_time
                for sector, sector_time in enumerate(sector_times, 1)
            },
            "lap_duration": (
                choice([108.0, 108.12, 140.0, 140.0, 141.0])
                if lap_number in (4, 5, 9)
                else duration
            ),
            "is_pit_out_lap": rng.random() < 0.2,
            "started_at": at(
                min(lap_number, 13) * 90 + choice([0, 0, 0.001, 30, 60, 60.000001])
            ),
            "trap_speed": randint(280, 284),
            "received_at": at(choice([600, 690, 1800, 1800, 2400, 43200, 200000])),
        }

    def make_pit_stop_row() -> dict:
        lap_number = randint(0, 12)
        duration = choice([0.0, 20.0, 20.001, 21.5, 22.333, 900.0])
        return {
            **sample_driver_key(),
            "pit_duration": duration,
            "lap_number": lap_number,
            "entered_at": at(lap_number * 90 + choice([0, 30])),
        }

    def make_weather_row() -> dict:
        return {
            "session_key": sample_session_key(),
            "air_temperature": choice([-0.1, -0.2, 0.0, -2.5]),
            "track_temperature": choice([0.0, 30.1, 30.2]),
            "humidity": 50.1,
            "wind_speed": choice([0.5, 1.0, 7.3]),
            "rainfall": choice([0] * 8 + [1, 2]),
            "measured_at": at(randint(-20, 30) * 60 + choice([0, 0, 0, 0.001])),
        }

    def make_driver_row() -> dict:
        return {
            **sample_driver_key(),
            "full_name": choice(NAMES),
            "name_acronym": choice(["AAA", "BBB"]),
            "team_name": choice(TEAMS),
            "team_colour": choice(["001122", "FF00AA"]),
            "country_code": choice(["XA", "XB"]),
        }

    def make_meeting_row() -> dict:
        return {
            "meeting_key": randint(1, 5),
            "meeting_name": choice(["GP", 'A "B", C']),
            "year": 2020,
        }

    driver_keys = sorted({tuple(sample_driver_key().values()) for _ in range(200)})
    tables = {
        "raw_meetings": add_nulls_and_duplicates(
            [make_meeting_row() for _ in range(6)]
        ),
        "raw_sessions": [
            make_session_row(1),
            *add_nulls_and_duplicates(
                [make_session_row(key) for key in [*range(2, 13), 2, 3, 14]]
            ),
        ],
        "raw_drivers": add_nulls_and_duplicates(
            [make_driver_row() for _ in range(200)]
        ),
        "raw_laps": add_nulls_and_duplicates([make_lap_row() for _ in range(3000)]),
        "raw_pit_stops": add_nulls_and_duplicates(
            [make_pit_stop_row() for _ in range(400)]
        ),
        "raw_weather": add_nulls_and_duplicates(
            [make_weather_row() for _ in range(250)]
        ),
        "podium_labels": [
            {"session_key": s, "driver_number": d, "podium": choice([0, 1])}
            for s, d in driver_keys
        ],
    }
    return {**tables, "api_responses": _generate_responses(rng, tables)}


def _generate_responses(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    """Generate one to three API responses per request. The last attempt is always valid."""

    def make_api_record(row: dict) -> dict:
        fields = {
            name: value
            for name, value in row.items()
            if name != "received_at" and rng.random() > 0.03
        }
        if isinstance(fields.get("lap_duration"), float):
            fields["lap_duration"] = rng.choice(
                [fields["lap_duration"], str(fields["lap_duration"]), "n/a", 91]
            )
        extra_fields = [
            {"tyre": {"age": 1}},
            {"splits": [1, 2]},
            {"gust": rng.choice([1, 1.5])},
            {"note": None},
        ]
        return fields | rng.choice([{}, {}, {}, *extra_fields])

    def make_valid_response(rows: list[dict]) -> tuple:
        sample = rng.sample(rows, min(len(rows), rng.choice([0, 3, 12, 12])))
        body = json.dumps(
            [make_api_record(row) for row in sample],
            default=datetime.isoformat,
            indent=rng.choice([None, 1]),
        )
        return rng.choice([(200, body)] * 6 + [(304, body), (404, "gone")])

    def make_failed_response() -> tuple:
        return rng.choice(
            [
                (None, None),
                (429, "[]"),
                (500, "oops"),
                (200, rng.choice(MALFORMED_BODIES)),
            ]
        )

    requests = [
        (e, f"year={year}", tables[f"raw_{e}"])
        for e in ("meetings", "sessions")
        for year in range(2022, 2026)
    ]
    for endpoint, name in {
        "drivers": "drivers",
        "laps": "laps",
        "pit": "pit_stops",
        "weather": "weather",
    }.items():
        for session_key in range(1, 11):
            rows = [
                row
                for row in tables[f"raw_{name}"]
                if row["session_key"] in (session_key, None)
            ]
            requests.append((endpoint, f"session_key={session_key}", rows))

    responses = []
    for base_url in ("https://a.example", "https://b.example"):
        for endpoint, params, rows in requests:
            attempts = [
                rng.choice([make_failed_response(), make_valid_response(rows)])
                for _ in range(rng.randint(0, 2))
            ] + [make_valid_response(rows)]
            hours = sorted(rng.choices([-1, 0, 6, 12, 18], k=len(attempts)))
            for hour, (status, body) in zip(hours, attempts):
                fetched_at = datetime(2026, 1, 5, tzinfo=timezone.utc) + timedelta(
                    hours=hour
                )
                request = {
                    "response_id": len(responses),
                    "base_url": base_url,
                    "endpoint": endpoint,
                    "params": params,
                }
                responses.append(
                    {
                        **request,
                        "fetched_at": fetched_at,
                        "status": status,
                        "body": body,
                    }
                )
    return responses
