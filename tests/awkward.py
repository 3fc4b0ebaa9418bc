"""A small synthetic test dataset with a high rate of edge cases.

It has nulls in every nullable column, duplicate rows and ids, unmatched join keys, a calendar with a
missing month, a month and a platform with no plays, hot keys, and low cardinality to cause frequent ties.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from decimal import Decimal

from playmetrics.schemas import PLAY_FIELDS, SOURCES, TRACK_ATTRIBUTES_SCHEMA
from tests.support import HEADER, calendar_days, day, make_file_lines

GENRES = [
    "Dance",
    "Dance",
    "Jazz",
    "Jazz",
    "Soul",
    "dance",
    "Forró",
    "Forró",
    "Ａ",
    "\U0001f3b5",
    "",
    None,
]
TITLES = [
    "Plain",
    'With, "quotes"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "\U0001f3b5",
    "",
    None,
]
COUNTRIES = ["US", "US", "BR", "DE", "NA", " DE", "", None]
EDGE_CASE_SOURCES = ["algorithmic", "Radio ", 'Mix, "daily"', ""]

# Synthetic, deliberately malformed CSV lines.
MALFORMED_LINES = [
    "",
    ",,,,,,,,,",
    HEADER,
    "1;2;3;2025-06-02;4;Radio;5;True;False;False",
    "1,2,3,2025-06-02,4,Radio,5,True,False",
    "1,2,3,2025-06-02,4,Radio,5,True,False,False,",
    '1,2,3,2025-06-02,4,"Radio,5,True,False,False',
    '1,2,3,2025-06-02,4,Ra"dio,5,True,False,False',
    '1,2,3,2025-06-02,4,"Radio"x,5,True,False,False',
    '"1","2","3","2025-06-02","","""",5,TRUE,false,""',
    '"",2,3,2025-06-02,4,Radio,5,True,False,False',
    "9223372036854775808,2,3,2025-06-02,4,Radio,5,True,False,False",
    "-9223372036854775808,007,-0,2025-06-02,4,Radio,-5,True,False,False",
    "+1,2,3,2025-06-02,4,Radio,5,True,False,False",
    " 1,2,3,2025-06-02,4,Radio,5,True,False,False",
    "١,2,3,2025-06-02,4,Radio,5,True,False,False",
    "1,2,3,2025-02-29,4,Radio,5,True,False,False",
    "1,2,3,2025-6-2,4,Radio,5,True,False,False",
    "1,2,3,0000-01-01,4,Radio,5,True,False,False",
    "1,2,3,2025-06-02,4.0,Radio,5.0,True,False,False",
    "1,2,3,2025-06-02,4.00,Radio,5,t,1,yes",
]


def _csv_line(values) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def tables(seed: int = 1, n_plays: int = 4000) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    calendar = calendar_days("2024-12-20", "2025-03-03") + calendar_days(
        "2025-05-01", "2025-12-31"
    )
    base_dates = [
        "2024-12-31",
        "2025-01-29",
        "2025-03-02",
        "2025-06-01",
        "2025-06-29",
        "2025-08-30",
        "2025-10-30",
    ]
    dates = [
        day(base_date) + dt.timedelta(offset)
        for base_date in [*base_dates, "2025-11-30"]
        for offset in (0, 1, 2, 7)
    ]
    dates += [day("1969-12-31"), day("1970-01-01"), day("2030-02-09")]

    def make_track_attributes() -> dict:
        return {
            "track_title": rng.choice(TITLES),
            "artist_id": rng.choice([None, *range(14)]),
            "main_genre": rng.choice(GENRES),
            "total_duration_sec": rng.choice([200, 200, 200, 160, 80, 3, 0, -50, None]),
            "is_frontline": rng.choice([True, False, None]),
        }

    def make_play() -> dict:
        source = rng.choice([*SOURCES * 5, *EDGE_CASE_SOURCES])
        date = rng.choice(dates)
        values = {
            "user_id": 2**33 if rng.random() < 1 / 3 else int(60 * rng.random() ** 3),
            "track_id": (
                7
                if rng.random() < 1 / 3
                else rng.choice([int(70 * rng.random() ** 2), 40 + date.month])
            ),
            "platform_id": rng.choice([1, 1, 1, 2, 3, 9]),
            "listen_date": date,
            "listen_hour": rng.choice([0, 0, 1, 6, 12, 17, 18, 22, 23, 23, 24, -1]),
            "stream_source": source,
            "listen_duration_sec": rng.choice(
                [0, 1, 40, 45, 100, 101, 199, 250, 86400, -3]
            ),
            "is_skipped": rng.random() < (0.5 if source == "Algorithmic" else 0.2),
            "is_liked": rng.random() < 0.1,
            "is_subscriber": rng.random() < date.month / 20,
            "revenue": Decimal(rng.choice(["0", "0.000001", "0.0044", "-0.003"])),
        }
        arrival_date = day(
            rng.choice(
                ["2025-03-01", "2025-11-30", "2025-12-01", "2025-12-31", "2026-02-03"]
            )
        )
        with_nulls = {
            name: None if rng.random() < 0.04 else value
            for name, value in values.items()
        }
        return with_nulls | {"arrival_date": arrival_date}

    def make_track_update(update_id: int) -> dict:
        is_deleted = rng.random() < 0.25
        update = {
            "update_id": update_id,
            "track_id": rng.randrange(0, 75, 7),
            "effective_date": rng.choice(dates),
        }
        return (
            update
            | {"is_deleted": is_deleted}
            | (
                dict.fromkeys(TRACK_ATTRIBUTES_SCHEMA.names)
                if is_deleted
                else make_track_attributes()
            )
        )

    plays = [make_play() for _ in range(n_plays)]
    plays += rng.choices(plays, k=n_plays // 10)
    tracks = [
        {"track_id": track_id} | make_track_attributes()
        for track_id in [*range(60), 7, 3, 3, 50]
    ]
    updates = [make_track_update(update_id) for update_id in range(70)]

    def sample_csv_lines(columns=PLAY_FIELDS) -> list[str]:
        june_plays = [
            play
            for play in plays
            if play["listen_date"] and play["listen_date"].month == 6
        ]
        return [
            ",".join(columns),
            *(
                _csv_line(play[name] for name in columns)
                for play in rng.choices(june_plays, k=60)
            ),
        ]

    files = {
        "plain.csv": sample_csv_lines(),
        "clean.csv": [line for line in sample_csv_lines() if all(line.split(",")[:4])],
        "damaged.csv": sample_csv_lines() + MALFORMED_LINES,
        "reordered.csv": sample_csv_lines(PLAY_FIELDS[::-1]),
        "extra.csv": sample_csv_lines([*PLAY_FIELDS, "revenue"]),
        "short.csv": sample_csv_lines(PLAY_FIELDS[:-2]),
        "twice.csv": [
            'user_id,"user_id",listen_duration_sec,"a,b",',
            "1,x,3.0,true,",
            "2,y,4,FALSE,2025-01-01",
        ],
        "header_only.csv": [HEADER],
        "open_header.csv": ['"' + HEADER, *sample_csv_lines()[1:5]],
    }
    return {
        "plays": plays,
        "tracks": tracks + tracks[10:13],
        "track_updates": updates + updates[:5],
        "listeners": [
            {
                "user_id": user_id,
                "country": rng.choice(COUNTRIES),
                "signup_date": rng.choice([None, *dates]),
            }
            for user_id in [2**33, *range(2, 75)]
        ],
        "platforms": [
            {"platform_id": n + 1, "service_name": name}
            for n, name in enumerate(["A", "A", None, "D"])
        ],
        "calendar_days": calendar,
        "play_lines": make_file_lines(files)
        + make_file_lines({"headless.csv": sample_csv_lines()})[1:],
    }
