"""Table definitions and allowed column values for the listening star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

INTEGER = LongType()
NUMBER = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
MONEY_TOTAL = DecimalType(28, 6)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


PLAY_SCHEMA = build_schema(
    user_id=INTEGER,
    track_id=INTEGER,
    platform_id=INTEGER,
    listen_date=DATE,
    listen_hour=INTEGER,
    stream_source=TEXT,
    listen_duration_sec=INTEGER,
    is_skipped=FLAG,
    is_liked=FLAG,
    is_subscriber=FLAG,
)
TRACK_ATTRIBUTES_SCHEMA = build_schema(
    track_title=TEXT,
    artist_id=INTEGER,
    main_genre=TEXT,
    total_duration_sec=INTEGER,
    is_frontline=FLAG,
)
TRACK_SCHEMA = build_schema(build_schema(track_id=INTEGER), TRACK_ATTRIBUTES_SCHEMA)
PLATFORM_SCHEMA = build_schema(platform_id=INTEGER, service_name=TEXT)
CALENDAR_DAY_SCHEMA = build_schema(
    time_key=DATE, year=INTEGER, month=INTEGER, day_of_week=TEXT, is_weekend=FLAG
)

PLAY_FIELDS = tuple(PLAY_SCHEMA.names)
PLAY_KEYS = PLAY_FIELDS[:4]

# Schemas of the input tables in a Parquet data directory.
INPUT_SCHEMAS = {
    "plays": build_schema(PLAY_SCHEMA, revenue=DecimalType(18, 6), arrival_date=DATE),
    "play_lines": build_schema(file_name=TEXT, line_no=INTEGER, line_text=TEXT),
    "tracks": TRACK_SCHEMA,
    "track_updates": build_schema(
        build_schema(
            update_id=INTEGER, track_id=INTEGER, effective_date=DATE, is_deleted=FLAG
        ),
        TRACK_ATTRIBUTES_SCHEMA,
    ),
    "listeners": build_schema(user_id=INTEGER, country=TEXT, signup_date=DATE),
    "platforms": PLATFORM_SCHEMA,
    "calendar_days": CALENDAR_DAY_SCHEMA,
}

# Allowed stream_source values, exactly as they appear in the data.
ALGORITHMIC, EDITORIAL, RADIO, SEARCH = SOURCES = (
    "Algorithmic",
    "Editorial",
    "Radio",
    "Search",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


@dataclass(frozen=True)
class StarTable:
    """A star schema table definition, including its warehouse, Parquet input and CSV file names."""

    name: str
    input_name: str
    csv_name: str
    schema: StructType
    required: tuple[str, ...]


DIM_TRACK = StarTable("dim_track", "tracks", "D_Tracks", TRACK_SCHEMA, ("track_id",))
DIM_PLATFORM = StarTable(
    "dim_platform", "platforms", "D_Platform", PLATFORM_SCHEMA, ("platform_id",)
)
DIM_TIME = StarTable(
    "dim_time", "calendar_days", "D_Time", CALENDAR_DAY_SCHEMA, ("time_key",)
)
FACT = StarTable("fct_streams", "plays", "F_Streams", PLAY_SCHEMA, PLAY_KEYS)

# Listed in load order, so that facts are never visible before the dimensions they reference.
STAR_TABLES = (DIM_TRACK, DIM_PLATFORM, DIM_TIME, FACT)
