"""Key columns, session names and the declared schemas of the landed and raw tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()
NANOSECONDS = LongType()

EVENT_KEY = ["seasonyear", "eventname"]
SESSION_KEY = [*EVENT_KEY, "session"]
ENTRANT_KEY = [*EVENT_KEY, "driver"]
LAP_KEY = [*SESSION_KEY, "driver", "lapnumber"]

# Session names as they appear in the timing feed. Practices are keyed by their feature column prefix.
PRACTICES = {"p1": "Practice 1", "p2": "Practice 2", "p3": "Practice 3"}
FIRST_PRACTICE = PRACTICES["p1"]
QUALIFYING = "Qualifying"
RACE = "Race"
CLASSIFIED_SESSIONS = [QUALIFYING, RACE]

CALENDAR_SLOTS = range(1, 6)
SECTOR_TIMES = ["sector1time", "sector2time", "sector3time"]
LAP_DURATIONS = ["laptime", "pitouttime", "pitintime", *SECTOR_TIMES]
SPEEDS = ["speedi1", "speedi2", "speedfl", "speedst"]


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``columns`` as nullable fields."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def merge_schemas(declared: StructType, *inferred: StructType) -> StructType:
    """Append the extra columns of the ``inferred`` schemas to ``declared``, widening their types on conflict."""
    extra_columns: dict[str, DataType] = {}
    for field in (
        field
        for schema in inferred
        for field in schema.toNullable()
        if field.name not in declared.names
    ):
        extra_columns[field.name] = _widen_type(
            extra_columns.get(field.name, field.dataType), field.dataType
        )
    return build_schema(declared, **extra_columns)


def _widen_type(left: DataType, right: DataType) -> DataType:
    if left == right:
        return STRING if left == NullType() else left
    widening_rules = (
        (IntegralType, BIGINT),
        (NumericType, DOUBLE),
        (TimestampType | TimestampNTZType, TIMESTAMP),
    )
    return next(
        (
            wide_type
            for family, wide_type in widening_rules
            if isinstance(left, family) and isinstance(right, family)
        ),
        STRING,
    )


EVENT = build_schema(seasonyear=INT, eventname=STRING)
SESSION = build_schema(EVENT, session=STRING)
ENTRANT = build_schema(EVENT, driver=STRING)
EVENT_DETAILS = build_schema(
    roundnumber=INT,
    country=STRING,
    location=STRING,
    officialeventname=STRING,
    eventdate=TIMESTAMP_NTZ,
    eventformat=STRING,
)

EVENT_CALENDAR = build_schema(
    EVENT,
    EVENT_DETAILS,
    **{
        f"session{slot}{suffix}": dtype
        for slot in CALENDAR_SLOTS
        for suffix, dtype in (
            ("", STRING),
            ("date", TIMESTAMP_NTZ),
            ("dateutc", TIMESTAMP_NTZ),
        )
    },
)
LAPS = build_schema(
    SESSION,
    driver=STRING,
    lapnumber=DOUBLE,
    **dict.fromkeys(LAP_DURATIONS, NANOSECONDS),
    **dict.fromkeys(SPEEDS, DOUBLE),
    compound=STRING,
    remark=STRING,
    lapstartdate=TIMESTAMP,
    landed_at=TIMESTAMP,
)
SESSION_RESULTS = build_schema(
    SESSION,
    abbreviation=STRING,
    result_order=BIGINT,
    teamid=STRING,
    q1=NANOSECONDS,
    q2=NANOSECONDS,
    q3=NANOSECONDS,
    time=NANOSECONDS,
    status=STRING,
    points=DOUBLE,
    landed_at=TIMESTAMP,
)
SESSION_INFO = build_schema(SESSION, payload=STRING, landed_at=TIMESTAMP)
LAP_EXPORTS = build_schema(SESSION, export_id=BIGINT, body=STRING, landed_at=TIMESTAMP)
LAKE_FILES = build_schema(path=STRING, size_bytes=BIGINT, modified_at=TIMESTAMP)
PREDICTION_REQUESTS = build_schema(
    request_id=BIGINT,
    gp_name=STRING,
    gp_season=INT,
    target_column=STRING,
    requested_at=TIMESTAMP,
)

LANDED_TABLES = {
    "event_calendar": EVENT_CALENDAR,
    "laps": LAPS,
    "session_results": SESSION_RESULTS,
    "session_info": SESSION_INFO,
    "lap_exports": LAP_EXPORTS,
    "lake_files": LAKE_FILES,
    "prediction_requests": PREDICTION_REQUESTS,
}

SCHEDULE = build_schema(
    build_schema(EVENT, slot=INT),
    EVENT_DETAILS,
    session=STRING,
    sessiondate=TIMESTAMP_NTZ,
    sessiondateutc=TIMESTAMP,
    schedule_order=BIGINT,
)
# ``export_id`` is set on laps from a re-fetched export that replaced the landed laps.
STORED_LAPS = build_schema(LAPS, export_id=BIGINT)
SESSION_RECORDS = build_schema(SESSION, leaves=MapType(STRING, STRING))
