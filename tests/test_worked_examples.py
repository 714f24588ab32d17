"""Tests on a small synthetic championship, with expected values computed by hand rather than by the queries' SQL.

Drivers P and Q are on team red, and R has no team. Rounds A and B are complete, C is in progress, and X is
missing from the calendar.
"""

import math
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from lapcast.models.metrics import accuracy_by_day
from lapcast.schemas import LANDED_TABLES, SECTOR_TIMES
from tests.support import NAN, SECOND, make_arrow_table, assert_rows_equal, table

RACE_DATES = {
    "A": datetime(2023, 3, 5),
    "B": datetime(2023, 3, 12),
    "C": datetime(2023, 3, 19),
}
START_TIME = datetime(2023, 3, 5, 14, tzinfo=timezone.utc)


def of(event: str, session: str) -> dict:
    return {
        "seasonyear": 2022 if event == "X" else 2023,
        "eventname": event,
        "session": session,
    }


def make_record(table_name: str, *values) -> dict:
    return dict(zip(LANDED_TABLES[table_name].names, values, strict=True))


def make_lap(
    event: str,
    session: str,
    driver: str,
    lap_number: int = 1,
    lap_time=None,
    sectors=(),
    start=None,
) -> dict:
    durations = {
        name: value and value * SECOND
        for name, value in [("laptime", lap_time), *zip(SECTOR_TIMES, sectors)]
    }
    started_at = None if start is None else START_TIME + timedelta(seconds=start)
    return (
        of(event, session)
        | {"driver": driver, "lapnumber": lap_number, "lapstartdate": started_at}
        | durations
    )


def race(event: str, *finishers: tuple) -> list[dict]:
    return [
        of(event, "Race")
        | {
            "abbreviation": driver,
            "result_order": 7 * index,
            "teamid": None if driver == "R" else "red",
        }
        | {"points": points, "status": status}
        for index, (driver, points, status) in enumerate(finishers)
    ]


def make_qualifying_results(event: str, **times: int) -> list[dict]:
    rows = enumerate(times.items())
    return [
        of(event, "Qualifying")
        | {"abbreviation": d, "result_order": n, "q1": t * SECOND}
        for n, (d, t) in rows
    ]


def build_landed_tables() -> dict[str, list[dict]]:
    rounds = [
        {
            "seasonyear": 2023,
            "eventname": name,
            "roundnumber": number,
            "eventdate": day,
            "session1dateutc": day,
        }
        for number, (name, day) in enumerate(RACE_DATES.items(), 1)
    ]
    unused_slots = {f"session{slot}": "None" for slot in range(2, 6)}
    spelling_variants = [
        {"seasonyear": 2024, "eventname": name} for name in ("Sé  V.", "SÉ V")
    ]
    files = [
        ("raw/schedules.parquet", 1, 0),
        ("other/notes.txt", 1, 0),
        ("raw/2023/a/race/_SUCCESS", 0, 0),
        ("raw/23/a/race/x_laps.parquet", 0, 0),
        ("raw/2023/A/race/x_laps.parquet", 0, 0),
        ("raw/2023/a/race/empty_laps.parquet", 0, 9),
        ("raw/2023/a/race/z_laps.parquet", 1, 1),
        ("raw/2023/a/race/a_laps.parquet", 1, 2),
        ("raw/2023/a/race/b_laps.parquet", 1, 2),
        ("raw/2023/a/race/a_results.parquet", 1, 0),
    ]
    requests = [
        (1, "A", 2023, "points"),
        (2, "B", 2023, "finalposition"),
        (2, "B", 2023, "finalposition"),
    ]
    requests += [(3, "a", 2023, None), (4, "A", 0, "status"), (5, None, 2023, None)]
    return {
        "event_calendar": [
            event | {"session1": "Race"} | unused_slots
            for event in rounds + spelling_variants
        ],
        "laps": [
            make_lap("A", "Practice 1", "P", 1, 90, (30, 30, 30)),
            make_lap("A", "Practice 1", "P", 2, 95, (29, 0, 36)),
            make_lap("A", "Practice 1", "Q", 1, 90, (30, 29, 30)),
            make_lap("A", "Practice 1", "R", 1, 93, (30, None, 30)),
            *(
                make_lap("B", "Practice 1", driver, 1, time)
                for driver, time in zip("PQR", (90, 91, None), strict=True)
            ),
            *(
                make_lap(event, "Practice 1", driver)
                for event, driver in ("CP", "CQ", "XP", "XR")
            ),
            *(make_lap("A", "Race", driver, 1, 90, start=0) for driver in "PPQ"),
            make_lap("A", "Race", "R", 1, 91, start=0),
            make_lap("A", "Race", "P", 2, 95, start=90),
            make_lap("A", "Race", "R", 2, 90, start=91),
            make_lap("A", "Race", "Q", 2, 0, start=90),
            make_lap("A", "Race", "Q", 3, 90, start=180),
        ],
        "session_results": [
            *race(
                "A", ("P", 10, "Finished"), ("Q", 6, "Finished"), ("R", None, "Retired")
            )
            * 2,
            *race(
                "B", ("Q", 10, "Finished"), ("P", 6, "+1 Lap"), ("R", NAN, "Finished")
            ),
            *race("X", ("P", 1, "Finished"), ("R", 0, "Finished")),
            *make_qualifying_results("A", Q=90, P=91, R=92),
            *make_qualifying_results("B", P=90),
            *make_qualifying_results("C", P=90, Q=90),
        ],
        "lake_files": [
            make_record("lake_files", path, size, START_TIME + timedelta(days))
            for path, size, days in files
        ],
        "prediction_requests": [
            make_record("prediction_requests", *request, START_TIME)
            for request in requests
        ],
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    for table_name, rows in build_landed_tables().items():
        pq.write_table(
            make_arrow_table(LANDED_TABLES[table_name], rows),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def test_forecast_accuracy_skips_nulls_and_breaks_ties_by_driver(spark):
    day1, day2, day3 = RACE_DATES.values()
    rows = [
        (day1, "A", "P", 1.0, 2.0),
        (day1, "A", "Q", 3.0, 2.0),
        (day1, "A", "R", None, 0.0),
    ]
    rows += [
        (day1, "B", "P", 4.0, 6.0),
        (day1, "B", "Q", 4.0, 4.0),
        (day2, "C", "P", 5.0, 7.0),
    ]
    rows += [(day3, "D", "P", 1.0, None)]
    schema = "eventdate timestamp_ntz, eventname string, driver string, actual double, predicted double"
    accuracy_df = accuracy_by_day(
        table(spark, schema, rows).selectExpr("*", "2023 AS seasonyear")
    )
    assert_rows_equal(
        accuracy_df, [(day1, 4, 2, 1.0, 0.0, 1), (day2, 1, 1, 2.0, None, 1)]
    )
