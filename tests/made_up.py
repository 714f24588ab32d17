"""Synthetic test data. All names, times, records and malformed payloads are fictitious."""

import json
import random
import re
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lapcast.operators.features import FEATURES_SCHEMA, NUMERIC_INPUTS
from lapcast.schemas import LANDED_TABLES, SECTOR_TIMES, SPEEDS
from tests.support import NAN, SECOND, make_arrow_table, make_df

WEEKEND = ["Practice 1", "Practice 2", "Practice 3", "Qualifying", "Race"]
SPRINT_WEEKEND = ["Practice 1", "Sprint Qualifying", "Sprint", "Qualifying", "Race"]
DRIVERS = [
    "AAA",
    "BBB",
    "bbb",
    "CCC",
    "DDD",
    "ÉEE",
    "\N{FULLWIDTH LATIN CAPITAL LETTER F}",
    "\N{RACING CAR}",
]
TEAMS = ["red", "red", "red", "Red", "blue", "blue", "o'green", None]

# Each event is (name, round number, race start as (month, day, hour), overrides).
EVENTS = [
    ("Pre-Season Test", 0, (2, 10, 12), {"eventformat": "testing"}),
    ("Winter Testing", 0, (2, 20, 12), {"eventformat": "testing"}),
    ("São Vale Grand Prix", 1, (3, 12, 2), {}),
    ("São  Vale Grand Prix", 2, (3, 26, 14), {"eventformat": None}),
    ("SÃO VALE GRAND PRIX", 3, (4, 9, 14), {"sessions": SPRINT_WEEKEND}),
    ("70th Jubilee\N{NO-BREAK SPACE}Trophy", 3, (4, 9, 14), {"race_laps": 125}),
    ("!!!", 4, (5, 1, 14), {}),
    ("It's 100% `Odd`/Prix.", 5, (6, 18, 14), {"session2": "Race", "session3": None}),
    ("Roundless Grand Prix", None, (7, 2, 14), {}),
    (
        "Dateless Grand Prix",
        6,
        (7, 16, 14),
        {"eventdate": None, "session1dateutc": None},
    ),
    ("Unlisted Grand Prix", 7, (8, 6, 14), {"listed": False}),
    ("Raceless Grand Prix", 7, (9, 3, 14), {"session5": "None"}),
    ("Autumn Grand Prix", 8, (10, 20, 14), {}),
    ("Autumn Trophy", 8, (10, 20, 0), {}),
]
CUT_OFF = datetime(2024, 10, 20, tzinfo=timezone.utc)

PAYLOADS = [
    json.dumps(
        {
            "Meeting": {"Name": "São Vale", "Circuit": {"Length (m)": 4309}},
            "Wet": False,
            "Note": None,
        }
    ),
    json.dumps(
        {
            "Tyre Sets": ["SOFT", {"a": [1, 2]}],
            "Air  Temp (°C)": 21.5,
            "Empty": {},
            "a.b": "{}",
        },
        indent=2,
    ),
    '{"A": {"B": 1}, "A.B": 2}',
    '{"Meeting": {"Name": "cut of',
    "[1, 2]",
    "{}",
    "",
    None,
]
EXPORT_BODIES = [
    "Driver,LapNumber,LapTime,SpeedST\nAAA,1,90000000000,301.5\nAAA,1,90000000000,301.5\nBBB,2.0,n/a,\nAAA,3",
    "Speed ST,Lap-Number,DRIVER,Tyre.Life\r\n300,1,AAA,4\r\n\r\n300,x,AAA,4\r\n300,2,,4\r\n",
    "Driver,LapNumber,LapTime\nCCC,7,1234567890123456789\nCCC,8, 5\nCCC,9,5\r",
    "Driver,LapNumber,Lap.Number\nAAA,1,1",
    "LapNumber,LapTime\n1,5",
    "Driver,LapNumber",
    "\nDriver,LapNumber\nAAA,1",
    "<html>\n<body>Too many requests</body>",
    "",
    None,
]


class _ChampionshipBuilder:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.tables = {name: [] for name in LANDED_TABLES}

    def usually(self, value, *alternatives):
        return (
            self.random.choice(alternatives) if self.random.random() < 0.12 else value
        )

    def add(self, table_name: str, row: dict) -> None:
        self.tables[table_name] += [row] * self.usually(1, 2, 3)

    def add_event(
        self,
        season: int,
        name: str,
        round_number: int | None,
        start: tuple,
        overrides: dict,
    ) -> None:
        race_start = datetime(season, *start, 30 * bool(start[-1]))
        event_key = {"seasonyear": season, "eventname": name}
        race_day = datetime(season, *start[:2])
        calendar_row = {
            **event_key,
            "roundnumber": round_number,
            "eventformat": "conventional",
            "eventdate": race_day,
        }
        pace = self.random.uniform(70, 110)
        for slot, session in enumerate(overrides.get("sessions", WEEKEND), 1):
            session_start = race_start - timedelta(hours=12 * (5 - slot))
            calendar_row |= {
                f"session{slot}": session,
                f"session{slot}date": session_start,
                f"session{slot}dateutc": session_start,
            }
            session_start = session_start.replace(tzinfo=timezone.utc)
            if session_start < CUT_OFF:
                session_key = {**event_key, "session": session}
                self.add_laps(
                    session_key,
                    session_start,
                    pace,
                    overrides.get("race_laps", 8) if session == "Race" else 3,
                )
                self.add_results(session_key, session_start, pace)
                self.add_texts(session_key, session_start)
        if overrides.get("listed", True):
            self.add("event_calendar", calendar_row | overrides)
        for target in self.random.sample(
            ["points", "finished", "race_laptime_s_mean", "status", None], 3
        ):
            requested_event = {
                "gp_name": self.usually(name, None, "", name + " "),
                "gp_season": self.usually(season, None, 0),
            }
            request = {
                "request_id": len(self.tables["prediction_requests"]),
                "requested_at": race_start,
            }
            self.add(
                "prediction_requests",
                {**request, **requested_event, "target_column": target},
            )

    def add_laps(
        self, session_key: dict, session_start: datetime, pace: float, num_laps: int
    ) -> None:
        for driver in self.usually(self.random.sample([*DRIVERS, None], 8), []):
            for lap_number in (
                lap_number
                for lap_number in range(1, num_laps + 1)
                if self.usually(True, False)
            ):
                sector_time = int((pace + self.random.randint(0, 6) / 2) * SECOND) // 3
                lap_start = session_start + timedelta(seconds=100 * lap_number)
                lap = {
                    "driver": driver,
                    "lapnumber": lap_number,
                    "laptime": self.usually(3 * sector_time, None, 0, -SECOND),
                    "pitouttime": self.usually(None, (100 * lap_number + 20) * SECOND),
                    "pitintime": self.random.choice(
                        [None, None, (100 * lap_number + 95) * SECOND]
                    ),
                    "lapstartdate": self.usually(lap_start, None),
                    "landed_at": self.usually(
                        session_start + timedelta(hours=5),
                        *(lap_start + timedelta(d) for d in (1, 200)),
                    ),
                    **{
                        sector: self.usually(sector_time, None, 0, sector_time + 10**6)
                        for sector in SECTOR_TIMES
                    },
                    **{
                        speed: self.usually(self.random.randint(250, 330), None, NAN, 0)
                        for speed in SPEEDS
                    },
                }
                self.add("laps", session_key | lap)

    def add_results(
        self, session_key: dict, session_start: datetime, pace: float
    ) -> None:
        for driver, team in self.usually(
            self.random.sample(list(zip(DRIVERS, TEAMS, strict=True)), 7), []
        ):
            result = {
                "abbreviation": driver,
                "result_order": self.random.randint(-3, 12),
                "teamid": self.usually(team, None, "blue"),
                "time": self.usually(self.random.randint(1, 900) * SECOND, None),
                "status": self.usually(
                    "Finished", "finished", "Finished ", "+1 Lap", None
                ),
                "points": self.usually(
                    self.random.choice([0, 0, 0.5, 10, 25]), None, NAN
                ),
                "landed_at": session_start
                + timedelta(hours=self.usually(2, 158, 159, 5000)),
                **{
                    q: self.usually(int((pace + self.random.random()) * SECOND), None)
                    for q in ("q1", "q2", "q3")
                },
            }
            self.add("session_results", session_key | result)

    def add_texts(self, session_key: dict, session_start: datetime) -> None:
        self.add(
            "session_info",
            {
                **session_key,
                "payload": self.random.choice(PAYLOADS),
                "landed_at": session_start,
            },
        )
        for body in self.random.sample(EXPORT_BODIES, self.random.choice([0, 0, 4])):
            export_id = self.random.randrange(10**12)
            landed_at = session_start + timedelta(self.random.randint(1, 2))
            self.tables["lap_exports"].append(
                {
                    **session_key,
                    "export_id": export_id,
                    "body": body,
                    "landed_at": landed_at,
                }
            )

        season, event, session = (
            re.sub(r"\W", "", re.sub(r"\s+", "_", str(part))).lower()
            for part in session_key.values()
        )
        folder = f"raw/{season}/{event}/{session}/"
        uppercase_event_folder = f"raw/{season}/{event.upper()}/{session}/"
        malformed_folders = (
            folder + "retry/",
            folder.upper(),
            uppercase_event_folder,
            "raw/23/x/y/",
            "raw/",
        )
        for suffix in [
            "_laps.parquet",
            "_laps.parquet",
            "_results.parquet",
            "_session_info.parquet",
            ".tmp",
        ]:
            if self.random.random() < 0.5:
                path = f"{self.usually(folder, *malformed_folders)}{len(self.tables['lake_files'])}{suffix}"
                size = self.usually(900, 0)
                modified_at = session_start + timedelta(self.usually(1, -1, 9))
                self.tables["lake_files"].append(
                    {"path": path, "size_bytes": size, "modified_at": modified_at}
                )


def write_messy_championship(folder: Path, seed: int = 7) -> None:
    """Write the landing tables for a small championship with frequent data quality issues of every kind."""
    builder = _ChampionshipBuilder(seed)
    builder.add_event(2021, *EVENTS[2])
    for season in (2022, 2023, 2024):
        for event in EVENTS:
            builder.add_event(season, *event)
    builder.tables["lake_files"].append(
        {"path": "raw/schedules.parquet", "size_bytes": 1, "modified_at": CUT_OFF}
    )
    for name, rows in builder.tables.items():
        builder.random.shuffle(rows)
        pq.write_table(
            make_arrow_table(LANDED_TABLES[name], rows), folder / f"{name}.parquet"
        )


def make_synthetic_features(spark: SparkSession) -> DataFrame:
    """Build a feature table of 41 races, two per race day. The last race has not been run, so it has no labels.

    Race pace depends on qualifying time, top speed in the first practice and membership of one slow team.
    ``q1_s`` duplicates ``qtime_s``, ``q3_s`` is constant and ``p3_speedst_max`` is nearly always null.
    Drivers who start near the front of the grid are more likely to finish.
    """
    rng = np.random.default_rng(3)
    rows = []
    for race in range(41):
        base_lap_time = rng.uniform(70, 110)
        for car, grid_position in enumerate(rng.permutation(16) + 1):
            row = dict(
                zip(
                    NUMERIC_INPUTS,
                    rng.normal(100, 10, len(NUMERIC_INPUTS)).round(1),
                    strict=True,
                )
            )
            qualifying_time = base_lap_time + rng.uniform(0, 2)
            pace = (
                1.05 * qualifying_time
                - 0.4 * row["p1_speedst_max"]
                + 12 * (car < 2)
                + rng.normal(50, 0.5)
            )
            row |= {
                "seasonyear": 2023 + (race >= 34),
                "eventname": f"Track {race % 34:02d} Grand Prix",
                "eventdate": datetime(2023, 9, 4) + timedelta(weeks=race // 2),
                "driver": f"D{car:02d}",
                "teamid": f"T{car // 2}" if car < 15 else None,
                "qtime_s": qualifying_time,
                "q1_s": qualifying_time,
                "q3_s": 0.1,
                "p2_num_laps": None if car % 3 else row["p2_num_laps"],
                "p3_speedst_max": pace if race == 3 else None,
                "startingposition": int(grid_position),
            }
            if race < 40:
                row["race_laptime_s_mean"] = None if (race + car) % 37 == 0 else pace
                row["finished"] = bool(rng.random() > grid_position / 20)
                row["points"] = 1.0
            rows.append(row)
    return make_df(spark, FEATURES_SCHEMA, rows)
