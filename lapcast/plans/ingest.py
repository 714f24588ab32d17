"""Incremental ingestion of past sessions into the raw layer.

The job is stateless. Pending work is always derived from the stored data, so a run that was interrupted at any
point can be resumed by rerunning it.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapcast.functions.numbers import null_to_zero
from lapcast.operators.inventory import (
    is_complete,
    filter_latest_season,
    open_sessions,
    flag_session_completeness,
)
from lapcast.operators.schedule import (
    get_scheduled_sessions,
    unpivot_calendar,
    with_schedule_order,
)
from lapcast.operators.skew import semi_join, prepare_join_side
from lapcast.runtime import checkpoint, create_summary_table
from lapcast.schemas import CLASSIFIED_SESSIONS, LAKE_FILES, RACE, SESSION_KEY
from lapcast.sources.lake import Lake
from lapcast.sources.landing import Landing
from lapcast.sources.session_info import (
    filter_valid_records,
    parse_session_info,
    get_rejected_payloads,
)
from lapcast.sources.table import Table

# Data kinds in write order, with the sessions they apply to (None for all). Session info is written first because it
# doesn't count towards completeness: if a run failed after writing the other two, it would never be retried.
SESSIONS_BY_KIND = {
    "session_info": [RACE],
    "laps": None,
    "results": CLASSIFIED_SESSIONS,
}
ALL_KINDS = tuple(SESSIONS_BY_KIND)
TIMING_KINDS = ("laps", "results")


@dataclass(frozen=True)
class Ingest:
    """Loads landing data for ``seasons`` into the lake, for sessions that started before ``as_of``.

    ``listing`` lists session files stored externally; sessions that already have them aren't fetched again.
    """

    landing: Landing
    lake: Lake
    seasons: Sequence[int]
    as_of: datetime
    listing: DataFrame | None = None

    def run(self) -> DataFrame:
        """Refresh the schedule and ingest the open sessions of the latest season that has any.

        Returns one row per session and kind with its ``rows_stored`` and a ``status``: stored, empty or failed.
        """
        self.refresh_schedule()
        pending_df = filter_latest_season(self.open_sessions())
        self.store(pending_df)
        return self._report(pending_df)

    def catch_up(self, kinds: Collection[str] = ALL_KINDS) -> DataFrame:
        """Ingest the missing ``kinds`` for open sessions in all seasons. Returns the sessions that were open."""
        sessions_df = checkpoint(self.open_sessions())
        self.store(sessions_df, kinds, refetch=False)
        return sessions_df

    def backfill(self, kinds: Collection[str] = ALL_KINDS) -> DataFrame:
        """Ingest open sessions one season at a time, newest first. Returns stored and still-open counts per pass.

        Each season is attempted once, so sessions whose data never arrives can't block older seasons.
        """
        sessions_df = checkpoint(self.open_sessions())
        seasons = sorted(
            sessions_df.agg(F.collect_set("seasonyear")).first()[0], reverse=True
        )
        for season in seasons:
            self.store(sessions_df.filter(F.col("seasonyear") == season), kinds)

        pass_number = F.array_position(
            F.lit(seasons).cast("array<int>"), F.col("seasonyear")
        ).cast("int")
        return (
            self.with_stored_rows(sessions_df)
            .groupBy(pass_number.alias("pass_number"), "seasonyear")
            .agg(
                F.count("*").alias("open_sessions"),
                F.sum("lap_rows").alias("lap_rows"),
                F.sum("result_rows").alias("result_rows"),
                F.expr(
                    "count_if(needs_laps AND lap_rows = 0 OR needs_results AND result_rows = 0) AS still_open"
                ),
            )
        )

    def refresh_schedule(self) -> DataFrame:
        """Overwrite the stored schedule from the event calendar in the landing zone, and return it."""
        schedule_df = unpivot_calendar(
            self.landing.read_whole("event_calendar"), self.seasons
        )
        self.lake.schedule.replace(with_schedule_order(schedule_df))
        return self.lake.schedule.read()

    def open_sessions(self) -> DataFrame:
        """Return scheduled sessions that are due and still incomplete after checking both the listing and the lake."""
        sessions_df = get_scheduled_sessions(self.lake.schedule.read(required=True))
        listing_df = (
            create_summary_table(self.lake.spark, [], LAKE_FILES)
            if self.listing is None
            else self.listing
        )
        exists_flags = {
            "lap_file_exist": F.expr("lap_file_exist OR lap_rows > 0"),
            "session_results_exist": F.expr("session_results_exist OR result_rows > 0"),
        }
        completeness_df = self.with_stored_rows(
            flag_session_completeness(sessions_df, listing_df)
        )
        return open_sessions(completeness_df.withColumns(exists_flags), self.as_of)

    def with_stored_rows(self, sessions_df: DataFrame) -> DataFrame:
        """Add each session's ``lap_rows`` and ``result_rows`` counts from the lake, and a ``complete`` flag."""
        for count_col, table in (
            ("lap_rows", self.lake.laps),
            ("result_rows", self.lake.results),
        ):
            sessions_df = self._with_row_count(sessions_df, table).withColumnRenamed(
                "rows_stored", count_col
            )
        return sessions_df.withColumn(
            "complete", is_complete(F.col("lap_rows") > 0, F.col("result_rows") > 0)
        )

    def store(
        self,
        sessions_df: DataFrame,
        kinds: Collection[str] = ALL_KINDS,
        refetch: bool = True,
    ) -> None:
        """Write the given ``kinds`` of landing data for ``sessions_df`` to the lake.

        New sessions are appended. Existing ones are upserted only if ``refetch`` is set and the row count has changed.
        """
        for kind in sorted(kinds, key=ALL_KINDS.index):
            table = self._table(kind)
            requested_df = checkpoint(
                self._with_row_count(
                    _filter_sessions_for_kind(kind, sessions_df), table
                )
            )
            existing_df = requested_df.filter("rows_stored > 0")
            new_df = requested_df.filter("rows_stored = 0")
            if refetch and table.exists() and not existing_df.isEmpty():
                landing_counts_df = (
                    self._landed(kind, existing_df)
                    .groupBy(*SESSION_KEY)
                    .agg(F.count("*").alias("rows_landed"))
                )
                stale_df = checkpoint(
                    landing_counts_df.join(existing_df, SESSION_KEY).filter(
                        "rows_landed != rows_stored"
                    )
                )
                if not stale_df.isEmpty():
                    table.upsert(self._landed(kind, stale_df))
            if not new_df.isEmpty():
                table.append(self._landed(kind, new_df))

    def _with_row_count(self, sessions_df: DataFrame, table: Table) -> DataFrame:
        counts_df = sessions_df.join(
            table.row_counts(self.seasons), SESSION_KEY, "left"
        )
        return counts_df.withColumn("rows_stored", null_to_zero("rows_stored"))

    def _table(self, kind: str) -> Table:
        return {
            "session_info": self.lake.session_info,
            "laps": self.lake.laps,
            "results": self.lake.results,
        }[kind]

    def _landed(self, kind: str, sessions_df: DataFrame) -> DataFrame:
        if kind == "session_info":
            return filter_valid_records(
                self._session_records(prepare_join_side(sessions_df))
            )
        landing_df = self.landing.read_whole(
            {"laps": "laps", "results": "session_results"}[kind]
        )
        return semi_join(
            landing_df.filter(F.col("seasonyear").isin(list(self.seasons))),
            sessions_df,
            SESSION_KEY,
        )

    def _session_records(self, sessions_df: DataFrame) -> DataFrame:
        return parse_session_info(
            self.landing.read("session_info").join(
                sessions_df, SESSION_KEY, "left_semi"
            )
        )

    def _report(self, sessions_df: DataFrame) -> DataFrame:
        counts_by_kind = {
            kind: self._with_row_count(
                _filter_sessions_for_kind(kind, sessions_df), self._table(kind)
            )
            for kind in ALL_KINDS
        }
        unstored_df = self._session_records(
            counts_by_kind["session_info"].filter("rows_stored = 0")
        )
        counts_by_kind["session_info"] = counts_by_kind["session_info"].join(
            get_rejected_payloads(unstored_df), SESSION_KEY, "left"
        )

        kind_dfs = [
            df.withColumn("kind", F.lit(kind)) for kind, df in counts_by_kind.items()
        ]
        report_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            kind_dfs,
        )
        status_expr = "CASE WHEN rows_stored > 0 THEN 'stored' WHEN problem IS NOT NULL THEN 'failed' ELSE 'empty' END"
        return report_df.selectExpr(
            *SESSION_KEY, "kind", "rows_stored", f"{status_expr} AS status"
        )


def _filter_sessions_for_kind(kind: str, sessions_df: DataFrame) -> DataFrame:
    session_names = SESSIONS_BY_KIND[kind]
    return (
        sessions_df
        if session_names is None
        else sessions_df.filter(F.col("session").isin(session_names))
    ).select(*SESSION_KEY)
