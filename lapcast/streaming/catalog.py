"""Registry of named streaming jobs, configured with a landing zone and a data lake."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from lapcast.operators.schedule import started_events
from lapcast.sources.lake import Lake
from lapcast.sources.landing import Landing
from lapcast.streaming import ingest, pace, results
from lapcast.streaming.job import StreamJob
from lapcast.streaming.tables import LiveTables


@dataclass(frozen=True)
class Streams:
    """Builds streaming jobs that read from the landing tables. Jobs that need a schedule read it from the lake.

    Without ``as_of`` there is no cutoff, so a long-running stream also includes events that start while it runs.
    """

    landing: Landing
    lake: Lake
    as_of: datetime | None = None

    @property
    def live(self) -> LiveTables:
        return LiveTables(self.lake.spark, self.lake.root)

    def progress_folder(self, name: str) -> str:
        return f"{self.lake.root}/progress/{name}"

    def laps(self) -> StreamJob:
        return ingest.ingest_laps(
            self.landing.stream_whole("laps"), self._schedule(), self.lake
        )

    def exports(self) -> StreamJob:
        return ingest.upsert_latest_exports(
            self.landing.stream("lap_exports"), self.live
        )

    def completeness(self) -> StreamJob:
        return ingest.track_session_completeness(
            self.landing.stream("lake_files"), self._schedule(), self.live
        )

    def speed_aggregates(self) -> StreamJob:
        return pace.track_speed_aggregates(self.landing.stream("laps"), self.live)

    def pace_windows(self) -> StreamJob:
        return pace.track_pace_windows(self.landing.stream("laps"), self.live)

    def standings(self) -> StreamJob:
        started_events_df = started_events(self._schedule(), self.as_of or datetime.max)
        return results.track_driver_standings(
            self.landing.stream("session_results"), started_events_df, self.live
        )

    def paired_results(self) -> StreamJob:
        return results.pair_qualifying_with_race(
            self.landing.stream("session_results"), self.live
        )

    def forecasts(self) -> StreamJob:
        """Build the job that scores the current season, first training a model on earlier seasons if none exists."""
        season = (self.as_of or datetime.now(timezone.utc)).year
        if not self.live.pace_model.exists():
            results.train_pace_model(
                self.lake.laps.read(), self.lake.results.read(), season, self.live
            )
        return results.forecast_from_qualifying(
            self.landing.stream("session_results"), season, self.live
        )

    def _schedule(self) -> DataFrame:
        return self.lake.schedule.read(required=True)


STREAMS: dict[str, Callable[[Streams], StreamJob]] = {
    "laps": Streams.laps,
    "exports": Streams.exports,
    "completeness": Streams.completeness,
    "speed_aggregates": Streams.speed_aggregates,
    "pace_windows": Streams.pace_windows,
    "standings": Streams.standings,
    "paired_results": Streams.paired_results,
    "forecasts": Streams.forecasts,
}
