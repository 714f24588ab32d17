"""Settings and common derived tables for the predefined queries."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from lapcast.operators.features import ALL_COLUMNS, build_features
from lapcast.operators.results import classify_results, race_results
from lapcast.operators.schedule import (
    get_scheduled_sessions,
    started_events,
    unpivot_calendar,
)
from lapcast.operators.standings import counted_results
from lapcast.plans.ingest import Ingest
from lapcast.runtime import checkpoint, scratch_folder
from lapcast.sources.lake import Lake
from lapcast.sources.landing import Landing

# The seasons to report on, and the cutoff up to which their timing data has landed.
SEASONS = (2022, 2023, 2024)
AS_OF = datetime(2024, 10, 20, tzinfo=timezone.utc)


class Snapshot(Landing):
    """A snapshot of the landed tables for ``SEASONS`` at ``AS_OF``."""

    def schedule(self) -> DataFrame:
        return unpivot_calendar(self.read("event_calendar"), SEASONS)

    def sessions(self) -> DataFrame:
        return get_scheduled_sessions(self.schedule())

    def started_events(self) -> DataFrame:
        return started_events(self.schedule(), AS_OF)

    def classified(self) -> DataFrame:
        return classify_results(self.read("session_results"))

    def race_results(self) -> DataFrame:
        return race_results(self.classified())

    def counted_results(self) -> DataFrame:
        return counted_results(self.race_results(), self.started_events())

    def feature_rows(self, columns: Sequence[str] = ALL_COLUMNS) -> DataFrame:
        """Return the feature table as a lazy DataFrame, for queries that read it once."""
        return build_features(
            self.read("laps"),
            self.read("session_results"),
            self.schedule(),
            AS_OF,
            columns,
        )

    def features(self, columns: Sequence[str] = ALL_COLUMNS) -> DataFrame:
        """Return the checkpointed feature table, for queries that read it several times."""
        return checkpoint(self.feature_rows(columns))

    def new_lake(self) -> Lake:
        return Lake(self.spark, scratch_folder(self.spark, "lake"))

    def ingest(self, lake: Lake, listing: DataFrame | None = None) -> Ingest:
        return Ingest(self, lake, SEASONS, AS_OF, listing)
