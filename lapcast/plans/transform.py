"""Build the feature table from the raw layer, as a full rebuild or an incremental update."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapcast.functions.times import timestamp_literal
from lapcast.operators.features import assemble_features, build_features
from lapcast.operators.pace import aggregate_weekend_pace
from lapcast.operators.skew import prepare_join_side, join_lookup
from lapcast.runtime import checkpoint
from lapcast.schemas import ENTRANT_KEY, EVENT_KEY
from lapcast.sources.lake import Lake
from lapcast.sources.table import Table

RELATIVE_TOLERANCE = 1e-9


def rebuild_features(lake: Lake, as_of: datetime) -> int:
    """Rebuild the feature table from the entire raw layer and return its row count."""
    schedule = lake.schedule.read(required=True)
    lake.features.replace(
        build_features(lake.laps.read(), lake.results.read(), schedule, as_of)
    )
    return lake.features.read().count()


def update_features(
    features: Table,
    laps: DataFrame,
    results: DataFrame,
    schedule: DataFrame,
    as_of: datetime,
    since: datetime,
) -> None:
    """Incrementally update the feature table with the ``laps`` and ``results`` landed at or after ``since``.

    The table must already reflect all earlier rows, and the inputs must include the full history.
    Laps are re-aggregated only for events with new laps. A new result shifts the positions behind it and the form
    in later rounds, so those columns are recomputed for the whole season from the much smaller results table.
    Only changed rows are upserted. After a backfill, session replacement or calendar change, rebuild instead.
    """
    is_new = F.col("landed_at") >= timestamp_literal(since)
    updated_events = prepare_join_side(
        laps.filter(is_new).select(*EVENT_KEY).distinct()
    )
    affected_seasons_df = (
        updated_events.select("seasonyear")
        .union(results.filter(is_new).select("seasonyear"))
        .distinct()
    )
    seasons = [row.seasonyear for row in affected_seasons_df.collect()]
    if not seasons:
        return

    in_scope = F.col("seasonyear").isin(seasons)
    existing_df = features.read(seasons)
    new_pace = aggregate_weekend_pace(
        join_lookup(laps.filter(in_scope), updated_events, EVENT_KEY, "left_semi")
    )
    pace = new_pace.unionByName(
        join_lookup(
            existing_df.selectExpr(*new_pace.columns),
            updated_events,
            EVENT_KEY,
            "left_anti",
        )
    )
    recomputed_df = assemble_features(
        pace, results.filter(in_scope), schedule.filter(in_scope), as_of
    )
    changed_df = checkpoint(
        with_change_type(recomputed_df, existing_df, tolerance=0)
        .filter("change != 'unchanged'")
        .drop("change")
    )
    if not changed_df.isEmpty():
        features.upsert(changed_df)


def with_change_type(
    new_df: DataFrame,
    old_df: DataFrame,
    key_columns: Sequence[str] = ENTRANT_KEY,
    tolerance: float = RELATIVE_TOLERANCE,
) -> DataFrame:
    """Add a ``change`` column to ``new_df``: ``inserted``, ``updated`` or ``unchanged`` relative to ``old_df``."""
    value_dtypes = {
        name: dtype for name, dtype in new_df.dtypes if name not in key_columns
    }

    def build_match_expr(name: str) -> str:
        is_close = f"abs({name} - old.{name}) <= {tolerance:e} * greatest(abs({name}), abs(old.{name}))"
        is_equal = f"{name} <=> old.{name}"
        return (
            f"({is_equal} OR {is_close})"
            if tolerance and value_dtypes[name] == "double"
            else is_equal
        )

    change_expr = f"""CASE WHEN old IS NULL THEN 'inserted'
        WHEN {" AND ".join(map(build_match_expr, value_dtypes))} THEN 'unchanged' ELSE 'updated' END AS change"""
    old_values_df = old_df.selectExpr(
        *key_columns, f"struct({', '.join(value_dtypes)}) AS old"
    )
    return new_df.join(old_values_df, list(key_columns), "left").selectExpr(
        *key_columns, change_expr, *value_dtypes
    )
