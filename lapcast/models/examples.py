"""Build examples from feature rows: select the race to predict, split the data at it and prevent target leakage.

An example is a feature row with missing inputs filled with 0 and a single label, ``target``, named by ``target_column``.
An optional ``block`` column groups examples into numbered blocks; a fold or training set is then a set of blocks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapcast.operators.features import NUMERIC_INPUTS
from lapcast.operators.indicators import (
    ACTIVE_INDICATOR_COLUMNS,
    is_indicator_active,
    indicator_source,
    indicator_usage,
    with_active_indicators,
)
from lapcast.operators.quality import drop_sparse_columns
from lapcast.operators.skew import Groups, Running, join_lookup
from lapcast.runtime import checkpoint
from lapcast.schemas import ENTRANT_KEY, EVENT_KEY

# Supported prediction targets, and all columns that are only available after the race.
TARGETS = [
    "race_time_s",
    "points",
    "race_laptime_s_min",
    "race_laptime_s_mean",
    "calc_race_avg_laptime",
    "finished",
    "finalposition",
]
POST_RACE_COLUMNS = [*TARGETS, "status", "race_num_laps", "session"]
RACE_PACE = "race_laptime_s_mean"
BASELINE_INPUT = "qtime_s"

# Global random seed, fraction of training rows held out, and number of cross-validation folds.
SEED = 42
HOLDOUT_SHARE = 0.2
NUM_FOLDS = 5

Blocks = frozenset[int]
FOLD_BLOCKS = [frozenset({fold}) for fold in range(1, NUM_FOLDS + 1)]


@dataclass(frozen=True)
class Race:
    """The race to be predicted."""

    eventdate: datetime | None = None
    seasonyear: int | None = None
    eventname: str | None = None

    def is_predicted(self) -> Column:
        return (F.col("seasonyear") == self.seasonyear) & (
            F.col("eventname") == self.eventname
        )

    def is_known(self) -> Column:
        """Return whether the row is dated on or before the race date."""
        return F.col("eventdate") <= self._day()

    def is_history(self) -> Column:
        return self.is_known() & ~self.is_predicted()

    def _day(self) -> Column:
        return F.lit(self.eventdate and self.eventdate.isoformat()).cast(
            "timestamp_ntz"
        )


class RaceDay(Race):
    """All races on one date, predicted together using data from earlier dates."""

    def is_predicted(self) -> Column:
        return F.col("eventdate") == self._day()


def find_race(
    features: DataFrame, name: str | None = None, season: int | None = None
) -> Race:
    """Look up a dated race by name and season, raising if it is missing. If either is omitted, return the latest race.

    If the table has no dated races, there is no latest race and the result matches no rows.
    """
    races_df = features.filter(F.col("eventdate").isNotNull())
    if name and season:
        races_df = races_df.filter(
            (F.col("eventname") == name) & (F.col("seasonyear") == season)
        )
    latest = (
        races_df.select("eventdate", *EVENT_KEY)
        .orderBy(*map(F.desc, ["eventdate", *EVENT_KEY]))
        .first()
    )
    if latest is None and name and season:
        raise ValueError(f"The feature table has no race {name!r} in {season}")
    return Race(*latest) if latest else Race()


def resolve_requests(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Deduplicate prediction requests, resolve each to a race using the ``find_race`` rules and add a ``status``."""
    races_df = checkpoint(
        features.filter(F.col("eventdate").isNotNull())
        .select(*EVENT_KEY, "eventdate")
        .distinct()
    )
    latest = find_race(races_df)
    specifies_race = F.expr("gp_name != '' AND gp_season != 0")
    resolved_df = requests.distinct().withColumns(
        {
            "seasonyear": F.when(specifies_race, F.col("gp_season")).otherwise(
                latest.seasonyear
            ),
            "eventname": F.when(specifies_race, F.col("gp_name")).otherwise(
                latest.eventname
            ),
        }
    )
    race_exists = F.col("eventdate").isNotNull()
    status = (
        F.when(~race_exists, "unknown_race")
        .when(F.col("target_column").isin(TARGETS), "ok")
        .otherwise("bad_target")
    )
    return join_lookup(resolved_df, races_df, EVENT_KEY).select(
        "request_id",
        *(F.when(race_exists, F.col(key)).alias(key) for key in EVENT_KEY),
        "eventdate",
        "target_column",
        status.alias("status"),
        "requested_at",
    )


def validate_targets(targets: Sequence[str]) -> None:
    if unknown := [target for target in targets if target not in TARGETS]:
        raise ValueError(
            f"Not a numeric race outcome: {unknown}. Choose from {TARGETS}"
        )


def build_examples(
    features: DataFrame,
    targets: Sequence[str],
    per_target: Mapping[str, str] | None = None,
) -> DataFrame:
    """Unpivot to one example per feature row and target, including those with a null label.

    ``per_target`` maps extra column names to SQL templates in which ``{target}`` is replaced by the target name.
    """
    validate_targets(targets)
    templates = {
        "target_column": "'{target}'",
        "target": "double({target})",
        **(per_target or {}),
    }
    stack_args = ", ".join(
        sql.format(target=target) for target in targets for sql in templates.values()
    )
    if "teamid" in features.columns:
        features = with_active_indicators(features)
    return (
        features.fillna(
            0, [name for name in NUMERIC_INPUTS if name in features.columns]
        )
        .selectExpr(
            "*", f"stack({len(targets)}, {stack_args}) AS ({', '.join(templates)})"
        )
        .drop(*POST_RACE_COLUMNS)
    )


def split_at_race(features: DataFrame, race: Race, targets: Sequence[str]) -> DataFrame:
    """Build examples with a ``role``: ``predict`` for the race itself, ``train`` for labelled rows up to its date."""
    role = F.when(race.is_predicted(), "predict").when(
        race.is_history() & F.col("target").isNotNull(), "train"
    )
    return (
        build_examples(features, targets)
        .withColumn("role", role)
        .filter(F.col("role").isNotNull())
    )


def build_training_examples(
    features: DataFrame, race: Race, targets: Sequence[str]
) -> DataFrame:
    return build_examples(features.filter(race.is_history()), targets).filter(
        F.col("target").isNotNull()
    )


def deterministic_uniform(stream: int = 0, seed: int = SEED) -> Column:
    """Hash the entrant key to a uniform value in [0, 1) that is independent of partitioning and non-key columns."""
    return F.expr(
        f"(xxhash64({seed}, {stream}, {', '.join(ENTRANT_KEY)}) >>> 11) / {2**53}D"
    )


def is_holdout(fraction: float = HOLDOUT_SHARE, seed: int = SEED) -> Column:
    return deterministic_uniform(seed=seed) < fraction


def with_holdout(split: DataFrame) -> DataFrame:
    """Split the ``train`` role from ``split_at_race`` into ``holdout`` and ``fit``."""
    role = (
        F.when(F.col("role") != "train", F.col("role"))
        .when(is_holdout(), "holdout")
        .otherwise("fit")
    )
    return split.withColumn("role", role)


def build_numbered_examples(features: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Build labelled examples with ``row_order``, a 1-based row number per target in date order.

    All targets are numbered in a single sort, before unpivoting multiplies the rows.
    """
    validate_targets(targets)
    preceding_counts = {
        f"before_{target}": Running.sum(F.col(target).isNotNull().cast("int"))
        for target in targets
    }
    numbered_df = checkpoint(
        Groups.few(features)
        .preceding(["eventdate", *ENTRANT_KEY], **preceding_counts)
        .rows()
    )
    examples = build_examples(
        numbered_df, targets, {"row_order": "coalesce(before_{target}, 0) + 1"}
    )
    return examples.filter(F.col("target").isNotNull()).drop(*preceding_counts)


def fold_boundaries(num_rows: int, num_folds: int = NUM_FOLDS) -> list[int]:
    """Return each fold's start offset, followed by ``num_rows``. Remainder rows go to the first folds."""
    fold_size, remainder = divmod(num_rows, num_folds)
    return [fold * fold_size + min(fold, remainder) for fold in range(num_folds + 1)]


def build_fold_examples(
    features: DataFrame, race: Race, targets: Sequence[str]
) -> DataFrame:
    """Run ``build_numbered_examples`` on the race's history and split each target's rows into contiguous ``FOLD_BLOCKS``."""
    history_df = features.filter(race.is_history())
    examples = build_numbered_examples(history_df, targets)
    label_counts = history_df.agg(*map(F.count, targets)).first()
    when_clauses = [
        f"WHEN target_column = '{target}' AND row_order <= {boundary} THEN {fold}"
        for target, num_rows in zip(targets, label_counts, strict=True)
        for fold, boundary in enumerate(fold_boundaries(num_rows)[1:], 1)
    ]
    return examples.withColumn("block", F.expr(f"CASE {' '.join(when_clauses)} END"))


def input_value(feature: str) -> Column:
    """Return a feature as a double column, with nulls filled with 0 and indicators encoded as 1 or 0."""
    return (
        is_indicator_active(feature).cast("double")
        if indicator_source(feature)
        else F.expr(f"coalesce({feature}, 0D)")
    )


def input_array(features: Sequence[str]) -> Column:
    return F.array(*map(input_value, features))


@dataclass(frozen=True)
class Candidates:
    """Candidates for feature selection: the ``numeric`` inputs in table order, then all indicators."""

    numeric: list[str]
    indicators: DataFrame

    @classmethod
    def of(cls, features: DataFrame, race: Race | None = None) -> "Candidates":
        """Build the candidates, dropping numeric inputs that are too sparse up to the ``race`` date, or overall if omitted."""
        numeric_df = (
            features if race is None else features.filter(race.is_known())
        ).selectExpr(*NUMERIC_INPUTS)
        indicators_df = indicator_usage(features).select(
            F.col("indicator").alias("feature")
        )
        return cls(
            drop_sparse_columns(numeric_df, always_keep=[BASELINE_INPUT]).table.columns,
            indicators_df,
        )

    def cells(self, examples: DataFrame, *columns: str) -> DataFrame:
        """Unpivot the non-zero feature matrix entries to ``feature`` and ``feature_value``, keeping ``columns``.

        A row has at most two active indicators, so the cost doesn't grow with the number of events and teams.
        """
        pairs = [f"'{name}', double({name})" for name in self.numeric] + [
            f"{name}, 1D" for name in ACTIVE_INDICATOR_COLUMNS
        ]
        unpivoted_df = examples.selectExpr(
            *columns,
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (feature, feature_value)",
        )
        return unpivoted_df.filter("feature IS NOT NULL AND feature_value != 0")
