"""One-hot indicators for event names and teams.

The number of indicators grows with the data, so they are not stored in the feature table. Models use a sparse
representation: the names of each row's two active indicators. Only ``with_indicator_columns`` expands them into
columns, for tools that need a dense encoding.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapcast.functions.names import quoted
from lapcast.operators.skew import Groups, column_names
from lapcast.runtime import create_summary_table
from lapcast.schemas import INT, STRING, build_schema

# Indicator name prefix for each source column.
INDICATOR_PREFIXES = {"eventname": "event_", "teamid": "team_"}
ACTIVE_INDICATOR_COLUMNS = [f"{source}_indicator" for source in INDICATOR_PREFIXES]
# Approximate maximum number of indicator values per task. At one bit each, they fill one Parquet row group.
CELLS_PER_TASK = 2**30


def with_active_indicators(features: DataFrame) -> DataFrame:
    """Add ``ACTIVE_INDICATOR_COLUMNS``: the row's event indicator name and team indicator name (null if no team)."""
    return features.withColumns(
        {
            f"{source}_indicator": F.concat(F.lit(prefix), F.lower(source))
            for source, prefix in INDICATOR_PREFIXES.items()
        }
    )


def indicator_source(name: str) -> str | None:
    """Return the source column of the indicator ``name``, or ``None`` if it has no indicator prefix."""
    return next(
        (
            source
            for source, prefix in INDICATOR_PREFIXES.items()
            if name.startswith(prefix)
        ),
        None,
    )


def is_indicator_active(name: str) -> Column:
    """Return whether the indicator is true for a row. Requires the columns added by ``with_active_indicators``."""
    return F.col(f"{indicator_source(name)}_indicator").eqNullSafe(name)


def indicator_usage(features: DataFrame) -> DataFrame:
    """Return each ``indicator`` with its ``source_column`` and the number of feature rows where it is true."""
    stack_args = ", ".join(
        f"{source}_indicator, '{source}'" for source in INDICATOR_PREFIXES
    )
    return (
        with_active_indicators(features)
        .selectExpr(
            f"stack({len(INDICATOR_PREFIXES)}, {stack_args}) AS (indicator, source_column)"
        )
        .filter(F.col("indicator").isNotNull())
        .groupBy("indicator", "source_column")
        .agg(F.count("*").alias("true_rows"))
    )


def indicator_vocabulary(features: DataFrame) -> DataFrame:
    """Return ``indicator_usage`` with an ``ordinal`` assigned to each indicator in name order."""
    vocabulary = (
        Groups.few(indicator_usage(features))
        .row_number("ordinal", ["indicator"])
        .rows()
    )
    return vocabulary.select("indicator", "source_column", "ordinal", "true_rows")


def with_indicator_columns(
    features: DataFrame,
    names: Sequence[str] | None = None,
    max_columns: float = math.inf,
) -> DataFrame:
    """Add a boolean column for each indicator in ``names``. Defaults to all indicators, sorted by name.

    The default scans ``features`` three times, and its runtime scales with rows times indicators. Set
    ``max_columns`` to fail fast with ``ValueError`` if more indicators than that are found.
    """
    if names is None:
        names = column_names(
            indicator_usage(features).select("indicator"),
            "with_true_indicators",
            max_columns,
        )
        if (num_tasks := math.ceil(features.count() * len(names) / CELLS_PER_TASK)) > 1:
            features = features.repartition(
                max(num_tasks, features.sparkSession.sparkContext.defaultParallelism)
            )
    if unknown_names := [name for name in names if not indicator_source(name)]:
        raise ValueError(f"Not the names of indicators: {unknown_names}")
    positions = create_summary_table(
        features.sparkSession,
        enumerate(names),
        build_schema(position=INT, indicator=STRING),
    )

    # Look up each row's two indicator positions once, so every output column costs only one integer comparison.
    df = with_active_indicators(features)
    for source in INDICATOR_PREFIXES:
        position_lookup = positions.toDF(f"{source}_position", f"{source}_indicator")
        df = df.join(F.broadcast(position_lookup), f"{source}_indicator", "left")
    indicator_exprs = {
        name: f"{indicator_source(name)}_position <=> {position}"
        for position, name in enumerate(names)
    }
    return df.selectExpr(
        *map(quoted, features.columns), *indicator_exprs.values()
    ).toDF(*features.columns, *indicator_exprs)
