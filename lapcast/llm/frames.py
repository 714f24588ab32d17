"""Shared DataFrame helpers for materializing intermediate results and passing input columns through operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapcast.functions.names import quoted
from lapcast.runtime import checkpoint, session_settings

_PASSTHROUGH_PREFIX = "carried "
# By default, JSON serialization truncates timestamps to milliseconds.
_MICROSECOND_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark clean up its upstream shuffle files, which can no longer be read.

    A multi-step job then only needs disk space for its largest step rather than for all steps combined.
    """
    # A DataFrame captures this setting when it is created.
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        cleanup_enabled_df = df.select("*")
    return checkpoint(cleanup_enabled_df)


def evaluate_once(**columns: Column) -> Column:
    """Select expensive ``columns`` through a generator, so that Catalyst can't inline them into each later use."""
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def with_passthrough_columns(docs: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Select ``working_cols`` alongside all input columns, which are prefixed to avoid name collisions."""
    combined_df = docs.select("*", *working_cols)
    input_cols = docs.columns
    return combined_df.toDF(
        *(f"{_PASSTHROUGH_PREFIX}{i} {name}" for i, name in enumerate(input_cols)),
        *combined_df.columns[len(input_cols) :],
    )


def passthrough_columns(df: DataFrame) -> list[str]:
    return [quoted(name) for name in df.columns if name.startswith(_PASSTHROUGH_PREFIX)]


def get_passthrough_column(df: DataFrame, name: str) -> Column:
    """Return a passthrough column by its original name. Selecting it after a shuffle avoids shuffling two copies."""
    return next(
        F.col(prefixed_name)
        for prefixed_name in passthrough_columns(df)
        if prefixed_name.split(" ", 2)[2].lower() == f"{name}`"
    )


def restore_passthrough_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the passthrough columns under their original names, plus ``result_cols``, which win on name conflicts."""
    original_names = [
        name.split(" ", 2)[2]
        for name in df.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    ]
    columns = [
        (
            name.lower()
            if name.lower() in result_cols
            else F.col(prefixed_name).alias(name)
        )
        for name, prefixed_name in zip(
            original_names, passthrough_columns(df), strict=True
        )
    ]
    return df.select(
        *columns,
        *(name for name in result_cols if name not in map(str.lower, original_names)),
    )


def document_key(*content_cols: str) -> Column:
    """Build a non-null ``key`` column that distinguishes rows by ``content_cols`` even with null or duplicate ids."""
    hashes = (F.xxhash64(name).alias(f"{name}_hash") for name in content_cols)
    return F.struct("doc_id", *hashes).alias("key")


def row_key(*content_cols: str) -> Column:
    """Extend ``document_key`` with a hash of all other columns, so that only exact duplicate rows share a key."""
    other_cols_json = F.to_json(
        F.struct("*").dropFields(*content_cols), _MICROSECOND_TIMESTAMP_FORMATS
    )
    return (
        document_key(*content_cols)
        .withField("rest_hash", F.xxhash64(other_cols_json))
        .alias("key")
    )


def seeded_sort_keys(seed: int) -> list[Column]:
    """Return seeded random sort keys based on ``row_key``. Extra columns only break ties, so they never reshuffle."""
    return [F.xxhash64(F.lit(seed), F.col("key").dropFields("rest_hash")), F.col("key")]


def join_source_rows(plan: DataFrame, docs: DataFrame, key: Column) -> DataFrame:
    """Join a ``plan`` computed without the texts back to ``docs`` on ``key``, adding the passthrough columns.

    If a source row is missing because ``docs`` changed between reads, the job fails instead of silently dropping it.
    """
    source_df = (
        with_passthrough_columns(docs, key)
        .dropDuplicates(["key"])
        .withColumn("fetched", F.lit(True))
    )
    error_message = (
        "The documents changed between two reads. Store or checkpoint them first."
    )
    return (
        plan.join(source_df, "key", "left")
        .filter(F.assert_true("fetched", error_message).isNull())
        .drop("fetched")
    )
