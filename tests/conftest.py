from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lapcast.operators.skew import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from lapcast.queries.snapshot import Snapshot
from lapcast.runtime import CHECKPOINT_DIR, build_session, checkpoint, session_settings
from lapcast.sources.lake import Lake
from tests.made_up import make_synthetic_features, write_messy_championship
from tests.support import physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    local_conf = {
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("local[*]", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the large-table code paths, in a time zone with daylight saving."""
    large_table_conf = {
        MAX_GROUP_ROWS: "6",
        MAX_BROADCAST_BYTES: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with session_settings(spark, large_table_conf):
        yield


@pytest.fixture(scope="session")
def messy(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Snapshot:
    data_dir = tmp_path_factory.mktemp("messy")
    write_messy_championship(data_dir)
    return Snapshot(spark, str(data_dir))


@pytest.fixture(scope="session")
def planted(spark: SparkSession) -> DataFrame:
    return checkpoint(make_synthetic_features(spark).repartition(3))


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def lap_writes(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Record whether each partitioned write of full lap rows is ``sorted`` within tasks or ``streamed`` unsorted."""
    write_modes = []

    def spy_on(write):
        def wrapper(writer: DataFrameWriter, *args, **options):
            df = writer._df
            if "sector1time" in df.columns and options.get("partitionBy"):
                max_writers = int(
                    df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
                )
                write_modes.append(
                    "streamed"
                    if max_writers and "Sort" not in physical_plan(df)
                    else "sorted"
                )
            return write(writer, *args, **options)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    return write_modes
