from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lapcast.runtime import session_settings


@pytest.fixture(autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Spread even tiny tables over several shuffle partitions to expose partition boundary bugs."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        yield
