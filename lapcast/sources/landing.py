"""Readers for the landing zone, where the timing feed writes one Parquet table per dataset."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapcast.functions.names import normalize_columns, stored_name
from lapcast.schemas import LANDED_TABLES
from lapcast.sources.files import conform_to_schema

MAX_BATCH_BYTES = 2**36


@dataclass(frozen=True)
class Landing:
    """Reads the tables at ``<folder>/<name>.parquet``, each a file or a directory, with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(LANDED_TABLES[name]).parquet(self.path(name))

    def read_whole(self, name: str) -> DataFrame:
        """Like ``read``, but keep undeclared columns and normalize all column names.

        For example, ``Event.Name`` becomes ``eventname``. Columns that normalize to the same name raise an error.
        """
        raw_df = self.spark.read.parquet(self.path(name), mergeSchema=True)
        return conform_to_schema(normalize_columns(raw_df), LANDED_TABLES[name])

    def stream(self, name: str, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Stream files from a table's directory as they arrive, in micro-batches of up to about ``max_batch_bytes``."""
        return self._arrivals(name, LANDED_TABLES[name], max_batch_bytes)

    def stream_whole(
        self, name: str, max_batch_bytes: int = MAX_BATCH_BYTES
    ) -> DataFrame:
        """Like ``stream``, but include all columns that ``read_whole`` finds in the existing files.

        The schema is fixed while a stream runs, so columns that the feed adds later are only picked up after a restart.
        """
        declared_schema = LANDED_TABLES[name]
        if self.read(name).select().isEmpty():
            return self.stream(name, max_batch_bytes)
        file_schema = self.spark.read.parquet(self.path(name), mergeSchema=True).schema
        missing_fields = [
            field
            for field in declared_schema
            if field.name not in map(stored_name, file_schema.names)
        ]
        stream_df = self._arrivals(
            name, StructType([*file_schema, *missing_fields]), max_batch_bytes
        )
        return conform_to_schema(normalize_columns(stream_df), declared_schema)

    def _arrivals(
        self, name: str, schema: StructType, max_batch_bytes: int
    ) -> DataFrame:
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        # The default maxFileAge would skip files modified more than a week before the newest file.
        return reader.option("maxFileAge", "36500d").parquet(self.path(name))
