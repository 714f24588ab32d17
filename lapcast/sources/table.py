"""A versioned, copy-on-write table that is read with a plain scan regardless of how many writes it has had.

Data is stored in *parts*: immutable directories that each hold rows for one season and one hash bucket of the key.
A numbered *manifest* lists the parts and schema of each version, and publishing it commits the write. Failed writes
are therefore never visible, and readers get snapshot isolation.

Each write (a *load*) stores new rows in a single bucket, without a shuffle. An upsert then rewrites only the parts
that may contain its keys, and every write compacts the small parts of any bucket that has too many. Rewritten rows
are rebucketed according to the size of their season, so later writes touch a shrinking share of a growing table.

A long series of loads can *defer* all rewrites to one final compaction. Until then, the table is merge-on-read:
readers pay for a join that filters out the superseded rows.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapcast.functions.names import quoted, require_unique_column_names
from lapcast.functions.numbers import null_to_zero
from lapcast.operators.skew import prepare_join_side, join_lookup
from lapcast.runtime import create_summary_table
from lapcast.schemas import BIGINT, merge_schemas, build_schema
from lapcast.sources.files import conform_to_schema, write_partitioned
from lapcast.sources.folder import Folder, escape_glob

# Spark session config: a season's bucket count doubles whenever its buckets would exceed this size.
BUCKET_BYTES = "spark.lapcast.bucketBytes"
DEFAULT_BUCKET_BYTES = 256 * 2**20
MAX_BUCKETS = 2**16
MAX_PARTS_PER_BUCKET = 8

# Stored column names never contain a hyphen, so these partition columns can't collide with them.
_LOAD, _BUCKET = "load-id", "key-bucket"
_SEASON = "seasonyear"
_NULL_SEASON = "__HIVE_DEFAULT_PARTITION__"
_ROW_COUNTS = "_row_counts"


class Part(NamedTuple):
    """The rows from one load and season whose key hashes to ``bucket`` modulo ``buckets``.

    If ``replaces`` is set, this part supersedes rows with the same keys in parts listed earlier in the manifest.
    """

    load: str
    folder: str
    season: int | None
    bucket: int
    buckets: int
    files: int
    size: int
    replaces: bool = False


class _Version(NamedTuple):
    number: int
    schema: StructType
    parts: list[Part]


@dataclass(frozen=True)
class Table:
    """A versioned table stored at ``path``. Concurrent writers are not supported.

    ``key`` is the upsert key, and ``bucket_by`` is the subset of it used for bucketing (the whole key by default).
    ``grows`` enables schema evolution for undeclared columns. ``counted`` stores per-key row counts with each write.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    bucket_by: Sequence[str] = ()
    by_season: bool = True
    file_format: str = "parquet"
    grows: bool = False
    counted: bool = False
    _own_loads: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def append(self, df: DataFrame, defer: bool = False) -> None:
        """Append ``df`` to the table. With ``defer``, compaction of small parts is postponed."""
        self._add(df, self._latest(), replacing_keys=False, defer=defer)

    def upsert(self, df: DataFrame, defer: bool = False) -> None:
        """For each key in ``df``, replace all existing rows with the new ones.

        With ``defer``, the old rows are filtered out on read until the next compaction or non-deferred write.
        """
        self._add(df, self._latest(), replacing_keys=True, defer=defer)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        schema = self._schema_with(df, self.schema)
        self._publish(
            _Version(self._latest().number + 1, schema, self._write(df, schema))
        )

    def compact(self, max_loads: int = 0) -> None:
        """Compact each season with deferred upserts or more than ``max_loads`` loads. Table contents are unchanged."""
        version, loads = self._latest(), defaultdict(set)
        for part in version.parts:
            loads[part.season].add(part.load)
        seasons = {
            part.season
            for part in version.parts
            if part.replaces or len(loads[part.season]) > max_loads
        }
        if stale_parts := _filter_parts_by_season(version.parts, seasons):
            parts = self._rewritten(
                version,
                stale_parts,
                self._scan(stale_parts, version.schema),
                version.schema,
            )
            self._publish(_Version(version.number + 1, version.schema, parts))

    def exists(self) -> bool:
        return self._folder.exists(_manifest_path(1))

    def read(
        self, seasons: Sequence[int] | None = None, required: bool = False
    ) -> DataFrame:
        """Read the latest version, optionally filtered to ``seasons``.

        A table that has never been written reads as empty, or raises ``FileNotFoundError`` if ``required``.
        """
        version = self._latest()
        if required and not version.number:
            raise FileNotFoundError(f"No table is stored at {self.path}")
        return self._scan(
            _filter_parts_by_season(version.parts, seasons), version.schema
        )

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read with partition pruning, scanning only the parts that match the seasons and buckets of ``keys_df``."""
        version = self._latest()
        return self._scan(self._parts_around(keys_df, version.parts), version.schema)

    def row_counts(self, seasons: Sequence[int] | None = None) -> DataFrame:
        """Return ``rows_stored`` per key for a ``counted`` table, without scanning its data files."""
        schema = build_schema(
            StructType([self.schema[name] for name in self.key]), rows_stored=BIGINT
        )
        parts = _filter_parts_by_season(self.parts(), seasons)
        if not parts:
            return create_summary_table(self.spark, [], schema)
        folders = [
            f"{escape_glob(self.path)}/{_ROW_COUNTS}/{part.load}/{part.folder}"
            for part in parts
        ]
        counts_df = self.spark.read.load(
            folders, self.file_format, schema, basePath=f"{self.path}/{_ROW_COUNTS}"
        )
        return (
            self._visible(counts_df, parts)
            .groupBy(*self.key)
            .agg(F.sum("rows_stored").alias("rows_stored"))
        )

    def parts(self) -> list[Part]:
        return self._latest().parts

    def storage(self) -> DataFrame:
        """Return the ``stored_rows`` and ``data_files`` on disk per season, including those of older versions."""
        df = self._scan(
            self._parts_on_disk(""),
            build_schema(seasonyear=self.schema[_SEASON].dataType),
        )
        rows_per_file = (
            df.withColumn("file", F.input_file_name()).groupBy(_SEASON, "file").count()
        )
        return rows_per_file.groupBy(_SEASON).agg(
            F.sum("count").alias("stored_rows"), F.count("*").alias("data_files")
        )

    def obsolete_folders(self) -> list[str]:
        """List the folders of unreferenced parts. A retention job can delete them while no other job is running."""
        active_folders = {(part.load, part.folder) for part in self.parts()}
        obsolete_parts = [
            part
            for part in self._parts_on_disk("")
            if (part.load, part.folder) not in active_folders
        ]
        roots = [self.path, f"{self.path}/{_ROW_COUNTS}"][: 1 + self.counted]
        return [
            f"{root}/{part.load}/{part.folder}"
            for root in roots
            for part in obsolete_parts
        ]

    def discard_own_obsolete_loads(self) -> None:
        """Delete obsolete loads written by this instance. This invalidates DataFrames read from older versions."""
        for load in self._own_loads - {part.load for part in self.parts()}:
            self._folder.discard(load)
            self._folder.discard(f"{_ROW_COUNTS}/{load}")
            self._own_loads.remove(load)

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _latest(self) -> _Version:
        """Load the latest version. Manifests are numbered consecutively, so a binary search avoids listing them."""
        low, high = 0, 1
        while self._folder.exists(_manifest_path(high)):
            low, high = high, 2 * high
        while (mid := (low + high) // 2) > low:
            low, high = (
                (mid, high) if self._folder.exists(_manifest_path(mid)) else (low, mid)
            )
        if not low:
            return _Version(0, self.schema, [])
        manifest = json.loads(self._folder.read(_manifest_path(low)))
        return _Version(
            low,
            StructType.fromJson(manifest["schema"]),
            [Part(**part) for part in manifest["parts"]],
        )

    def _publish(self, version: _Version) -> None:
        manifest = {
            "schema": version.schema.jsonValue(),
            "parts": [part._asdict() for part in version.parts],
        }
        staged_path = f"{_manifest_path(version.number)}.{uuid.uuid4().hex}"
        self._folder.write(staged_path, json.dumps(manifest).encode())
        if self._folder.exists(_manifest_path(version.number)):
            raise RuntimeError(
                f"Another job wrote to {self.path} at the same time; this write is void."
            )
        self._folder.publish(staged_path, _manifest_path(version.number))

    def _add(
        self, df: DataFrame, version: _Version, replacing_keys: bool, defer: bool
    ) -> None:
        schema = self._schema_with(df, version.schema)
        new_parts = self._write(df, schema)
        if version.number and not new_parts:
            return
        # Type widening is the rare case that requires rewriting every part.
        is_widened = not set(version.schema) <= set(schema)
        if defer and not is_widened:
            new_parts = [part._replace(replaces=replacing_keys) for part in new_parts]
            self._publish(
                _Version(version.number + 1, schema, version.parts + new_parts)
            )
            return
        stale = set(
            version.parts if is_widened else _select_parts_to_compact(version.parts)
        )
        stale.update(
            _filter_parts_by_season(
                version.parts, {part.season for part in version.parts if part.replaces}
            )
        )
        keys = (
            self._scan(new_parts, schema).select(*self.key).distinct()
            if replacing_keys and version.parts
            else None
        )
        if keys is not None:
            candidates = _filter_parts_by_season(
                version.parts, {part.season for part in new_parts}
            )
            stale.update(
                self._parts_around(keys, candidates)
                if any(p.buckets > 1 for p in candidates)
                else candidates
            )
        parts = version.parts
        if stale:
            retained_df = self._scan(
                [part for part in parts if part in stale], version.schema
            )
            retained_df = (
                retained_df
                if keys is None
                else join_lookup(retained_df, keys, self.key, "left_anti")
            )
            parts = self._rewritten(version, stale, retained_df, schema)
        self._publish(_Version(version.number + 1, schema, parts + new_parts))

    def _schema_with(self, df: DataFrame, stored_schema: StructType) -> StructType:
        require_unique_column_names(df.columns)
        if not self.grows and (
            unknown_columns := sorted(set(df.columns) - set(self.schema.names))
        ):
            raise ValueError(
                f"The table at {self.path} has no columns {unknown_columns}"
            )
        schema = merge_schemas(self.schema, stored_schema, df.schema)
        require_unique_column_names(schema.names)
        return schema

    def _rewritten(
        self,
        version: _Version,
        stale: Collection[Part],
        df: DataFrame,
        schema: StructType,
    ) -> list[Part]:
        """Write ``df`` as a replacement for the ``stale`` parts and return the version's updated list of parts."""
        seasons, stale = {part.season for part in stale}, set(stale)
        max_size = max(
            sum(p.size for p in _filter_parts_by_season(version.parts, [season]))
            for season in seasons
        )
        bucket_bytes = int(self.spark.conf.get(BUCKET_BYTES, str(DEFAULT_BUCKET_BYTES)))
        num_buckets = min(2 ** (max_size // bucket_bytes).bit_length(), MAX_BUCKETS)
        return [part for part in version.parts if part not in stale] + self._write(
            df, schema, num_buckets
        )

    def _write(
        self, df: DataFrame, schema: StructType, num_buckets: int | None = None
    ) -> list[Part]:
        """Write a new load. If ``num_buckets`` is set, bucket the rows and rebalance them to avoid small files."""
        load = f"{_LOAD}=x{uuid.uuid4().hex}"
        partition_cols = [_SEASON] * self.by_season + [_BUCKET]
        df = conform_to_schema(df, schema).withColumn(
            _BUCKET, self._bucket(num_buckets or 1)
        )
        df = df.hint("rebalance", *map(quoted, partition_cols)) if num_buckets else df
        self._own_loads.add(load)
        write_partitioned(df, f"{self.path}/{load}", partition_cols, self.file_format)

        parts = [
            part._replace(buckets=num_buckets or 1)
            for part in self._parts_on_disk(load)
        ]
        if not parts:
            self._folder.discard(load)
        elif self.counted:
            rows_per_key = (
                self._scan(parts, schema)
                .groupBy(*self.key)
                .agg(F.count("*").alias("rows_stored"))
            )
            counts_df = rows_per_key.withColumn(_BUCKET, self._bucket(num_buckets or 1))
            counts_df = (
                counts_df.repartition(*map(quoted, partition_cols))
                if (num_buckets or 1) > 1
                else counts_df
            )
            counts_df.write.save(
                f"{self.path}/{_ROW_COUNTS}/{load}",
                self.file_format,
                partitionBy=partition_cols,
            )
        return parts

    def _bucket(self, num_buckets: int) -> Column:
        if num_buckets == 1 or not self.key:
            return F.lit(0)
        columns = (
            F.col(name).cast(self.schema[name].dataType)
            for name in self.bucket_by or self.key
        )
        return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))

    def _parts_around(self, keys_df: DataFrame, parts: Sequence[Part]) -> list[Part]:
        if not parts:
            return []
        season = F.col(_SEASON) if self.by_season else F.lit(None).cast("int")
        # Safe to collect: there is at most one row per season and bucket.
        season_buckets = (
            keys_df.select(season, self._bucket(max(part.buckets for part in parts)))
            .distinct()
            .collect()
        )
        matches = {
            (year, bucket % n, n)
            for n in {part.buckets for part in parts}
            for year, bucket in season_buckets
        }
        return [
            part
            for part in parts
            if (part.season, part.bucket, part.buckets) in matches
        ]

    def _parts_on_disk(self, prefix: str) -> list[Part]:
        sizes_by_folder = defaultdict(list)
        for path, size in self._folder.data_files(prefix):
            if path.startswith(_LOAD) and "/_temporary/" not in path:
                sizes_by_folder[path.rpartition("/")[0]].append(size)
        parts = []
        for path, sizes in sorted(sizes_by_folder.items()):
            partition = dict(segment.split("=") for segment in path.split("/"))
            season = (
                None
                if partition.get(_SEASON, _NULL_SEASON) == _NULL_SEASON
                else int(partition[_SEASON])
            )
            parts.append(
                Part(
                    *path.split("/", 1),
                    season,
                    int(partition[_BUCKET]),
                    1,
                    len(sizes),
                    sum(sizes),
                )
            )
        return parts

    def _scan(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        if not parts:
            return create_summary_table(self.spark, [], schema)
        folders = sorted(
            f"{escape_glob(self.path)}/{part.load}/{part.folder}" for part in parts
        )
        df = self.spark.read.load(folders, self.file_format, schema, basePath=self.path)
        return self._visible(df, parts).selectExpr(*map(quoted, schema.names))

    def _visible(self, df: DataFrame, parts: Sequence[Part]) -> DataFrame:
        """Filter out rows superseded by a later part. ``df`` is read from ``parts``, which are in manifest order."""
        loads = {part.load.partition("=")[2]: part.replaces for part in parts}
        if not (
            upsert_loads := [load_id for load_id, replaces in loads.items() if replaces]
        ):
            return df
        load_col = F.col(quoted(_LOAD))
        position = F.array_position(F.lit(list(loads)), load_col)
        latest_df = (
            df.filter(load_col.isin(upsert_loads))
            .groupBy(*self.key)
            .agg(F.max(position).alias("_replaced_at"))
        )
        return join_lookup(df, prepare_join_side(latest_df), self.key).filter(
            position >= null_to_zero("_replaced_at")
        )


def _manifest_path(version_number: int) -> str:
    return f"_versions/{version_number:010d}.manifest"


def _filter_parts_by_season(
    parts: Sequence[Part], seasons: Collection[int | None] | None
) -> list[Part]:
    return [part for part in parts if seasons is None or part.season in seasons]


def _select_parts_to_compact(parts: Sequence[Part]) -> list[Part]:
    """Select the parts to compact in each bucket that has reached ``MAX_PARTS_PER_BUCKET``.

    A part larger than all smaller parts combined is skipped, as it is not worth rewriting.
    """
    parts_by_bucket = defaultdict(list)
    parts_to_compact = []
    for part in sorted(parts, key=lambda part: part.size):
        parts_by_bucket[part.season, part.bucket, part.buckets].append(part)
    for bucket_parts in parts_by_bucket.values():
        if len(bucket_parts) >= MAX_PARTS_PER_BUCKET:
            while len(bucket_parts) > 2 and 2 * bucket_parts[-1].size > sum(
                part.size for part in bucket_parts
            ):
                bucket_parts.pop()
            parts_to_compact += bucket_parts
    return parts_to_compact
