"""Versioned job outputs with atomic commits.

Each write goes to a new subdirectory. On success, it is committed by a small numbered JSON
manifest in `_versions/`, and readers follow the latest manifest. A failed job leaves only an
unreferenced directory, reruns create no duplicates, and existing files are never modified or
deleted.
"""

import logging
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.functions.periods import floor_div
from tillwise.sources import files
from tillwise.sources.clustered import BucketSpec
from tillwise.sources.scratch import materialize, create_scratch_directory

log = logging.getLogger(__name__)

# Shard IDs wrap around at this value, which bounds the manifest size.
MAX_SHARDS = 256
WEEKS_PER_SHARD = 8


class VersionedOutput:
    """A directory that holds successive versions of one output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return files.exists(self.spark, self._record_path(1))

    def record(self) -> dict[str, Any]:
        """Return the manifest of the latest committed version."""
        commit_number = self._newest_number()
        if not commit_number:
            raise FileNotFoundError(f"nothing finished is stored in {self.path}")
        return files.read_json(self.spark, self._record_path(commit_number))

    @property
    def version(self) -> str:
        """The ID of the latest version, which downstream outputs use to track their inputs."""
        return self.record()["version"]

    @property
    def folder(self) -> str:
        """The data directory of the latest version."""
        return self.locate(self.version)

    def is_built_from(self, cache_key: Any) -> bool:
        """Return whether a committed version exists and the latest has `cache_key` as its `basis`."""
        return self.exists() and self.record().get("basis") == cache_key

    def locate(self, *parts: str) -> str:
        return files.join(self.path, *parts)

    def publish(self, write_fn: Callable[[str], None], **metadata: Any) -> None:
        """Call `write_fn` with a new directory path, then commit it as the current version."""
        version = files.generate_unique_name("data")
        write_fn(self.locate(version))
        self._commit(version=version, **metadata)

    def _commit(self, **manifest: Any) -> None:
        files.write_json_atomic(
            self.spark, self._record_path(self._newest_number() + 1), manifest
        )
        log.info("stored %s", self.path)

    def _newest_number(self) -> int:
        """Find the latest commit number by exponential search, or return 0 if there is none.

        Manifests are numbered from 1 without gaps. Streaming jobs write too many of them to list.
        """

        def is_unused(commit_number: int) -> bool:
            return not files.exists(self.spark, self._record_path(commit_number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def _record_path(self, commit_number: int) -> str:
        return self.locate("_versions", f"{commit_number:010d}.json")


class VersionedDocument(VersionedOutput):
    """A small JSON value, such as a set of parameters."""

    def write(self, value: Any, **metadata: Any) -> None:
        self._commit(
            version=files.generate_unique_name("value"), value=value, **metadata
        )

    def read(self) -> Any:
        return self.record()["value"]


class VersionedTable(VersionedOutput):
    """A Parquet table that is fully replaced on each write."""

    def write(
        self, rows: DataFrame, buckets: BucketSpec | None = None, **metadata: Any
    ) -> DataFrame:
        """Write a new version, bucketed if `buckets` is given, and read it back."""
        write_fn = partial(buckets.write, rows) if buckets else rows.write.parquet
        self.publish(
            write_fn, schema=rows.schema.jsonValue(), buckets=buckets, **metadata
        )
        return self.read()

    def read(self, bucketed: bool = False) -> DataFrame:
        """Read the latest version. If `bucketed`, each stored bucket becomes one partition."""
        manifest = self.record()
        data_dir = self.locate(manifest["version"])
        schema = StructType.fromJson(manifest["schema"])
        if bucketed and manifest.get("buckets"):
            return BucketSpec(*manifest["buckets"]).read(self.spark, data_dir, schema)
        return self.spark.read.schema(schema).parquet(data_dir)

    def ensure(self, build_fn: Callable[[], DataFrame], cache_key: Any) -> DataFrame:
        """Return the table, building it first unless the latest version matches `cache_key`."""
        return (
            self.read()
            if self.is_built_from(cache_key)
            else self.write(build_fn(), basis=cache_key)
        )


class WeekShardedTable(VersionedOutput):
    """A Parquet table sharded by week range. Updates rewrite only the affected shards."""

    def shards_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct shard IDs of `rows`. At most `MAX_SHARDS` values are collected."""
        return {row.shard for row in rows.select(_shard_id()).distinct().collect()}

    def read(self, shard_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given shards."""
        manifest = self.record()
        shard_versions = manifest["shards"]
        selected_shards = (
            shard_versions
            if shard_ids is None
            else {f"shard={n % MAX_SHARDS}" for n in shard_ids}
        )
        paths = [
            self.locate(shard_versions[shard], shard)
            for shard in shard_versions
            if shard in selected_shards
        ]
        return self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *paths
        )

    def replace_shards(self, rows: DataFrame, **metadata: Any) -> None:
        """Overwrite the shards that `rows` fall in, leaving the other shards unchanged."""
        version = files.generate_unique_name("data")
        sharded_df = rows.select("*", _shard_id()).hint("rebalance", "shard")
        sharded_df.write.partitionBy("shard").parquet(self.locate(version))
        shard_versions = self.record()["shards"] if self.exists() else {}
        for name in files.list_directory(self.spark, self.locate(version)):
            if name.startswith("shard="):
                shard_versions[name] = version
        self._commit(
            version=version,
            schema=rows.schema.jsonValue(),
            shards=shard_versions,
            **metadata,
        )

    def upsert(
        self,
        updates_df: DataFrame,
        key: Sequence[str],
        merge: Sequence[Column],
        **metadata: Any,
    ) -> None:
        """Upsert rows, using the `merge` aggregates to reduce each key to one row."""
        if self.exists():
            updates_df = updates_df.unionByName(self.read(self.shards_of(updates_df)))
        self.replace_shards(updates_df.groupBy(*key).agg(*merge), **metadata)

    def put(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert `rows`, replacing all existing rows with a matching key."""
        if self.exists():
            rows = materialize(rows)
            unmatched_df = self.read(self.shards_of(rows)).join(
                rows, list(key), "left_anti"
            )
            rows = rows.unionByName(unmatched_df)
        self.replace_shards(rows)


class Workspace:
    """The root directory for job outputs, with one named subdirectory per output."""

    def __init__(self, spark: SparkSession, root_dir: str):
        self.spark = spark
        self.folder = str(root_dir)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the checkpoint directory, deleted on application exit."""
        return cls(spark, create_scratch_directory(spark))

    def locate(self, *parts: str) -> str:
        return files.join(self.folder, *parts)

    def output(self, *parts: str) -> VersionedOutput:
        return VersionedOutput(self.spark, self.locate(*parts))

    def table(self, *parts: str) -> VersionedTable:
        return VersionedTable(self.spark, self.locate(*parts))

    def weekly_table(self, *parts: str) -> WeekShardedTable:
        return WeekShardedTable(self.spark, self.locate(*parts))

    def document(self, *parts: str) -> VersionedDocument:
        return VersionedDocument(self.spark, self.locate(*parts))


def _shard_id() -> Column:
    return F.pmod(floor_div(F.col("week"), WEEKS_PER_SHARD), F.lit(MAX_SHARDS)).alias(
        "shard"
    )
