"""A versioned Parquet table that supports upserts and lookups by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewise.operators.joins import make_lookup_joiner
from lapsewise.sources.files import join_path, list_names
from lapsewise.sources.literals import create_small_dataframe
from lapsewise.sources.outputs import (
    list_partition_values,
    read_receipt,
    write_once,
    write_parquet,
)

BUCKETS_SETTING = "spark.lapsewise.keyBuckets"
DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class _TableManifest:
    """Table metadata stored in a version's receipt: the schema and each bucket's data directories."""

    schema: str
    buckets: list[list[str]]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``, hash-bucketed on the first key column and stored as one directory per version.

    Upserts write only the changed rows, and lookups scan only the buckets for the requested keys. A bucket with more
    than ``max_changes`` deltas is compacted independently of the others. Versions are visible only once committed, so
    an interrupted write leaves the table unchanged. Committed versions are never rewritten, so replaying a batch is
    idempotent. The bucket count is taken from ``BUCKETS_SETTING`` when the table is first written.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    max_changes: int = 16

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the latest committed version, optionally below ``before``, or ``None`` if there is none."""
        versions = sorted(
            (int(name) for name in list_names(self.spark, self.path) if name.isdigit()),
            reverse=True,
        )
        candidates = (
            version for version in versions if before is None or version < before
        )
        return next(
            (
                version
                for version in candidates
                if read_receipt(self.spark, self._folder(version))
            ),
            None,
        )

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the current table, or its state prior to version ``before``. Return ``None`` if no version exists."""
        if not (manifest := self._contents(before)):
            return None
        compacted_df = self._scan(
            manifest, (dirs for dirs in manifest.buckets if len(dirs) == 1)
        )
        uncompacted_df = self._scan(
            manifest, (dirs for dirs in manifest.buckets if len(dirs) > 1)
        )
        return compacted_df.union(self._newest_rows(uncompacted_df)).drop("_version")

    def look_up(
        self, keys_df: DataFrame, before: int | None = None
    ) -> DataFrame | None:
        """Like ``read``, filtered to ``keys_df``, a materialized table of distinct values of the first key column."""
        if not (manifest := self._contents(before)):
            return None
        target_buckets = (
            keys_df.select(self._bucket(len(manifest.buckets))).distinct().collect()
        )
        df = self._scan(
            manifest, (manifest.buckets[bucket] for bucket, in target_buckets)
        )
        return self._newest_rows(
            make_lookup_joiner(keys_df, self.key[0], "semi")(df)
        ).drop("_version")

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Insert or replace rows by key. ``changes_df`` must have at most one row per key."""
        previous_manifest = self._contents(before=version)
        self._write(
            changes_df,
            version,
            previous_manifest.buckets if previous_manifest else self._no_buckets(),
        )

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the entire contents of the table with ``df``."""
        self._write(df, version, self._no_buckets())

    def _no_buckets(self) -> list[list[str]]:
        return [
            []
            for _ in range(
                int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
            )
        ]

    def _folder(self, version: int) -> str:
        return join_path(self.path, str(version))

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key[0]), F.lit(num_buckets))

    def _contents(self, before: int | None) -> _TableManifest | None:
        version = self.latest_version(before)
        return (
            None
            if version is None
            else _TableManifest(
                **read_receipt(self.spark, self._folder(version)).figures
            )
        )

    def _scan(
        self, manifest: _TableManifest, buckets: Iterable[list[str]]
    ) -> DataFrame:
        paths = [
            join_path(self.path, directory) for dirs in buckets for directory in dirs
        ]
        reader = self.spark.read.schema(manifest.schema)
        return (
            reader.parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], manifest.schema)
        )

    def _newest_rows(self, df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        return (
            df.withColumn("_age", version_rank).where(F.col("_age") == 1).drop("_age")
        )

    def _write(self, df: DataFrame, version: int, buckets: list[list[str]]) -> None:
        versioned_df = df.withColumn("_version", F.lit(version).cast("bigint"))
        manifest = _TableManifest(versioned_df.schema.toDDL(), buckets)

        def write_buckets(output_df: DataFrame, subdir: str) -> dict[int, str]:
            path = join_path(self._folder(version), subdir)
            write_parquet(
                output_df.withColumn("bucket", self._bucket(len(buckets))),
                path,
                ["bucket"],
                rebalance=True,
            )
            written_buckets = list_partition_values(self.spark, path, "bucket")
            return {
                bucket: f"{version}/{subdir}/bucket={bucket}"
                for bucket in written_buckets
            }

        def write_version(_: str) -> dict:
            for bucket, directory in write_buckets(versioned_df, "changes").items():
                buckets[bucket].append(directory)
            if buckets_to_compact := [
                dirs for dirs in buckets if len(dirs) > self.max_changes + 1
            ]:
                for bucket, directory in write_buckets(
                    self._newest_rows(self._scan(manifest, buckets_to_compact)),
                    "merged",
                ).items():
                    buckets[bucket] = [directory]
            return asdict(manifest)

        if read_receipt(self.spark, self._folder(version)):
            # Drain the replayed batch: a streaming query commits its state only if the batch is fully consumed.
            df.write.format("noop").mode("overwrite").save()
        write_once(self.spark, self._folder(version), write_version)
