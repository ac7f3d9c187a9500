"""Incremental Parquet tables with idempotent batch writes that tolerate retries and interruptions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from hushgate import limits
from hushgate.operators.joins import prefilter_by_keys
from hushgate.sources import files

# Batch id of a table's initial snapshot. Regular batch ids start at 0.
INITIAL_BATCH = -1

BATCHES_PER_GROUP = 1000

_BUCKET_BITS = 20
_MAX_COMPACTION_LEVEL = 4


def hash_bucket(*keys: Column | str) -> Column:
    """Return the hash bucket id for the given lookup keys."""
    return shiftrightunsigned(F.hash(*keys), 32 - _BUCKET_BITS)


def collect_bucket_ids(df: DataFrame, bucket_expr: Column) -> list[int] | None:
    """Collect the distinct bucket ids, or return None if there are too many for bucket pruning to help."""
    max_buckets = limits.SLOTS_PER_SCAN.of(df.sparkSession)
    bucket_ids = [
        row[0] for row in df.select(bucket_expr).distinct().take(max_buckets + 1)
    ]
    return bucket_ids if len(bucket_ids) <= max_buckets else None


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with one `group=<n>/batch=<id>` partition per batch, committed by its `_SUCCESS` file.

    Batch ids increase, and a failed batch is retried before the next one starts. Only the latest partition can
    therefore be incomplete, so it is the only one that readers check.
    """

    spark: SparkSession
    path: str
    schema: str

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return files.exists(self.spark, f"{self.folder(batch_id)}/_SUCCESS")

    def batch_ids(
        self,
        after: int | None = None,
        before: int | None = None,
        most: int | None = None,
    ) -> list[int]:
        """Return the sorted committed batch ids strictly between `after` and `before`, or only the latest `most`."""
        candidate_ids = []
        for group in reversed(
            files.list_partition_values(self.spark, self.path, "group")
        ):
            if (after is not None and group < after // BATCHES_PER_GROUP) or (
                most and len(candidate_ids) > most
            ):
                break
            ids_in_group = files.list_partition_values(
                self.spark, f"{self.path}/group={group}", "batch"
            )
            candidate_ids[:0] = [
                n
                for n in ids_in_group
                if (after is None or n > after) and (before is None or n < before)
            ]
        committed_ids = (
            candidate_ids
            if not candidate_ids or self.has(candidate_ids[-1])
            else candidate_ids[:-1]
        )
        return committed_ids[-most:] if most else committed_ids

    def write(
        self, batch_id: int, df: DataFrame, replace: bool = False, **options
    ) -> None:
        """Write a batch. An already committed batch is skipped unless `replace` is true."""
        writer = df.select(*StructType.fromDDL(self.schema).names).write.options(
            **options
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        if not self.has(batch_id):
            writer.parquet(
                files.archive_existing_path(self.spark, self.folder(batch_id))
            )
        elif replace:
            with files.replacement(self.spark, self.folder(batch_id)) as staging_path:
                writer.parquet(staging_path)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_with_batch(batch_ids).drop("batch")

    def read_with_batch(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default, including the `batch` column."""
        schema = f"{self.schema}, batch bigint"
        known_ids = self.batch_ids(most=1) if batch_ids is None else batch_ids
        if not known_ids:
            return (
                self.spark.range(0)
                .select(inline(array().cast(f"array<struct<{schema}>>")))
                .limit(0)
            )
        reader = self.spark.read.schema(f"{schema}, group bigint").option(
            "basePath", self.path
        )
        paths = [self.path] if batch_ids is None else map(self.folder, known_ids)
        return (
            reader.parquet(*paths).filter(col("batch") <= max(known_ids)).drop("group")
        )

    def folder(self, batch_id: int) -> str:
        """Return the partition path of a batch."""
        return f"{self.path}/group={batch_id // BATCHES_PER_GROUP}/batch={batch_id}"


@dataclass(frozen=True)
class BucketedTable:
    """An LSM-style bucketed table whose read cost scales with the requested buckets rather than the table size.

    Files are sorted by the bucket id column `slot`, so Parquet can skip row groups with no requested bucket. Each
    batch is a sorted run in `level=0`, and every `runs_per_level` runs are compacted into one run at the next level.
    This limits both write amplification and the number of files per read. A top-level run, such as the initial batch,
    is a full snapshot. Files that a reader or a retried batch may need are never modified.
    """

    spark: SparkSession
    path: str
    schema: str
    slot: Column | None = field(default=None, kw_only=True)
    runs_per_level: int = field(default=12, kw_only=True)

    def rows(
        self, before: int | None = None, bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read rows with their run's `batch` id, optionally limited to batches before `before` and to `bucket_ids`."""
        df = self._read_runs(self._runs(before))
        if bucket_ids is not None:
            # Parsing one SQL IN list is much faster than building a Column for each value.
            df = df.filter(f"slot IN ({', '.join(map(str, bucket_ids)) or 'NULL'})")
        return df.drop("slot")

    def next_batch_id(self) -> int:
        """Return the id that follows the last committed batch."""
        return (
            max(
                (run_ids[-1] for run_ids in self._runs(None).values()),
                default=INITIAL_BATCH,
            )
            + 1
        )

    def append(
        self,
        batch_id: int,
        df: DataFrame,
        compact_fn: Callable[[DataFrame, bool], DataFrame] | None = None,
    ) -> None:
        """Append a batch unless it is already committed, then compact full levels. New batch ids must increase.

        `compact_fn` may drop obsolete rows. It receives the merged rows and whether they cover the whole table.
        """
        self._write_run(
            _MAX_COMPACTION_LEVEL if batch_id == INITIAL_BATCH else 0, batch_id, df
        )
        for level in range(_MAX_COMPACTION_LEVEL):
            runs = self._runs(batch_id + 1)
            if len(runs.get(level, ())) >= self.runs_per_level:
                is_full_compaction = level + 1 == _MAX_COMPACTION_LEVEL
                merged = self._read_runs(
                    runs if is_full_compaction else {level: runs[level]}
                )
                self._write_run(
                    level + 1,
                    batch_id,
                    compact_fn(merged, is_full_compaction) if compact_fn else merged,
                )
            elif level in runs:
                return

    def _runs(self, before: int | None) -> dict[int, list[int]]:
        """Return the run ids, by level, that together cover each batch exactly once. A run's id is its last batch id."""
        runs, last_covered_id = {}, None
        for level in reversed(
            files.list_partition_values(self.spark, self.path, "level")
        ):
            if run_ids := self._level(level).batch_ids(
                last_covered_id,
                before,
                most=1 if level == _MAX_COMPACTION_LEVEL else None,
            ):
                runs[level], last_covered_id = run_ids, run_ids[-1]
        return runs

    def _read_runs(self, runs: dict[int, list[int]]) -> DataFrame:
        return reduce(
            DataFrame.union,
            (
                self._level(level).read_with_batch(ids)
                for level, ids in (runs or {0: []}).items()
            ),
        )

    def _write_run(self, level: int, batch_id: int, df: DataFrame) -> None:
        bucketed = df.withColumn(
            "slot", lit(0) if self.slot is None else self.slot.cast("int")
        )
        # The row hash acts as a salt, so a large bucket can be split across tasks.
        repartitioned = (
            bucketed.repartitionByRange("slot", xxhash64(*df.columns))
            if level
            else bucketed.hint("rebalance")
        )
        write_options = {"parquet.block.size": limits.ROW_GROUP_BYTES.of(self.spark)}
        self._level(level).write(
            batch_id, repartitioned.sortWithinPartitions("slot"), **write_options
        )

    def _level(self, level: int) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.path}/level={level}", f"{self.schema}, slot int"
        )


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batches of upserts and deletes.

    Each batch writes only its changes, and reads keep the latest change per key. A batch may change a key several
    times if a `version` column orders those changes. The `slot` bucket expression must depend only on the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version: str | None = None,
        **table_options,
    ):
        """Initialize the table, passing `table_options` to `BucketedTable`."""
        self.keys, self._version = keys, version
        self.changes = BucketedTable(
            spark, path, f"{schema}, deleted boolean", **table_options
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot before the given batch."""
        return self._standing(self.changes.rows(before))

    def read_for(
        self, lookup_keys: DataFrame, max_lookup_rows: int, before: int | None = None
    ) -> DataFrame:
        """Read the rows that match `lookup_keys` on the bucketing keys. The result may include other rows too.

        `max_lookup_rows` is an upper bound on the row count of `lookup_keys`.
        """
        changes = self.changes.rows(
            before, collect_bucket_ids(lookup_keys, self.changes.slot)
        )
        return self._standing(prefilter_by_keys(changes, lookup_keys, max_lookup_rows))

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Insert or update rows."""
        self.apply(batch_id, df.withColumn("deleted", lit(False)))

    def apply(
        self, batch_id: int, changes: DataFrame, settled: int | None = None
    ) -> None:
        """Apply changes as deletes where `deleted` is true and as upserts otherwise. Reapplying a batch is a no-op.

        Compaction drops superseded changes. If `settled` is given, it only considers versions up to that watermark.
        """

        def compact(merged: DataFrame, is_full_compaction: bool) -> DataFrame:
            is_compactable = (
                lit(True) if settled is None else col(self._version) <= settled
            )
            latest = self._newest(merged.filter(is_compactable)).filter(
                ~(col("deleted") & is_full_compaction)
            )
            return latest.unionByName(merged.filter(~is_compactable).drop("batch"))

        self.changes.append(batch_id, changes, compact)

    def _standing(self, changes: DataFrame) -> DataFrame:
        return self._newest(changes).filter(~col("deleted")).drop("deleted")

    def _newest(self, changes: DataFrame) -> DataFrame:
        sort_key = struct("batch", self._version) if self._version else col("batch")
        value_columns = [
            name for name in changes.columns if name not in (*self.keys, "batch")
        ]
        return changes.groupBy(*self.keys).agg(
            *(max_by(name, sort_key).alias(name) for name in value_columns)
        )
