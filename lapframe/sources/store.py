"""Merge-on-read Parquet tables whose update cost is proportional to the size of the change.

Each change is appended as a new segment and merged with older segments at read time. Small segments are
compacted periodically (see ``segments``).
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from lapframe.operators.joins import latest, anti_join
from lapframe.schemas import INT, LONG, extend_schema
from lapframe.session import get_num_table_buckets
from lapframe.sources import files
from lapframe.sources.segments import Manifest, Segment, first_to_merge
from lapframe.workspace import create_small_dataframe

# Lookups that touch more clusters than this fall back to scanning the affected partitions in full.
MAX_LISTED_CLUSTERS = 1_000

_SLOT, _CLUSTER = "segment", "cluster"


@dataclass(frozen=True)
class StoredTable:
    """A single-writer table stored as ``<folder>/rows/segment=<number>/<partition_by>=<value>``.

    Without ``keys``, new rows are simply appended. With ``keys``, they are upserted, unless ``combine`` is provided
    to reduce each key's rows to one. Keys must determine the partition and the cluster.

    ``partition_by`` must be a low-cardinality column, such as season. Files are sorted by a hash of ``cluster_by``
    whose high bits come from the first column, then by ``sort_by``. This co-locates each race's rows and lets
    Parquet page statistics prune to a single driver or time range, even within a very large race.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    partition_by: str = "season"
    cluster_by: Sequence[str] = ("race_name", "driver")
    sort_by: Sequence[str] = ()

    @property
    def path(self) -> str:
        """The directory containing the table's segments."""
        return f"{self.folder}/rows"

    def exists(self) -> bool:
        """Return whether the initial load has been committed."""
        return self._manifest().version > 0

    def require(self) -> None:
        """Raise ``FileNotFoundError`` unless the initial load has been committed."""
        if not self.exists():
            raise FileNotFoundError(f"{self.folder} holds no table yet")

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the initial load and stays valid through one more commit."""
        return self._resolve(self._manifest().segments, lit(True))

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions and clusters that ``df`` touches, skipping other pages. May return extra rows."""
        segments = self._manifest().segments
        predicate = lit(True)
        if segments:
            affected = (
                df.select(self.partition_by, self._cluster())
                .distinct()
                .take(MAX_LISTED_CLUSTERS + 1)
            )
            if len(affected) > MAX_LISTED_CLUSTERS:
                affected = df.select(self.partition_by).distinct().collect()
            elif affected:
                predicate = expr(
                    f"{_CLUSTER} IN ({', '.join(f'{row[_CLUSTER]}L' for row in affected)})"
                )
            partition_col = col(self.partition_by)
            predicate &= (
                partition_col.isin({row[self.partition_by] for row in affected})
                | partition_col.isNull()
            )
        return self._resolve(segments, predicate)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        manifest = self._manifest()
        manifest.commit([self._write(self._combined(df), manifest)], last_batch=-1)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, leaving other files untouched."""
        manifest = self._manifest()
        new_segment = self._write(self._combined(df), manifest)
        manifest.commit(
            [
                *(
                    segment.without(new_segment.partitions)
                    for segment in manifest.segments
                ),
                new_segment,
            ]
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Atomically append ``df``, which may be derived from this table.

        Keys in ``df`` must be unique unless ``combine`` is set. Writes are idempotent per streaming ``batch_id``.
        """
        manifest = self._manifest()
        if batch_id is not None and batch_id <= manifest.last_batch:
            return
        segments = [*manifest.segments, self._write(self._combined(df), manifest)]
        if (merge_start := first_to_merge(segments)) is not None:
            segments[merge_start:] = [
                self._write(self._resolve(segments[merge_start:], lit(True)), manifest)
            ]
        manifest.commit(segments, batch_id)

    def append_new(self, df: DataFrame, sequence_col: str) -> None:
        """Idempotently append the distinct rows whose ``sequence_col`` value is not already in the table.

        Only stored values within the min/max range of ``df`` are compared, so older files are skipped.
        """
        df = df.selectExpr(*self.schema.names)
        if self.exists():
            min_sequence, max_sequence = df.agg(
                F.min(sequence_col), F.max(sequence_col)
            ).first()
            existing_df = self.read_around(df).filter(
                col(sequence_col).between(min_sequence, max_sequence)
            )
            df = anti_join(df, existing_df, [sequence_col])
        self.append(df.distinct())

    def _manifest(self) -> Manifest:
        return Manifest(self.spark, self.path)

    def _combined(self, df: DataFrame) -> DataFrame:
        return (self.combine(df) if self.combine else df).selectExpr(*self.schema.names)

    def _resolve(self, segments: Sequence[Segment], predicate: Column) -> DataFrame:
        """Merge ``segments`` into their current rows. Only partitions that span multiple segments are shuffled."""
        segment_counts = Counter(
            name for segment in segments for name in segment.partitions
        )
        overlapping = {
            name for name, count in segment_counts.items() if count > 1 and self.keys
        }
        passthrough_df = (
            self._scan(segments, segment_counts.keys() - overlapping)
            .filter(predicate)
            .selectExpr(*self.schema.names)
        )
        if not overlapping:
            return passthrough_df
        versions_df = self._scan(segments, overlapping).filter(predicate)
        if not self.combine:
            commit_order = array_position(
                lit([segment.slot for segment in segments]), col(_SLOT)
            )
            versions_df = latest(
                versions_df.withColumn(_SLOT, commit_order).drop(_CLUSTER),
                self.keys,
                _SLOT,
            )
        return passthrough_df.unionByName(
            self._combined(versions_df.selectExpr(*self.schema.names))
        )

    def _scan(self, segments: Sequence[Segment], partitions: set[str]) -> DataFrame:
        schema = extend_schema(self.schema, **{_CLUSTER: LONG, _SLOT: INT})
        paths = [
            f"{self._slot_path(seg.slot)}/{name}"
            for seg in segments
            for name in partitions & set(seg.partitions)
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _write(self, df: DataFrame, manifest: Manifest) -> Segment:
        """Write a new segment, rebalancing to avoid small files. Spark splits buckets too large for one task."""
        slot = manifest.free_slot()
        bucket = pmod(
            xxhash64(self.cluster_by[0]), lit(get_num_table_buckets(self.spark))
        )
        clustered_df = (
            df.select("*", self._cluster(), bucket.alias("bucket"))
            .hint("rebalance", self.partition_by, "bucket")
            .drop("bucket")
            .sortWithinPartitions(self.partition_by, _CLUSTER, *self.sort_by)
        )
        metrics = Observation()
        writer = clustered_df.observe(metrics, F.count("*").alias("rows")).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            self._slot_path(slot), mode="overwrite", partitionBy=self.partition_by
        )
        partitions = [
            name
            for name in files.list_directory(self.spark, self._slot_path(slot))
            if "=" in name
        ]
        return Segment(slot, metrics.get["rows"] if partitions else 0, partitions)

    def _cluster(self) -> Column:
        prefix_hash = f"hash({self.cluster_by[0]})"
        full_hash = f"xxhash64({', '.join(self.cluster_by)})"
        return expr(
            f"shiftleft(bigint({prefix_hash}), 32) | shiftrightunsigned({full_hash}, 32) AS {_CLUSTER}"
        )

    def _slot_path(self, slot: int) -> str:
        return f"{self.path}/{_SLOT}={slot}"
