"""Keyed Parquet tables in which every change is a single atomic, idempotent Spark write."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnull, lit, pmod
from pyspark.sql.types import StructField, StructType

from courtline.days import ALL_DAYS, DayRange
from courtline.operators.columns import conform_to_schema
from courtline.operators.joins import having_keys
from courtline.runtime.scratch import create_small_dataframe
from courtline.sources.versions import VERSION_COLUMN, Versions

MONTH_COLUMN = "stored_month"
BUCKET_COLUMN = "stored_bucket"
TOMBSTONE_COLUMN = "stored_removal"
NUM_BUCKETS = 32
COMPACTION_THRESHOLD = 16


class _Segment(NamedTuple):
    """A version directory: whether it supersedes older rows, and how many incremental writes it holds."""

    number: int
    supersedes: bool
    writes: int


@dataclass(frozen=True)
class Table:
    """A versioned table that is unique on ``keys``, compared with null-safe equality.

    Each write adds a version directory containing only the rows written, so its cost scales with
    the change rather than the table size. With a ``date_column``, files are partitioned by month
    and sorted by date, so date-range reads skip unrelated data. For tables that are read by key,
    set ``bucket_key`` to one of the keys to partition by its hash instead.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    date_column: str | None = None
    bucket_key: str | None = None

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def create_like(self, rows: DataFrame) -> None:
        """Create an empty table with the schema of ``rows`` if the table does not exist."""
        if not self.exists():
            self._publish(self._versions.next_number(), rows.schema, [])

    def fill_if_absent(
        self, build_df: Callable[[], DataFrame], spread: bool = False
    ) -> None:
        """Create the table from the result of ``build_df`` if the table does not exist."""
        if not self.exists():
            self.replace(build_df(), spread=spread)

    def read(
        self, days: DayRange = ALL_DAYS, near: DataFrame | None = None
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        If ``near`` is given, a bucketed table may prune rows whose bucket key does not appear in it.
        """
        schema, segments = self._stored()
        if not segments:
            return create_small_dataframe(self.spark, [], schema)
        rows = self._newest(schema, segments, days, self._buckets_of(near))
        return rows.filter(isnull(TOMBSTONE_COLUMN)).select(schema.names)

    def replace(
        self, rows: DataFrame, days: DayRange = ALL_DAYS, spread: bool = False
    ) -> None:
        """Overwrite the whole table, or only the date range ``days``, with ``rows``.

        For a full overwrite, set ``spread`` if the rows are already evenly distributed across tasks.
        This avoids a shuffle and writes one file per task and month.
        """
        if days != ALL_DAYS and self.exists():
            self.upsert(rows, remove=self.read(days))
            return
        number = self._write(rows, spread)
        self._publish(
            number, rows.schema, [_Segment(number, supersedes=False, writes=0)]
        )

    def append(self, rows: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
        """Insert and return the rows whose key is not in the table yet, matching columns by name.

        If the key determines a row's date, pass the rows' date range as ``days`` to limit the scan
        for existing keys.
        """
        self.create_like(rows)
        schema, segments = self._stored()
        number = self._write(
            conform_to_schema(self._unmatched(rows, self.read(days)), schema)
        )
        segment = _Segment(number, supersedes=False, writes=1)
        self._publish_and_fold(schema, [*segments, segment])
        return self._scan(schema, [segment]).select(schema.names)

    def upsert(self, rows: DataFrame, remove: DataFrame | None = None) -> None:
        """Insert or update ``rows`` by key, and delete any other rows whose key is in ``remove``."""
        self.create_like(rows)
        schema, segments = self._stored()
        changes = conform_to_schema(rows, schema)
        if remove is not None:
            tombstones = remove.select(*self.keys, lit(True).alias(TOMBSTONE_COLUMN))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        segment = _Segment(self._write(changes), supersedes=bool(segments), writes=1)
        self._publish_and_fold(schema, [*segments, segment])

    def replace_groups(
        self, groups: DataFrame, rows: DataFrame, days: DayRange = ALL_DAYS
    ) -> None:
        """Replace all existing rows within ``days`` that match a row of ``groups`` with ``rows``."""
        self.create_like(rows)
        self.upsert(
            rows, remove=having_keys(self.read(days, groups), groups, groups.columns)
        )

    def compact(self) -> None:
        """Rewrite the whole table as a single version that any Parquet reader can read directly."""
        self.replace(self.read())

    @property
    def _versions(self) -> Versions:
        return Versions(self.spark, self.path)

    def _stored(self) -> tuple[StructType, list[_Segment]]:
        latest = self._versions.latest()
        if latest is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        _, manifest = latest
        return StructType.fromJson(manifest["schema"]), [
            _Segment(**entry) for entry in manifest["parts"]
        ]

    def _publish(
        self, number: int, schema: StructType, segments: Sequence[_Segment]
    ) -> None:
        nullable_schema = StructType(
            [StructField(field.name, field.dataType) for field in schema]
        )
        manifest = {
            "schema": nullable_schema.jsonValue(),
            "parts": [segment._asdict() for segment in segments],
        }
        self._versions.publish(number, manifest)

    def _publish_and_fold(self, schema: StructType, segments: list[_Segment]) -> None:
        """Publish the last segment, then compact a trailing run of segments with equal write counts.

        Tiered compaction limits write amplification and keeps reads to a few dozen directories,
        even for a table that is written every minute.
        """
        self._publish(segments[-1].number, schema, segments)
        older = segments[:-COMPACTION_THRESHOLD]
        recent = segments[-COMPACTION_THRESHOLD:]
        if (
            len(recent) == COMPACTION_THRESHOLD
            and recent[0].writes == recent[-1].writes
        ):
            number = self._write(
                self._newest(schema, recent).select(*schema.names, TOMBSTONE_COLUMN)
            )
            compacted = _Segment(
                number, any(s.supersedes for s in recent), sum(s.writes for s in recent)
            )
            self._publish_and_fold(schema, [*older, compacted])

    def _write(self, rows: DataFrame, spread: bool = False) -> int:
        number = self._versions.next_number()
        writer = rows.write
        if self.date_column:
            month = expr(f"trunc(date({self.date_column}), 'month')")
            writer = _partitioned_writer(
                rows.withColumn(MONTH_COLUMN, month),
                MONTH_COLUMN,
                self.date_column,
                spread,
            )
        elif self.bucket_key:
            bucketed = rows.withColumn(BUCKET_COLUMN, self._bucket)
            writer = _partitioned_writer(
                bucketed, BUCKET_COLUMN, self.bucket_key, spread
            )
        writer.parquet(self._versions.path(number))
        return number

    @property
    def _bucket(self) -> Column:
        return pmod(F.hash(col(self.bucket_key).cast("string")), lit(NUM_BUCKETS))

    def _buckets_of(self, rows: DataFrame | None) -> Column | str:
        """Build a predicate that prunes a scan to the buckets and key range found in ``rows``."""
        if rows is None or self.bucket_key not in rows.columns:
            return "true"
        key = col(self.bucket_key)
        buckets, min_key, max_key = rows.agg(
            collect_set(self._bucket), F.min(key), F.max(key)
        ).first()
        return col(BUCKET_COLUMN).isin(buckets) & key.between(min_key, max_key)

    def _newest(
        self,
        schema: StructType,
        segments: Sequence[_Segment],
        days: DayRange = ALL_DAYS,
        bucket_filter: Column | str = "true",
    ) -> DataFrame:
        """Return the rows and tombstones in ``segments`` that no later segment supersedes."""
        rows = self._scan(schema, segments, days).filter(bucket_filter)
        upsert_segments = [segment for segment in segments if segment.supersedes]
        if not upsert_segments:
            return rows
        # Unless the date is part of the key, an upsert may have moved a row to any other date.
        updates = self._scan(
            schema, upsert_segments, days if self.date_column in self.keys else ALL_DAYS
        )
        return self._unmatched(
            rows,
            updates.filter(bucket_filter),
            f"theirs.{VERSION_COLUMN} > ours.{VERSION_COLUMN}",
        )

    def _unmatched(
        self, rows: DataFrame, other: DataFrame, *conditions: str
    ) -> DataFrame:
        key_conditions = [f"ours.`{key}` <=> theirs.`{key}`" for key in self.keys]
        join_condition = expr(" AND ".join([*key_conditions, *conditions]))
        return rows.alias("ours").join(
            other.alias("theirs"), join_condition, "left_anti"
        )

    def _scan(
        self,
        schema: StructType,
        segments: Sequence[_Segment],
        days: DayRange = ALL_DAYS,
    ) -> DataFrame:
        read_schema = (
            StructType(list(schema))
            .add(TOMBSTONE_COLUMN, "boolean")
            .add(VERSION_COLUMN, "integer")
        )
        if self.date_column:
            read_schema.add(MONTH_COLUMN, "date")
        elif self.bucket_key:
            read_schema.add(BUCKET_COLUMN, "integer")
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        rows = reader.parquet(
            *(self._versions.path(segment.number) for segment in segments)
        )
        if days == ALL_DAYS:
            return rows
        if self.date_column is None:
            raise ValueError(f"the table at {self.path} has no date column")
        months = DayRange(days.first and days.first.replace(day=1), days.last)
        return rows.filter(months.covers(MONTH_COLUMN) & days.covers(self.date_column))


def _partitioned_writer(
    rows: DataFrame, partition_column: str, sort_column: str, spread: bool
) -> DataFrameWriter:
    balanced = rows if spread else rows.hint("rebalance", partition_column)
    return balanced.sortWithinPartitions(
        partition_column, sort_column
    ).write.partitionBy(partition_column)


def export_csv(rows: DataFrame, path: str) -> str:
    """Write ``rows`` as a new version of gzipped CSV files with a header and return its path."""
    versions = Versions(rows.sparkSession, path)
    number = versions.next_number()
    rows.write.option("zlib.compress.level", "BEST_SPEED").options(
        header=True,
        compression="gzip",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(versions.path(number))
    versions.publish(number, {"schema": rows.schema.jsonValue()})
    return versions.path(number)
