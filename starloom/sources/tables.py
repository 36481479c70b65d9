"""Versioned Parquet tables in which every write commits a numbered version.

Spark cannot overwrite a Parquet table that it is reading, and an interrupted write leaves the
table unreadable. Each write therefore goes to a new directory, and a small JSON commit record
then lists the directories that make up the new version::

    <table>/data/<write id>/[_range=<n>/]    immutable and never deleted
    <table>/versions/<number>.json           committed last; the highest number is current
    <table>/progress/                        checkpoints of the streams that write to the table

Rows merged by key are partitioned by key range, so a later merge rewrites only the partitions
that its keys fall in. This storage layout supports only one writer at a time.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from starloom.functions.names import quoted
from starloom.operators import changes
from starloom.operators.changes import ACTION, DELETED, INSERTED, KEPT, UPDATED
from starloom.operators.latest import get_latest_per_key
from starloom.operators.screen import KeyScreen
from starloom.operators.shapes import cast_to_schema, create_empty_df, merge_schemas
from starloom.scratch import ROW_CODEC, scratch_step
from starloom.sources import files
from starloom.sources.ranges import RANGE_COLUMN, RANGE_WIDTH, KeyRanges
from starloom.sources.versions import Watermarks, Version, VersionLog

SIGN_COLUMN = "_sign"
# Each merge can add files to a range. Above this limit, the next merge compacts them.
MAX_FILES_PER_RANGE = 16

# Maps (target rows, source rows) to the rows that replace the target, tagged with `ACTION`.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class NoSuchVersion(LookupError):
    """Raised when a table, or the requested version of it, does not exist."""


class VersionedTable:
    """A table stored at ``location``. The first write creates the directory and any parents.

    ``range_width`` is the number of consecutive keys per partition. Choose it so that each
    partition fills one or a few files.
    """

    def __init__(
        self, spark: SparkSession, location: str, range_width: int = RANGE_WIDTH
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._range_width = range_width
        self._records = VersionLog(spark, f"{self.location}/versions")

    def current(self) -> Version:
        """Return the latest commit record, even if the table was dropped or never written."""
        return self._records.newest()

    def exists(self) -> bool:
        return self.current().exists

    def version(self, number: int | None = None) -> Version:
        """Return the commit record of a readable version, by default the current one."""
        current = self.current()
        if number is not None and not 0 <= number <= current.number:
            raise NoSuchVersion(f"{self.location} has no version {number}")
        version = current if number is None else self._records.get(number)
        if not version.exists:
            raise NoSuchVersion(f"There is no table at {self.location}")
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, by default the current one, as a snapshot unaffected by later writes."""
        commit = self.version(version)
        return self._scan(commit.schema, commit.parts)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the columns in ``schema``, or return an empty DataFrame if the table is missing."""
        if not self.exists():
            return create_empty_df(self.spark, schema)
        return self.read().select([quoted(name) for name in schema.names])

    def read_merged(self, version: int | None = None) -> DataFrame:
        """Read a version written by a merge, with each row's merge action in `ACTION`."""
        commit = self.version(version)
        if commit.operation != "MERGE":
            raise ValueError(
                f"Version {commit.number} of {self.location} is not a merge"
            )
        unchanged_parts = [
            part for part in commit.parts if not part.startswith(commit.written)
        ]
        unchanged_df = self._scan(commit.schema, unchanged_parts).withColumn(
            ACTION, lit(KEPT)
        )
        return self._written(commit).union(unchanged_df)

    def read_changes(self, start_version: int | None, end_version: int) -> DataFrame:
        """Return rows whose `SIGN_COLUMN` (+1 or -1) sums to the difference between two versions.

        Directories shared by both versions are not read. If ``start_version`` is None, every row
        counts as an insert.
        """
        after = self.version(end_version)
        before = Version() if start_version is None else self.version(start_version)
        old_parts = set(before.parts)
        new_parts = set(after.parts)
        added_df = self._scan(after.schema, new_parts - old_parts).withColumn(
            SIGN_COLUMN, lit(1)
        )
        return added_df.union(
            self._scan(after.schema, old_parts - new_parts).withColumn(
                SIGN_COLUMN, lit(-1)
            )
        )

    def history(self) -> DataFrame:
        """Return one row per commit, with its operation, row counts and timestamp."""
        if self.current().number < 0:
            raise NoSuchVersion(f"There is no table at {self.location}")
        return self._records.history()

    def detail(self) -> DataFrame:
        """Return one row with the current format, schema, row count, file count and byte size."""
        commit = self.version()
        if commit.parts:
            files_df = self.spark.read.format("binaryFile").load(
                self._paths(commit.parts)
            )
        else:
            files_df = self.spark.range(0).toDF("length")
        schema_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in commit.schema
        )
        return files_df.agg(
            lit("parquet").alias("table_format"),
            lit(schema_ddl).alias("table_schema"),
            lit(commit.rows_total).cast("bigint").alias("num_rows"),
            count("*").alias("num_files"),
            coalesce(F.sum("length"), lit(0)).alias("size_bytes"),
        )

    def progress_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. Dropping the table resets the checkpoint."""
        return f"{self.location}/progress/{stream_name}-{self.current().drops}"

    def create(self, schema: StructType) -> Version:
        """Create an empty table if it does not already exist."""
        base = self.current()
        new_version = replace(
            base, operation="CREATE", columns=schema.toNullable().jsonValue()
        )
        return base if base.exists else self._records.publish(new_version, after=base)

    def create_as(self, rows: DataFrame) -> Version:
        """Create the table from a DataFrame if it does not already exist."""
        base = self.current()
        return base if base.exists else self.overwrite(rows)

    def overwrite(
        self,
        rows: DataFrame,
        *,
        expected_rows: int | None = None,
        mark: Watermarks = None,
    ) -> Version:
        """Replace all rows and the schema. If given, ``expected_rows`` must match the row count."""
        base = self.current()
        if base.has_reached(mark):
            return base
        new_version = self._write(
            replace(base, rows_total=0, columns=None, parts=[], ranges=None), rows
        )
        if expected_rows not in (None, new_version.rows_total):
            raise ValueError(
                f"{self.location} would have {new_version.rows_total} rows, not {expected_rows}"
            )
        return self._publish(new_version, "WRITE", mark)

    def append(
        self, rows: DataFrame, *, key: str | None = None, mark: Watermarks = None
    ) -> Version:
        """Append rows, range-partitioned by ``key`` if given. New columns extend the schema."""
        base = self.current()
        if base.has_reached(mark):
            return base
        ranges = self._ranges(base, key) if key else None
        if base.ranges and ranges != KeyRanges(**base.ranges):
            ranges = None
        return self._publish(self._write(base, rows, ranges), "APPEND", mark)

    def update(self, condition: Column, assignments: Mapping[str, Column]) -> Version:
        """Update rows matching ``condition``, rewriting only the directories that contain them."""
        return self._publish(
            self._change_where(condition, UPDATED, assignments), "UPDATE"
        )

    def delete(self, condition: Column) -> Version:
        """Delete rows matching ``condition``. No version is committed if none match."""
        new_version = self._change_where(condition, DELETED, {})
        return (
            self._publish(new_version, "DELETE")
            if new_version.rows_deleted
            else self.current()
        )

    def merge(
        self,
        source: DataFrame,
        on: Sequence[str],
        *,
        latest_by: Sequence[str] | None = None,
    ) -> Version:
        """Merge into a table that may have duplicate or null keys; see `changes.merge_rows`."""
        return self.rewrite(
            cast_to_schema(source, self.version().schema) if self.exists() else source,
            on[0],
            lambda target_df, source_df: changes.merge_rows(
                target_df, source_df, on, latest_by
            ),
            keeps_others=True,
        )

    def upsert(
        self,
        source: DataFrame,
        on: Sequence[str],
        *,
        latest_by: Sequence[str],
        only_newer: bool = False,
        mark: Watermarks = None,
    ) -> Version:
        """Upsert the latest ``source`` row for each key, keeping one row per key.

        With ``only_newer``, a row is replaced only by a newer one. See `changes.upsert_rows`.
        """
        upsert_fn = partial(
            changes.upsert_rows, on=on, newer_by=latest_by if only_newer else None
        )
        return self.rewrite(
            source,
            on[0],
            lambda target_df, source_df: upsert_fn(
                target_df, get_latest_per_key(source_df, on, latest_by)
            ),
            keeps_others=True,
            insert=upsert_fn,
            mark=mark,
        )

    def rewrite(
        self,
        source: DataFrame,
        key: str,
        merge_fn: MergeFunction,
        *,
        keeps_others: bool = False,
        insert: MergeFunction | None = None,
        schema: StructType | None = None,
        check: Callable[[DataFrame, DataFrame], None] | None = None,
        within: Sequence[int] | None = None,
        mark: Watermarks = None,
    ) -> Version:
        """Replace the ``key`` ranges present in ``source`` with ``merge_fn(target_df, source)``.

        ``merge_fn`` returns `ACTION` and the table's columns, extended by ``schema`` or, by
        default, the source schema. ``check`` receives the affected ranges before and after the
        write, and can raise to abort the commit. If the source was already staged with
        `KeyRanges.stage`, pass its range IDs as ``within`` to avoid staging it again.

        Set ``keeps_others`` if ``merge_fn`` leaves target rows unchanged when their key is not in
        the source, so that they can be copied without a shuffle. If ``insert`` is also given,
        source rows whose key is unique across source and target bypass ``merge_fn`` too, and are
        passed to ``insert`` with an empty target.
        """
        base = self.current()
        if base.has_reached(mark):
            return base
        ranges = self._ranges(base, key)
        with scratch_step(self.spark):
            if within is None:
                source, within = ranges.stage(source)
            affected_parts = _prune_partitions(base, ranges, within)
            target_df = self._scan(
                merge_schemas(base.schema, schema or source.schema), affected_parts
            )
            if keeps_others and (affected_parts or insert not in (None, merge_fn)):
                merged_df, unchanged_df = _merge_matching_keys(
                    target_df, source, key, merge_fn, insert
                )
                if not _is_well_partitioned(base, ranges, affected_parts, target_df):
                    merged_df, unchanged_df = merged_df.unionByName(unchanged_df), None
            else:
                merged_df, unchanged_df = merge_fn(target_df, source), None
            new_version = self._write(
                base, merged_df, ranges, affected_parts, unchanged_df
            )
        if check:
            check(target_df, self._written(new_version))
        return self._publish(new_version, "MERGE", mark)

    def beside(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Return the materialized ``rows`` and the existing rows in the same ``key`` ranges."""
        base = self.current()
        ranges = self._ranges(base, key)
        rows, range_ids = ranges.stage(rows)
        matching_parts = _prune_partitions(base, ranges, range_ids)
        return rows, self._scan(merge_schemas(base.schema, rows.schema), matching_parts)

    def ranges(self, key: str) -> KeyRanges:
        """Return the range partitioning that the next write on ``key`` will use."""
        return self._ranges(self.current(), key)

    def drop(self) -> None:
        """Drop the table if it exists, resetting its rows, schema, watermarks and checkpoints.

        No files are deleted, so earlier versions can still be read by number.
        """
        base = self.current()
        if base.exists:
            self._records.publish(
                Version(operation="DROP", drops=base.drops + 1), after=base
            )

    def _scan(self, schema: StructType, parts: Iterable[str]) -> DataFrame:
        paths = self._paths(parts)
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _paths(self, parts: Iterable[str]) -> list[str]:
        return [f"{self.location}/data/{part}" for part in sorted(parts)]

    def _written(self, version: Version) -> DataFrame:
        parts = [part for part in version.parts if part.startswith(version.written)]
        return self._scan(
            StructType([*version.schema, StructField(ACTION, StringType())]), parts
        )

    def _ranges(self, base: Version, key: str) -> KeyRanges:
        is_same_key = base.ranges and base.ranges["key"] == key.lower()
        return KeyRanges(
            key.lower(), base.ranges["width"] if is_same_key else self._range_width
        )

    def _change_where(
        self, condition: Column, action: str, assignments: Mapping[str, Column]
    ) -> Version:
        base, affected_parts = self.version(), set()
        if base.parts:
            part = regexp_extract(
                "_metadata.file_path", rf"(\w+(/{RANGE_COLUMN}=-?\d+)?)/[^/]+$", 1
            )
            matched_df = self._scan(base.schema, base.parts).where(condition)
            affected_parts.update(matched_df.agg(collect_set(part)).first()[0])
        df = self._scan(base.schema, affected_parts)
        df = df.withColumn(ACTION, when(condition, action).otherwise(KEPT))
        ranges = KeyRanges(**base.ranges) if base.ranges else None
        return self._write(
            base,
            changes.update_rows(df, condition, assignments),
            ranges,
            affected_parts,
        )

    def _write(
        self,
        base: Version,
        rows: DataFrame,
        ranges: KeyRanges | None = None,
        replaced_parts: set[str] | None = None,
        unchanged_df: DataFrame | None = None,
    ) -> Version:
        """Write a new data directory and return an uncommitted copy of ``base`` that includes it.

        If ``replaced_parts`` is given, ``rows`` must have an `ACTION` column. ``unchanged_df``
        holds additional rows, read from files that are already partitioned by ``ranges``.
        """
        write_id, observation = uuid4().hex, Observation()
        output_dir = f"{self.location}/data/{write_id}"
        parts = [write_id]
        action = lit(INSERTED) if replaced_parts is None else col(ACTION)
        schema = merge_schemas(
            base.schema, (rows if replaced_parts is None else rows.drop(ACTION)).schema
        )
        action_counts = [
            count_if(action == name).alias(name) for name in changes.ACTIONS
        ]
        if ranges:
            rows = rows.withColumn(RANGE_COLUMN, ranges.of(rows)).hint(
                "rebalance", RANGE_COLUMN
            )
        if unchanged_df is not None:
            rows = rows.unionByName(
                unchanged_df.withColumn(RANGE_COLUMN, ranges.of(unchanged_df))
            )
        rows = rows.observe(observation, *action_counts).where(action != DELETED)
        if ranges:
            # The writer sorts by range anyway, and also sorting by key improves compression.
            rows = rows.sortWithinPartitions(RANGE_COLUMN, quoted(ranges.key))
            rows.write.partitionBy(RANGE_COLUMN).parquet(
                output_dir, compression=ROW_CODEC
            )
            partitions = files.list_matching_names(
                self.spark, f"{files.escape_glob(output_dir)}/{RANGE_COLUMN}=*"
            )
            parts = [f"{write_id}/{partition}" for partition in partitions]
        else:
            rows.write.parquet(output_dir, compression=ROW_CODEC)
        inserted, updated, deleted, unchanged = map(
            observation.get.get, changes.ACTIONS
        )
        retained_parts = [
            part for part in base.parts if part not in (replaced_parts or ())
        ]
        return replace(
            base,
            rows_inserted=inserted,
            rows_updated=updated,
            rows_deleted=deleted,
            rows_total=base.rows_total + inserted - deleted,
            columns=schema.toNullable().jsonValue(),
            written=write_id,
            parts=(
                retained_parts + parts
                if inserted + updated + unchanged
                else retained_parts
            ),
            ranges=asdict(ranges) if ranges else base.ranges,
        )

    def _publish(
        self, new_version: Version, operation: str, mark: Watermarks = None
    ) -> Version:
        """Commit ``new_version``, which still has the number and timestamp of its base version."""
        return self._records.publish(
            replace(new_version, operation=operation).reaching(mark), after=new_version
        )


def _merge_matching_keys(
    target_df: DataFrame,
    source: DataFrame,
    key: str,
    merge_fn: MergeFunction,
    insert: MergeFunction | None,
) -> tuple[DataFrame, DataFrame]:
    """Merge the source with the target rows it may match; return (merged, unchanged) rows."""
    keys_df = target_df.select(quoted(key)).union(source.select(quoted(key)))
    duplicate_key_filter = KeyScreen.of_repeats(keys_df, key).staged()
    target_candidates_df, unmatched_df = duplicate_key_filter.split(target_df)
    if insert:
        source_candidates_df, inserts_df = duplicate_key_filter.split(source)
        merged_df = merge_fn(target_candidates_df, source_candidates_df).unionByName(
            insert(target_df.limit(0), inserts_df)
        )
    else:
        merged_df = merge_fn(target_candidates_df, source)
    return merged_df, unmatched_df.withColumn(ACTION, lit(KEPT))


def _is_well_partitioned(
    version: Version, ranges: KeyRanges, parts: set[str], df: DataFrame
) -> bool:
    """Return whether ``parts`` are partitioned by ``ranges`` and do not need compaction."""
    is_partitioned = version.ranges == asdict(ranges) and all(
        "=" in part for part in parts
    )
    return is_partitioned and len(df.inputFiles()) <= MAX_FILES_PER_RANGE * len(parts)


def _prune_partitions(
    version: Version, ranges: KeyRanges, range_ids: Iterable[int]
) -> set[str]:
    """Return directories that may hold keys in ``range_ids``. Unpartitioned ones may hold any."""
    if version.ranges not in (None, asdict(ranges)):
        return set(version.parts)
    partition_values = set(map(str, range_ids))
    unpartitioned = {
        part for part in version.parts if partition_values and "=" not in part
    }
    return unpartitioned | {
        part for part in version.parts if part.partition("=")[2] in partition_values
    }
