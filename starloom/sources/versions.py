"""The commit log that records which Parquet directories make up each version of a table."""

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.functions.times import resolve_load_time, to_micros
from starloom.sources import files


@dataclass(frozen=True)
class Watermark:
    """The high-water mark of a load, such as a batch ID, a day or a version of another table.

    It is committed atomically with the rows it covers. A write is skipped if the table has already
    reached its watermark, which makes retries idempotent. ``origin`` identifies the stream that
    produced the position, since positions from different streams are not comparable.
    """

    name: str
    position: int
    origin: str | None = None


Watermarks = Watermark | Sequence[Watermark] | None


@dataclass(frozen=True)
class Version:
    """The commit record of one write. The defaults describe a table that has never been written.

    ``parts`` lists the data directories; those added by this write are prefixed with the write ID
    in ``written``. ``ranges`` holds the fields of the table's `KeyRanges`, if it is partitioned.
    ``drops`` is the number of times the table has been dropped.
    """

    number: int = -1
    operation: str = ""
    committed_micros: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0
    rows_total: int = 0
    drops: int = 0
    columns: dict | None = None
    written: str | None = None
    parts: list[str] = field(default_factory=list)
    ranges: dict | None = None
    marks: dict[str, int] = field(default_factory=dict)
    origins: dict[str, str] = field(default_factory=dict)

    @property
    def exists(self) -> bool:
        return self.columns is not None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns) if self.exists else StructType()

    def has_reached(self, watermarks: Watermarks) -> bool:
        """Return whether all the watermarks have been reached, or False if none are given.

        Raises if a watermark comes from a different stream than the committed one.
        """
        for mark in (watermarks := _normalize_watermarks(watermarks)):
            if mark.origin and self.origins.get(mark.name, mark.origin) != mark.origin:
                raise RuntimeError(
                    f"The progress of {mark.name} was lost; reload the table"
                )
        return bool(watermarks) and all(
            mark.name in self.marks and self.marks[mark.name] >= mark.position
            for mark in watermarks
        )

    def reaching(self, watermarks: Watermarks) -> "Version":
        """Return a copy of this record with the watermarks added or updated."""
        positions = {
            mark.name: mark.position for mark in _normalize_watermarks(watermarks)
        }
        origins = {
            mark.name: mark.origin
            for mark in _normalize_watermarks(watermarks)
            if mark.origin
        }
        return replace(
            self, marks=self.marks | positions, origins=self.origins | origins
        )


@dataclass
class VersionLog:
    """A directory of commit records named ``0.json``, ``1.json`` and so on, without gaps."""

    spark: SparkSession
    folder: str
    _last_seen: Version = field(default_factory=Version, init=False)

    def newest(self) -> Version:
        """Find the latest version by exponential search from the cached one, avoiding a listing."""
        latest = self._last_seen

        def is_missing(offset: int) -> bool:
            return not files.exists(
                self.spark, f"{self.folder}/{latest.number + offset}.json"
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if num_newer := bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        ):
            self._last_seen = latest = self.get(latest.number + num_newer)
        return latest

    def get(self, number: int) -> Version:
        return Version(
            **json.loads(files.read_text(self.spark, f"{self.folder}/{number}.json"))
        )

    def publish(self, version: Version, after: Version) -> Version:
        """Commit ``version`` as the successor of ``after``. Fails on a conflicting commit."""
        commit_micros = max(after.committed_micros, to_micros(resolve_load_time()))
        version = replace(
            version, number=after.number + 1, committed_micros=commit_micros
        )
        path = f"{self.folder}/{version.number}.json"
        files.publish_text(self.spark, path, json.dumps(asdict(version)))
        return version

    def history(self) -> DataFrame:
        """Return one row per commit, with its operation, row counts and timestamp."""
        count_columns = ["rows_inserted", "rows_updated", "rows_total"]
        bigint_ddl = ", ".join(
            f"{name} bigint" for name in ["number", "committed_micros", *count_columns]
        )
        reader = self.spark.read.schema(f"operation string, {bigint_ddl}")
        return reader.json(self.folder, pathGlobFilter="*.json").selectExpr(
            "number AS version",
            "operation",
            *count_columns,
            "timestamp_micros(committed_micros) AS committed_at",
        )


def _normalize_watermarks(watermarks: Watermarks) -> Sequence[Watermark]:
    return [watermarks] if isinstance(watermarks, Watermark) else watermarks or []
