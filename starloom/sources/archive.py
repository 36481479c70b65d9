"""Read archived source deliveries and replay them in arrival order.

The archive is a folder with one Parquet table per feed, in which every row has an arrival
timestamp. Replaying it through the load jobs rebuilds a warehouse with the history it would have
had. Use this to run backfills or to test rule changes.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    unix_micros,
    when,
)

from starloom.concurrency import run_concurrently
from starloom.functions.names import quoted
from starloom.functions.positions import get_partition_offset
from starloom.functions.times import from_micros, instant
from starloom.scratch import ROW_CODEC, create_scratch_folder
from starloom.session import get_shuffle_partitions
from starloom.sources import files
from starloom.sources.schemas import (
    DELIVERED_CUSTOMER_COLUMNS,
    DELIVERED_ORDER_COLUMNS,
    DELIVERED_PRODUCT_COLUMNS,
    DELIVERED_REGION_COLUMNS,
    SALE_COLUMNS,
)

# The schema of each feed in the archive.
SCHEMAS = {
    "order_drops": DELIVERED_ORDER_COLUMNS,
    "customer_drops": DELIVERED_CUSTOMER_COLUMNS,
    "product_drops": DELIVERED_PRODUCT_COLUMNS,
    "region_drops": DELIVERED_REGION_COLUMNS,
    "drifted_order_drops": """
        order_id string, customer_id string, product_id string, order_date string,
        quantity string, total_amount string, sales_channel string, coupon_code string,
        gift_note string, delivered_at timestamp""",
    "sales_source": f"{SALE_COLUMNS}, inserted_at timestamp",
    "sheet_lines": "line_no bigint, line_text string",
    "sheet_change_lines": "line_no bigint, line_text string",
}

# The header lines of the two CSV exports; the archive holds only their data lines.
CSV_HEADERS = {
    "sheet_lines": (
        "Cust ID,Buyer's Name, Item-Type ,Order Date,Units Sold,Unit Cost (Est.),Paid (=Y/N)"
    ),
    "sheet_change_lines": (
        "Cust. ID,Buyers Name,Item/Type,Order-Date, Units Sold ,Unit Cost Est.,Paid Y/N"
    ),
}

# Approximate bytes of Parquet that a micro-batch reads per shuffle partition.
BATCH_BYTES_PER_PARTITION = 256 * 1024 * 1024


@dataclass(frozen=True)
class Archive:
    """The feeds in ``folder``, each in a file or folder named ``<feed>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, feed: str) -> DataFrame:
        """Read all rows of a feed."""
        return self.spark.read.schema(SCHEMAS[feed]).parquet(
            f"{self.folder}/{feed}.parquet"
        )

    def stream(self, feed: str) -> DataFrame:
        """Read a feed in place as a file stream, with micro-batches sized for the cluster."""
        batch_bytes = BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(self.spark)
        reader = self.spark.readStream.schema(SCHEMAS[feed]).options(
            **files.MAX_FILE_AGE_OPTIONS
        )
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
            self.pattern(feed)
        )

    def pattern(self, *feeds: str) -> str:
        """Return a glob for the feeds. Unlike a plain path, it lets a stream read a single file."""
        return f"{self.folder}/{{{','.join(feeds)}}}.parquet"

    def arrival_times(self, feed: str) -> list[datetime]:
        """Return a feed's distinct delivery timestamps in ascending order."""
        timestamps = (
            self.read(feed).select(unix_micros(_get_arrival_column(feed))).distinct()
        )
        return sorted(from_micros(micros) for (micros,) in timestamps.collect())

    def delivery(self, feed: str, timestamp: datetime) -> DataFrame:
        """Return the rows that arrived at ``timestamp``."""
        return self.read(feed).where(
            col(_get_arrival_column(feed)) == instant(timestamp)
        )

    def as_of(self, feed: str, timestamp: datetime) -> DataFrame:
        """Return the rows that arrived at or before ``timestamp``."""
        return self.read(feed).where(
            col(_get_arrival_column(feed)) <= instant(timestamp)
        )

    def replay(self, landing_folders: Mapping[str, str]) -> Iterator[datetime]:
        """Replay deliveries into the feeds' landing folders in order, yielding each arrival time.

        Each feed is partitioned by arrival time in one pass, so landing a delivery is a file move.
        Schema-drifted orders are rewritten instead, to drop columns absent from the original files.
        """
        staging_folder = create_scratch_folder(self.spark, "deliveries")

        def stage_feed(feed: str) -> list[str]:
            df = self.read(feed).withColumn(
                "_at", unix_micros(_get_arrival_column(feed))
            )
            df.write.partitionBy("_at").parquet(
                f"{staging_folder}/{feed}", compression=ROW_CODEC
            )
            return files.list_matching_names(
                self.spark, f"{staging_folder}/{feed}/_at=*"
            )

        feeds_by_arrival = defaultdict(list)
        for feed, partitions in zip(
            landing_folders, run_concurrently(self.spark, stage_feed, landing_folders)
        ):
            for partition in partitions:
                feeds_by_arrival[int(partition.removeprefix("_at="))].append(feed)
        for arrival_micros, feeds in sorted(feeds_by_arrival.items()):
            for feed in feeds:
                staged_path = f"{staging_folder}/{feed}/_at={arrival_micros}"
                landing_path = f"{landing_folders[feed]}/{feed}-{arrival_micros}"
                if feed == "drifted_order_drops":
                    write_to_landing(
                        select_populated_columns(self.spark.read.parquet(staged_path)),
                        landing_path,
                    )
                else:
                    files.move(self.spark, staged_path, landing_path)
            yield from_micros(arrival_micros)

    def export_csv(self, feed: str, folder: str) -> None:
        """Write a feed's lines as CSV files in parallel, with a header in each file."""
        # Add a blank line so that an empty export still produces a file with a header.
        blank_line = self.spark.range(1, numPartitions=1).select(lit(""))
        lines = self.read(feed).select("line_text").union(blank_line)
        is_first_in_partition = get_partition_offset(monotonically_increasing_id()) == 0
        text = concat_ws(
            "\n", when(is_first_in_partition, CSV_HEADERS[feed]), "line_text"
        )
        lines.select(text).write.mode("append").option("maxRecordsPerFile", 0).text(
            folder
        )


def write_to_landing(df: DataFrame, folder: str) -> None:
    """Append rows to a landing folder as new Parquet files."""
    df.write.mode("append").parquet(folder, compression=ROW_CODEC)


def select_populated_columns(delivery: DataFrame) -> DataFrame:
    """Drop a delivery's all-null columns, since the archive fills absent columns with nulls."""
    columns = [quoted(name) for name in delivery.columns]
    non_null_counts = delivery.agg(*map(F.count, columns)).first()
    return delivery.select(
        [name for name, count in zip(columns, non_null_counts) if count]
    )


def _get_arrival_column(feed: str) -> str:
    return "inserted_at" if feed == "sales_source" else "delivered_at"
