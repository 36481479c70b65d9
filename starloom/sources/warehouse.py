"""A medallion warehouse with one directory per layer and one subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.names import quoted
from starloom.sources import files
from starloom.sources.ranges import RANGE_WIDTH
from starloom.sources.tables import VersionedTable

LAYERS = ("bronze", "silver", "gold")


class Warehouse:
    """A catalog of the tables under ``location``. Each layer is created on its first write."""

    def __init__(
        self, spark: SparkSession, location: str, range_width: int = RANGE_WIDTH
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._range_width = range_width

    def table(self, layer: str, name: str) -> VersionedTable:
        """Return a table, which may not exist yet. As in SQL, names are case-insensitive."""
        location = f"{self.location}/{layer.lower()}/{name.lower()}"
        return VersionedTable(self.spark, location, self._range_width)

    def bronze(self, name: str) -> VersionedTable:
        """Return a bronze table, which holds raw data."""
        return self.table("bronze", name)

    def silver(self, name: str) -> VersionedTable:
        """Return a silver table, which holds cleaned data."""
        return self.table("silver", name)

    def gold(self, name: str) -> VersionedTable:
        """Return a gold dimension, fact or summary table."""
        return self.table("gold", name)

    def tables(self) -> dict[str, VersionedTable]:
        """Return the existing tables, keyed by ``<layer>_<table>``."""
        return {
            name: table
            for name, table in self._ever_written().items()
            if table.exists()
        }

    def register_views(self, prefix: str = "") -> list[str]:
        """Register every table as a temporary view named ``<prefix><layer>_<table>``.

        Each view is pinned to the current version, so call this again after a load. Views of
        dropped tables are removed. Returns the registered view names.
        """
        view_names = []
        for name, table in self._ever_written().items():
            if table.exists():
                table.read().createOrReplaceTempView(quoted(prefix + name))
                view_names.append(prefix + name)
            else:
                self.spark.catalog.dropTempView(prefix + name)
        return view_names

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query with each table's current version available as ``<layer>_<table>``."""
        self.register_views()
        return self.spark.sql(query)

    def _ever_written(self) -> dict[str, VersionedTable]:
        return {
            f"{layer}_{name}": self.table(layer, name)
            for layer in LAYERS
            for name in files.list_matching_names(
                self.spark, f"{self.location}/{layer}/*"
            )
        }
