"""Access to the tables stored under a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.scratch import generate_scratch_path
from starloom.sources.table import Table


class Warehouse:
    """Named tables under one root, which defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            root.rstrip("/") if root else generate_scratch_path(spark, "warehouse")
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, schema: str, partition_by: str | None = None) -> Table:
        """Load a table's latest version, validating schema and partitioning; empty if unwritten."""
        return Table.declare(self.spark, self.path(name), schema, partition_by)

    def has(self, name: str) -> bool:
        """Return whether the named table has at least one commit."""
        return Table(self.spark, self.path(name)).latest().version > 0

    def open(self, name: str) -> Table:
        """Load the latest version of an existing table with its stored schema and partitioning."""
        return Table.open(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the latest version of an existing table."""
        return self.open(name).read()

    def store(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or overwrite a table with ``df`` and read it back."""
        schema = df.schema.toNullable().toDDL()
        return self.table(name, schema, partition_by).overwrite(df).read()
