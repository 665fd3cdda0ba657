"""Standard managed tables in an existing catalog, written with Spark's ``saveAsTable``.

A :class:`ManagedNamespace` can replace a lake namespace in the Bronze load and in the Silver job. The table format
then determines whether a table stays readable during an overwrite and whether earlier loads are retained.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.operators.reshape import union_aligned
from cartilha.sources import catalog


class ManagedTable(NamedTuple):
    spark: SparkSession
    name: str
    short_name: str
    table_format: str

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def overwrite(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        properties: Mapping | None = None,
    ) -> int:
        """Overwrite any table with this name, regardless of schema or format, and return the written row count.

        ``properties`` is ignored here; it is only used by the jobs that maintain lake tables.
        """
        df.write.saveAsTable(
            self.name, self.table_format, "overwrite", list(partition_by) or None
        )
        return self.read().count()


class ManagedNamespace:
    """A ``schema`` or ``catalog.schema``. Tables use ``table_format`` unless overridden in ``formats``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        table_format: str = "parquet",
        formats: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = catalog.validate_identifier(name)
        self._table_format = table_format
        self._formats = formats or {}

    def create(self) -> None:
        """Create the schema if it does not exist."""
        catalog.create_namespace(self.spark, self.name)

    def __getitem__(self, name: str) -> ManagedTable:
        qualified_name = f"{self.name}.{catalog.validate_identifier(name)}"
        return ManagedTable(
            self.spark,
            qualified_name,
            name,
            self._formats.get(name, self._table_format),
        )


def describe_tables(layers: Mapping[str, ManagedNamespace]) -> DataFrame:
    """Return the format, managed flag and row count of each table in the given layers, read from the catalog."""

    def describe_table(layer: str, table: ManagedTable, is_managed: bool) -> DataFrame:
        details = {
            row[0]: row[1]
            for row in table.spark.sql(f"DESCRIBE EXTENDED {table.name}").collect()
        }
        metadata_columns = map(
            F.lit, (layer, table.short_name, details["Provider"].lower(), is_managed)
        )
        summary_df = table.read().agg(*metadata_columns, F.count("*"))
        return summary_df.toDF(
            "layer", "table_name", "table_format", "managed", "row_count"
        )

    return union_aligned(
        describe_table(
            layer, namespace[table_info.name], table_info.tableType == "MANAGED"
        )
        for layer, namespace in layers.items()
        for table_info in namespace.spark.catalog.listTables(namespace.name)
        if table_info.tableType in ("MANAGED", "EXTERNAL")
    )
