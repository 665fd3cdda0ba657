"""Versioned tables that stay readable during overwrites.

Overwriting a directory in place deletes the old data before the new data exists. Instead, each write goes to a new
directory, and only then is the table's view repointed at it. Rows that streams and merges append between writes go
to a second table, which the view combines with the base version::

    <table>/versions/<time>/          data files of one version
    <table>/added/_since=<time>/      rows appended since that version
    <table>/definitions/<time>.json   catalog metadata, for sessions without a persistent metastore

Each table supports only one writer at a time.
"""

import json
import logging
import threading
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.session import run_concurrently
from cartilha.sources import catalog
from cartilha.sources.files import HadoopFileSystem, generate_timestamped_name

log = logging.getLogger(__name__)

# Partition column of the appended rows: the base version they were appended to.
SINCE = "_since"

# Table property keys: the time of the last full refresh, and whether the table is appended to in place.
BUILT = "built"
IS_LOG = "is_log"

_UNION_QUERY_TEMPLATE = (
    "SELECT {columns} FROM {stored} UNION ALL SELECT {columns} FROM {added}"
)


@dataclass(frozen=True)
class TableDefinition:
    """Metadata that defines a table's version, schema, partitioning and view query."""

    label: str
    version: str
    columns: str
    file_format: str
    partition_by: list[str]
    properties: dict
    # Maps each partition that was not rewritten to the version that contains it.
    kept: dict[str, str] = field(default_factory=dict)
    # The active partition of appended rows, their schema, and the query that combines ``{stored}`` and ``{added}``.
    since: str = ""
    added_columns: str = ""
    query: str = "SELECT * FROM {stored}"
    previous_label: str = ""


class AppendTarget(NamedTuple):
    """The target table for appended rows, its file format, and the partition column required on each row."""

    table: str
    file_format: str
    since: Column


class Namespace:
    """A catalog namespace and the storage location of its tables. Use ``namespace["name"]`` to get a table."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.name = catalog.validate_identifier(name)
        self.name_of_files = f"{name}_files"
        self.file_format = file_format
        self._location = (
            location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}.db"
        )
        self._tables: dict[str, Table] = {}
        self._created = False
        self._creating = threading.Lock()

    @cached_property
    def files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self._location)

    @cached_property
    def location(self) -> str:
        return self.files.qualified(self._location)

    def create(self) -> None:
        """Create this namespace and the one for its backing external tables, if they do not exist."""
        with self._creating:
            if not self._created:
                for name in (self.name, self.name_of_files):
                    catalog.create_namespace(self.spark, name, self.location)
                self._created = True

    def tables(self) -> list["Table"]:
        """List the tables written to the namespace's location, sorted by name."""
        definition_dirs = self.files.matching(self.location, "*/definitions")
        return [
            table
            for table in (self[path.split("/")[-2]] for path in definition_dirs)
            if table.exists()
        ]

    def __getitem__(self, name: str) -> "Table":
        return self._tables.setdefault(name, Table(self, name))


class Table:
    """A versioned table in a :class:`Namespace`. A table defined elsewhere under the same name is read-only."""

    def __init__(self, namespace: Namespace, name: str):
        self.namespace = namespace
        self.spark = namespace.spark
        self.short_name = catalog.validate_identifier(name)
        self.name = f"{namespace.name}.{name}"
        self.location = f"{namespace.location}/{name}"
        self._files = namespace.files
        self._registering = threading.Lock()
        self._definitions: dict[str, TableDefinition] = {}

    def definition(self) -> TableDefinition | None:
        """Return the current definition, first re-registering the table if it is missing from the catalog."""
        with self._registering:
            label = catalog.get_view_label(self.spark, self.name, self.location)
            if label is None and (
                definition_paths := self._files.matching(
                    self.location, "definitions/*.json"
                )
            ):
                label = basename(definition_paths[-1]).removesuffix(".json")
                self._create_external_tables(self._load(label))
                self._point_at(self._load(label))
        return self._load(label) if label else None

    def exists(self) -> bool:
        return (
            self.spark.catalog.tableExists(self.name) or self.definition() is not None
        )

    def properties(self) -> dict:
        """Return the table properties, or an empty dict if the table is missing or was defined elsewhere."""
        definition = self.definition()
        return definition.properties if definition else {}

    def is_older_than(self, source: "Table") -> bool:
        """Return whether ``source`` was fully refreshed more recently than this table."""
        return self.properties().get(BUILT, "") < source.properties().get(BUILT, "")

    def read(self) -> DataFrame:
        definition = self.definition()
        if definition is None and not self.exists():
            raise LookupError(f"Table {self.name} has not been written yet.")
        return self._rows(definition) if definition else self.spark.table(self.name)

    def read_stored(self) -> DataFrame:
        """Read the base rows from the last write, excluding rows appended since."""
        return self._rows(replace(self._own(), since=""))

    def read_added(self) -> DataFrame | None:
        """Read the rows appended since the last write, or return None if there is no active append partition."""
        definition = self._own()
        return (
            self._rows(replace(definition, query="SELECT * FROM {added}"))
            if definition.since
            else None
        )

    def read_over(self, stored: DataFrame) -> DataFrame:
        """Read the table using ``stored``, a subset of :meth:`read_stored`, in place of its base rows."""
        definition = self._own()
        if not definition.since:
            return stored
        self.spark.catalog.refreshTable(self._external_name(definition.label, "added"))
        return self.spark.sql(self._query(definition, stored="{part}"), part=stored)

    def versions(self) -> list[str]:
        """Return the timestamped version of each full refresh, oldest first."""
        versions, label = [], self._own().label
        while label:
            versions.append(self._load(label).properties[BUILT])
            label = self._load(versions[-1]).previous_label
        return versions[::-1]

    def read_version(self, index: int) -> DataFrame:
        """Read the snapshot written by a full refresh: 0 is the first, -1 the latest, -2 the previous one."""
        return self._scan(self._load(self.versions()[index]))

    def current_folders(self) -> list[str]:
        """Return the active data directories. All other data files under the table's location are historical."""
        definition = self._own()
        base_dirs = (
            self._partitions(definition).values()
            if definition.partition_by
            else [self._home(definition.version)]
        )
        return [*base_dirs, *self._added_partition(definition).values()]

    def overwrite(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        properties: Mapping | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Overwrite the data and schema, and return the written row count. ``df`` may be derived from this table.

        ``verify`` is called with the written data before the commit, and may raise to abort it.
        """
        current_def = self._own() if self.exists() else None
        return self._write(
            df, self._new(df.schema, partition_by, properties), current_def, verify
        )

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table and read it back, preserving the column order of ``df``."""
        self.overwrite(df, partition_by)
        return self.read().select(df.columns)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_values: Collection[str | None],
        properties: Mapping | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        absorbs_added: bool = False,
    ) -> None:
        """Atomically overwrite the partitions in ``partition_values`` with ``df``, leaving all other files untouched.

        Rows appended since the last write remain visible, unless ``absorbs_added`` marks them as compacted into ``df``.
        """
        current_def = self._own()
        version = generate_timestamped_name()
        retained_partitions = {
            name: path.removeprefix(self._home("")).partition("/")[0]
            for name, path in self._partitions(current_def).items()
            if catalog.parse_partition_values(name)[current_def.partition_by[0]]
            not in partition_values
        }
        merged_properties = current_def.properties | dict(properties or {})
        new_def = replace(
            current_def,
            label=version,
            version=version,
            kept=retained_partitions,
            properties=merged_properties,
        )
        if absorbs_added:
            new_def = replace(
                new_def, since="", added_columns="", query=TableDefinition.query
            )
        cast_columns = [
            F.col(column.name).cast(column.dataType)
            for column in StructType.fromDDL(current_def.columns)
        ]
        self._write(
            df.select(cast_columns).filter(
                has_value(current_def.partition_by[0], partition_values)
            ),
            new_def,
            current_def,
            verify,
        )

    def create_if_missing(
        self,
        schema: StructType,
        partition_by: Sequence[str] = (),
        properties: Mapping | None = None,
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._switch(self._empty(schema, partition_by, properties), None)

    def alter(self, **properties) -> None:
        """Set table properties without modifying any data files."""
        current_def = self._own()
        self._amend(current_def, properties=current_def.properties | properties)

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append rows in place to an append-only log table. The cost is independent of the table's size."""
        self.create_if_missing(df.schema, partition_by, {IS_LOG: True})
        current_def = self._own()
        if current_def.partition_by:
            name = self._external_name(current_def.label)
            df.select(self.spark.table(name).columns).write.insertInto(name)
        else:
            # Write by path, because inserting by name would list every file of an unpartitioned table.
            df.write.save(
                self._home(current_def.version), current_def.file_format, "append"
            )

    def prepare_stream(self, schema: StructType, **properties) -> AppendTarget:
        """Define the view as the union of the base and appended rows, and return the append target.

        Creates the table if it does not exist, sets ``properties``, and adds any new columns in ``schema``.
        New columns are null in existing rows.
        """
        current_def = self._own() if self.exists() else None
        schema_ddl = _to_nullable_ddl(schema)
        base_def = current_def or self._empty(schema, (), None)
        changes = {
            "columns": schema_ddl,
            "added_columns": schema_ddl,
            "properties": base_def.properties | properties,
        }
        changes |= {
            "since": base_def.since or base_def.version,
            "query": _UNION_QUERY_TEMPLATE,
        }
        new_def = (
            self._amend(current_def, **changes)
            if current_def
            else self._switch(replace(base_def, **changes), None)
        )
        return self._additions(new_def)

    def prepare_changes(self, schema: StructType, query: str) -> AppendTarget:
        """Define the view as ``query``, and return the append target for rows with ``schema``.

        In the query, ``{stored}`` is the base rows, ``{added}`` the appended rows and ``{columns}`` the column list.
        """
        current_def = self._own()
        since = current_def.since or current_def.version
        return self._additions(
            self._amend(
                current_def,
                since=since,
                added_columns=_to_nullable_ddl(schema),
                query=query,
            )
        )

    def _additions(self, definition: TableDefinition) -> AppendTarget:
        since_column = F.lit(definition.since).alias(SINCE)
        return AppendTarget(
            self._external_name(definition.label, "added"),
            definition.file_format,
            since_column,
        )

    def _own(self) -> TableDefinition:
        if definition := self.definition():
            return definition
        if self.exists():
            raise RuntimeError(
                f"{self.name} was defined by others; only a managed namespace would replace it."
            )
        raise LookupError(f"Table {self.name} has not been written yet.")

    def _new(
        self,
        schema: StructType,
        partition_by: Sequence[str],
        properties: Mapping | None,
    ) -> TableDefinition:
        version = generate_timestamped_name()
        table_properties = {BUILT: version, **(properties or {})}
        return TableDefinition(
            version,
            version,
            _to_nullable_ddl(schema),
            self.namespace.file_format,
            list(partition_by),
            table_properties,
        )

    def _empty(
        self,
        schema: StructType,
        partition_by: Sequence[str],
        properties: Mapping | None,
    ) -> TableDefinition:
        new_def = self._new(schema, partition_by, properties)
        self._files.make_folder(self._home(new_def.version))
        return new_def

    def _write(
        self,
        df: DataFrame,
        new_def: TableDefinition,
        current_def: TableDefinition | None,
        verify: Callable | None,
    ) -> int:
        df.write.save(
            self._home(new_def.version),
            new_def.file_format,
            partitionBy=new_def.partition_by,
        )
        if verify:
            verify(self._scan(new_def))
        # The count reads only file footers. An Observation would avoid that read, but in Spark 4.1 it makes the
        # session non-serializable, which breaks MLlib classifiers in that session.
        row_count, _ = run_concurrently(
            self.spark,
            [
                lambda: self._scan(new_def).count(),
                lambda: self._switch(new_def, current_def),
            ],
        )
        log.info("%s: %d rows stored", self.name, row_count)
        return row_count

    def _amend(self, current_def: TableDefinition, **changes) -> TableDefinition:
        if replace(current_def, **changes) == current_def:
            return current_def
        return self._switch(
            replace(current_def, label=generate_timestamped_name(), **changes),
            current_def,
        )

    def _switch(
        self, new_def: TableDefinition, current_def: TableDefinition | None
    ) -> TableDefinition:
        """Point the view at ``new_def``. External tables of ``current_def`` stay registered for in-flight queries."""
        new_def = self._definitions[new_def.label] = replace(
            new_def, previous_label=current_def.label if current_def else ""
        )
        if current_def and current_def.previous_label:
            self._definitions.pop(current_def.previous_label, None)
            for suffix in ("stored", "added"):
                self.spark.sql(
                    f"DROP TABLE IF EXISTS {self._external_name(current_def.previous_label, suffix)}"
                )
        self._create_external_tables(new_def)
        self._files.write_text(
            self._definition_file(new_def.label), json.dumps(asdict(new_def))
        )
        self._point_at(new_def)
        return new_def

    def _point_at(self, definition: TableDefinition) -> None:
        catalog.point_view(
            self.spark,
            self.name,
            self.location,
            definition.label,
            self._query(definition),
        )

    def _create_external_tables(self, definition: TableDefinition) -> None:
        def create_table(
            suffix: str,
            schema_ddl: str,
            location: str,
            partition_by: Sequence[str],
            partitions: Mapping,
        ) -> None:
            name = self._external_name(definition.label, suffix)
            catalog.create_table(
                self.spark,
                name,
                schema_ddl,
                definition.file_format,
                location,
                partition_by,
                partitions,
            )

        self.namespace.create()
        version_dir = self._home(definition.version)
        create_table(
            "stored",
            definition.columns,
            version_dir,
            definition.partition_by,
            self._partitions(definition),
        )
        if definition.since:
            # Spark would not preserve the declared schema of a table created directly on a file sink's directory.
            added_ddl = f"{definition.added_columns}, {SINCE} STRING"
            create_table(
                "added",
                added_ddl,
                version_dir,
                [SINCE],
                self._added_partition(definition),
            )
            catalog.set_table_location(
                self.spark,
                self._external_name(definition.label, "added"),
                f"{self.location}/added",
            )

    def _query(self, definition: TableDefinition, stored: str | None = None) -> str:
        stored = stored or self._external_name(definition.label)
        added = self._external_name(definition.label, "added")
        columns = ", ".join(
            f"`{name}`" for name in StructType.fromDDL(definition.columns).names
        )
        added_subquery = f"(SELECT * EXCEPT ({SINCE}) FROM {added} WHERE {SINCE} = '{definition.since}')"
        return definition.query.format(
            columns=columns, stored=stored, added=added_subquery
        )

    def _rows(self, definition: TableDefinition) -> DataFrame:
        """Read the current rows, refreshing cached file listings that appends may have made stale."""
        if IS_LOG in definition.properties:
            self.spark.catalog.refreshTable(self._external_name(definition.label))
        if not definition.since:
            return self.spark.table(self._external_name(definition.label))
        self.spark.catalog.refreshTable(self._external_name(definition.label, "added"))
        return self.spark.sql(self._query(definition))

    def _scan(self, definition: TableDefinition) -> DataFrame:
        return self.spark.read.load(
            self._home(definition.version), definition.file_format, definition.columns
        )

    def _partitions(self, definition: TableDefinition) -> dict[str, str]:
        version_dir = self._home(definition.version)
        pattern = "/".join(f"{name}=*" for name in definition.partition_by)
        written_partitions = (
            {
                path.removeprefix(f"{version_dir}/"): path
                for path in self._files.matching(version_dir, pattern)
            }
            if pattern
            else {}
        )
        return written_partitions | {
            name: f"{self._home(version)}/{name}"
            for name, version in definition.kept.items()
        }

    def _added_partition(self, definition: TableDefinition) -> dict[str, str]:
        name = f"{SINCE}={definition.since}"
        return {name: f"{self.location}/added/{name}"} if definition.since else {}

    def _load(self, label: str) -> TableDefinition:
        if label not in self._definitions:
            self._definitions[label] = TableDefinition(
                **json.loads(self._files.read_text(self._definition_file(label)))
            )
        return self._definitions[label]

    def _definition_file(self, label: str) -> str:
        return f"{self.location}/definitions/{label}.json"

    def _home(self, version: str) -> str:
        return f"{self.location}/versions/{version}"

    def _external_name(self, label: str, suffix: str = "stored") -> str:
        return f"{self.namespace.name_of_files}.{self.short_name}_{''.join(filter(str.isalnum, label))}_{suffix}"


def has_value(column: str, values: Collection[str | None]) -> Column:
    """Build a null-aware IN predicate on the column cast to string. Enables partition pruning on partition columns."""
    is_in_values = (
        F.col(column)
        .cast("string")
        .isin([value for value in values if value is not None])
    )
    return is_in_values | F.col(column).isNull() if None in values else is_in_values


def _to_nullable_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()
