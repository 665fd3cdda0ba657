"""Workspaces resolve the inputs and output tables of a query.

Most queries support two modes. Given a lake, they read its Bronze and Silver tables and write back to the same
lake. Given a source folder path, they clean the required data on the fly and write to a new scratch lake,
which is useful for ad hoc analysis.
"""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.bronze.ingest import LINEAGE_COLUMNS
from cartilha.domain import (
    LEGACY_EVENTS,
    EVENT_TABLES,
    LITERACY_CUTOFF,
    STUDENT_KEY,
    target_table,
)
from cartilha.gold.build import INDICATOR, write_indicator
from cartilha.operators.reshape import union_aligned
from cartilha.silver.indicators import municipality_directory
from cartilha.silver.student_table import write_students
from cartilha.silver.students import BEST_RESULT, clean_students, union_results
from cartilha.silver.targets import unpivot_targets
from cartilha.sources.csv import DECLARED_SCHEMAS
from cartilha.sources.folder import (
    file_stream_reader,
    has_table,
    read_table,
    stream_table,
)
from cartilha.sources.lake import Lake
from cartilha.sources.landing import (
    CORRECTION_SCHEMA,
    RECEIVED_EVENT_SCHEMA,
    Landing,
    parse_events,
)
from cartilha.sources.scratch import create_local_df
from cartilha.sources.tables import Table
from cartilha.streaming.runner import StreamConfig

_LANDED_FILES = "landing_eventos"
_MUNICIPALITY_DIRECTORY = "diretorio_municipio"


class Workspace(ABC):
    """Provides query inputs and the ``lake`` that output tables are written to."""

    lake: Lake
    cutoff: float = LITERACY_CUTOFF
    continuous: bool = False
    lands_bundled: bool = True

    @abstractmethod
    def has(self, name: str) -> bool:
        """Return whether the named source table exists."""

    @abstractmethod
    def loaded(self, name: str) -> DataFrame:
        """Read a source table, including any lineage columns. ``alunos_streaming`` returns all ingested events."""

    @abstractmethod
    def students(self, granularity: str = "id_municipio") -> DataFrame:
        """Return Silver students with at least this location granularity: ``id_municipio``, ``rede`` or ``id_escola``."""

    @abstractmethod
    def targets(self, *levels: str) -> DataFrame:
        """Return the targets for the given levels, with one row per target year."""

    @abstractmethod
    def landed_files(self, streaming: bool) -> DataFrame:
        """Return the name, arrival time and content of each file in the landing zone."""

    @abstractmethod
    def events(self, streaming: bool) -> DataFrame:
        """Return the measurement events consumed by the streaming jobs."""

    @abstractmethod
    def corrections(self) -> DataFrame:
        """Return a stream of corrected versions of landed files."""

    def raw(self, name: str) -> DataFrame:
        """Read a source table as published, without lineage columns."""
        return self.loaded(name).drop(*LINEAGE_COLUMNS)

    def is_outdated(self, table: Table, *sources: str) -> bool:
        """Return whether ``table`` is missing or any of its Bronze sources has been reloaded since it was built."""
        return not table.exists() or any(
            table.is_older_than(self.lake.bronze[name]) for name in sources
        )

    def event_sources(self) -> list[str]:
        """Return the event source names for :meth:`loaded`; empty if the Silver students were built without events."""
        return (
            [LEGACY_EVENTS]
            if self.lake.silver["alunos"].properties().get("with_events")
            else []
        )

    def student_table(self) -> Table:
        """Return the Silver students table, rebuilding it with its previous settings if it is missing or stale."""
        table = self.lake.silver["alunos"]
        if self.is_outdated(table, "alunos"):
            events = [self.loaded(name) for name in self.event_sources()]
            write_students(
                union_results(self.loaded("alunos"), *events),
                table,
                self.cutoff,
                bool(events),
            )
        return table

    def indicator_table(self) -> Table:
        """Return the Gold indicator table, rebuilding it from the Silver students if it is missing or stale."""
        students = self.student_table()
        table = self.lake.gold[INDICATOR]
        if not table.exists() or table.is_older_than(students):
            write_indicator(students.read(), self.directory(optional=True), table)
        return table

    def directory(self, optional: bool = False) -> DataFrame:
        """Return the municipality lookup table, or an empty DataFrame if it is missing and ``optional`` is set."""
        if optional and not self.has(_MUNICIPALITY_DIRECTORY):
            return municipality_directory(
                create_local_df(
                    self.lake.spark, [], DECLARED_SCHEMAS[_MUNICIPALITY_DIRECTORY]
                )
            )
        return municipality_directory(self.raw(_MUNICIPALITY_DIRECTORY))

    def schedule(self, stream_name: str) -> StreamConfig:
        return StreamConfig(self.lake.checkpoint(stream_name), self.continuous)


class LakeWorkspace(Workspace):
    """Workspace backed by a lake. Streams read the ``landing`` folder and keep running if ``continuous`` is set.

    Corrected files arrive in the ``corrections`` folder, bundled as Parquet and each identified by ``id_correcao``.
    """

    def __init__(
        self,
        lake: Lake,
        landing: Landing | None = None,
        continuous: bool = False,
        corrections: str | None = None,
    ):
        self.lake = lake
        self.continuous = continuous
        self.lands_bundled = bool(landing and landing.bundled)
        self._landing = landing
        self._corrections = corrections

    @property
    def cutoff(self) -> float:
        """The literacy cutoff used to flag the Silver students, so that all reports stay consistent with that table."""
        return self.lake.silver["alunos"].properties().get("cutoff", LITERACY_CUTOFF)

    def has(self, name: str) -> bool:
        return self.lake.bronze[name].exists()

    def loaded(self, name: str) -> DataFrame:
        bronze = self.lake.bronze
        if name != LEGACY_EVENTS:
            return bronze[name].read()
        empty_df = create_local_df(self.lake.spark, [], RECEIVED_EVENT_SCHEMA)
        event_dfs = [
            bronze[table].read() for table in EVENT_TABLES if bronze[table].exists()
        ]
        return union_aligned([empty_df, *event_dfs]).drop("arquivo")

    def students(self, granularity: str = "id_municipio") -> DataFrame:
        return self.lake.silver["alunos"].read()

    def targets(self, *levels: str) -> DataFrame:
        return (
            self.lake.silver["metas"].read().filter(F.col("abrangencia").isin(*levels))
        )

    def landed_files(self, streaming: bool) -> DataFrame:
        if self._landing is None:
            raise ValueError(
                "This query reads landed files, but no landing folder was given."
            )
        return (
            self._landing.stream(self.lake.spark)
            if streaming
            else self._landing.read(self.lake.spark)
        )

    def events(self, streaming: bool) -> DataFrame:
        return parse_events(self.landed_files(streaming)).select(
            RECEIVED_EVENT_SCHEMA.names
        )

    def corrections(self) -> DataFrame:
        if self._corrections is None:
            raise ValueError(
                "This query reads corrected files, but no folder of corrections was given."
            )
        return (
            file_stream_reader(self.lake.spark)
            .schema(CORRECTION_SCHEMA)
            .parquet(self._corrections)
        )


class FolderWorkspace(Workspace):
    """Workspace backed by a source folder, with events in ``alunos_streaming`` and files in ``landing_eventos``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = {}

    @cached_property
    def lake(self) -> Lake:
        return Lake.scratch(self._spark)

    def has(self, name: str) -> bool:
        return has_table(self._spark, self.folder, name)

    def loaded(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self._spark, self.folder, name)
        return self._tables[name]

    def students(self, granularity: str = "id_municipio") -> DataFrame:
        # Later tie-breakers cannot affect earlier ones, so prune unneeded columns to avoid reading and shuffling them.
        location_cols = BEST_RESULT.lowest[: BEST_RESULT.lowest.index(granularity) + 1]
        return clean_students(
            self.raw("alunos").select(
                *STUDENT_KEY, *BEST_RESULT.highest, *location_cols
            )
        )

    def targets(self, *levels: str) -> DataFrame:
        return unpivot_targets(
            {level: self.raw(target_table(level)) for level in levels}
        )

    def landed_files(self, streaming: bool) -> DataFrame:
        return (
            stream_table(self._spark, self.folder, _LANDED_FILES)
            if streaming
            else self.raw(_LANDED_FILES)
        )

    def events(self, streaming: bool) -> DataFrame:
        return (
            stream_table(self._spark, self.folder, LEGACY_EVENTS)
            if streaming
            else self.raw(LEGACY_EVENTS)
        )

    def corrections(self) -> DataFrame:
        return stream_table(self._spark, self.folder, "landing_correcoes")


type Data = str | Lake | Workspace


def get_workspace(spark: SparkSession, data: Data) -> Workspace:
    """Return a workspace for a source folder or lake. An existing workspace is returned unchanged."""
    if isinstance(data, Workspace):
        return data
    return (
        LakeWorkspace(data) if isinstance(data, Lake) else FolderWorkspace(spark, data)
    )
