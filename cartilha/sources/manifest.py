"""Manifests that list the batch sources and their read configuration."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from cartilha.sources.csv import DECLARED_SCHEMAS, read_csv
from cartilha.sources.files import HadoopFileSystem

FILE_FORMATS = ("parquet", "orc", "json", "csv")


@dataclass(frozen=True)
class Source:
    """A manifest entry that maps the upstream ``dataset.source`` to the Bronze table ``table``.

    Files are expected at ``<location>/<table>.<format>`` unless overridden by ``path``, which is relative to the
    location. Non-file formats are Spark connectors, such as ``jdbc``, configured only through ``options``.
    """

    dataset: str
    source: str
    table: str
    format: str = "parquet"
    path: str | None = None
    schema: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def origin(self) -> str:
        return f"{self.dataset}.{self.source}"

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the full source in parallel on the executors."""
        if self.format not in FILE_FORMATS:
            return spark.read.load(
                format=self.format, schema=self.schema, **self.options
            )
        path = f"{location}/{self.path or f'{self.table}.{self.format}'}"
        if self.format != "csv":
            return spark.read.load(path, self.format, self.schema, **self.options)
        if not self.schema:
            raise ValueError(
                f"CSV source {self.origin} needs a schema; guessing would drop leading zeros."
            )
        return read_csv(spark, path, self.schema, **self.options)


DEFAULT_MANIFEST = (
    Source("avaliacao", "uf", "uf"),
    Source("avaliacao", "municipio", "municipio"),
    Source("avaliacao", "meta_brasil", "meta_brasil"),
    Source("avaliacao", "meta_uf", "meta_uf"),
    Source("avaliacao", "meta_municipio", "meta_municipio"),
    Source("avaliacao", "alunos", "alunos"),
    Source("diretorios", "uf", "diretorio_uf"),
    Source("diretorios", "municipio", "diretorio_municipio"),
)

# The same sources, downloaded as CSV.
CSV_MANIFEST = tuple(
    replace(entry, format="csv", schema=DECLARED_SCHEMAS[entry.table])
    for entry in DEFAULT_MANIFEST
)


def load_manifest(spark: SparkSession, path: str) -> tuple[Source, ...]:
    """Read a manifest from a JSON file: a list of objects with the fields of :class:`Source`."""
    return tuple(
        Source(**entry)
        for entry in json.loads(HadoopFileSystem(spark, path).read_text(path))
    )
