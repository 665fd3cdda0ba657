"""Build Bronze and Silver as managed tables in an existing catalog."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cartilha.bronze.ingest import ingest
from cartilha.domain import LITERACY_CUTOFF
from cartilha.silver.build import SILVER_INPUTS, write_silver_tables
from cartilha.sources.managed import ManagedNamespace, describe_tables
from cartilha.sources.manifest import Source


def build_managed(
    manifest: Iterable[Source],
    sources: str,
    bronze: ManagedNamespace,
    silver: ManagedNamespace,
    cutoff: float = LITERACY_CUTOFF,
) -> DataFrame:
    """Ingest the manifest into ``bronze``, write each Silver table whose inputs exist, and describe both layers.

    Missing schemas are created, tables with the same names are overwritten, and other tables are unchanged.
    """
    ingest(manifest, sources, bronze)
    names = [
        name
        for name, inputs in SILVER_INPUTS.items()
        if all(bronze[table].exists() for table in inputs)
    ]
    write_silver_tables(
        lambda name: bronze[name].read(), silver, cutoff=cutoff, names=names
    )
    return describe_tables({"bronze": bronze, "silver": silver})
