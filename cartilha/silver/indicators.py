"""Published state and municipal indicators, deduplicated by key and enriched with names from the directories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.domain import ASSESSED_GRADE, EXPECTED_KEYS
from cartilha.functions.nulls import all_not_null
from cartilha.functions.numbers import finite, cast_to_finite_doubles
from cartilha.operators.dedup import RowOrdering
from cartilha.operators.joins import enrich_from_directory
from cartilha.operators.reshape import union_aligned
from cartilha.sources.tables import Table

METRIC_COLUMNS = ("taxa_alfabetizacao", "media_portugues")
OPTIONAL_METRIC_COLUMNS = ("percentual_participacao",)


def state_directory(raw_directory: DataFrame) -> DataFrame:
    """Return the state directory with columns renamed to match the other tables."""
    return raw_directory.select(
        F.col("sigla").alias("sigla_uf"), F.col("nome").alias("nome_uf"), "regiao"
    )


def municipality_directory(raw_directory: DataFrame) -> DataFrame:
    """Return the municipality directory with columns renamed to match the other tables."""
    return raw_directory.select(
        "id_municipio",
        F.col("nome").alias("nome_municipio"),
        "sigla_uf",
        "nome_uf",
        "nome_regiao",
    )


def get_metric_columns(indicators: DataFrame) -> list[str]:
    """Return the names of the metric columns present in ``indicators``."""
    return [
        name
        for name in (*METRIC_COLUMNS, *OPTIONAL_METRIC_COLUMNS)
        if name in indicators.columns
    ]


def clean_states(indicators: DataFrame, raw_directory: DataFrame) -> DataFrame:
    """Deduplicate by state, year, network and grade, and add the state's name and region."""
    return _clean(indicators, state_directory(raw_directory), EXPECTED_KEYS["uf"])


def clean_municipalities(indicators: DataFrame, raw_directory: DataFrame) -> DataFrame:
    """Deduplicate by municipality, year, network and grade, and add the municipality's name, state and region."""
    return _clean(
        indicators, municipality_directory(raw_directory), EXPECTED_KEYS["municipio"]
    )


def get_published_rates(
    indicators: DataFrame, location_col: str = "id_municipio"
) -> DataFrame:
    """Return the published literacy rate for the assessed grade, per location, year and network."""
    group_cols = [location_col, "ano", "rede"]
    return (
        indicators.filter(F.col("serie") == ASSESSED_GRADE)
        .groupBy(*group_cols)
        .agg(F.max(finite("taxa_alfabetizacao")).alias("published_rate"))
        .filter(all_not_null(*group_cols, "published_rate"))
    )


def merge_municipalities(
    table: Table, snapshot: DataFrame, raw_directory: DataFrame, audit: Table
) -> DataFrame:
    """Merge a newer full snapshot into the stored municipal indicators, with schema evolution for new columns.

    Returns every key from either side with its ``merge_action``, as recorded in ``audit``. The table is overwritten
    atomically as the last step, and only if the snapshot contains changes.
    """
    existing = table.read()
    incoming = clean_municipalities(_with_finite_metrics(snapshot), raw_directory)
    audit.overwrite(_build_merge_plan(_with_finite_metrics(existing), incoming))
    plan = audit.read()
    if (
        not set(incoming.columns) <= set(existing.columns)
        or not plan.filter("_differs").isEmpty()
    ):
        table.overwrite(
            plan.filter("merge_action != 'deleted'").drop("merge_action", "_differs")
        )
    return plan.drop("_differs")


def _build_merge_plan(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per key, preferring the incoming one, with its action and whether any source column changed."""
    key_cols = EXPECTED_KEYS["municipio"]
    schema_df = union_aligned([incoming, existing]).limit(0)
    data_cols = [name for name in schema_df.columns if not name.startswith("_")]

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return union_aligned([schema_df, df]).select(
            F.struct(*key_cols).alias("key"), F.struct("*").alias(alias)
        )

    old, new = F.col("old"), F.col("new")

    def columns_equal(columns: Sequence[str]) -> Column:
        return F.struct([old[name] for name in columns]) == F.struct(
            [new[name] for name in columns]
        )

    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(columns_equal(METRIC_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    has_changed = old.isNull() | new.isNull() | ~columns_equal(data_cols)
    return (
        pack_as_struct(existing, "old")
        .join(pack_as_struct(incoming, "new"), "key", "full")
        .select(
            F.coalesce(new, old).alias("row"),
            action.alias("merge_action"),
            has_changed.alias("_differs"),
        )
        .select("row.*", "merge_action", "_differs")
    )


def _with_finite_metrics(indicators: DataFrame) -> DataFrame:
    return cast_to_finite_doubles(indicators, *get_metric_columns(indicators))


def _clean(
    indicators: DataFrame, directory: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Join the directory and deduplicate by key, keeping the row with the highest finite metrics unmodified."""
    sort_cols = {
        f"_finite_{name}": finite(name) for name in get_metric_columns(indicators)
    }
    with_sort_cols = indicators.withColumns(sort_cols)
    return enrich_from_directory(
        with_sort_cols,
        directory,
        key_cols[0],
        key_cols,
        RowOrdering(highest=tuple(sort_cols)),
    ).drop(*sort_cols)
