"""Checks of raw tables, column by column. Each takes the tables by name."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.domain import (
    EXPECTED_KEYS,
    NETWORKS,
    SCORE_SCALE,
    TARGET_YEARS,
    target_column,
)
from cartilha.functions.nulls import all_not_null
from cartilha.functions.numbers import percent, cast_to_finite_doubles
from cartilha.operators.joins import find_orphan_codes
from cartilha.operators.reshape import union_aligned
from cartilha.session import run_concurrently

type Tables = Mapping[str, DataFrame]


class Between(NamedTuple):
    """The range of a numeric column, bounds included."""

    low: float
    high: float


class ForeignKey(NamedTuple):
    """``table.column`` should hold only values of ``directory.directory_column``."""

    table: str
    column: str
    directory: str
    directory_column: str

    def listed_codes(self, tables: Tables) -> DataFrame:
        return tables[self.directory].select(F.col(self.directory_column).alias("code"))


_PERCENTAGE = Between(0, 100)
_RESULT_DOMAINS = {
    "proficiencia": Between(*SCORE_SCALE),
    "peso_aluno": Between(0.5, 2),
    "rede": set(NETWORKS),
}
_INDICATOR_DOMAINS = {"taxa_alfabetizacao": _PERCENTAGE, "rede": set(NETWORKS)}

# Per table and column, the expected range or the set of allowed words.
EXPECTED_DOMAINS = {
    "alunos": _RESULT_DOMAINS,
    "alunos_streaming": _RESULT_DOMAINS,
    "municipio": _INDICATOR_DOMAINS,
    "meta_municipio": _INDICATOR_DOMAINS
    | {target_column(year): _PERCENTAGE for year in TARGET_YEARS},
}

FOREIGN_KEYS = (
    ForeignKey("alunos", "id_municipio", "diretorio_municipio", "id_municipio"),
    ForeignKey(
        "alunos_streaming", "id_municipio", "diretorio_municipio", "id_municipio"
    ),
    ForeignKey("municipio", "id_municipio", "diretorio_municipio", "id_municipio"),
    ForeignKey("meta_municipio", "id_municipio", "diretorio_municipio", "id_municipio"),
    ForeignKey("uf", "sigla_uf", "diretorio_uf", "sigla"),
    ForeignKey("meta_uf", "sigla_uf", "diretorio_uf", "sigla"),
    ForeignKey("diretorio_municipio", "sigla_uf", "diretorio_uf", "sigla"),
)


def profile_nulls(tables: Tables) -> DataFrame:
    """Per column, how many values are null, NaN or blank text, and their percentage of the rows."""

    def measures(name: str, kind: str) -> dict[str, Column]:
        none = F.lit(0).cast("bigint")
        return {
            "row_count": F.count("*"),
            "null_count": F.count("*") - F.count(name),
            "nan_count": (
                F.count_if(F.isnan(name)) if kind in ("double", "float") else none
            ),
            "blank_count": F.count_if(F.trim(name) == "") if kind == "string" else none,
        }

    profile = union_aligned(
        _aggregate_per_column(
            table, rows, {name: measures(name, kind) for name, kind in rows.dtypes}
        )
        for table, rows in tables.items()
    )
    missing = F.col("null_count") + F.col("nan_count") + F.col("blank_count")
    return profile.withColumn("missing_pct", percent(missing, "row_count"))


def profile_content(tables: Tables, values_per_task: int = 400_000) -> DataFrame:
    """Per column, its nulls, exact distinct values and length of text: a fingerprint for comparing two copies.

    No task holds much more than ``values_per_task`` distinct values. Columns that a sketch shows to have few are
    counted in one pass, and each of the others is dealt over as many tasks as it needs. Calling this runs jobs.
    """

    def measures(name: str, kind: str) -> dict[str, Column]:
        return {
            "row_count": F.count("*"),
            "null_count": F.count("*") - F.count(name),
            "distinct_values": F.count_distinct(name),
            "text_length": (
                F.zeroifnull(F.sum(F.length(name)))
                if kind == "string"
                else F.lit(None).cast("bigint")
            ),
        }

    def profile(table: str, rows: DataFrame) -> DataFrame:
        figures = {name: measures(name, kind) for name, kind in rows.dtypes}
        size = rows.count()
        few = values_per_task // len(figures)
        if size > few:
            estimates = rows.agg(*map(F.approx_count_distinct, figures)).first()
            varied = [
                name
                for name, estimate in zip(figures, estimates, strict=True)
                if estimate > few
            ]
            jobs = [
                partial(_count_distinct, rows, name, -(-size // values_per_task))
                for name in varied
            ]
            for name, count in zip(
                varied, run_concurrently(rows.sparkSession, jobs), strict=True
            ):
                figures[name]["distinct_values"] = F.lit(count).cast("bigint")
        return _aggregate_per_column(table, rows, figures)

    return union_aligned(profile(table, rows) for table, rows in tables.items())


def check_value_ranges(
    tables: Tables,
    domains: Mapping[str, Mapping[str, Between | set[str]]] = EXPECTED_DOMAINS,
) -> DataFrame:
    """Per checked column, how many non-null values are too low, too high or of no valid kind at all."""

    def measures(name: str, domain: Between | set[str]) -> dict[str, Column]:
        number = F.col(f"_{name}")
        none = F.lit(0).cast("bigint")
        if isinstance(domain, Between):
            low = F.count_if(number < domain.low)
            high = F.count_if(number > domain.high)
            valid = F.count(number)
        else:
            low = none
            high = none
            valid = F.count_if(F.col(name).isin(sorted(domain)))
        return {
            "checked": F.count(name),
            "too_low": low,
            "too_high": high,
            "invalid": F.count(name) - valid,
        }

    def check(table: str) -> DataFrame:
        rules = domains[table]
        numeric = {
            f"_{name}": F.col(name)
            for name, domain in rules.items()
            if isinstance(domain, Between)
        }
        rows = cast_to_finite_doubles(tables[table].withColumns(numeric), *numeric)
        return _aggregate_per_column(
            table,
            rows,
            {name: measures(name, domain) for name, domain in rules.items()},
        )

    violations = F.col("too_low") + F.col("too_high") + F.col("invalid")
    return union_aligned(map(check, domains)).withColumn("passed", violations == 0)


def count_duplicate_keys(
    tables: Tables, keys: Mapping[str, Sequence[str]] = EXPECTED_KEYS
) -> DataFrame:
    """Per table, its repeated rows and repeated keys; ``conflicting_keys`` have rows that differ."""

    def check(table: str, rows: DataFrame) -> DataFrame:
        per_key = (
            rows.groupBy(*rows.columns)
            .agg(F.count("*").alias("_copies"))
            .groupBy(*keys[table])
            .agg(F.sum("_copies").alias("_rows"), F.count("*").alias("_variants"))
        )
        row_count = F.zeroifnull(F.sum("_rows"))
        return per_key.agg(
            F.lit(table).alias("table_name"),
            row_count.alias("row_count"),
            F.zeroifnull(F.sum("_variants")).alias("distinct_rows"),
            F.count("*").alias("distinct_keys"),
            (row_count - F.count("*")).alias("excess_rows"),
            F.count_if(F.col("_variants") > 1).alias("conflicting_keys"),
            F.zeroifnull(F.max("_rows")).alias("largest_group"),
        )

    return union_aligned(check(table, rows) for table, rows in tables.items())


def find_orphan_keys(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Each code, null included, that a table uses and its directory lacks, with the number of rows that use it."""

    def check(link: ForeignKey) -> DataFrame:
        used = tables[link.table].select(F.col(link.column).alias("code"))
        return find_orphan_codes(used, link.listed_codes(tables), "code").select(
            F.lit(link.table).alias("table_name"),
            F.lit(link.column).alias("column_name"),
            "code",
            F.when(F.col("code").isNull(), "null_key")
            .otherwise("unknown_key")
            .alias("problem"),
            "row_count",
        )

    return union_aligned(map(check, foreign_keys))


def suggest_code_repairs(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """The unknown codes that are only a listed ``proposed_code`` misspelt: padded, in lower case or ending in ``.0``.

    Silver compares codes exactly and repairs nothing, so this is a list of corrections to send to the source.
    """
    tidied = F.regexp_replace(F.upper(F.trim("code")), r"\.0+\z", "").alias(
        "proposed_code"
    )

    def check(link: ForeignKey) -> DataFrame:
        proposals = find_orphan_keys(tables, [link]).select(
            "table_name", "column_name", "code", tidied, "row_count"
        )
        listed = link.listed_codes(tables).toDF("proposed_code")
        return proposals.join(listed, "proposed_code", "left_semi").select(
            proposals.columns
        )

    return union_aligned(map(check, foreign_keys))


def _count_distinct(rows: DataFrame, name: str, tasks: int) -> int:
    """The exact number of a column's distinct values, of which each task gets its own share to hold."""

    def thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drop the repeats within each batch, so that the copies of a frequent value do not all reach one task."""
        for batch in batches:
            yield (
                batch
                if pa.types.is_nested(batch[0].type)
                else pa.record_batch([batch[0].unique()], batch.schema)
            )

    values = rows.filter(all_not_null(name)).select(name)
    return (
        values.mapInArrow(thinned, values.schema)
        .repartition(tasks, name)
        .distinct()
        .count()
    )


def _aggregate_per_column(
    table: str, rows: DataFrame, measures: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Evaluate the aggregates of all columns in one pass, and lay them out with a row per column."""
    lines = [
        F.struct(
            F.lit(column).alias("column_name"),
            *[value.alias(name) for name, value in aggregates.items()],
        )
        for column, aggregates in measures.items()
    ]
    return rows.agg(F.array(lines).alias("lines")).select(
        F.lit(table).alias("table_name"), F.inline("lines")
    )
