"""Literacy targets, unpivoted from one column per target year to one row per target year."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import TARGET_LEVELS, TARGET_PREFIX
from cartilha.functions.nulls import all_not_null
from cartilha.functions.numbers import cast_to_finite_doubles
from cartilha.operators.dedup import RowOrdering, deduplicate
from cartilha.operators.reshape import union_aligned, unpivot_years

PLACE_COLUMNS = ("abrangencia", "sigla_uf", "id_municipio")

# Prefer the latest revision of a target; resolve conflicts within a revision by taking the highest value.
LATEST_REVISION = RowOrdering(highest=("base_year", "target"))


def unpivot_targets(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union the target tables, keyed by level, into one row per source row and target year."""
    id_cols = [*PLACE_COLUMNS, "ano", "rede", "taxa_alfabetizacao"]
    long_dfs = []
    for level, wide_df in sources.items():
        null_cols = {
            name: F.lit(None).cast("string")
            for name in PLACE_COLUMNS
            if name not in TARGET_LEVELS[level]
        }
        with_location = wide_df.withColumns(null_cols | {"abrangencia": F.lit(level)})
        long_dfs.append(
            unpivot_years(
                with_location, id_cols, TARGET_PREFIX, "ano_meta", "meta_percentual"
            )
        )
    return cast_to_finite_doubles(
        union_aligned(long_dfs), "taxa_alfabetizacao", "meta_percentual"
    )


def clean_targets(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Apply :func:`unpivot_targets` and drop exact duplicates. Revisions and conflicting values are kept."""
    return unpivot_targets(sources).distinct()


def get_effective_targets(
    targets: DataFrame, level: str, issued_ahead: bool = False
) -> DataFrame:
    """Return the effective ``target`` and its ``base_year`` per location, network and ``ano_meta`` at ``level``.

    With ``issued_ahead``, use only targets issued before their target year, to avoid look-ahead bias in forecasts.
    """
    key_cols = [*TARGET_LEVELS[level], "rede", "ano_meta"]
    valid_targets = targets.filter(F.col("abrangencia") == level).filter(
        all_not_null(*key_cols, "meta_percentual")
    )
    if issued_ahead:
        valid_targets = valid_targets.filter(F.col("ano") < F.col("ano_meta"))
    revisions = valid_targets.select(
        *key_cols,
        F.col("ano").alias("base_year"),
        F.col("meta_percentual").alias("target")
    )
    return deduplicate(revisions, key_cols, LATEST_REVISION)
