"""Data quality checks run at the end of the Silver job. Violations are reported but never fail the run."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.dedup import count_duplicates
from cartilha.operators.joins import find_orphan_codes
from cartilha.operators.reshape import union_aligned
from cartilha.silver.targets import PLACE_COLUMNS
from cartilha.sources.scratch import create_local_df
from cartilha.sources.tables import Namespace

log = logging.getLogger(__name__)


def check_silver(
    silver: Namespace,
    municipality_lookup: DataFrame,
    target_key: Sequence[str] = (*PLACE_COLUMNS, "ano_meta"),
) -> DataFrame:
    """Return one row per check on the stored Silver tables, with its ``violations`` count and ``passed`` flag.

    ``targets_duplicated`` counts rows beyond the first per ``target_key``. The default key is location and target
    year, so other networks and later revisions count as duplicates; add ``rede`` and ``ano`` to count only conflicts.
    """
    orphans = find_orphan_codes(
        silver["alunos"].read(), municipality_lookup, "id_municipio"
    )
    counts = {
        "states_unmatched": silver["uf"]
        .read()
        .filter("nome_uf IS NULL")
        .groupBy()
        .count(),
        "municipalities_unmatched": silver["municipio"]
        .read()
        .filter("nome_municipio IS NULL")
        .groupBy()
        .count(),
        "students_orphaned": orphans.agg(F.zeroifnull(F.sum("row_count"))),
        "targets_duplicated": count_duplicates(silver["metas"].read(), target_key),
    }
    results = union_aligned(
        count.toDF("violations").select(F.lit(name).alias("check_name"), "violations")
        for name, count in counts.items()
    )
    return results.withColumn("passed", F.col("violations") == 0)


def report_checks(silver: Namespace, municipality_lookup: DataFrame) -> DataFrame:
    """Run the checks eagerly, log each result (failures as warnings) and return the results."""
    checks = check_silver(silver, municipality_lookup)
    results = checks.collect()
    for name, violations, passed in results:
        log.log(
            logging.INFO if passed else logging.WARNING,
            "check %s: %d violations",
            name,
            violations,
        )
    return create_local_df(silver.spark, results, checks.schema)
