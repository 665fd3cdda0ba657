"""Lossless CSV reading and writing.

The dialect is comma-delimited UTF-8 with a header, and quotes are doubled inside quoted fields. An unquoted empty
field is null and ``""`` is an empty string. Whitespace and line breaks inside a field are preserved.
"""

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import TARGET_YEARS, target_column
from cartilha.sources.files import escape_glob

_INDICATOR_DDL = "ano bigint, rede string, serie bigint, taxa_alfabetizacao double, media_portugues double"
_TARGET_DDL = "ano bigint, rede string, taxa_alfabetizacao double, " + ", ".join(
    f"{target_column(year)} double" for year in TARGET_YEARS
)

# DDL schema of each source, in the column order of its CSV download.
DECLARED_SCHEMAS = {
    "uf": f"sigla_uf string, {_INDICATOR_DDL}, regiao string",
    "municipio": f"id_municipio string, {_INDICATOR_DDL}, sigla_uf string",
    "meta_brasil": _TARGET_DDL,
    "meta_uf": f"sigla_uf string, {_TARGET_DDL}",
    "meta_municipio": f"id_municipio string, {_TARGET_DDL}",
    "alunos": (
        "id_aluno string, ano bigint, id_municipio string, id_escola bigint, rede string, "
        "proficiencia string, peso_aluno double"
    ),
    "diretorio_uf": "sigla string, id_uf string, nome string, regiao string",
    "diretorio_municipio": (
        "id_municipio string, nome string, id_uf string, sigla_uf string, nome_uf string, nome_regiao string"
    ),
}

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With any of these options, record boundaries can no longer be detected by counting quotes.
_DIALECT_OVERRIDE_KEYS = {
    "quote",
    "escape",
    "encoding",
    "charset",
    "linesep",
    "multiline",
}


def read_csv(spark: SparkSession, path: str, schema: str, **options: str) -> DataFrame:
    """Read CSV files with ``schema``, failing on a mismatched header or a malformed row.

    A parallel pre-scan detects files with multiline fields. Each of those must be read by a single task; all
    other files are splittable. Passing ``multiLine`` applies that setting to all files and skips the pre-scan.
    """
    # Spark reads every field that equals nullValue as null, so use a sentinel that no file contains.
    strict_options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }

    def read_files(paths: list[str], multi_line: bool) -> DataFrame:
        return (
            spark.read.options(
                **(_DIALECT | strict_options | {"multiLine": multi_line} | options)
            )
            .schema(schema)
            .csv(paths)
        )

    if _DIALECT_OVERRIDE_KEYS & set(map(str.lower, options)):
        return read_files([path], True)
    line = F.col("value")
    # A whitespace-only line would be skipped if the file were read line by line.
    needs_multiline = (F.regexp_count(line, F.lit('"')) % 2 == 1) | line.rlike(
        r"\A[\x00-\x20]+\z"
    )
    file_flags = (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(F.bool_or(needs_multiline))
        .collect()
    )
    splittable_paths, multiline_paths = (
        [escape_glob(unquote(uri)) for uri, flag in file_flags if flag == multi_line]
        for multi_line in (False, True)
    )
    return read_files(splittable_paths, False).union(read_files(multiline_paths, True))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files that round-trip through :func:`read_csv`."""
    df.write.options(**_DIALECT, lineSep="\n").csv(path)
