"""Measurement events in the landing zone: one JSON object per file.

A stream of landed files has the columns ``arquivo`` (file name), ``recebido_em`` (arrival time) and
``conteudo`` (raw content). Landed files must not be renamed or modified: each file name is read only once.
Zero-byte files produce no rows. Spark ignores files whose name starts with ``.`` or ``_``, so a producer can
write under such a name and then rename the file.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from cartilha.functions.json import is_blank, parse_json_object, quote_numbers
from cartilha.functions.times import parse_instant
from cartilha.sources.folder import file_stream_reader

# Declared event schema. Non-nullable fields are required.
EVENT_SCHEMA = (
    StructType()
    .add("id_aluno", StringType(), nullable=False)
    .add("id_municipio", StringType(), nullable=False)
    .add("ano", IntegerType(), nullable=False)
    .add("rede", StringType())
    .add("proficiencia", DoubleType())
    .add("peso_aluno", DoubleType())
    .add("timestamp_evento", StringType(), nullable=False)
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)

RECEIVED_EVENT_SCHEMA = EVENT_SCHEMA.toNullable().add("recebido_em", "timestamp")
LANDED_FILE_SCHEMA = "arquivo string, recebido_em timestamp, conteudo string"
CORRECTION_SCHEMA = f"id_correcao bigint, {LANDED_FILE_SCHEMA}"

# Optional column with the physical file name in the landing directory (the bundle's name for bundled events).
STORED_IN = "stored_in"

# Maps each supported field type to Spark's type names for the compatible JSON values.
_JSON_TYPES = {
    StringType: ["STRING"],
    BooleanType: ["BOOLEAN"],
    IntegralType: ["BIGINT"],
    FractionalType: ["BIGINT", "DECIMAL", "DOUBLE"],
}


class Landing(NamedTuple):
    """A landing directory.

    High-volume producers can deliver events ``bundled``: as Parquet files with one row per event file.
    This avoids the overhead of listing and opening one small file per event.
    """

    folder: str
    bundled: bool = False
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the landed files as a streaming DataFrame."""
        return self._load(file_stream_reader(spark, self.max_files_per_batch))

    def read(self, spark: SparkSession, with_source: bool = False) -> DataFrame:
        """Read all files currently in the directory. ``with_source`` adds the ``STORED_IN`` column."""
        return self._load(spark.read, with_source)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, with_source: bool = False
    ) -> DataFrame:
        file_name = extract_file_name(F.col("_metadata.file_path"))
        source_columns = [file_name.alias(STORED_IN)] if with_source else []
        if self.bundled:
            return (
                reader.schema(LANDED_FILE_SCHEMA)
                .parquet(self.folder)
                .select("*", *source_columns)
            )
        return reader.text(self.folder, wholetext=True).select(
            file_name.alias("arquivo"),
            F.col("_metadata.file_modification_time").alias("recebido_em"),
            F.col("value").alias("conteudo"),
            *source_columns,
        )


def extract_file_name(uri: Column) -> Column:
    """Extract the URL-decoded file name from a URI."""
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def rebalance_by_size(files_df: DataFrame) -> DataFrame:
    """Rebalance landed files across partitions by size. The shuffle costs far less than parsing them.

    An input partition holds either a few dozen individual events or one large bundle. The former would produce
    a small output file per task, and the latter would be parsed on a single core.
    """
    return files_df.hint("rebalance")


def parse_events(files_df: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Parse each non-blank file into a row with its name, the fields of ``schema`` and its arrival time.

    Fields may be strings, numbers, booleans or structs of those. On a type mismatch, a string field keeps its raw
    JSON text and any other field is null. Invalid content never fails the job: a file that is not a single
    complete JSON object yields null for every event field.
    """
    parse_schema = StructType(
        [
            StructField(f.name, f.dataType if _is_string_field(f) else VariantType())
            for f in schema
        ]
    )
    content, event = F.col("conteudo"), F.col("event")
    fields = [_parse_field(event[f.name], f, f"$['{f.name}']") for f in schema]
    parsed = parse_json_object(
        quote_numbers(content, _iter_string_field_names(schema)), parse_schema
    )
    return (
        files_df.filter(~is_blank(content))
        .withColumn("event", parsed)
        .select("arquivo", *fields, "recebido_em")
    )


def validate_events(files_df: DataFrame) -> DataFrame:
    """Validate each file, adding the event fields, a ``status`` and the first failing ``field_name``.

    The status is the first match among ``empty``, ``malformed``, ``wrong_type``, ``missing_required``,
    ``bad_time`` and ``accepted``.
    """
    parse_schema = StructType(
        [StructField(name, VariantType()) for name in EVENT_FIELDS]
    )
    content, event = F.col("conteudo"), F.col("event")
    typed_df = files_df.withColumn(
        "event", parse_json_object(content, parse_schema)
    ).withColumns({f.name: _cast_variant(event[f.name], f) for f in EVENT_SCHEMA})

    def build_result(status: str, field_name: str | None = None) -> Column:
        return F.struct(
            F.lit(status).alias("status"),
            F.lit(field_name).cast("string").alias("field_name"),
        )

    result = F.when(is_blank(content), build_result("empty")).when(
        event.isNull(), build_result("malformed")
    )
    for name in EVENT_FIELDS:
        has_value = F.when(
            event[name].isNotNull(), ~F.is_variant_null(event[name])
        ).otherwise(
            # A variant cannot hold an object with duplicate keys, so such a field appears to be missing.
            F.get_json_object(content, f"$.{name}").isNotNull()
        )
        result = result.when(
            F.col(name).isNull() & has_value, build_result("wrong_type", name)
        )
    for name in (f.name for f in EVENT_SCHEMA if not f.nullable):
        result = result.when(
            F.col(name).isNull(), build_result("missing_required", name)
        )
    result = result.when(
        event_time().isNull(), build_result("bad_time", "timestamp_evento")
    )
    return typed_df.withColumn(
        "verdict", result.otherwise(build_result("accepted"))
    ).select(*files_df.columns, *EVENT_FIELDS, "verdict.*")


def event_time() -> Column:
    """Return the event time (when the assessment was taken), or null if it is missing or not valid ISO-8601."""
    return parse_instant(F.col("timestamp_evento"))


def _is_string_field(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _iter_string_field_names(schema: StructType) -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_string_field_names(field.dataType)
        elif _is_string_field(field):
            yield field.name


def _parse_field(value: Column, field: StructField, json_path: str) -> Column:
    """Convert a parsed string or variant to the type of ``field``. ``json_path`` locates it in the raw content."""
    if isinstance(field.dataType, StructType):
        subfields = [
            _parse_field(
                F.try_variant_get(value, f"$['{subfield.name}']", "variant"),
                subfield,
                f"{json_path}['{subfield.name}']",
            )
            for subfield in field.dataType
        ]
        return F.when(
            F.schema_of_variant(value).startswith("OBJECT"), F.struct(subfields)
        ).alias(field.name)
    if not _is_string_field(field):
        return _cast_variant(value, field).alias(field.name)
    # Numbers inside an object or array may have been quoted, so extract nested values from the raw content.
    string_value = value.cast("string")
    is_nested = F.substring(string_value, 1, 1).isin("{", "[")
    return (
        F.when(is_nested, F.get_json_object("conteudo", json_path))
        .otherwise(string_value)
        .alias(field.name)
    )


def _cast_variant(value: Column, field: StructField) -> Column:
    """Cast a variant to the type of ``field``, or return null if its JSON type is incompatible."""
    for type_class, compatible_types in _JSON_TYPES.items():
        if isinstance(field.dataType, type_class):
            actual_type = F.substring_index(F.schema_of_variant(value), "(", 1)
            return F.when(
                actual_type.isin(compatible_types), value.try_cast(field.dataType)
            )
    raise ValueError(
        f"The field {field.name} cannot be declared as {field.dataType.simpleString()}."
    )
