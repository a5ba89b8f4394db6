"""Read inputs from files, tables or connectors and enforce a declared schema."""

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NullType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from chatlake.errors import SchemaMismatchError, UnreadableInputError
from chatlake.functions.times import from_micros
from chatlake.session import estimate_size_bytes
from chatlake.sources.schemas import TEXT, build_schema
from chatlake.sources.tables import Table, is_table

# Formats that do not store column types.
UNTYPED_FORMATS = ("csv", "json")
_TIME_WITH_ZONE_PATTERN = r":[\d.]+ ?[A-Za-z+-]"
_ROW_GROUP_BYTES = 128 * 1024 * 1024
_JSON_SAMPLE_LINES = 10_000


def read_dataset(
    spark: SparkSession,
    path: str | None,
    schema: StructType,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    derived: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read any Spark data source, or another job's output, and conform it to ``schema``.

    Connectors need no ``path``; pass the host and table in ``options``. ``derived`` provides SQL
    expressions for columns that are named differently or absent in the source, for example
    ``{"sent_at": "timestamp", "written_at": "null"}``. Any column still missing raises an error.
    This also applies to JSON, whose keys are inferred by scanning the files, and to CSV, which
    requires a header.
    """
    try:
        if path is not None and is_table(spark, path):
            df = Table(spark, path).read()
        elif format in UNTYPED_FORMATS:
            df = _read_as_text(spark, path, format, options or {})
        else:
            df = (
                spark.read.format(format)
                .options(**(options or {}))
                .load(path and str(path))
            )
    except (PySparkException, Py4JJavaError) as error:
        raise UnreadableInputError(f"cannot read {path or format}") from error
    return apply_schema(df, schema, format, derived)


def apply_schema(
    df: DataFrame, schema: StructType, format: str, derived: Mapping[str, str] | None
) -> DataFrame:
    """Add the ``derived`` columns, parse strings from untyped formats, and conform to ``schema``."""
    df = df.withColumns(
        {name: F.expr(sql_expr) for name, sql_expr in (derived or {}).items()}
    )
    return conform_to_schema(
        _parse_text_columns(df, schema) if format in UNTYPED_FORMATS else df, schema
    )


def infer_columns(
    spark: SparkSession, folder: str, format: str, options: Mapping[str, str]
) -> dict[str, DataType]:
    """Infer columns from one footer, one header or the first JSON lines. Return ``{}`` if there are no files."""
    reader = spark.read.options(**options)
    if format == "json":
        sampled_keys = (
            reader.text(folder)
            .select(F.json_object_keys("value"))
            .take(_JSON_SAMPLE_LINES)
        )
        return {key: TEXT for (keys,) in sampled_keys for key in keys or ()}
    try:
        return {
            field.name: field.dataType for field in reader.load(folder, format).schema
        }
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return {}


def _read_as_text(
    spark: SparkSession, path: str | None, format: str, options: Mapping[str, str]
) -> DataFrame:
    """Read every column found in the CSV header or JSON keys as a string."""
    reader = spark.read.format(format).options(
        **{"header": "true", "mode": "FAILFAST", **options}
    )
    column_names = reader.load(path and str(path)).columns
    return reader.schema(build_schema(**dict.fromkeys(column_names, TEXT))).load(
        path and str(path)
    )


def _parse_text_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their declared types. Timestamps without an offset are treated as UTC."""

    def parse_column(name: str, data_type: DataType) -> Column:
        raw_col = F.col(name)
        if data_type != TimestampNTZType():
            return raw_col.cast(data_type)
        utc_timestamp = from_micros(F.unix_micros(raw_col.cast("timestamp")))
        return F.when(raw_col.rlike(_TIME_WITH_ZONE_PATTERN), utc_timestamp).otherwise(
            raw_col.cast(data_type)
        )

    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    return df.withColumns(
        {
            f.name: parse_column(f.name, f.dataType)
            for f in schema
            if f.name in string_cols
        }
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in order. Raise if a column is missing or has an incompatible type."""
    actual_types = {field.name: field.dataType for field in df.schema}
    missing_cols = [name for name in schema.names if name not in actual_types]
    if missing_cols:
        raise SchemaMismatchError(f"missing columns: {', '.join(missing_cols)}")
    return df.select(
        *(_cast_to_declared_type(field, actual_types[field.name]) for field in schema)
    )


def _cast_to_declared_type(field: StructField, actual_type: DataType) -> Column | str:
    declared_type = field.dataType
    if actual_type == declared_type:
        return field.name
    if actual_type == TimestampType() and declared_type == TimestampNTZType():
        return from_micros(F.unix_micros(field.name)).alias(field.name)
    both_integral = isinstance(actual_type, IntegralType) and isinstance(
        declared_type, IntegralType
    )
    if both_integral or actual_type == NullType():
        return F.col(field.name).cast(declared_type)
    raise SchemaMismatchError(
        f"expected {field.simpleString()}, found {actual_type.simpleString()}"
    )


def repartition_small_input(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work, such as tokenizing.

    An input no larger than a Parquet row group may be read by a single task. Larger inputs are not shuffled.
    """
    if estimate_size_bytes(df) > _ROW_GROUP_BYTES:
        return df
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )


def read_lines(spark: SparkSession, path: str, column_name: str) -> DataFrame:
    """Read the lines of a UTF-8 text file, or a folder of them, into the column ``column_name``."""
    try:
        return spark.read.text(str(path), lineSep="\n").toDF(column_name)
    except (PySparkException, Py4JJavaError) as error:
        raise UnreadableInputError(f"cannot read the word list {path}") from error
