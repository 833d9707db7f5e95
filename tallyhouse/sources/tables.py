"""Schema-validated reads of Parquet tables, and small DataFrames for reports."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from operator import or_

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DecimalType, StructType

from tallyhouse.errors import SchemaMismatchError
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import schemas
from tallyhouse.sources.filesystem import FileSystem, literal_path

# An extreme value for each type, which Parquet min/max statistics can rule out without a scan.
_SENTINEL_VALUES = {
    "int": str(-(2**31)),
    "bigint": str(-(2**63)),
    "string": "\U0010ffff" * 2,
    "date": "9999-12-31",
    "timestamp_ntz": "9999-12-31 23:59:59",
}


def validate_columns(actual: StructType, expected: StructType, source: str) -> None:
    """Raise unless ``actual`` has every expected column with the expected type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatchError(f"{source}: {'; '.join(errors)}")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns of a Parquet table after validating them in every file.

    Applying the schema without validation would silently fill missing columns with nulls.
    Executors check the footers, and the error identifies a file and its invalid columns.
    """
    _validate_column_types(spark, [path], schema)
    if not FileSystem(spark, path).is_file(path):
        _validate_columns_present(spark, path, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _validate_column_types(
    spark: SparkSession, paths: list[str], schema: StructType
) -> None:
    """Validate the merged schema. If merging fails, bisect the files to find an invalid one."""
    try:
        merged_schema = spark.read.parquet(*paths, mergeSchema=True).schema
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    else:
        validate_columns(merged_schema, schema, paths[0])
        return
    files = list(
        map(literal_path, spark.read.schema(schema).parquet(*paths).inputFiles())
    )
    for half in (files[::2], files[1::2]):
        _validate_column_types(spark, half, schema)


def _validate_columns_present(
    spark: SparkSession, path: str, schema: StructType
) -> None:
    """Detect files with missing columns by setting sentinel defaults and filtering for them.

    Files that have all the columns are skipped based on their statistics.
    """
    sentinels = {field.name: _build_sentinel_sql(field.dataType) for field in schema}
    sentinel_schema = StructType()
    for field in schema:
        sentinel_schema.add(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": sentinels[field.name]},
        )
    has_sentinel = reduce(
        or_, (col(name) == expr(sentinel) for name, sentinel in sentinels.items())
    )
    position_cols = ["_metadata.file_path", "_metadata.row_index"]
    candidates_df = (
        spark.read.schema(sentinel_schema)
        .parquet(path)
        .where(has_sentinel)
        .select(*position_cols, *sentinels)
    )
    if candidates_df.isEmpty():
        return
    false_positives_df = (
        spark.read.schema(schema)
        .parquet(path)
        .where(has_sentinel)
        .select(*position_cols, *sentinels)
    )
    if invalid_row := candidates_df.subtract(false_positives_df).first():
        _validate_column_types(spark, [literal_path(invalid_row.file_path)], schema)


def _build_sentinel_sql(data_type: DataType) -> str:
    type_name = data_type.simpleString()
    if isinstance(data_type, DecimalType):
        return f"CAST('-{'9' * data_type.precision}E-{data_type.scale}' AS {type_name})"
    return f"CAST('{_SENTINEL_VALUES.get(type_name, 0)}' AS {type_name})"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, filling those missing from ``df`` with nulls."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_cols else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in an extract directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def open_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one operational table or feed from an extract directory."""
    return read_table(spark, table_path(folder, name), schemas.EXTRACT_SCHEMAS[name])


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from an extract directory and return them in the order given."""
    return run_in_parallel(
        spark, [partial(open_table, spark, folder, name) for name in names]
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small, possibly empty DataFrame that needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(1).select(*null_cols).where(lit(False))
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
