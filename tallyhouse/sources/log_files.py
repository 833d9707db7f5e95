"""Read raw log documents from JSON files as (log_id, body) rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.json_values import (
    as_array,
    parse_json_verbatim,
    to_json_verbatim,
    with_parsed_json,
)
from tallyhouse.operators.keys import assign_keys
from tallyhouse.sources.scratch import materialize


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the URIs of the non-empty files matching a path or glob, in a ``file`` column."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.filter("length > 0").select(
        col("_metadata.file_path").alias("file")
    )


def extract_lines_with_position(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file and block offset.

    Blank lines (only spaces and tabs) are treated as document separators and skipped.
    """
    return text_df.filter(btrim("value", lit(" \t")) != "").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("body"),
    )


def number_lines(lines: DataFrame, above: int = 0) -> DataFrame:
    """Assign log IDs to the output of ``extract_lines_with_position``.

    IDs start at ``above`` + 1 and are ordered by file name and position.
    """
    return _assign_log_ids(
        lines.withColumn("index", monotonically_increasing_id()), above
    )


def read_json_lines(
    spark: SparkSession, path: str | list[str], above: int = 0
) -> DataFrame:
    """Read one row per line, with log IDs from ``above`` + 1 ordered by file name and position."""
    return number_lines(extract_lines_with_position(spark.read.text(path)), above)


def read_json_arrays(
    spark: SparkSession, path: str | list[str], above: int = 0
) -> DataFrame:
    """Read JSON array files as one row per element, with log IDs as in ``read_json_lines``.

    A file that is not a valid JSON array becomes a single row. Array files are not splittable,
    so each is read by a single task; prefer JSON Lines for large files.
    """
    raw_json = col("value")
    files_df = spark.read.text(path, wholetext=True).select(
        "_metadata.file_path", raw_json, xxhash64(raw_json).alias("mark")
    )
    parsed_elements = when(
        isnotnull("content"), as_array(parse_json_verbatim(raw_json, col("mark")))
    )
    json_elements = transform(
        parsed_elements, lambda x: to_json_verbatim(x, col("mark"))
    )
    documents_df = with_parsed_json(files_df, "content", raw_json).select(
        "file_path",
        posexplode(coalesce(json_elements, array(raw_json))).alias("index", "body"),
    )
    return _assign_log_ids(documents_df, above)


def _assign_log_ids(documents_df: DataFrame, above: int) -> DataFrame:
    order_columns = documents_df.drop("body").columns
    return assign_keys(
        materialize(documents_df), "log_id", order_columns, above
    ).select("log_id", "body")
