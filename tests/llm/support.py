"""Helpers for building small test corpora. All texts and PII in these tests are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import create_small_df, table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "It's  we'll\n\n  they'RE \x1c\x85\xa0   　 end  ",
    "before  <|endoftext|> after<|startoftext|><|endoftext|>\n",
    "日本語のテキスト 😀👍🏽 ΣΑΣ İstanbul ß é ﬁ \x00 \U0010ffff",
    "12345 3.14 ½ ###$$$ ## ##ing",
    "a" * 5000,
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return create_small_df(
        spark, rows, StructType.fromDDL("doc_id long, text string")
    ).repartition(3)


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one that needs quoting."""
    return df.withColumns(
        dict.fromkeys([*column_names, "row", "count", "a.b c"], lit("clash"))
    )


def generate_random_text(seed: int, n_words: int) -> str:
    """Generate a text of random words. Different seeds produce almost no words in common."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghijé", k=rng.randint(3, 9))) for _ in range(n_words)
    )
    return " ".join(words)


def read_document_texts(data_dir: str) -> list[tuple[int, str]]:
    """Read (doc_id, text) pairs from the documents table in `data_dir`."""
    table = pq.read_table(table_path(data_dir, "documents"))
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the documents table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        return connection.sql(query).to_arrow_table()
