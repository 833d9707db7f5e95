"""Approximate nearest neighbour search by inner product, using randomly rotated one-bit codes.

Input rows have a ``vec_id`` and an ``embedding``; other columns are ignored. Rows are dropped if
the id is null, or if the vector is null, all zeros or has a null or non-finite component. Rows are
deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from tallyhouse.llm.one_bit_codes import CODE_COLUMNS, Quantiser
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class CodeIndex:
    """Index of valid vectors and their quantised codes. ``rows`` can be saved like any table."""

    quantiser: Quantiser
    rows: DataFrame
    size: int


def build_index(vectors: DataFrame, min_bits: int = 512, seed: int = 0) -> CodeIndex:
    """Quantise the mean-centred vectors into codes of at least ``min_bits`` bits each."""
    valid_df = _clean_vectors(vectors)
    dim_stats = (
        valid_df.select(posexplode("embedding"))
        .groupBy("pos")
        .agg(avg("col").cast("float").alias("mean"), count("*").alias("size"))
        .collect()
    )
    quantiser = Quantiser.around(
        np.array([row.mean for row in sorted(dim_stats)]), min_bits, seed
    )
    encoded_df = valid_df.mapInArrow(
        quantiser.add_codes, f"{valid_df.schema.toDDL()}, {CODE_COLUMNS}"
    )
    return CodeIndex(
        quantiser, encoded_df, max((row.size for row in dim_stats), default=0)
    )


def nearest_neighbours(
    index: CodeIndex,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 2.5,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is
    the exact inner product in double precision, and ties are broken by ascending id. A query never
    matches the row with its own id. If there are fewer than ``k`` candidates, all are returned; if
    there are no queries or candidates, the result is empty. A true neighbour is missed only if its
    score is underestimated by more than ``confidence`` standard deviations.

    Both sides are hash-partitioned by id into blocks of about ``block_rows`` rows, so duplicate
    vectors cause no skew, and each task holds one block from each side.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, quantiser = _clean_vectors(queries), index.quantiser
    num_query_blocks, num_index_blocks = (
        max(1, math.ceil(size / block_rows)) for size in (queries.count(), index.size)
    )

    def search_block(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        return quantiser.search(query_block, index_block, k, confidence)

    query_df = queries.select(
        "*",
        _hash_block_id(num_query_blocks).alias("q"),
        _explode_block_ids(num_index_blocks).alias("i"),
    )
    index_df = index.rows.select(
        "*",
        _explode_block_ids(num_query_blocks).alias("q"),
        _hash_block_id(num_index_blocks).alias("i"),
    )
    candidates_df = (
        query_df.groupBy("q", "i")
        .cogroup(index_df.groupBy("q", "i"))
        .applyInArrow(search_block, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _hash_block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return materialize(
        vectors.filter(
            isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )
