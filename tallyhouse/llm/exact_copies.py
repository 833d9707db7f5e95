"""Exact deduplication by progressive refinement, using only DataFrame operations.

Texts are duplicates if they are identical after removing ASCII whitespace. Documents are grouped by
normalised length, then by prefix hash. Only the remaining duplicate candidates are re-read and
hashed in full with SHA-256.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    min_by,
    octet_length,
    replace,
    sha2,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.columns import spare_name
from tallyhouse.llm.sieve import DocIdBloomFilter
from tallyhouse.operators.skew import prepare_for_skew_join
from tallyhouse.sources.scratch import materialize

WHITE_SPACE = "\t\n\x0b\x0c\r "
PREFIX_LENGTH = 64


def normalised_text() -> Column:
    """Return the ``text`` column with ASCII whitespace removed, treating null as empty."""
    text = coalesce("text", lit(""))
    for char in WHITE_SPACE:
        text = replace(text, lit(char))
    return text


def text_digest() -> Column:
    """Return the SHA-256 hex digest of the normalised text."""
    return sha2(normalised_text(), 256)


def find_exact_duplicates(
    docs: DataFrame, prefix_length: int = PREFIX_LENGTH
) -> DataFrame:
    """Flag exact duplicates, adding or replacing ``keep_id``, ``group_size`` and ``kept``.

    Each group keeps its longest raw text, with ties broken by smallest doc_id (nulls last). Null,
    empty and blank texts form one group. Identical rows are all returned and counted, and get the
    same ``kept`` flag; ``drop_exact_duplicates`` keeps at most one. Empty input gives empty output.
    """
    candidate_filter = _build_candidate_filter(docs, prefix_length)
    digest_col, rank_col, group_col = map(spare_name, ["digest", "rank", "group"])
    # Keep the join key non-nullable. Otherwise Spark adds a null check before the Bloom filter,
    # which hashes every text.
    hashed_df = candidate_filter.passed(docs).withColumns(
        {digest_col: coalesce(text_digest(), lit("")), rank_col: _dedup_sort_key()}
    )
    group_stats = hashed_df.groupBy(digest_col).agg(
        struct(F.min(rank_col).alias("best"), count("*").alias("size")).alias(group_col)
    )
    flagged_df = hashed_df.join(
        prepare_for_skew_join(group_stats), digest_col, "left"
    ).withColumns(
        {
            "keep_id": col(group_col).best.doc_id,
            "group_size": col(group_col).size,
            "kept": col(rank_col).eqNullSafe(col(group_col).best),
        }
    )
    unique_df = candidate_filter.stopped(docs).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    return unique_df.union(flagged_df.drop(digest_col, rank_col, group_col))


def drop_exact_duplicates(
    docs: DataFrame, prefix_length: int = PREFIX_LENGTH
) -> DataFrame:
    """Keep exactly one row per normalised text, ranked as in ``find_exact_duplicates``."""
    candidate_filter = _build_candidate_filter(docs, prefix_length)
    ranked_df = candidate_filter.passed(docs).select(
        struct("*").alias("row"),
        text_digest().alias("digest"),
        _dedup_sort_key().alias("rank"),
    )
    deduped_df = ranked_df.groupBy("digest").agg(min_by("row", "rank").alias("row"))
    return candidate_filter.stopped(docs).union(deduped_df.select("row.*"))


def _dedup_sort_key() -> Column:
    return struct(
        (-zeroifnull(length("text"))).alias("brevity"),
        isnull("doc_id").alias("nameless"),
        col("doc_id").alias("doc_id"),
    )


def _build_candidate_filter(docs: DataFrame, prefix_length: int) -> DocIdBloomFilter:
    """Build a Bloom filter of documents that share both length and prefix hash with another."""
    candidates = materialize(
        docs.select("doc_id", normalised_text().alias("text")).select(
            "doc_id",
            octet_length("text").alias("length"),
            xxhash64(substring("text", 1, prefix_length)).alias("prefix"),
        )
    )
    for keys in (["length"], ["length", "prefix"]):
        duplicate_keys = (
            candidates.groupBy(*keys).count().filter("count > 1").select(*keys)
        )
        candidates = prepare_for_skew_join(
            candidates.join(prepare_for_skew_join(duplicate_keys), keys, "left_semi")
        )
    return DocIdBloomFilter(candidates)
