import re

from pyspark.sql.functions import col, raise_error, sha2, when

from tallyhouse.llm import exact_copies, plans, plans_sql
from tallyhouse.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from tallyhouse.llm.sieve import DocIdBloomFilter
from tests.llm.support import (
    documents,
    generate_random_text,
    run_corpus_sql,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

LONG_TEXT = generate_random_text(1, 100_000)
ROWS = [
    (1, "a b"),
    (2, "a\t\x0b b"),
    (3, " ab \n"),
    (4, "a\xa0b"),
    (5, None),
    (6, ""),
    (7, " "),
    (8, LONG_TEXT + "x"),
    (9, LONG_TEXT + "y"),
    (10, LONG_TEXT + "x"),
    (11, "twice"),
    (11, "twice"),
    (None, "twice"),
    (12, "A B"),
]


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    docs = add_conflicting_columns(
        documents(spark, ROWS), "keep_id", "kept", "digest", "length", "prefix"
    )
    assert collect_sorted_rows(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, 11, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 7, 3, False),
        (6, 7, 3, False),
        (7, 7, 3, True),
        (8, 8, 2, True),
        (9, 9, 1, True),
        (10, 8, 2, False),
        (11, 11, 3, True),
        (11, 11, 3, True),
        (12, 12, 1, True),
    ]


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs = add_conflicting_columns(documents(spark, ROWS), "digest", "rank")
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated)] == [
        2,
        4,
        7,
        8,
        9,
        11,
        12,
    ]


def test_hashes_full_text_only_when_length_and_prefix_match(spark, monkeypatch):
    guarded_digest = when(col("doc_id") <= 2, sha2("text", 256)).otherwise(
        raise_error("hashed")
    )
    monkeypatch.setattr(exact_copies, "text_digest", lambda: guarded_digest)
    docs = documents(spark, [(1, "abcx"), (2, "abcy"), (3, "xbcy"), (4, "abc")])
    assert (
        collect_sorted_rows(find_exact_duplicates(docs, prefix_length=2), "kept")
        == [(True,)] * 4
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_overloaded_bloom_filter_has_no_false_negatives(spark):
    df = spark.range(-100, 100).toDF("doc_id")
    bloom_filter = DocIdBloomFilter(df.where("doc_id % 5 = 0"), most_words=1)
    matched = collect_sorted_rows(bloom_filter.passed(df))
    unmatched = collect_sorted_rows(bloom_filter.stopped(df))
    assert sorted(matched + unmatched) == collect_sorted_rows(df)
    assert unmatched and all(doc_id % 5 for (doc_id,) in unmatched)


def test_query_matches_reference_sql_without_python_udfs(spark, large_dir):
    result = plans.exact_copies(spark, large_dir)
    assert_same_rows(
        result.toArrow(), run_corpus_sql(plans_sql.EXACT_DUPLICATE_GROUPS, large_dir)
    )
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result))
