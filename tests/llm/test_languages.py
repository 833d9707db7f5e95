import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.llm import languages, plans
from tallyhouse.llm.languages import (
    identify_languages,
    filter_by_language_score,
    train_language_filters,
)
from tests.llm.support import documents, generate_random_text, add_conflicting_columns
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "lang string, text string"
EXAMPLES = [
    ("en", "the quick brown fox jumps over the lazy dog"),
    ("en", "this is another thing that they thought"),
    ("ru", "съешь ещё этих мягких французских булок"),
    ("ja", "これは日本語の文章です"),
    (None, "qqq"),
    ("xx", None),
]


@pytest.fixture(scope="module")
def filters(spark):
    return train_language_filters(
        add_conflicting_columns(
            spark.createDataFrame(EXAMPLES, LABELLED_SCHEMA), "gram", "uses"
        )
    )


def test_handles_edge_case_rows(spark, filters):
    rows = [
        (1, "THE LAZY FOX!"),
        (2, "ЭТИХ булок"),
        (3, None),
        (4, ""),
        (5, "12 ½ 😀"),
        (6, "ẍ"),
    ]
    rows += [
        (7, "the dog"),
        (7, "the dog"),
        (None, "これは日本語の文章です"),
        (8, "1 " * 3**13 + "булок"),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "score", "lang_pred", "lang")
    predictions = identify_languages(docs, filters).withColumn(
        "score", F.round("score", 3)
    )
    assert collect_sorted_rows(predictions, "doc_id", "lang_pred", "score") == [
        (None, "ja", 1),
        (1, "en", 1),
        (2, "ru", 1),
        (3, "und", 0),
        (4, "und", 0),
        (5, "und", 0),
        (6, "en", 0),
        (7, "en", 1),
        (7, "en", 1),
        (8, "ru", 1),
    ]
    filtered = filter_by_language_score(docs, filters)
    assert filtered.columns == docs.columns
    assert collect_sorted_rows(filtered, "doc_id") == [
        (None,),
        (1,),
        (2,),
        (7,),
        (7,),
        (8,),
    ]
    assert identify_languages(documents(spark, []), filters).collect() == []
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, None)]), filters), "score"
    ) == [(0,)]


def test_language_is_undetermined_without_training_data(spark):
    empty_filters = train_language_filters(spark.createDataFrame([], LABELLED_SCHEMA))
    predictions = identify_languages(documents(spark, [(1, "text")]), empty_filters)
    assert collect_sorted_rows(predictions, "lang_pred", "score") == [("und", 0)]


def test_false_positives_do_not_inflate_score_of_overloaded_filter(spark):
    examples = [("big", generate_random_text(1, 4000))] + [
        (f"l{n}", chr(0x3B1 + n) * 5) for n in range(10)
    ]
    small_filters = train_language_filters(
        spark.createDataFrame(examples, LABELLED_SCHEMA), slot_bits=14
    )
    assert (
        small_filters.false_positive_rates[small_filters.languages.index("big")] > 0.5
    )
    unknown_text = generate_random_text(2, 2000).translate(
        str.maketrans("abcdefghijé", "klmnopqrstu")
    )
    docs = documents(
        spark,
        [(1, unknown_text), (2, generate_random_text(1, 50)), (3, chr(0x3B1 + 9) * 5)],
    )
    (_, _, unknown_score), *known_rows = collect_sorted_rows(
        identify_languages(docs, small_filters).drop("text")
    )
    assert unknown_score < 0.1
    assert known_rows == [(2, "big", 1), (3, "l9", 1)]


def test_sample_is_capped_per_language_and_deduplicated(spark):
    rows = [("a", f"text {n}") for n in range(500)] + [("b", "copy")] * 500
    sample = languages._sample_per_language(
        spark.createDataFrame(rows, LABELLED_SCHEMA), {"a": 100, "b": 1}, 20
    )
    assert collect_sorted_rows(sample.groupBy("lang").count()) == [("a", 20), ("b", 1)]


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, large_dir, tmp_path
):
    docs = plans.read_documents(spark, large_dir)
    masked_label = when(plans.is_held_out(), "wrong").otherwise(col("lang"))
    docs.withColumn("lang", masked_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = plans.document_languages(spark, str(tmp_path)).collect()
    true_labels = dict(collect_sorted_rows(docs, "doc_id", "lang"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "wrong" for row in rows)
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.95
