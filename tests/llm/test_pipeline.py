import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.sources.scratch import stored
from tests.llm.support import documents, generate_random_text, add_conflicting_columns
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def stages(spark):
    """Return a corpus that exercises every stage, and each stage's output. The card number is fake."""
    texts = {
        1: generate_random_text(1, 300),
        2: generate_random_text(1, 300) + "  ",
        3: generate_random_text(1, 300) + " extra",
        4: generate_random_text(2, 300) + " 4111111111111111",
        5: None,
        6: "",
        7: "12345 !!!",
        8: generate_random_text(3, 30_000),
        None: generate_random_text(4, 300),
    }
    rows = [(doc_id, text, "aa", None, None) for doc_id, text in texts.items()]
    rows += [rows[3], (9, "совсем другой язык", None, "web", 18)]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "kept", "score", "label", "length"
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = stored(stage(spark, docs, ""), name)
    return results


def test_each_stage_drops_expected_documents(stages):
    ids = {
        name: [row[0] for row in collect_sorted_rows(docs, "doc_id")]
        for name, docs in stages.items()
    }
    assert ids["language_id"] == [None, 1, 2, 3, 4, 4, 8]
    assert ids["exact_dedup"] == [None, 2, 3, 4, 8]
    assert ids["near_dedup"] == ids["pii"] == [None, 2, 4, 8]
    assert set(ids["packing"]) == {None, 2, 4, 8}


def test_drops_near_duplicates_with_at_least_80_percent_similarity(spark):
    # Synthetic texts of 100 shingles, each with a copy truncated to the first 79, 80 or 82.
    rows = [(overlap, generate_random_text(overlap, 104)) for overlap in (79, 80, 82)]
    rows += [
        (100 + overlap, generate_random_text(overlap, overlap + 4))
        for overlap in (79, 80, 82)
    ]
    deduplicated = corpus_pipeline.keep_one_near_copy(spark, documents(spark, rows), "")
    assert collect_sorted_rows(deduplicated, "doc_id") == [(79,), (80,), (82,), (179,)]


def test_all_stages_except_last_preserve_input_schema(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name].dtypes == stages["input"].dtypes


def test_pii_stage_changes_only_texts_containing_pii(stages):
    before, after = (
        dict(collect_sorted_rows(stages[s], "doc_id", "text"))
        for s in ("near_dedup", "pii")
    )
    assert [doc_id for doc_id in before if before[doc_id] != after[doc_id]] == [4]
    assert "4111111111111111" not in after[4]


def test_pipeline_packs_most_documents(spark, sample_dir):
    packed = corpus_pipeline.run(spark, sample_dir)
    token_counts = packed.groupBy("doc_id", "doc_tokens").agg(
        F.sum("length").alias("placed")
    )
    assert all(row.placed == row.doc_tokens for row in token_counts.collect())
    assert 800 < token_counts.count() < 930


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
