import random
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from tallyhouse.llm import near_copies, plans, plans_sql
from tallyhouse.llm.arrays import Ragged
from tallyhouse.llm.chosen_paths import Forest
from tallyhouse.llm.near_copies import drop_near_duplicates, find_near_duplicates
from tallyhouse.llm.shingles import SketchFilter, shingle_sets, sketch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    run_corpus_sql,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def get_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def cluster_by_brute_force(rows, percent):
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted((d, len(shingles[d]), labels[d], labels[d] == d) for d in shingles)


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def test_hashed_shingle_counts_match_exact_counts():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A b C d e a B c d e",
        "É é É é É é",
        "a\0 a a a a a a\0\0",
    ]
    hashed_shingles = shingle_sets(Ragged.of_bytes(pa.array(texts)), 5)
    assert hashed_shingles.lengths.tolist() == [
        len(get_shingles(text)) for text in texts
    ]


def test_pairs_match_at_jaccard_threshold_but_not_below(spark):
    rows = []
    for pair in range(200):
        words = generate_random_text(pair, 104).split()
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 88 + pair % 2])),
        ]
    actual = collect_sorted_rows(
        find_near_duplicates(documents(spark, rows), percent=85)
    )
    assert actual == cluster_by_brute_force(rows, 85)
    assert sum(not is_kept for *_, is_kept in actual) == 100


def test_clusters_larger_than_a_tile_and_long_chains_match_brute_force(spark):
    rng = random.Random(5)
    chain_words = generate_random_text(3, 400).split()
    texts = [
        apply_random_edits(generate_random_text(1, 400), 1, rng) for _ in range(60)
    ]
    texts += [
        apply_random_edits(generate_random_text(2, 200), rng.randint(1, 5), rng)
        for _ in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 296, 8)]
    texts += [generate_random_text(1, 400).upper().replace("É", "é")] * 100
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-20))
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows), leaf_size=6)
    ) == cluster_by_brute_force(rows, 80)


def test_skewed_node_is_split_into_small_tiles_covering_all_cross_component_pairs(
    spark,
):
    ids = spark.range(2000).toDF("doc_id")
    labelled = ids.withColumns(
        {"label": least("doc_id", lit(3)), "n_shingles": lit(50)}
    )
    tiles = near_copies._build_comparison_tiles(
        ids.withColumn("node", lit(1)), labelled, leaf_size=20
    )
    rows = collect_sorted_rows(tiles, "group", "doc_id")
    assert max(Counter(group for group, _ in rows).values()) < 60
    assert len(rows) < 2500
    for singleton_id in range(3):
        groups = {group for group, doc_id in rows if doc_id == singleton_id}
        assert len({doc_id for group, doc_id in rows if group in groups}) == 2000


def test_leaf_nodes_stay_small_when_all_documents_share_boilerplate(spark):
    texts = pa.array(
        [
            f"{generate_random_text(0, 70)} {generate_random_text(seed, 30)}"
            for seed in range(1, 3001)
        ]
    )
    table = pa.table(
        {"doc_id": range(3000), "sketch": sketch(texts, 5).field("sketch")}
    )
    forest = replace(Forest.for_recall(0.85, 0.999), trees=2)
    leaf_sizes = (
        forest.leaves(spark.createDataFrame(table), leaf_size=8).groupBy("node").count()
    )
    assert leaf_sizes.agg(F.sum(col("count") ** 2)).first()[0] < 3000**2 / 50


def test_parity_filter_prunes_near_misses_without_false_negatives():
    words = generate_random_text(1, 104).split()
    sketches = sketch(
        pa.array([" ".join(words[:end]) for end in range(70, 105)]), 5
    ).field("sketch")
    is_candidate = (
        SketchFilter(85, 0).agreement(sketches, sketches.take([34] * 35)).to_numpy() > 0
    )
    assert is_candidate[89 - 70 :].all() and not is_candidate[: 86 - 70].any()


def test_handles_edge_case_rows(spark):
    long_text = generate_random_text(7, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Few words"),
        (5, "few\nWORDS"),
        (6, "few"),
    ]
    rows += [
        (None, "few words"),
        (7, long_text),
        (8, long_text + " more"),
        (8, long_text + " more"),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "label", "node", "kept", "sketch", "group"
    )
    assert collect_sorted_rows(find_near_duplicates(docs)) == [
        (None, 1, None, True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 149_996, 7, True),
        (8, 149_997, 7, False),
        (8, 149_997, 7, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_higher_recall_requires_more_trees_and_lower_agreement_threshold():
    baseline = Forest.for_recall(0.85, 0.99)
    high_recall = Forest.for_recall(0.85, 0.9999)
    assert (
        baseline.trees < high_recall.trees
        and baseline.least_agreement > high_recall.least_agreement
    )
    assert Forest.for_recall(1.0, 0.9999).trees == 1
    with pytest.raises(ValueError):
        Forest.for_recall(0.85, 1.0)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(plans_sql.NEAR_DUPLICATE_COMPONENTS, sample_dir)
    assert_same_rows(plans.near_copies(spark, sample_dir).toArrow(), expected)
