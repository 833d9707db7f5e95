import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import one_bit_codes, plans
from tallyhouse.llm.neighbours import build_index, nearest_neighbours
from tallyhouse.llm.one_bit_codes import Quantiser
from tallyhouse.sources.tables import table_path
from tests.llm.support import add_conflicting_columns
from tests.support import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(results, vectors, query_ids, k):
    """Validate every score and rank, then return recall@k against brute-force search."""
    hits = 0
    for query_id in query_ids:
        scores = {
            i: float(np.dot(vectors[query_id], v))
            for i, v in vectors.items()
            if i != query_id
        }
        neighbours = [row[1:] for row in results if row[0] == query_id]
        assert [rank for rank, _, _ in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        assert [score for *_, score in neighbours] == pytest.approx(
            [scores[i] for _, i, _ in neighbours], 1e-12
        )
        exact_top_k = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        hits += len({i for _, i, _ in neighbours} & set(exact_top_k))
    return hits / (k * len(query_ids))


def test_query_achieves_high_recall(spark, large_dir):
    table = pq.read_table(table_path(large_dir, "embeddings")).to_pydict()
    vectors = dict(zip(table["vec_id"], np.array(table["embedding"]), strict=True))
    results = collect_sorted_rows(plans.nearest_vectors(spark, large_dir))
    assert (
        compute_recall(results, vectors, [i for i in vectors if i % 20 == 0], 20)
        >= 0.99
    )


def test_high_recall_with_many_blocks_skewed_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(0.5, 1, (900, 24)) * rng.lognormal(0, 1, (900, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    results = nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 4 = 0"), k=10, block_rows=100
    )
    vectors_by_id = dict(enumerate(matrix.astype(float)))
    assert (
        compute_recall(
            collect_sorted_rows(results), vectors_by_id, range(0, 900, 4), 10
        )
        >= 0.99
    )


def test_error_bounds_prune_most_candidates_before_exact_scoring(monkeypatch):
    matrix = np.random.default_rng(2).normal(size=(4000, 64))
    quantiser = Quantiser.around(matrix.mean(axis=0), 512, seed=0)
    batch = pa.record_batch([range(4000), matrix.tolist()], ["vec_id", "embedding"])
    block = pa.Table.from_batches(quantiser.add_codes([batch]))
    scored_counts = []
    original_fn = one_bit_codes._inner_products
    monkeypatch.setattr(
        one_bit_codes,
        "_inner_products",
        lambda *args: scored_counts.append(len(args[-1])) or original_fn(*args),
    )
    assert len(quantiser.search(block[:50], block, 10, 2.5)) == 500
    assert sum(scored_counts) < 0.05 * 50 * 4000


def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (0, [1.0, 2.0]),
        (5, [1.0, 1.0]),
        (4, [1.0, 1.0]),
        (4, [1.0, 1.0]),
        (3, [-1.0]),
    ]
    rows += [
        (6, None),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, []),
    ]
    rows += [(11, [math.inf, 1.0]), (None, [9.0, 9.0])]
    vectors = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "score", "rank", "code", "q"
    )
    results = nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id = 0 OR vec_id > 5")
    )
    assert collect_sorted_rows(results) == [
        (0, 1, 4, 3.0),
        (0, 2, 5, 3.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, None)]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert nearest_neighbours(build_index(vectors), vectors).collect() == []
