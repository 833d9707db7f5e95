import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import plans
from tallyhouse.llm.packing import assemble_sequences, tokenise_and_split, pack_pieces
from tallyhouse.llm.packing_plan import (
    exact_fit_patterns,
    plan_packing,
    solve_pattern_counts,
)
from tallyhouse.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    read_document_texts,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

TOKENIZER = "word_bpe_49k.json"


def compute_padding_ratio(packed, window):
    """Assert that sequence IDs and offsets are contiguous, then return the padding ratio."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id]) and offset + length <= window
        sequences[sequence_id].append(length)
    assert list(sequences) == list(range(len(sequences)))
    return 1 - sum(map(sum, sequences.values())) / (window * len(sequences))


def test_enumerates_each_exact_fit_pattern_once():
    sizes = [12, 9, 7, 5, 4, 3, 1]
    candidates = (c for n in (1, 2, 3) for c in combinations_with_replacement(sizes, n))
    assert sorted(exact_fit_patterns(sizes, 12, 3)) == sorted(
        c for c in candidates if sum(c) == 12
    )


@pytest.mark.parametrize("seed", range(5))
def test_pattern_counts_satisfy_nnls_optimality_conditions(seed):
    patterns = np.array(
        [
            p + (0,) * (3 - len(p))
            for p in exact_fit_patterns([*range(63, 0, -1)], 64, 3)
        ]
    )
    histogram = np.pad(
        np.random.default_rng(seed).integers(1, 10**seed + 1, 63), 1
    ).astype(float)
    matrix = np.array([np.bincount(row, minlength=65) for row in patterns]).T[1:]
    counts = solve_pattern_counts(patterns, histogram)
    neg_gradient = matrix.T @ (histogram[1:] - matrix @ counts) / histogram.max()
    assert (
        counts.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[counts > 0]).max() < 1e-6
    )


def test_least_squares_finds_optimal_packing_where_greedy_does_not():
    plan = plan_packing({51: 600, 27: 600, 26: 600, 23: 1200}, 100, depth=4)
    assert plan == {(51, 26, 23): 600, (27, 27, 23, 23): 300}


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(0, 10**12)))
def test_plan_packs_every_item_exactly_once(histogram):
    packed_counts = Counter()
    for pattern, repeats in plan_packing(histogram, 32).items():
        assert sum(pattern) <= 32 and repeats > 0
        packed_counts.update(
            {size: count * repeats for size, count in Counter(pattern).items()}
        )
    assert packed_counts == +Counter(histogram)


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, settings):
    pieces = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 17, 1 + id * id % 97) AS length"
    )
    expected = collect_sorted_rows(
        pack_pieces(
            add_conflicting_columns(pieces, "size", "rank", "offset"), window=100
        )
    )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = pack_pieces(
        add_conflicting_columns(pieces.repartition(5), "size", "rank", "offset"),
        window=100,
    )
    assert collect_sorted_rows(result) == expected
    lengths = [length for (length,) in collect_sorted_rows(pieces, "length")]
    n_sequences = sum(plan_packing(Counter(lengths), 100).values())
    assert compute_padding_ratio(result, 100) == 1 - sum(lengths) / (100 * n_sequences)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    path = resolve_tokenizer_path(TOKENIZER)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "x"),
        (20, generate_random_text(1, 9000)),
        (21, "a " * 49),
    ]
    pieces = tokenise_and_split(
        add_conflicting_columns(documents(spark, rows), "ids", "start"), path, 2, 50
    )
    packed = pack_pieces(pieces, window=50, size_classes=16)
    compute_padding_ratio(packed, 50)
    actual = Counter()
    for row in assemble_sequences(packed, pad_id=7, window=50).collect():
        ids, ends = np.frombuffer(row.ids, "<u4").tolist(), list(
            accumulate(row.lengths)
        )
        assert ids[ends[-1] :] == [7] * (50 - ends[-1])
        for doc_id, length, end in zip(row.doc_ids, row.lengths, ends, strict=True):
            actual[doc_id, tuple(ids[end - length : end])] += 1
    reference = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, tuple(ids[start : start + 50])) for start in range(0, len(ids), 50)
        )
    assert actual == expected


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    assert plans.pack_documents(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.range(4096, 4098).toDF("length"))


def test_query_packs_every_token_once_with_low_padding(spark, sample_dir):
    reference = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    expected = []
    for doc_id, text in read_document_texts(sample_dir):
        ids = np.array(
            [*reference.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    packed = plans.packed_pieces(spark, sample_dir)
    assert collect_sorted_rows(packed.drop("sequence_id", "offset")) == sorted(expected)
    assert compute_padding_ratio(packed, 4096) < 0.01
