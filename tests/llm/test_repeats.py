import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import plans
from tallyhouse.llm.arrays import Ragged
from tallyhouse.llm.repeats import remove_duplicate_substrings
from tallyhouse.llm.suffix_buckets import Buckets
from tallyhouse.llm.suffixes import ContextLayout, multikey_ranks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    read_document_texts,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def remove_repeats_by_brute_force(rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded:
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + length]] < doc_id
            ):
                is_duplicate[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        retained_bytes = np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()
        yield doc_id, len(data), tuple(map(tuple, spans)), retained_bytes


def assert_matches_brute_force(docs_df, rows, length=50, **options):
    deduplicated = remove_duplicate_substrings(docs_df, length, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in deduplicated
    ]
    assert Counter(actual) == Counter(remove_repeats_by_brute_force(rows, length))


def generate_overlapping_texts(count):
    """Yield documents built from overlapping slices of one text; about a third share a passage."""
    rng = random.Random(count)
    source = generate_random_text(0, 300)
    for doc_id in rng.sample(range(-count, count), count):
        slices = [
            source[rng.randrange(2000) :][: rng.randint(20, 90)] for _ in range(4)
        ]
        suffix = (
            generate_random_text(1, 12)
            if doc_id % 3 == 0
            else "ab" * rng.randint(0, 40)
        )
        yield doc_id, generate_random_text(doc_id + 2 * count, 3).join(
            [*slices, suffix]
        )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=3, max_size=3), max_size=60
    )
)
def test_multikey_quicksort_ranks_rows_in_byte_order(keys):
    rows = np.array(keys, np.uint8).reshape(-1, 3).repeat(7, axis=1)
    assert multikey_ranks(rows).tolist() == [sorted(keys).index(key) for key in keys]


def test_removes_duplicate_substrings_of_at_least_50_bytes(spark):
    passage = "".join(map(chr, range(65, 115)))
    rows = [
        (1, f"{passage}-{passage}"),
        (2, f"<{passage}>"),
        (3, passage[:49]),
        (4, passage[1:]),
    ]
    assert collect_sorted_rows(
        remove_duplicate_substrings(documents(spark, rows)), "doc_id", "kept"
    ) == [
        (1, f"{passage}-{passage}".encode()),
        (2, b"<>"),
        (3, passage[:49].encode()),
        (4, passage[1:].encode()),
    ]


@pytest.mark.parametrize(
    ("length", "options"),
    [
        (50, {}),
        (50, {"bucket_bytes": 600}),
        (50, {"bucket_bytes": 200, "most_ranges": 5}),
        (21, {"bucket_bytes": 2000}),
        (6, {"bucket_bytes": 2000}),
    ],
)
def test_deduplication_is_exact_regardless_of_bucketing(spark, length, options):
    rows = list(generate_overlapping_texts(300))
    assert_matches_brute_force(documents(spark, rows), rows, length, **options)


def test_skewed_passage_is_distributed_across_buckets():
    layout = ContextLayout(50)
    texts = pa.array([generate_random_text(1, 20).encode()[:50]] * 1000)
    buckets = Buckets.from_sample(layout, Ragged.of_bytes(texts[:320]), 10, 1, 10**6)
    batch = pa.record_batch(
        [texts, range(1000), [0] * 1000], ["bytes", "doc_id", "version"]
    )
    assert len(next(buckets.deal([batch]))) == 10


def test_handles_edge_case_rows(spark):
    long_text = generate_random_text(1, 40_000)
    passage = generate_random_text(2, 30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (30, long_text),
        (31, f"{long_text[70_000:]}|{long_text[:70_000]}"),
    ]
    rows += [
        (None, passage),
        (41, passage),
        (41, passage),
        (41, "x" + passage),
        (42, passage),
    ]
    rows += [(43, passage + "!"), (43, generate_random_text(3, 30))]
    rows += [(2**62, "é" * 99), (2**62 + 1, "è" + "é" * 30)]
    assert_matches_brute_force(
        add_conflicting_columns(
            documents(spark, rows), "bytes", "version", "kept", "spans"
        ),
        rows,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in remove_repeats_by_brute_force(
            read_document_texts(data_dir), 50
        )
    ]
    assert collect_sorted_rows(plans.repeated_passages(spark, data_dir)) == sorted(
        expected
    )
