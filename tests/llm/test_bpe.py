import hashlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import plans
from tallyhouse.llm.arrays import Ragged
from tallyhouse.llm.bpe import decode_documents, encode_documents, build_text_encoder
from tallyhouse.llm.token_automaton import TokenAutomaton
from tallyhouse.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    read_document_texts,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture(scope="module", params=[BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def agrees_with_library(request):
    path = resolve_tokenizer_path(request.param)
    encode = build_text_encoder(path)
    reference = Tokenizer.from_file(path)

    def assert_matches_reference(texts):
        encoded = encode(pa.array(texts, pa.string()))
        expected = reference.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
        for i, text in enumerate(texts):
            assert encoded[i].tolist() == expected[i].ids, repr(text)[:200]

    return assert_matches_reference


def apply_merges_in_order(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        index = 0
        while index < len(tokens) - 1:
            if tokens[index : index + 2] == [left, right]:
                tokens[index : index + 2] = [merged]
            index += 1
    return tokens


@settings(deadline=None, max_examples=60)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14))
def test_automaton_matches_sequential_merges(pairs):
    merges = [
        (a % new_id, b % new_id, new_id) for new_id, (a, b) in enumerate(pairs, start=2)
    ]
    words = [
        bytes(word)
        for length in range(1, 8)
        for word in product(range(2), repeat=length)
    ]
    encoded = TokenAutomaton([0, 1], merges).encode(Ragged.of_bytes(pa.array(words)))
    for i, word in enumerate(words):
        assert encoded[i].tolist() == apply_merges_in_order(word, merges)


def test_rejects_merge_of_token_not_yet_defined():
    with pytest.raises(ValueError, match="earlier tokens"):
        TokenAutomaton([0, 1], [(0, 3, 2), (0, 1, 3)])


def test_edge_case_and_long_texts_match_reference_tokenizer(agrees_with_library):
    agrees_with_library(
        [
            *EDGE_CASE_TEXTS,
            "ab" * 20_000,
            generate_random_text(1, 50_000),
            " " * 3001 + "x",
        ]
    )
    agrees_with_library([])


def test_all_unicode_planes_match_reference_tokenizer(agrees_with_library):
    code_points = [*range(0x3100), *range(0xE000, 0x110000, 211)]
    agrees_with_library([f"a{c}b {c} 1{c}{c}\n{c}" for c in map(chr, code_points)])


@settings(deadline=None, max_examples=50)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aé'st1. \n\t\xa0 日", "<|endoftext|>"])).map(
            "".join
        ),
        max_size=20,
    )
)
def test_whitespace_splitting_preserves_token_ids(agrees_with_library, texts):
    agrees_with_library(texts)


def test_word_cache_eviction_preserves_token_ids(agrees_with_library, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.texts._MEMORY_BYTES", 0)
    for seed in (1, 2, 1):
        agrees_with_library([generate_random_text(seed, 50)])


def test_edge_case_rows_round_trip(spark):
    path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "x"),
        (99, "long text " * 500_000),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "ids", "n_tokens", "decoded")
    result = decode_documents(encode_documents(docs, path), path)
    texts = collect_sorted_rows(result, "text", "decoded")
    assert len(texts) == len(rows)
    assert all((text or "") == decoded for text, decoded in texts)
    assert encode_documents(documents(spark, []), path).collect() == []


def test_decoding_malformed_and_unknown_ids_matches_reference_tokenizer(spark):
    path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    id_lists = [[47249], [64, 47249, 64, 60_000, 222], []]
    rows = [(np.array(ids, "<u4").tobytes(),) for ids in id_lists] + [(None,)]
    decoded = decode_documents(
        spark.createDataFrame(rows, "ids binary"), path
    ).collect()
    expected = Tokenizer.from_file(path).decode_batch(
        [*id_lists, []], skip_special_tokens=False
    )
    assert [row.decoded for row in decoded] == expected


def test_query_digests_match_reference_tokenizer(spark, sample_dir):
    reference = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    expected = []
    for doc_id, text in read_document_texts(sample_dir):
        ids = np.array(reference.encode(text, add_special_tokens=False).ids, "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    result = plans.bpe_round_trip(spark, sample_dir)
    assert collect_sorted_rows(result) == sorted(expected)
    assert "Exchange" not in get_physical_plan(result)
