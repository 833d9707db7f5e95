from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhouse.llm import plans
from tallyhouse.llm.vocabularies import resolve_tokenizer_path, load_word_pieces
from tallyhouse.llm.word_pieces import COUNT_COLUMNS, WordPieceAutomaton, count_tokens
from tests.llm.support import documents, read_document_texts, add_conflicting_columns
from tests.support import collect_sorted_rows


def count_greedy_tokens(word, pieces):
    count, prefix = 0, ""
    while word:
        match_ends = [
            end for end in range(1, len(word) + 1) if prefix + word[:end] in pieces
        ]
        if not match_ends:
            return 0
        word, count, prefix = word[max(match_ends) :], count + 1, "##"
    return count


@settings(deadline=None, max_examples=200)
@given(
    st.sets(st.from_regex("(##)?[abc]{1,4}", fullmatch=True), max_size=25),
    st.lists(st.text("abc", min_size=1, max_size=10), max_size=20),
)
def test_automaton_counts_match_greedy_tokenization(pieces, words):
    automaton = WordPieceAutomaton(pieces)
    assert list(map(automaton.count, words)) == [
        count_greedy_tokens(word, pieces) for word in words
    ]


def test_edge_case_rows_are_counted_independently(spark):
    pieces = ["a", "abcdx", "##b", "##c", "##cdy", "##dz", "##a"]
    rows = [
        (1, "abcdz abcdx"),
        (2, "abcd é"),
        (3, None),
        (4, ""),
        (5, " \n"),
        (None, "a"),
    ]
    rows += [(6, "a" * 200_000), (7, "ab"), (7, "ab")]
    counts_df = count_tokens(
        add_conflicting_columns(documents(spark, rows), *COUNT_COLUMNS), pieces
    )
    assert collect_sorted_rows(counts_df, "doc_id", *COUNT_COLUMNS) == [
        (None, 1, 1, 0),
        (1, 2, 5, 0),
        (2, 2, 2, 2),
        (3, 0, 0, 0),
        (4, 0, 0, 0),
        (5, 0, 0, 0),
        (6, 1, 200_000, 0),
        (7, 1, 2, 0),
        (7, 1, 2, 0),
    ]
    assert count_tokens(documents(spark, []), pieces).collect() == []
    assert collect_sorted_rows(
        count_tokens(documents(spark, [(1, None)]), pieces), *COUNT_COLUMNS
    ) == [(0, 0, 0)]


def test_token_counts_query_matches_huggingface_wordpiece(spark, sample_dir):
    pieces = ["[UNK]", *load_word_pieces(resolve_tokenizer_path("piece_bpe_32k.model"))]
    vocabulary = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    expected = []
    for doc_id, text in read_document_texts(sample_dir):
        token_ids = tokenizer.encode(text).ids
        expected.append((doc_id, len(text.split()), len(token_ids), token_ids.count(0)))
    assert collect_sorted_rows(plans.token_counts(spark, sample_dir)) == sorted(
        expected
    )
