"""Count greedy WordPiece tokens in a single pass over each word, without building the pieces.

Implements the LinMaxMatch automaton of Song et al., "Fast WordPiece Tokenization" (2021), except
that each failure link stores only the number of tokens it pops.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import Ragged
from tallyhouse.llm.columns import with_fields
from tallyhouse.llm.texts import (
    CachedSegmentMapper,
    apply_in_chunks,
    limit_arrow_batches,
    text_or_empty,
)
from tallyhouse.llm.vocabularies import CONTINUATION_PREFIX

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

_WORD = regex.compile(r"\P{White_Space}+")
_NO_LINK, _WORD_ROOT, _CONTINUATION_ROOT = range(3)


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Add or replace the ``n_words``, ``n_tokens`` and ``n_unknown`` columns.

    Words are whitespace-delimited and have no length limit. Each is tokenized by greedy longest
    match against ``pieces``, where continuation pieces start with "##". A word that cannot be
    tokenized is unknown and counts as one token. Null, empty or blank text gives zero counts. Rows
    are processed independently, so null ids, duplicate rows and empty input pass through.
    """
    limit_arrow_batches(docs.sparkSession)
    segment_counter = CachedSegmentMapper(WordPieceAutomaton(pieces).count_segments)

    def count_batch(texts: pa.Array) -> pa.Array:
        counts = segment_counter(texts)
        columns = counts.values.reshape(-1, len(COUNT_COLUMNS)).T
        totals = [
            Ragged(column, counts.bounds // len(COUNT_COLUMNS)).reduce(np.add)
            for column in columns
        ]
        return pa.StructArray.from_arrays(
            [total.astype(np.int64) for total in totals], COUNT_COLUMNS
        )

    return_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return with_fields(
        docs,
        apply_in_chunks(count_batch, text_or_empty(), return_schema),
        COUNT_COLUMNS,
    )


class WordPieceAutomaton:
    """A vocabulary trie with a failure link and a count of popped tokens at each node.

    When the next character has no edge, greedy matching would emit some tokens and treat the
    remaining suffix as a continuation. The failure link points to the node for that suffix.
    """

    def __init__(self, pieces: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._link = [_NO_LINK] * len(self._edges)
        self._pops = [0] * len(self._edges)
        bfs_queue = [_WORD_ROOT, _CONTINUATION_ROOT]
        for parent in bfs_queue:
            for character, node in self._edges[parent].items():
                bfs_queue.append(node)
                if node in terminal_nodes:
                    self._link[node], self._pops[node] = _CONTINUATION_ROOT, 1
                else:
                    self._link[node], n_popped = self._walk(
                        self._link[parent], character
                    )
                    self._pops[node] = self._pops[parent] + n_popped

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _CONTINUATION_ROOT if is_continuation else _WORD_ROOT
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            if character not in self._edges[node]:
                self._edges[node][character] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][character]
        return node

    def _walk(self, node: int, characters: str) -> tuple[int, int]:
        """Consume ``characters`` and return the final node and the number of tokens popped."""
        edges, n_popped = self._edges, 0
        for character in characters:
            while character not in edges[node]:
                if node == _NO_LINK:
                    return _NO_LINK, 0
                node, n_popped = self._link[node], n_popped + self._pops[node]
            node = edges[node][character]
        return node, n_popped

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if it cannot be tokenized."""
        node, n_popped = self._walk(_WORD_ROOT, word)
        while node > _CONTINUATION_ROOT:
            node, n_popped = self._link[node], n_popped + self._pops[node]
        return n_popped if node == _CONTINUATION_ROOT else 0

    def count_segments(self, segments: list[str]) -> Ragged:
        """Return the ``COUNT_COLUMNS`` values for each text segment."""
        counts = []
        for segment in segments:
            piece_counts = list(map(self.count, _WORD.findall(segment)))
            n_unknown = piece_counts.count(0)
            counts += (len(piece_counts), sum(piece_counts) + n_unknown, n_unknown)
        return Ragged(
            np.array(counts, "<u4"), np.arange(len(segments) + 1) * len(COUNT_COLUMNS)
        )
