"""Byte-pair encoding (BPE) merges compiled into a deterministic finite automaton over tokens.

The DFA accepts exactly the token sequences that applying the merges in order can produce, so each
word has a unique path. See Berglund, Martens and van der Merwe, "Constructing a BPE
Tokenization DFA" (2024), and Cognetta and Okazaki, "Tokenization as Finite-State Transduction"
(2024). Words are sequences of symbols: small integers, one per base (unmerged) token.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from tallyhouse.llm.arrays import Ragged, lengths_to_offsets

Merge = tuple[int, int, int]

_NONE = -1
_BLOCK = 256
_MIN_VECTORISED_BATCH = 8


class TransitionTable:
    """The valid tokens for each DFA state, and the target state of each token.

    The initial DFA is a single state with a self-loop on every symbol. Merging ``left`` and
    ``right`` adds an arc for the merged token alongside every path ``left right``, then redirects
    all ``left`` arcs to a copy of their target state that has no ``right`` arc.

    A merged token therefore has the same source states as its left token at the time of the merge.
    Each token reserves a column range for all tokens derived from it, so splitting that range adds
    arcs to every state at once. Each state's row is stored as shared bitset blocks.
    """

    def __init__(self, symbols: Sequence[int], merges: Sequence[Merge], n_tokens: int):
        width = [1] * n_tokens
        for left, _, merged in reversed(merges):
            width[left] += width[merged]
        low = [0] * n_tokens
        high = [1] * n_tokens
        n_columns = 0
        for token in symbols:
            low[token], high[token] = n_columns, n_columns + width[token]
            n_columns += width[token]

        blocks = [0, 2**_BLOCK - 1]
        rows = [np.ones(n_columns // _BLOCK + 1, np.int32)]
        target = dict.fromkeys(symbols, 0)
        for left, right, merged in merges:
            if left not in target or right not in target:
                continue
            row = rows[target[left]]
            block, bit = divmod(high[right] - 1, _BLOCK)
            if not blocks[row[block]] >> bit & 1:
                continue
            rows.append(_clear_columns(row, blocks, low[right], high[right]))
            target[merged], target[left] = target[right], len(rows) - 1
            low[merged], high[merged] = low[left], low[left] + width[merged]
            low[left] = high[merged]

        self.tokens = list(target)
        reachable, states = np.unique([0, *target.values()], return_inverse=True)
        # The extra last entry is a sentinel for "no previous token" and maps to the start state.
        self._target = np.zeros(n_tokens + 1, np.int64)
        self._target[self.tokens] = states[1:] * len(rows[0])
        self._column = np.array(high) - 1
        self._rows = np.concatenate([rows[state] for state in reachable]) * (
            _BLOCK // 8
        )
        packed = b"".join(bits.to_bytes(_BLOCK // 8, "little") for bits in blocks)
        self._bits = np.frombuffer(packed, np.uint8)

    def has_arc(self, prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each token is a valid transition after its previous token."""
        column = self._column[tokens]
        block = self._rows[self._target[prev_tokens] + column // _BLOCK]
        return (
            self._bits[block + ((column & (_BLOCK - 1)) >> 3)] >> (column & 7)
        ) & 1 == 1


def _clear_columns(
    row: np.ndarray, blocks: list[int], low: int, high: int
) -> np.ndarray:
    """Copy ``row`` with columns ``[low, high)`` cleared, appending new blocks to ``blocks``."""
    row = row.copy()
    for index in range(low // _BLOCK, (high - 1) // _BLOCK + 1):
        start = max(low - index * _BLOCK, 0)
        end = min(high - index * _BLOCK, _BLOCK)
        if bits := blocks[row[index]] & ~((1 << end) - (1 << start)):
            blocks.append(bits)
        row[index] = len(blocks) - 1 if bits else 0
    return row


class LabelTrie:
    """A trie that finds the tokens matching a prefix of a symbol sequence, longest first.

    Nodes are numbered breadth-first, so an edge's rank in the edge bitmap is its child node's id.
    """

    def __init__(
        self, label_to_token: Mapping[str, int], n_symbols: int, n_tokens: int
    ):
        prefixes = {
            label[:end] for label in label_to_token for end in range(len(label) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        self.end_of_word = n_symbols
        self._fan_out = n_symbols + 1
        self.shorter = np.full(n_tokens, _NONE)
        longest, edges = [_NONE], []
        for prefix in list(nodes)[1:]:
            parent = nodes[prefix[:-1]]
            edges.append(parent * self._fan_out + ord(prefix[-1]))
            longest.append(label_to_token.get(prefix, longest[parent]))
            if prefix in label_to_token:
                self.shorter[label_to_token[prefix]] = longest[parent]
        self._longest = np.array(longest)
        word_indices, bits = np.divmod(edges, 32)
        self._edges = np.zeros(len(nodes) * self._fan_out // 32 + 1, np.uint32)
        np.bitwise_or.at(
            self._edges, word_indices, (1 << (31 - bits)).astype(np.uint32)
        )
        self._edges_before = lengths_to_offsets(np.bitwise_count(self._edges)).astype(
            np.uint32
        )

    def longest_matches(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest token at each position. The last symbol must be ``end_of_word``."""
        deepest = np.zeros(len(symbols), np.uint32)
        starts = np.arange(len(symbols))
        nodes = deepest.copy()
        depth = 0
        while len(starts):
            edge = nodes * self._fan_out + symbols[depth:].take(starts)
            word_index = (edge >> 5).astype(np.intp)
            rank_bits = self._edges.take(word_index) >> (~edge & 31)
            active = np.flatnonzero((rank_bits & 1).astype(bool))
            nodes = (
                self._edges_before.take(word_index) + np.bitwise_count(rank_bits)
            ).take(active)
            starts, depth = starts.take(active), depth + 1
            deepest[starts] = nodes
        return self._longest.take(deepest)


class TokenAutomaton:
    """Encodes words by traversing the DFA. ``symbols`` holds the token id of each symbol."""

    def __init__(self, symbols: Sequence[int], merges: Sequence[Merge]):
        labels = {token: chr(symbol) for symbol, token in enumerate(symbols)}
        for left, right, merged in merges:
            if merged in labels or left not in labels or right not in labels:
                raise ValueError(
                    f"token {merged} is not made once, from earlier tokens"
                )
            labels[merged] = labels[left] + labels[right]
        n_tokens = max(labels) + 1
        self.arcs = TransitionTable(symbols, merges, n_tokens)
        label_to_token = {labels[token]: token for token in self.arcs.tokens}
        self._trie = LabelTrie(label_to_token, len(symbols), n_tokens)
        self._length = np.array(
            [len(labels.get(token, "")) for token in range(n_tokens)]
        )

    def encode(self, words: Ragged) -> Ragged:
        """Tokenize non-empty words, advancing all of them by one arc per vectorised step.

        The search tries the longest match first and backtracks at dead ends. Each position has only
        one path to it, so none is visited twice and the running time is linear in the word length.
        """
        symbols = np.insert(
            words.values.astype("u2"), words.bounds[1:], self._trie.end_of_word
        )
        offsets = words.bounds + np.arange(len(words) + 1)
        next_tokens = self._trie.longest_matches(symbols)
        prev_tokens = np.full(len(symbols), _NONE)
        positions = offsets[:-1]
        while len(positions) >= _MIN_VECTORISED_BATCH:
            tokens = next_tokens[positions]
            is_dead_end = tokens == _NONE
            can_advance = (
                self.arcs.has_arc(prev_tokens[positions], tokens) & ~is_dead_end
            )
            accepted = tokens[can_advance]
            ends = positions[can_advance] + self._length[accepted]
            prev_tokens[ends] = accepted
            dead_ends = positions[is_dead_end]
            backtracked = dead_ends - self._length[prev_tokens[dead_ends]]
            to_retry = np.concatenate(
                [positions[~can_advance & ~is_dead_end], backtracked]
            )
            next_tokens[to_retry] = self._trie.shorter[next_tokens[to_retry]]
            positions = np.concatenate(
                [ends[symbols[ends] != self._trie.end_of_word], to_retry]
            )
        for position in positions:
            self._finish_alone(position, symbols, next_tokens, prev_tokens)
        visited = prev_tokens != _NONE
        visited[offsets[:-1]] = True
        return Ragged(next_tokens.astype("<u4"), offsets).filter(
            visited & (next_tokens != _NONE)
        )

    def _finish_alone(
        self,
        position: int,
        symbols: np.ndarray,
        next_tokens: np.ndarray,
        prev_tokens: np.ndarray,
    ) -> None:
        """Finish one word in a scalar loop, once too few remain to benefit from vectorisation."""
        while symbols[position] != self._trie.end_of_word:
            token = next_tokens[position]
            if token == _NONE:
                position -= self._length[prev_tokens[position]]
            elif self.arcs.has_arc(prev_tokens[position], token):
                position += self._length[token]
                prev_tokens[position] = token
                continue
            next_tokens[position] = self._trie.shorter[next_tokens[position]]
