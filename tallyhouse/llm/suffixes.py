"""Task-local operations for a sparse suffix array that finds every duplicate window.

A window is a substring of the minimum match length. Its anchor is its minimizer: the shorter,
fixed-length substring with the smallest hash. Equal windows therefore have the same anchor at the
same offset. Only suffixes that start at an anchor are sorted. Each represents the consecutive
windows that share that anchor and stores their bytes as its context.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import Ragged, sliding_uint64, run_offsets

# A context's location in its document, plus the context-relative offsets of its first and last window.
LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("version", "<i8"),
        ("origin", "<i4"),
        ("first", "<u2"),
        ("last", "<u2"),
    ]
)

_STRIP_BYTES = 2**16


def multikey_ranks(rows: np.ndarray) -> np.ndarray:
    """Return the zero-based lexicographic rank of each row of a byte matrix. Ties share a rank.

    Uses Bentley-Sedgewick multikey quicksort on eight-byte characters. Each iteration splits every
    active partition three ways around a random pivot, and only the equal partition advances to the
    next character. A row's rank is the start offset of its final partition.
    """
    n_rows, width = len(rows), -(-rows.shape[1] // 8)
    padded = np.zeros((n_rows, 8 * width), np.uint8)
    padded[:, : rows.shape[1]] = rows
    characters = padded.view(">u8").astype(np.uint64).ravel()
    ranks = np.zeros(n_rows, np.int64)
    pivots = np.zeros(n_rows, np.uint64)
    active = np.random.default_rng(0).permutation(n_rows)
    partition = np.zeros(n_rows, np.int64)
    cursor = active * width
    starts = np.zeros(1, np.int64)
    while len(active):
        keys = characters.take(cursor)
        pivots[partition] = keys
        pivot = pivots.take(partition)
        is_equal = keys == pivot
        partition = 3 * partition + ((keys > pivot).view(np.int8) * 2 + is_equal)
        cursor += is_equal
        sizes = np.bincount(partition, minlength=3 * len(starts))
        starts = starts.repeat(3)
        starts[1::3] += sizes[::3]
        starts[2::3] += sizes[::3] + sizes[1::3]
        needs_split = sizes > 1
        needs_split[partition[cursor == (active + 1) * width]] = False
        is_active = needs_split.take(partition)
        if not is_active.all():
            done = np.flatnonzero(~is_active)
            pending = np.flatnonzero(is_active)
            ranks[active.take(done)] = starts.take(partition.take(done))
            active = active.take(pending)
            partition = partition.take(pending)
            cursor = cursor.take(pending)
        partition = (np.cumsum(needs_split) - 1).take(partition)
        starts = starts[needs_split]
    return ranks


@dataclass(frozen=True)
class Suffixes:
    """A batch of anchored suffixes, each with a ``LOCATION_DTYPE`` record and a context row.

    Context bytes outside the suffix's windows are zeroed.
    """

    places: np.ndarray
    contexts: np.ndarray

    @classmethod
    def join(cls, chunks: list["Suffixes"]) -> "Suffixes":
        return cls(
            np.concatenate([chunk.places for chunk in chunks]),
            np.concatenate([chunk.contexts for chunk in chunks]),
        )

    def __len__(self) -> int:
        return len(self.places)

    def take(self, indices: np.ndarray) -> "Suffixes":
        return Suffixes(self.places.take(indices), self.contexts.take(indices, axis=0))


@dataclass(frozen=True)
class ContextLayout:
    """Byte layout of a suffix context: an ``anchor`` with ``reach`` bytes on either side."""

    window: int

    @property
    def anchor(self) -> int:
        return min(16, self.window)

    @property
    def reach(self) -> int:
        return self.window - self.anchor

    @property
    def context(self) -> int:
        return self.window + self.reach

    def leading(self, suffixes: Suffixes) -> np.ndarray:
        """Return the prefix (anchor bytes) of each suffix."""
        return suffixes.contexts[:, self.reach : self.window]

    def anchor_positions(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor position in ``data``, choosing the leftmost on ties."""
        words = sliding_uint64(data)
        size = len(data) - self.anchor + 1
        hashes = (words[:size] << 8 * max(0, 8 - self.anchor)) * 0x9E3779B97F4A7C15
        if self.anchor > 8:
            hashes += words[self.anchor - 8 :][:size]
        hashes ^= hashes >> 32
        hashes *= 0xBF58476D1CE4E5B9
        hashes.view("<u4")[::2] = np.arange(size, dtype=np.uint32)
        covered = 1
        while covered <= self.reach:
            step = min(covered, self.reach + 1 - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes.astype(np.int32)

    def suffixes(
        self, texts: Ragged, doc_ids: np.ndarray, versions: np.ndarray
    ) -> Iterator[Suffixes]:
        """Yield anchored suffixes in chunks. Each text must be at least one window long."""
        offsets = np.arange(self.reach + 1)[:, None]
        columns = np.arange(self.context)
        start_masks = (columns >= offsets) * np.uint8(255)
        end_masks = (columns < offsets + self.window) * np.uint8(255)
        contexts = sliding_window_view(np.pad(texts.values, self.reach), self.context)
        for base in range(0, len(texts.values) - self.window + 1, _STRIP_BYTES):
            window_anchors = self.anchor_positions(
                texts.values[base:][: _STRIP_BYTES + self.window - 1]
            )
            boundary_range = np.searchsorted(
                texts.bounds, [base, base + len(window_anchors) + self.window]
            )
            cross_text = (
                texts.bounds[slice(*boundary_range), None]
                - base
                - np.arange(1, self.window)
            )
            window_anchors[
                cross_text[(cross_text >= 0) & (cross_text < len(window_anchors))]
            ] = -1
            runs = run_offsets(window_anchors)
            valid_runs = np.flatnonzero(window_anchors[runs[:-1]] >= 0)
            anchors = window_anchors[runs[valid_runs]].astype(np.int64) + base
            text_idx = np.searchsorted(texts.bounds, anchors, "right") - 1
            locations = np.empty(len(valid_runs), LOCATION_DTYPE)
            locations["doc_id"], locations["version"] = (
                doc_ids[text_idx],
                versions[text_idx],
            )
            locations["origin"] = anchors - self.reach - texts.bounds[text_idx]
            locations["first"] = first = runs[valid_runs] + base - anchors + self.reach
            locations["last"] = last = (
                runs[valid_runs + 1] - 1 + base - anchors + self.reach
            )
            masks = start_masks.take(first, axis=0) & end_masks.take(last, axis=0)
            yield Suffixes(locations, contexts[anchors] & masks)

    def repeated_windows(
        self, suffixes: Suffixes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort a bucket and find the windows that also occur in an earlier document.

        Returns, for each suffix, the offsets of its first and last duplicate window (first > last
        if there are none) and whether its entire context matches one in an earlier document.
        """
        locations = suffixes.places
        contexts = suffixes.contexts
        extents = np.stack([locations["first"], locations["last"]], axis=1).view(
            np.uint8
        )
        ranks = multikey_ranks(
            np.hstack([contexts[:, self.reach :], contexts[:, : self.reach], extents])
        )
        min_doc_ids = _min_by_rank(ranks, locations["doc_id"])
        row_by_rank = np.full(len(ranks), -1)
        row_by_rank[ranks] = np.arange(len(ranks))
        candidates = self._partly_alike(contexts, row_by_rank[row_by_rank >= 0])

        first_match = np.full(len(ranks), self.reach + 1)
        last_match = np.full(len(ranks), -1)
        first_offsets = locations["first"][candidates]
        last_offsets = locations["last"][candidates]
        for offset in range(self.reach + 1):
            rows = candidates[(first_offsets <= offset) & (offset <= last_offsets)]
            window_ranks = multikey_ranks(contexts[rows, offset : offset + self.window])
            matched = ranks[
                rows[_min_by_rank(window_ranks, min_doc_ids[rows]) < min_doc_ids[rows]]
            ]
            first_match[matched], last_match[matched] = (
                np.minimum(first_match[matched], offset),
                offset,
            )
        is_full_match = min_doc_ids < locations["doc_id"]
        return (
            np.where(is_full_match, locations["first"], first_match[ranks]),
            np.where(is_full_match, locations["last"], last_match[ranks]),
            is_full_match,
        )

    def _partly_alike(self, contexts: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the indices of contexts that may share a window with another context.

        ``indices`` must select distinct contexts in sorted order. Pruning relies on every window
        extending at least half of ``reach`` beyond its anchor on one side.
        """
        half_reach = (self.reach + 1) // 2
        indices = indices[
            _has_adjacent_duplicate(contexts[indices, self.reach : self.window])
        ]
        has_right_match = _has_adjacent_duplicate(
            contexts[indices, self.reach : self.window + half_reach]
        )
        left_ranks = multikey_ranks(
            contexts[indices, self.reach - half_reach : self.window]
        )
        return indices[has_right_match | (np.bincount(left_ranks)[left_ranks] > 1)]


def as_strings(rows: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width byte strings with the same sort order."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _has_adjacent_duplicate(rows: np.ndarray) -> np.ndarray:
    run_lengths = np.diff(run_offsets(as_strings(rows)))
    return (run_lengths > 1).repeat(run_lengths)


def _min_by_rank(ranks: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(min_values, ranks, np.ascontiguousarray(values))
    return min_values[ranks]
