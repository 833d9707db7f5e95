"""Word shingling, MinHash sketches and task-local Jaccard similarity checks.

Words are split on ASCII whitespace, with A-Z lowercased. Each shingle is stored as a 64-bit hash of
its words.

A sketch contains a set's MinHash tokens, its size, and the parity of its shingle count in each of
1,024 hash buckets. The Hamming distance between two parity vectors is a lower bound on the size of
the sets' symmetric difference, which prunes most near misses without false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    chunk_ranges,
    sliding_uint64,
    mix64,
    release_memory,
    run_offsets,
    expand_runs,
)
from tallyhouse.llm.texts import is_ascii_space

SKETCH_TOKENS = 128
TOKEN_BYTES = 2

_PARITY_BITS = 1024
_SKETCH_DTYPE = np.dtype(
    [
        ("tokens", "<u2", SKETCH_TOKENS),
        ("parities", "<u8", _PARITY_BITS // 64),
        ("size", "<i8"),
    ]
)
_TEXT_BYTES_PER_CHUNK = 2**19
_SKETCHES_PER_CHUNK = 2**12


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = _word_hashes(texts)
    padded = np.insert(words.values, words.bounds[1:].repeat(width), 0)
    hashes = padded[: len(padded) - width].copy()
    for offset in range(1, width):
        hashes *= 0x9E3779B97F4A7C15
        hashes += padded[offset:][: len(hashes)]
    counts = np.minimum(words.lengths, np.maximum(words.lengths - width + 1, 1))
    starts = words.bounds[:-1] + width * np.arange(len(words))
    text_idx, offset = expand_runs(counts)
    shingles = Ragged(
        mix64(hashes[starts[text_idx] + offset]), lengths_to_offsets(counts)
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    return shingles.filter(
        (shingles.values != np.roll(shingles.values, 1)) | (offset == 0)
    )


def _word_hashes(texts: Ragged) -> Ragged:
    data = texts.values | ((texts.values - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
    in_word = np.pad(~is_ascii_space(data), 1)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[texts.bounds] = True
    starts = np.flatnonzero(in_word[1:] & (is_text_boundary | ~in_word[:-1]))
    lengths = np.flatnonzero(in_word[:-1] & (is_text_boundary | ~in_word[1:])) - starts

    n_blocks = (lengths + 7) >> 3
    word_idx, block_idx = expand_runs(n_blocks)
    remaining = (lengths[word_idx] - 8 * block_idx).view(np.uint64)
    blocks = sliding_uint64(data)[starts[word_idx] + 8 * block_idx] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    hashes = Ragged(
        mix64(blocks + remaining * 0xD1B54A32D192ED03), lengths_to_offsets(n_blocks)
    )
    return Ragged(hashes.reduce(np.add), np.searchsorted(starts, texts.bounds))


def sketch(texts: pa.Array, width: int) -> pa.Array:
    """Compute the size, 128-bit fingerprint and sketch of each text's shingle set."""
    multipliers = (
        mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    sketches = np.zeros(len(texts), _SKETCH_DTYPE)
    fingerprints = np.zeros((2, len(texts)), np.uint64)
    data = Ragged.of_bytes(texts)
    for start, stop in chunk_ranges(data.bounds, _TEXT_BYTES_PER_CHUNK):
        sets = shingle_sets(data.rows(start, stop), width)
        chunk = sketches[start:stop]
        fingerprints[:, start:stop] = sets.reduce(np.add), sets.reduce(
            np.add, mix64(sets.values)
        )
        nonempty = np.flatnonzero(sets.lengths)
        hashes32, set_starts = sets.values.astype(np.uint32), sets.bounds[nonempty]
        minhashes = [
            np.minimum.reduceat(hashes32 * multiplier, set_starts)
            for multiplier in multipliers
        ]
        chunk["tokens"][nonempty] = np.transpose(minhashes)
        chunk["size"] = sets.lengths
        word_idx, bit_idx = np.divmod((sets.values >> 32) % _PARITY_BITS, 64)
        row_idx = np.arange(len(sets)).repeat(sets.lengths)
        np.bitwise_xor.at(
            chunk["parities"],
            (row_idx, word_idx.view(np.int64)),
            np.uint64(1) << bit_idx,
        )
    packed = Ragged(
        sketches.view(np.uint8), np.arange(len(texts) + 1) * _SKETCH_DTYPE.itemsize
    )
    return pa.StructArray.from_arrays(
        [
            sketches["size"].copy(),
            *fingerprints.view(np.int64),
            packed.to_bytes().cast(pa.binary()),
        ],
        ["n_shingles", "print_a", "print_b", "sketch"],
    )


@dataclass(frozen=True)
class SketchFilter:
    """Sketch-based prefilter for pairs whose Jaccard similarity may reach ``percent``."""

    percent: int
    least_agreement: int

    def agreement(self, a: pa.Array, b: pa.Array) -> pa.Array:
        """Count the matching MinHash tokens of each sketch pair, returning 0 for rejected pairs."""
        return pa.array(self.score(_unpack_sketches(a), _unpack_sketches(b)))

    def score(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compute ``agreement`` for unpacked sketches."""
        match_counts = np.bitwise_count((a["tokens"] == b["tokens"]).view(np.uint64))
        n_matches = match_counts.sum(axis=1, dtype=np.int32)
        hamming = np.bitwise_count(a["parities"] ^ b["parities"]).sum(
            axis=1, dtype=np.int64
        )
        within_bound = (100 + self.percent) * hamming <= (100 - self.percent) * (
            a["size"] + b["size"]
        )
        return n_matches * (within_bound & (n_matches >= self.least_agreement))


def _unpack_sketches(packed: pa.Array) -> np.ndarray:
    return Ragged.of_bytes(packed).values.view(_SKETCH_DTYPE)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups and their group offsets from input sorted by ``group``."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = run_offsets(batch["group"].to_numpy())
        if len(bounds) > 2:
            yield batch[: bounds[-2]], bounds[:-1]
        pending = batch[bounds[-2] :] if len(batch) else None
    if pending is not None:
        yield pending, np.array([0, len(pending)])
    release_memory()


def find_suspects(
    batches: Iterator[pa.RecordBatch], screen: SketchFilter
) -> Iterator[pa.RecordBatch]:
    """Find near-duplicate candidates by comparing all sketch pairs in each size-bounded group.

    Two rows form a candidate pair if they pass ``screen``, differ in ``label``, and have ``side``
    values that are opposite or both 0. Each ``members`` list is a connected component of those
    pairs, so the output is no larger than the input.
    """
    for batch, group_bounds in _rebatch_by_group(batches):
        for first, last in chunk_ranges(group_bounds, _SKETCHES_PER_CHUNK):
            bounds = group_bounds[first : last + 1]
            rows = batch[bounds[0] : bounds[-1]]
            sketches = _unpack_sketches(rows["sketch"])
            labels = rows["label"].to_numpy()
            sides = rows["side"].to_numpy()
            group_ends = (bounds[1:] - bounds[0]).repeat(np.diff(bounds))
            left = np.arange(len(rows))
            pairs = [np.zeros((2, 0), np.int64)]
            for distance in range(1, np.diff(bounds).max()):
                left = left[left + distance < group_ends[left]]
                labels_differ = labels[left] != labels[left + distance]
                src = left[labels_differ & (sides[left] + sides[left + distance] == 0)]
                src = src[
                    screen.score(sketches.take(src), sketches.take(src + distance)) > 0
                ]
                pairs.append(np.stack([src, src + distance]))
            components = _connected_components(len(rows), *np.hstack(pairs))
            candidates = np.flatnonzero(np.bincount(components)[components] > 1)
            candidates = candidates[np.argsort(components[candidates], kind="stable")]
            offsets = run_offsets(components[candidates]).astype(np.int32)
            members = pa.ListArray.from_arrays(offsets, rows["doc_id"].take(candidates))
            yield pa.record_batch([members], ["members"])


def _connected_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def confirm_links(
    batches: Iterator[pa.RecordBatch], width: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Verify the candidates in each size-bounded group by comparing their full shingle sets.

    Each output edge maps a label (``high``) to the smallest label (``low``) it is connected to,
    directly or transitively.
    """
    for batch, bounds in _rebatch_by_group(batches):
        texts = Ragged.of_bytes(batch["text"])
        labels = batch["label"].to_numpy()
        min_labels = labels.copy()
        for first, last in chunk_ranges(texts.bounds[bounds], _TEXT_BYTES_PER_CHUNK):
            base = bounds[first]
            sets = shingle_sets(texts.rows(base, bounds[last]), width)
            for start, stop in zip(
                bounds[first:last], bounds[first + 1 : last + 1], strict=True
            ):
                _merge_similar_sets(
                    sets.rows(start - base, stop - base),
                    min_labels[start:stop],
                    percent,
                )
        changed = min_labels != labels
        yield pa.record_batch([labels[changed], min_labels[changed]], ["high", "low"])


def _merge_similar_sets(sets: Ragged, labels: np.ndarray, percent: int) -> None:
    """Update ``labels`` in place so sets at least ``percent`` similar share their minimum label."""
    vocabulary, shingle_ids = np.unique(sets.values, return_inverse=True)
    sets, sizes = Ragged(shingle_ids, sets.bounds), sets.lengths
    last_seen_row = np.full(len(vocabulary), -1, np.int32)
    for row in range(len(sets) - 1):
        remaining = slice(row + 1, None)
        if (labels[remaining] == labels[row]).all():
            return
        last_seen_row[sets[row]] = row
        other_sets = sets.rows(row + 1, len(sets))
        intersection = np.add.reduceat(
            last_seen_row[other_sets.values] == row, other_sets.bounds[:-1]
        )
        is_similar = 100 * intersection >= percent * (
            sizes[row] + sizes[remaining] - intersection
        )
        labels_to_merge = np.append(labels[remaining][is_similar], labels[row])
        labels[(labels[:, None] == labels_to_merge).any(axis=1)] = labels_to_merge.min()
