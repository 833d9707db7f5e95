"""Partition suffixes into buckets using sampled splitters and find duplicates in each bucket."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import zstandard

from tallyhouse.llm.arrays import Ragged, mix64, release_memory, run_offsets
from tallyhouse.llm.suffixes import LOCATION_DTYPE, ContextLayout, Suffixes, as_strings

RUNS_SCHEMA = "bucket int, places binary, contexts binary"
MATCHES_SCHEMA = (
    "spans struct<doc_id: array<long>, version: array<long>, start: array<int>, stop: array<int>>, "
    "open array<struct<doc_id: long, version: long, start: int, bytes: binary>>"
)

_LEADING_BYTES = 16
_BUCKETING_BATCH_BYTES = 24 * 2**20
_MATCHES_PER_ROW = 2**14


@dataclass(frozen=True)
class Buckets:
    """Range-partitions suffixes by prefix, then hashes each range into ``shards`` buckets.

    A splitter consists of a prefix and a random salt. Splitters fall between distinct prefixes
    unless a prefix is too frequent for one range. These hot prefixes, stored in ``cut``, are spread
    over several buckets, which leave their windows unresolved for a cross-bucket comparison.
    """

    layout: ContextLayout
    splitters: np.ndarray
    cut: np.ndarray
    shards: int
    most_suffixes: int

    @classmethod
    def from_sample(
        cls,
        layout: ContextLayout,
        windows: Ragged,
        n_ranges: int,
        n_shards: int,
        max_suffixes: int,
    ) -> "Buckets":
        """Choose splitters for approximately ``n_ranges`` ranges from a sample of windows."""
        prefixes = np.zeros((0, layout.anchor), np.uint8)
        if len(windows):
            anchors = layout.anchor_positions(windows.values)[windows.bounds[:-1]]
            prefixes = windows.values[anchors[:, None] + np.arange(layout.anchor)]
        salts = mix64(np.arange(1, len(prefixes) + 1, dtype=np.uint64))
        keys = _sort_keys(prefixes[np.argsort(as_strings(prefixes))], salts)
        keys = keys[np.argsort(as_strings(keys))]
        step = max(2, -(-len(keys) // n_ranges))
        prefix_counts = np.diff(run_offsets(as_strings(keys[:, :_LEADING_BYTES])))
        is_hot = (prefix_counts >= step).repeat(prefix_counts)[step::step]
        splitters = keys[step::step]
        splitters[~is_hot, _LEADING_BYTES:] = 0
        hot_prefixes = np.unique(as_strings(splitters[is_hot, : layout.anchor]))
        return cls(layout, as_strings(splitters), hot_prefixes, n_shards, max_suffixes)

    def __len__(self) -> int:
        return (len(self.splitters) + 1) * self.shards

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition document suffixes into compressed per-bucket runs (``RUNS_SCHEMA``)."""
        chunks = chain.from_iterable(
            self.layout.suffixes(
                Ragged.of_bytes(batch["bytes"]),
                batch["doc_id"].to_numpy(),
                batch["version"].to_numpy(),
            )
            for batch in batches
            if len(batch)
        )
        compress = zstandard.ZstdCompressor(level=3).compress
        for suffixes in _coalesce_suffixes(
            chunks, _BUCKETING_BATCH_BYTES // self.layout.context
        ):
            bucket_ids = self._bucket_of(suffixes)
            order = np.argsort(
                bucket_ids.astype(np.min_scalar_type(bucket_ids.max())), kind="stable"
            )
            bounds = run_offsets(bucket_ids[order])
            locations, contexts = [], []
            for start, stop in pairwise(bounds):
                run = suffixes.take(order[start:stop])
                locations.append(
                    compress(
                        run.places.view(np.uint8).reshape(len(run), -1).T.tobytes()
                    )
                )
                contexts.append(compress(run.contexts.tobytes()))
            columns = [
                bucket_ids[order[bounds[:-1]]],
                pa.array(locations),
                pa.array(contexts),
            ]
            yield pa.record_batch(columns, ["bucket", "places", "contexts"])

    def examine(self, runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one bucket's duplicate spans and unresolved byte ranges (``MATCHES_SCHEMA``).

        A bucket that exceeds ``most_suffixes`` is sorted in chunks, all of which are left
        unresolved for the cross-bucket comparison.
        """
        chunks = _coalesce_suffixes(
            chain.from_iterable(map(self._unpack, runs)), self.most_suffixes
        )
        first_two = list(islice(chunks, 2))
        for chunk in chain(first_two, chunks):
            first_match, last_match, is_full_match = self.layout.repeated_windows(chunk)
            is_unresolved = ~is_full_match & (
                self._is_cut(chunk) | (len(first_two) > 1)
            )
            matched = np.flatnonzero(first_match <= last_match)
            unresolved = np.flatnonzero(is_unresolved)
            for start in range(0, max(len(matched), len(unresolved)), _MATCHES_PER_ROW):
                rows = matched[start : start + _MATCHES_PER_ROW]
                spans = self._spans(
                    chunk.places[rows], first_match[rows], last_match[rows]
                )
                unresolved_ranges = self._stretches(
                    chunk.take(unresolved[start : start + _MATCHES_PER_ROW])
                )
                yield pa.record_batch([spans, unresolved_ranges], ["spans", "open"])

    def _is_cut(self, suffixes: Suffixes) -> np.ndarray:
        if not len(self.cut):
            return np.zeros(len(suffixes), bool)
        prefixes = as_strings(self.layout.leading(suffixes))
        return (
            self.cut.take(np.searchsorted(self.cut, prefixes), mode="clip") == prefixes
        )

    def _bucket_of(self, suffixes: Suffixes) -> np.ndarray:
        locations = suffixes.places
        salts = mix64(
            mix64(locations["doc_id"].astype(np.uint64))
            + locations["origin"].astype(np.uint64)
        )
        keys = _sort_keys(self.layout.leading(suffixes), salts)
        words = keys.view(np.uint64)
        hashes = np.where(
            self._is_cut(suffixes),
            mix64(salts),
            mix64(mix64(words[:, 0]) + words[:, 1]),
        )
        range_ids = np.searchsorted(self.splitters, as_strings(keys), "right")
        return range_ids.astype(np.int32) * self.shards + (hashes % self.shards).astype(
            np.int32
        )

    def _unpack(self, runs: pa.RecordBatch) -> Iterator[Suffixes]:
        decompress = zstandard.ZstdDecompressor().decompress
        for packed in zip(
            runs["places"].to_pylist(), runs["contexts"].to_pylist(), strict=True
        ):
            locations, contexts = (
                np.frombuffer(decompress(blob), np.uint8) for blob in packed
            )
            yield Suffixes(
                locations.reshape(LOCATION_DTYPE.itemsize, -1)
                .T.ravel()
                .view(LOCATION_DTYPE),
                contexts.reshape(-1, self.layout.context),
            )

    def _spans(
        self, locations: np.ndarray, first_match: np.ndarray, last_match: np.ndarray
    ) -> pa.Array:
        """Merge each suffix's duplicate windows into one span, as they all overlap its anchor."""
        starts = locations["origin"] + first_match
        stops = locations["origin"] + last_match + self.layout.window
        columns = [
            locations["doc_id"],
            locations["version"],
            starts.astype("i4"),
            stops.astype("i4"),
        ]
        names = ["doc_id", "version", "start", "stop"]
        return pa.StructArray.from_arrays(
            [_to_single_list_array(pa.array(c.copy())) for c in columns], names
        )

    def _stretches(self, suffixes: Suffixes) -> pa.Array:
        locations = suffixes.places
        columns = np.arange(self.layout.context)
        in_window = (columns >= locations["first"][:, None]) & (
            columns < locations["last"][:, None] + self.layout.window
        )
        contexts = Ragged(
            suffixes.contexts.ravel(), np.arange(len(locations) + 1) * len(columns)
        )
        fields = [
            locations["doc_id"].copy(),
            locations["version"].copy(),
            locations["origin"] + locations["first"],
            contexts.filter(in_window.ravel()).to_bytes().cast(pa.binary()),
        ]
        names = ["doc_id", "version", "start", "bytes"]
        return _to_single_list_array(pa.StructArray.from_arrays(fields, names))


def _sort_keys(prefixes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(prefixes), _LEADING_BYTES + 8), np.uint8)
    keys[:, : prefixes.shape[1]] = prefixes
    keys.view(np.uint64)[:, -1] = salts
    return keys


def _coalesce_suffixes(
    chunks: Iterator[Suffixes], target_size: int
) -> Iterator[Suffixes]:
    """Coalesce small chunks into batches of approximately ``target_size`` suffixes."""
    pending, size = [], 0
    for chunk in chunks:
        pending.append(chunk)
        size += len(chunk)
        if size >= target_size:
            batch = Suffixes.join(pending)
            pending = []
            size = 0
            release_memory()
            yield batch
    if size:
        batch, pending = Suffixes.join(pending), []
        yield batch


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
