"""Apply Python functions to text columns in size-bounded chunks, caching results per word."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tallyhouse.llm.arrays import CHUNK_BYTES, Ragged, chunk_ranges, release_memory

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MEMORY_BYTES = 32 * 2**20
_SEGMENTS_PER_CHUNK = 2**14


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, CHUNK_BYTES * 7 // 8)


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce("text", lit("")))


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply an Arrow function to a string or binary column in chunks, never splitting a value."""

    @arrow_udf(return_type)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in chunk_ranges(Ragged.of_bytes(batch).bounds):
                yield func(batch[start:stop])
        release_memory()

    # The UDF is deterministic, but filter pushdown would evaluate it twice unless marked otherwise.
    return map_chunks.asNondeterministic()(column)


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, tab, LF, VT, FF and CR."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def distinct_segments(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Losslessly split texts into segments, each a word with its leading whitespace.

    Returns the distinct segments and each text as indices into them. To keep whitespace runs
    intact, no split is made after a character from the UTF-8 blocks that contain non-ASCII spaces.
    """
    text_bytes = Ragged.of_bytes(texts)
    data = text_bytes.values
    is_space = is_ascii_space(text_bytes.values)
    splits = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    two_byte_lead = data.take(splits - 2, mode="clip")
    three_byte_lead = data.take(splits - 3, mode="clip")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[splits] = (two_byte_lead != 0xC2) & (
        (three_byte_lead < 0xE1) | (three_byte_lead > 0xE3)
    )
    is_boundary[text_bytes.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = Ragged(data, boundaries).to_bytes().dictionary_encode()
    indices = Ragged(
        encoded.indices.to_numpy(), np.searchsorted(boundaries, text_bytes.bounds)
    )
    return encoded.dictionary.cast(pa.string()), indices


class CachedSegmentMapper:
    """Applies a function to text segments and concatenates the results for each text.

    Results are unsigned 32-bit integers, cached per task up to a fixed memory limit.
    """

    def __init__(self, func: Callable[[list[str]], Ragged]):
        self._function = func
        self._forget()

    def _forget(self) -> None:
        self._segments = pa.array([], pa.string())
        self._results = pa.array([], pa.binary())

    def _learn(self, segments: pa.Array) -> None:
        results = []
        for start in range(0, len(segments), _SEGMENTS_PER_CHUNK):
            chunk = segments.slice(start, _SEGMENTS_PER_CHUNK).to_numpy(
                zero_copy_only=False
            )
            results.append(self._function(chunk.tolist()).to_bytes().cast(pa.binary()))
        pool = pa.system_memory_pool()
        self._segments = pa.concat_arrays([self._segments, segments], pool)
        self._results = pa.concat_arrays([self._results, *results], pool)
        release_memory()

    def __call__(self, texts: pa.Array) -> Ragged:
        if self._segments.nbytes + self._results.nbytes > _MEMORY_BYTES:
            self._forget()
        segments, indices = distinct_segments(texts)
        segment_idx = (
            pc.index_in(self._segments, value_set=segments).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(segment_idx >= 0)
        cache_slots = np.full(len(segments), -1)
        cache_slots[segment_idx[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_slots < 0)
        cache_slots[cache_misses] = len(self._segments) + np.arange(len(cache_misses))
        self._learn(segments.take(cache_misses))
        segment_results = Ragged.of_bytes(
            self._results.take(cache_slots[indices.values]), "<u4"
        )
        return segment_results.regroup(indices.bounds)
