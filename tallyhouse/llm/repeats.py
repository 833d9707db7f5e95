"""Exact substring deduplication across documents using a distributed suffix array.

Sampled splitters range-partition the suffixes by prefix, and each bucket is sorted with multikey
quicksort. Hot prefixes are salted across several buckets, and windows that cannot be resolved
within one bucket are compared across buckets. Matching compares bytes rather than hashes, so the
result is exact and sampling only affects load balancing.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    octet_length,
    rand,
    sequence,
    shiftleft,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import Ragged
from tallyhouse.llm.sieve import DocIdBloomFilter
from tallyhouse.llm.suffix_buckets import MATCHES_SCHEMA, RUNS_SCHEMA, Buckets
from tallyhouse.llm.suffixes import ContextLayout
from tallyhouse.llm.texts import limit_arrow_batches
from tallyhouse.operators.skew import prepare_for_skew_join
from tallyhouse.sources.scratch import materialize_and_clean_shuffles

_TEXT_KEY = ["doc_id", "version"]
_SPANS = "array<struct<start: int, stop: int>>"
_SAMPLES_PER_RANGE = 32
_MAX_BUCKETS_PER_TASK = 512


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 50,
    bucket_bytes: int = 2**21,
    most_ranges: int = 4096,
) -> DataFrame:
    """Remove substrings that also occur in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for every row.

    A UTF-8 byte is removed if it lies in a substring of ``min_length`` bytes that also occurs in an
    earlier document. Matching uses the original input, and repeats within one document are kept.
    Spans are maximal, sorted ``[start, stop)`` byte ranges and may split a multi-byte character.

    Null text is treated as empty. Rows with a null id are excluded from matching. Rows that share
    an id are all returned and are not deduplicated against each other. Other columns are ignored,
    and empty input produces empty output.

    Each bucket holds the suffixes of about ``bucket_bytes`` of text. Above ``most_ranges`` buckets,
    each range is hash-partitioned into shards, which bounds the sample size and splitter count.
    """
    if not 1 <= min_length <= 1024:
        raise ValueError("min_length must lie between 1 and 1024")
    limit_arrow_batches(docs.sparkSession)
    texts = _to_versioned_bytes(docs)
    eligible = texts.filter(isnotnull("doc_id") & (octet_length("bytes") >= min_length))
    buckets = _plan_buckets(
        eligible, ContextLayout(min_length), bucket_bytes, most_ranges
    )

    def find_matches(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return buckets.examine(runs)

    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(
        min(shuffle_partitions, len(buckets)),
        math.ceil(len(buckets) / _MAX_BUCKETS_PER_TASK),
    )
    runs = eligible.mapInArrow(buckets.deal, RUNS_SCHEMA).repartitionById(
        n_tasks, col("bucket")
    )
    matches = materialize_and_clean_shuffles(
        runs.groupBy("bucket").applyInArrow(find_matches, MATCHES_SCHEMA)
    )
    local_spans = matches.select("spans.*").select(
        inline(arrays_zip(*_TEXT_KEY, "start", "stop"))
    )
    cross_bucket_spans = _cross_boundary_duplicates(
        matches.select(inline("open")), min_length
    )
    return _remove_spans(texts, local_spans.union(cross_bucket_spans))


def _to_versioned_bytes(docs: DataFrame) -> DataFrame:
    """Cast texts to bytes and add a ``version`` to distinguish texts that share an id."""
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).cast("binary").alias("bytes"),
    )
    duplicate_id_filter = DocIdBloomFilter(
        texts.groupBy("doc_id").count().filter("count > 1")
    )
    version = when(col("passed"), xxhash64("bytes")).otherwise(0)
    return duplicate_id_filter.marked(texts, "passed").select(
        "doc_id", version.alias("version"), "bytes"
    )


def _plan_buckets(
    texts: DataFrame, layout: ContextLayout, bucket_bytes: int, most_ranges: int
) -> Buckets:
    """Plan buckets from a uniform sample of about 32 windows per range, at any corpus size."""
    n_windows = octet_length("bytes") - layout.window + 1
    total_windows = texts.agg(F.sum(n_windows)).first()[0] or 0
    target_buckets = max(1, math.ceil(total_windows / bucket_bytes))
    n_shards = math.ceil(target_buckets / most_ranges)
    n_ranges = math.ceil(target_buckets / n_shards)
    stride = max(1, total_windows // (n_ranges * _SAMPLES_PER_RANGE))
    sample = (
        texts.select("bytes", floor(rand(seed=0) * stride).alias("phase"))
        .filter(col("phase") < n_windows)
        .withColumn("offset", explode(sequence("phase", n_windows - 1, lit(stride))))
        .select(_window(layout.window))
    )
    windows = Ragged.of_bytes(sample.toArrow()["window"].combine_chunks())
    expected_suffixes = bucket_bytes * 2 // (layout.reach + 2)
    return Buckets.from_sample(
        layout, windows, n_ranges, n_shards, 3 * expected_suffixes + 1
    )


def _window(length: int) -> Column:
    return substring("bytes", col("offset").cast("int") + 1, length).alias("window")


def _cross_boundary_duplicates(unresolved: DataFrame, length: int) -> DataFrame:
    """Return the spans of unresolved windows that also occur in an earlier document."""
    offsets = sequence(lit(0), octet_length("bytes") - length)
    windows = unresolved.withColumn("offset", explode(offsets)).select(
        *_TEXT_KEY, (col("start") + col("offset")).alias("start"), _window(length)
    )
    min_doc_ids = windows.groupBy("window").agg(F.min("doc_id").alias("owner"))
    duplicates = windows.join(prepare_for_skew_join(min_doc_ids), "window").filter(
        "doc_id > owner"
    )
    return duplicates.select(*_TEXT_KEY, "start", (col("start") + length).alias("stop"))


def _remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans from texts, using a Bloom filter to avoid shuffling unaffected texts."""
    packed = shiftleft(col("start").cast("long"), 32) + col("stop")
    spans_by_text = materialize_and_clean_shuffles(
        spans.repartition(*_TEXT_KEY)
        .groupBy(*_TEXT_KEY)
        .agg(collect_set(packed).alias("packed"))
    )
    affected_filter = DocIdBloomFilter(spans_by_text)
    deduplicated = (
        affected_filter.passed(texts)
        .join(spans_by_text, _TEXT_KEY, "left")
        .select("doc_id", "bytes", coalesce("packed", array()).alias("packed"))
        .mapInArrow(
            _remove_spans_from_batches,
            f"doc_id long, n_bytes long, spans {_SPANS}, kept binary",
        )
    )
    unchanged = affected_filter.stopped(texts).select(
        "doc_id", octet_length("bytes").cast("long"), array().cast(_SPANS), "bytes"
    )
    return deduplicated.union(unchanged)


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = Ragged.of_bytes(batch["bytes"])
        packed = batch["packed"].flatten().to_numpy()
        # Pad each text by one position so that spans from adjacent texts are not merged.
        text_offsets = texts.bounds + np.arange(len(texts) + 1)
        span_bases = text_offsets[:-1].repeat(
            batch["packed"].value_lengths().to_numpy()
        )
        starts, stops = np.sort(span_bases + (packed >> 32)), np.sort(
            span_bases + (packed & 0xFFFFFFFF)
        )
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = starts[1:] > stops[:-1]
        starts, stops = starts[is_gap[:-1]], stops[is_gap[1:]]
        text_idx = np.searchsorted(text_offsets, starts, "right") - 1

        boundaries = np.stack([starts - text_idx, stops - text_idx], axis=1).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(texts.values))
        keep_mask = (np.arange(len(run_lengths)) % 2 == 0).repeat(run_lengths)
        span_offsets = np.searchsorted(starts, text_offsets)
        removed_before = np.append(0, np.cumsum(stops - starts))[span_offsets]
        kept_bytes = Ragged(
            texts.values[keep_mask], texts.bounds - removed_before
        ).to_bytes()

        endpoints = [
            (positions - text_offsets[text_idx]).astype(np.int32)
            for positions in (starts, stops)
        ]
        spans = pa.ListArray.from_arrays(
            span_offsets.astype(np.int32),
            pa.StructArray.from_arrays(endpoints, ["start", "stop"]),
        )
        columns = [batch["doc_id"], texts.lengths, spans, kept_bytes.cast(pa.binary())]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])
