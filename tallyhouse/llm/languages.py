"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
are stored slot by slot, so one lookup returns a bitmask of all languages that contain an n-gram.
The predicted language is the one that matches the most n-grams in the text, after correcting for
its filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    dense_rank,
    element_at,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    shiftright,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    chunk_ranges,
    mix64,
    release_memory,
)
from tallyhouse.llm.columns import spare_name, with_fields
from tallyhouse.llm.texts import (
    apply_in_chunks,
    distinct_segments,
    limit_arrow_batches,
    text_or_empty,
)

UNDETERMINED = "und"
NGRAM_LENGTHS = (2, 3, 4)
MAX_LANGUAGES = 256

_PROBES = 3
_PROBE_BITS = 21
# An n-gram is typical of a language unless it is very rare there or far more frequent in another.
_MIN_RATE = 2e-6
_MIN_FRACTION_OF_BEST_RATE = 0.2


@dataclass(frozen=True)
class LanguageFilters:
    """A trained model. Bit ``i`` of each row of ``masks`` corresponds to ``languages[i]``."""

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def guess(self, texts: pa.Array) -> pa.Array:
        """Predict each text's language, returning structs of ``lang_pred`` and ``score``."""
        segments, indexes = distinct_segments(texts)
        counts = np.zeros((1 + len(self.languages), len(segments)), np.int64)
        for ngrams in _hash_ngrams(segments):
            counts[0] += ngrams.lengths
            probe_masks = [
                self.masks.take(slots, axis=0) for slots in self._slots(ngrams.values)
            ]
            masks = np.bitwise_and.reduce(probe_masks)
            for bit in range(len(self.languages)):
                is_hit = (masks[:, bit // 8] >> bit % 8) & 1
                counts[1 + bit] += ngrams.reduce(np.add, is_hit.view(np.int8))
        ngram_counts, *hits = (
            indexes.reduce(np.add, row.take(indexes.values)) for row in counts
        )

        scores = np.zeros((1 + len(hits), len(texts)))
        for bit, fp_rate in enumerate(self.false_positive_rates):
            scores[bit] = (hits[bit] / np.maximum(ngram_counts, 1) - fp_rate) / max(
                1 - fp_rate, 1e-9
            )
        scores = scores.clip(0, 1)
        best_indexes = np.where(ngram_counts > 0, scores.argmax(axis=0), len(hits))
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_indexes)
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=0)], ["lang_pred", "score"]
        )

    def _slots(self, ngram_hashes: np.ndarray) -> Iterator[np.ndarray]:
        for probe in range(_PROBES):
            yield (ngram_hashes >> probe * _PROBE_BITS) & (len(self.masks) - 1)


def train_language_filters(
    labelled_df: DataFrame, texts_per_language: int = 5000, slot_bits: int = _PROBE_BITS
) -> LanguageFilters:
    """Train Bloom filters of ``2 ** slot_bits`` slots from the ``text`` and ``lang`` columns.

    At most ``texts_per_language`` distinct texts are sampled per language. Sampling is hash-based,
    so it is unaffected by duplicates or partitioning. Rows with a null label or text are ignored.
    If no rows remain, the model has no languages.
    """
    if not 6 <= slot_bits <= _PROBE_BITS:
        raise ValueError(f"slot_bits must lie between 6 and {_PROBE_BITS}")
    limit_arrow_batches(labelled_df.sparkSession)
    examples = labelled_df.select("lang", "text").dropna()
    text_counts = examples.groupBy("lang").agg(approx_count_distinct("text"))
    text_counts = dict(text_counts.limit(MAX_LANGUAGES + 1).collect())
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    languages = sorted(text_counts, key=lambda lang: (-text_counts[lang], lang))

    masks = np.zeros((2**slot_bits, (len(languages) + 7) // 8), np.uint8)
    fp_rates = np.zeros(len(languages))
    if languages:
        typical_ngrams = _select_typical_ngrams(
            _sample_per_language(examples, text_counts, texts_per_language)
        )
        bitmap_words = _build_filter_bitmaps(typical_ngrams, slot_bits).toArrow()
    for bit, lang in enumerate(languages):
        lang_words = bitmap_words.filter(pc.equal(bitmap_words["lang"], lang))
        bitmap = np.zeros(len(masks) // 64, "<i8")
        bitmap[lang_words["word"].to_numpy()] = lang_words["bits"].to_numpy()
        is_set = np.unpackbits(bitmap.view(np.uint8), bitorder="little")
        masks[:, bit // 8] |= is_set << bit % 8
        fp_rates[bit] = is_set.mean() ** _PROBES
    return LanguageFilters(languages, masks, fp_rates)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict the language of each full text, adding or replacing ``lang_pred`` and ``score``.

    The score, from 0 to 1, is the fraction of the text's n-grams that are typical of the language.
    Ties go to the language with more labelled texts. Null texts and texts with no letters get "und"
    with score 0, as do all texts if the model has no languages. Rows are scored independently, so
    null ids, duplicate rows and empty input pass through.
    """
    return with_fields(docs, _predict_language(docs, filters), ["lang_pred", "score"])


def filter_by_language_score(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows with an identified language scoring at least ``min_score``."""
    pred_col = spare_name("guess")
    is_confident = (col(pred_col).lang_pred != UNDETERMINED) & (
        col(pred_col).score >= min_score
    )
    return (
        docs.withColumn(pred_col, _predict_language(docs, filters))
        .filter(is_confident)
        .drop(pred_col)
    )


def _predict_language(docs: DataFrame, filters: LanguageFilters) -> Column:
    limit_arrow_batches(docs.sparkSession)
    return apply_in_chunks(
        filters.guess, text_or_empty(), "lang_pred string, score double"
    )


def _hash_ngrams(segments: pa.Array) -> Iterator[Ragged]:
    """For each length, yield each segment's hashed letter n-grams, including word boundaries."""
    lowercased = pc.utf8_lower(segments)
    text = Ragged.of_bytes(lowercased).values.tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    letters = code_points * np.char.isalpha(code_points.view("<U1"))
    offsets = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy())
    letters = np.insert(letters, offsets, 0)
    size = len(letters)
    offsets = offsets + np.arange(len(offsets))
    letters = np.pad(letters, (0, max(NGRAM_LENGTHS))).astype(np.uint64)
    is_letter = letters != 0

    hashes = letters[:size]
    within_word = np.ones(size, bool)
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = hashes * 0x9E3779B97F4A7C15 + letters[length - 1 :][:size]
        if length in NGRAM_LENGTHS:
            has_letter = is_letter[:size] | is_letter[1:][:size]
            ngrams = Ragged(hashes, offsets).filter(within_word & has_letter)
            yield Ragged(mix64(ngrams.values + length).view(np.int64), ngrams.bounds)
        within_word &= is_letter[length - 1 :][:size]


def _sample_per_language(
    examples: DataFrame, text_counts: dict[str, int], max_texts: int
) -> DataFrame:
    """Sample up to ``max_texts`` distinct texts per language.

    Each language is downsampled to about that size before being shuffled to a single partition.
    """
    fractions = map_from_arrays(
        lit(list(text_counts)), lit([max_texts / n for n in text_counts.values()])
    )
    sample_key = pmod(xxhash64("text"), lit(2**52)) / 2**52
    downsampled_df = examples.filter(sample_key < element_at(fractions, col("lang")))
    rank = dense_rank().over(Window.partitionBy("lang").orderBy(sample_key))
    sample_df = (
        downsampled_df.distinct()
        .withColumn("place", rank)
        .filter(col("place") <= max_texts)
    )
    return sample_df.select("lang", text_or_empty().alias("text"))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for start, stop in chunk_ranges(Ragged.of_bytes(texts).bounds):
                segments, indexes = distinct_segments(texts[start:stop])
                segment_counts = np.bincount(indexes.values, minlength=len(segments))
                for ngrams in _hash_ngrams(segments):
                    encoded = pa.array(ngrams.values).dictionary_encode()
                    counts = np.bincount(
                        encoded.indices.to_numpy(),
                        segment_counts.repeat(ngrams.lengths),
                    )
                    columns = [
                        pa.repeat(lang, len(counts)),
                        encoded.dictionary,
                        counts.astype("i8"),
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "uses"])
    release_memory()


def _select_typical_ngrams(sample_df: DataFrame) -> DataFrame:
    counts = (
        sample_df.mapInArrow(_count_ngrams, "lang string, gram long, uses long")
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
    )
    totals = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
    rates = counts.join(broadcast(totals), "lang").withColumn(
        "rate", expr("uses / total")
    )
    best_rate = F.max("rate").over(Window.partitionBy("gram"))
    threshold = greatest(best_rate * _MIN_FRACTION_OF_BEST_RATE, lit(_MIN_RATE))
    return rates.withColumn("needed", threshold).filter("rate >= needed")


def _build_filter_bitmaps(typical_ngrams: DataFrame, slot_bits: int) -> DataFrame:
    """Build each language's filter as 64-bit words. Output is bounded regardless of corpus size."""
    probes = [shiftright("gram", probe * _PROBE_BITS) for probe in range(_PROBES)]
    slots = array(*(probe.bitwiseAND(2**slot_bits - 1) for probe in probes))
    return (
        typical_ngrams.select("lang", explode(slots).alias("slot"))
        .groupBy("lang", shiftright("slot", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
    )
