"""Byte-pair encoding (BPE) and decoding with a tokenization automaton.

Tokenizers are loaded from ``tokenizers`` JSON files and produce the same token ids as that library.
Ids are stored as binary, four little-endian bytes each, the format training data loaders read. No
shuffle is needed: each task encodes its distinct words once.
"""

import json
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, octet_length

from tallyhouse.llm.arrays import Ragged, lengths_to_offsets, chunk_ranges
from tallyhouse.llm.columns import with_fields
from tallyhouse.llm.pre_split import BYTE_CHARACTERS, PreTokenizer, token_to_bytes
from tallyhouse.llm.texts import (
    CachedSegmentMapper,
    apply_in_chunks,
    limit_arrow_batches,
    text_or_empty,
)
from tallyhouse.llm.token_automaton import TokenAutomaton

ID_BYTES = 4

_SYMBOLS_AT_ONCE = 2**17
_UNSUPPORTED = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_FOR_SPECIALS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each full text, adding or replacing the ``ids`` and ``n_tokens`` columns.

    Null or empty text produces no ids. Special tokens that appear in the text map to their own ids,
    but none are inserted. Rows are encoded independently, so null document ids, duplicate rows and
    empty input pass through.
    """
    limit_arrow_batches(docs.sparkSession)
    encode = build_text_encoder(tokenizer_path)
    ids = apply_in_chunks(
        lambda texts: encode(texts).to_bytes(), text_or_empty(), "binary"
    )
    return _with_token_count(docs.withColumn("ids", ids))


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` by concatenating each token's bytes, adding or replacing ``decoded``.

    Null ids decode to an empty string, out-of-vocabulary ids are skipped, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    limit_arrow_batches(encoded_df.sparkSession)
    decode = _build_decoder(tokenizer_path)
    raw_bytes = apply_in_chunks(
        lambda ids: decode(Ragged.of_bytes(ids, "<u4")), col("ids"), "binary"
    )
    return encoded_df.withColumn("decoded", _decode_utf8(raw_bytes))


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents`` using one Python worker per task."""
    limit_arrow_batches(docs.sparkSession)
    encode = build_text_encoder(tokenizer_path)
    decode = _build_decoder(tokenizer_path)
    field_names = ["ids", "decoded"]

    def round_trip(texts: pa.Array) -> pa.Array:
        tokens = encode(texts)
        arrays = (tokens.to_bytes(), decode(tokens))
        return pa.StructArray.from_arrays(
            [arr.cast(pa.binary()) for arr in arrays], field_names
        )

    result = apply_in_chunks(round_trip, text_or_empty(), "ids binary, decoded binary")
    result_df = _with_token_count(with_fields(docs, result, field_names))
    return result_df.withColumn("decoded", _decode_utf8(col("decoded")))


def build_text_encoder(tokenizer_path: str) -> Callable[[pa.Array], Ragged]:
    """Compile a tokenizer into a function that maps texts to token ids, for use on executors."""
    return CachedSegmentMapper(_SegmentEncoder(Vocabulary(tokenizer_path)))


def _build_decoder(tokenizer_path: str) -> Callable[[Ragged], pa.Array]:
    token_bytes = Vocabulary(tokenizer_path).labels()

    def decode(tokens: Ragged) -> pa.Array:
        decoded_tokens = token_bytes.take(
            np.minimum(tokens.values, len(token_bytes) - 1)
        )
        return Ragged.of_bytes(decoded_tokens).regroup(tokens.bounds).to_bytes()

    return decode


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn(
        "n_tokens", (octet_length("ids") / ID_BYTES).cast("long")
    )


def _decode_utf8(raw_bytes: Column) -> Column:
    return make_valid_utf8(raw_bytes.cast("string"))


class Vocabulary:
    """A byte-level BPE vocabulary loaded from a tokenizer file, with optional end-of-word suffix.

    The tokenizer must end words where whitespace begins, as common public tokenizers do.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or not set(BYTE_CHARACTERS) <= set(model["vocab"])
            or any(map(model.get, _UNSUPPORTED))
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_FOR_SPECIALS
            )
            or any(re.search(r"\s", token["content"]) for token in added_tokens)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.ids: dict[str, int] = model["vocab"]
        self.merges = [
            m.split(" ") if isinstance(m, str) else m for m in model["merges"]
        ]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.specials: dict[str, int] = {
            token["content"]: token["id"] for token in added_tokens
        }
        self.pre_split = PreTokenizer(config)

    def automaton(self) -> TokenAutomaton:
        """Build the automaton. Its symbols are the bytes, then any end-of-word variants of them."""
        suffixes = dict.fromkeys(["", self.word_end])
        symbols = [
            self.ids[byte + suffix] for suffix in suffixes for byte in BYTE_CHARACTERS
        ]
        merges = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in self.merges]
        return TokenAutomaton(symbols, merges)

    def labels(self) -> pa.Array:
        """Return the lookup table from token id to bytes.

        The end-of-word suffix becomes a space. A trailing empty entry covers out-of-range ids.
        """
        bytes_by_id = {
            token_id: content.encode() for content, token_id in self.specials.items()
        }
        for token, token_id in self.ids.items():
            if token_id not in bytes_by_id:
                stem = token.removesuffix(self.word_end)
                bytes_by_id[token_id] = token_to_bytes(stem) + (
                    b"" if stem == token else b" "
                )
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
        ]
        return pa.array(token_bytes, pa.large_binary())


class _SegmentEncoder:
    """Extracts special tokens, then pre-tokenizes the rest and encodes it with the automaton."""

    def __init__(self, vocabulary: Vocabulary):
        self._automaton = vocabulary.automaton()
        self._pre_split = vocabulary.pre_split
        self._marks_word_ends = bool(vocabulary.word_end)
        self._specials = vocabulary.specials
        longest_first = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def __call__(self, segments: list[str]) -> Ragged:
        if not self._special.search(" ".join(segments)):
            return self._encode_ordinary(segments)
        segment_parts = list(map(self._special.split, segments))
        parts = list(chain.from_iterable(segment_parts))
        encoded = self._encode_ordinary(parts).to_bytes().to_pylist()
        for index, part in enumerate(parts):
            if part in self._specials:
                encoded[index] = self._specials[part].to_bytes(ID_BYTES, "little")
        return Ragged.of_bytes(pa.array(encoded), "<u4").regroup(
            lengths_to_offsets(list(map(len, segment_parts)))
        )

    def _encode_ordinary(self, texts: list[str]) -> Ragged:
        words_per_text = self._pre_split(texts)
        word_bytes = Ragged.of_bytes(
            pa.array(list(chain.from_iterable(words_per_text)), pa.large_binary())
        )
        words = Ragged(word_bytes.values.astype(np.uint16), word_bytes.bounds)
        if self._marks_word_ends:
            words.values[words.bounds[1:] - 1] += len(BYTE_CHARACTERS)
        ranges = list(chunk_ranges(words.bounds, _SYMBOLS_AT_ONCE)) or [(0, 0)]
        chunks = [
            self._automaton.encode(words.rows(*row_range)).to_bytes()
            for row_range in ranges
        ]
        tokens = Ragged.of_bytes(pa.concat_arrays(chunks), "<u4")
        return tokens.regroup(lengths_to_offsets(list(map(len, words_per_text))))
