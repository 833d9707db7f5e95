"""Normalise text and split it into words according to a byte-level tokenizer's config file."""

import json
import re
from collections.abc import Callable
from functools import partial

import regex
from tokenizers import Tokenizer

# The split pattern that a ByteLevel pre-tokenizer applies when ``use_regex`` is enabled.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\N{LATIN SMALL LETTER Y WITH STROKE}]")


def _byte_characters() -> str:
    fallback_code_points = iter(range(256, 512))
    visible_mask = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    return "".join(
        chr(byte if is_visible else next(fallback_code_points))
        for byte, is_visible in enumerate(visible_mask)
    )


# The byte-to-character mapping used in vocabularies. Visible characters map to themselves.
BYTE_CHARACTERS = _byte_characters()
_CHAR_TO_BYTE = {ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)}


def token_to_bytes(token: str) -> bytes:
    """Decode a vocabulary token to its raw bytes."""
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


class PreTokenizer:
    """Splits text into UTF-8 encoded words, matching the ``tokenizers`` library exactly.

    Latin text is split here, which is several times faster. All other text falls back to the
    library, because the two implementations may use different Unicode versions.
    """

    def __init__(self, description: dict):
        empty_model_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._description = json.dumps(description | empty_model_config)
        self._steps = list(
            map(
                _build_latin_normalizer,
                _get_stage_steps(description["normalizer"], "normalizers"),
            )
        )
        split_steps = _get_stage_steps(description["pre_tokenizer"], "pretokenizers")
        self._words = regex.compile(_word_pattern(split_steps))

    def __call__(self, texts: list[str]) -> list[list[bytes]]:
        normalised = texts
        for step in self._steps:
            normalised = map(step, normalised)
        split_with_library = partial(
            _pre_tokenize_with_library, Tokenizer.from_str(self._description)
        )
        return [
            (
                split_with_library(text)
                if _NON_LATIN_PATTERN.search(text)
                else list(map(str.encode, words))
            )
            for text, words in zip(
                texts, map(self._words.findall, normalised), strict=True
            )
        ]


def _pre_tokenize_with_library(tokenizer: Tokenizer, text: str) -> list[bytes]:
    if (normalizer := tokenizer.normalizer) is not None:
        text = normalizer.normalize_str(text)
    return [
        token_to_bytes(word)
        for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _build_latin_normalizer(normalizer: dict) -> Callable[[str], str]:
    match normalizer:
        case {"type": "NFC"}:
            return str
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, content.replace("\\", "\\\\"))
    raise ValueError(f"unsupported normalizer: {normalizer}")


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")
