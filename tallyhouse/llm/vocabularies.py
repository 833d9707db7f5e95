"""Locate and load public tokenizer files."""

import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor

CONTINUATION_PREFIX = "##"
_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR.

    Only the driver reads the file; the data that executors need is serialized with their tasks.
    """
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def load_word_pieces(model_path: str) -> list[str]:
    """Load a SentencePiece model's regular pieces, prefixing continuation pieces with "##"."""
    model = SentencePieceProcessor(model_file=model_path)
    pieces = (
        model.id_to_piece(token)
        for token in range(len(model))
        if not (
            model.is_control(token) or model.is_unknown(token) or model.is_byte(token)
        )
    )
    word_pieces = (
        piece[1:] if piece[0] == _WORD_START else CONTINUATION_PREFIX + piece
        for piece in pieces
    )
    return [piece for piece in word_pieces if piece and _WORD_START not in piece]
