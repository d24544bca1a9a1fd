"""SentencePiece vocabulary loading and pre-tokenization."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from basketspace.llm.words import Words, to_binary_array, raw_bytes

# The marker SentencePiece uses to represent a space in pieces.
SPACE = "▁"


class PieceVocabulary:
    """SentencePiece vocabulary. Requires byte fallback and pieces with only leading spaces."""

    def __init__(self, model_file: str):
        self.library = processor = SentencePieceProcessor(model_file=model_file)
        self.size = processor.get_piece_size()
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = [
            id_
            for id_ in range(self.size)
            if not any(check(id_) for check in reserved_checks)
        ]
        self.ids = {processor.id_to_piece(id_): id_ for id_ in regular_ids}
        self.scores = np.array([processor.get_score(id_) for id_ in range(self.size)])
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if processor.unk_id() in self.byte_ids:
            raise ValueError(f"{model_file} has no byte fallback")
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError(f"{model_file} has pieces that span several words")

    def pre_tokens(self, texts: pa.Array) -> Words:
        """Normalize texts and split before each run of spaces. No piece spans these boundaries."""
        normalized = [
            self.library.normalize(text) for text in texts.cast(pa.binary()).to_pylist()
        ]
        data, offsets = raw_bytes(pa.array(normalized, pa.binary()))
        first_byte, second_byte, third_byte = SPACE.encode()
        spaces = np.flatnonzero(data == first_byte)
        spaces = spaces[
            (data[spaces + 1] == second_byte) & (data[spaces + 2] == third_byte)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[np.diff(spaces, prepend=-4) != 3]] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Words(
            to_binary_array(data, boundaries).view(pa.string()),
            np.searchsorted(boundaries, offsets),
        )


def utf8_lengths(code_points: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte length of each code point."""
    return np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, side="right")
