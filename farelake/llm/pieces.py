"""Pre-tokenization: split texts into the pieces that a tokenizer encodes independently."""

import sys
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

# Pre-tokenization pattern applied before merges, for the 50,000-token byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


class PreTokenizer:
    """Splits texts into regex matches. ``SPLIT_PATTERN`` uses a vectorized path based on adjacent character classes."""

    def __init__(self, pattern: str):
        self.pattern = pattern
        self.kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
        all_chars = (
            np.arange(len(self.kinds), dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        for char_class, class_pattern in {
            _LETTER: r"\p{L}+",
            _NUMBER: r"\p{N}+",
            _SPACE: r"\s+",
        }.items():
            for match in regex.finditer(class_pattern, all_chars):
                self.kinds[match.start() : match.end()] = char_class

    def split(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return the UTF-8 pieces of all texts, and each text's offset into them followed by the total piece count."""
        if self.pattern != SPLIT_PATTERN:
            matches = list(map(regex.compile(self.pattern).findall, texts))
            return pa.array(chain.from_iterable(matches), pa.binary()), np.cumsum(
                [0, *map(len, matches)]
            )
        # Append a sentinel character to mark the end of the last piece.
        joined = "".join([*texts, "\0"])
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_start = self._starts(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_offsets
        )
        utf8_bytes = joined.encode()
        is_first_byte = np.frombuffer(utf8_bytes, np.uint8) & 0xC0 != 0x80
        is_start_byte = np.zeros(len(utf8_bytes), bool)
        is_start_byte[is_first_byte] = is_start
        byte_offsets = np.flatnonzero(is_start_byte).astype(np.int32)
        pieces = pa.Array.from_buffers(
            pa.binary(),
            len(byte_offsets) - 1,
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(utf8_bytes)],
        )
        return pieces, np.searchsorted(np.flatnonzero(is_start), text_offsets)

    def _starts(self, code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the code points that start a piece, for concatenated texts delimited by ``text_offsets``."""
        char_classes = self.kinds[code_points]
        is_boundary = np.zeros(len(code_points), bool)
        is_boundary[text_offsets] = True
        is_start = is_boundary.copy()
        is_space = char_classes == _SPACE
        is_start[1:] |= char_classes[1:] != char_classes[:-1]
        # The last whitespace character before non-whitespace starts a new piece. A plain space prefixes what follows.
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:]
        is_start[:-1] |= is_last_space
        is_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                positions = positions[
                    (code_points[positions + offset] == ord(letter))
                    & ~is_boundary[positions + offset]
                ]
            is_start[positions + 1], is_start[positions + len(suffix) + 1] = False, True
        return is_start
