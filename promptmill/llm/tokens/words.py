"""Vectorized byte-level pre-tokenization, which splits a batch of texts into words.

Word boundaries match those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``,
but are found by comparing the classes of adjacent characters to avoid creating a Python object per word.
"""

import sys

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

_UNSEEN, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)
_NEGATED_CLASS_PATTERNS = {_LETTER: r"\P{L}", _NUMBER: r"\P{N}", _SPACE: r"\S"}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class WordSplitter:
    """Finds word starts. Character classes are computed lazily from the ``tokenizers`` Unicode tables and cached."""

    def __init__(self):
        self._classes = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def word_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of word starts. ``is_boundary`` marks the start and exclusive end of each text."""
        classes = self._classify(code_points)
        is_space = classes == _SPACE
        is_start = is_boundary.copy()
        has_leading_space = (code_points[:-1] == ord(" ")) & ~is_space[1:]
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & ~has_leading_space
        is_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]

        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start[:-1]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes[code_points]
        if (classes != _UNSEEN).all():
            return classes
        unseen = np.flatnonzero(np.bincount(code_points[classes == _UNSEEN]))
        self._classes[unseen] = _OTHER
        text = "".join(map(chr, unseen))
        for char_class, pattern in _NEGATED_CLASS_PATTERNS.items():
            self._classes[
                [ord(char) for char in Replace(Regex(pattern), "").normalize_str(text)]
            ] = char_class
        return self._classes[code_points]
