"""Pre-tokenization: split text into the pieces within which byte-level BPE merges apply."""

from __future__ import annotations

import re
import sys
from functools import cache
from itertools import accumulate, pairwise

import regex
from tokenizers import Regex
from tokenizers.normalizers import Replace

# The pre-tokenization pattern used by byte-level tokenizers.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# One member of each character class that is not a literal in the pattern, and one outside them all.
_CLASS_REPRESENTATIVES = {r"\p{L}": "a", r"\p{N}": "0", r"\s": "\t"}
_OTHER_REPRESENTATIVE = "#"
_SURROGATES = range(0xD800, 0xE000)


class PreTokenizer:
    """Splits text by the pattern, treating each key of ``substitutions`` as its replacement."""

    def __init__(self, substitutions: dict[str, str]):
        self._pieces = regex.compile(PRETOKENIZE_PATTERN)
        self._stand_ins = str.maketrans(substitutions)
        max_char = chr(sys.maxunicode)
        self._doubtful = re.compile(
            f"[{re.escape(min(substitutions, default=max_char))}-{max_char}]+"
        )

    def split(self, text: str) -> list[str]:
        normalized = self._doubtful.sub(
            lambda match: match[0].translate(self._stand_ins), text
        )
        pieces = self._pieces.findall(normalized)
        if normalized == text:
            return pieces
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, pieces), initial=0))
        ]


@cache
def library_splitter() -> PreTokenizer:
    """Build a pre-tokenizer whose letter, digit and whitespace classes match ``tokenizers``.

    Each Unicode version adds letters, and ``regex`` and ``tokenizers`` may use different versions.
    """
    code_points = *range(_SURROGATES.start), *range(
        _SURROGATES.stop, sys.maxunicode + 1
    )
    characters = "".join(map(chr, code_points))
    added = {}
    removed = {}
    for char_class, representative in _CLASS_REPRESENTATIVES.items():
        negated_class = f"[^{char_class}]+"
        regex_chars = set(regex.sub(negated_class, "", characters))
        tokenizers_chars = set(
            Replace(Regex(negated_class), "").normalize_str(characters)
        )
        added |= dict.fromkeys(tokenizers_chars - regex_chars, representative)
        removed |= dict.fromkeys(regex_chars - tokenizers_chars, _OTHER_REPRESENTATIVE)
    return PreTokenizer(removed | added)
