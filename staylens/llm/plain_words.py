"""Token ids of plain words straight from a tokenizer's model.

For each text, a tokenizer normalizes characters, parts words by patterns and keeps track of places;
that takes longer than the model itself.  In plain words, which hold ASCII and common letters only,
characters don't change with their neighbours.  So a part can be spelled character by character, as
the tokenizer itself spells each of them, and goes to the model at once.
"""

from __future__ import annotations

import struct
from collections.abc import Callable

from tokenizers import Tokenizer

#: Latin, Greek and Cyrillic letters that stay one letter when lower-cased and composed, for use in patterns.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ňŊ-žΑ-ΡΣ-ώЀ-џ"
#: Parts of words that a worker remembers: those used last, such as punctuation after a word.
REMEMBERED_PARTS = 1 << 16


class _Spelling(dict):
    """How the tokenizer writes each character for its model, by code point."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        normalizer, text = self.tokenizer.normalizer, chr(code)
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)
        self[code] = "".join(part for part, _ in parts)
        return self[code]


def part_encoder(tokenizer: Tokenizer) -> Callable[[str], bytes]:
    """Gives the ids, as little-endian unsigned 32-bit bytes, of a part that the tokenizer never divides."""
    spelling, tokenize = _Spelling(tokenizer), tokenizer.model.tokenize

    def encode(part: str) -> bytes:
        ids = [token.id for token in tokenize(part.translate(spelling))]
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode
