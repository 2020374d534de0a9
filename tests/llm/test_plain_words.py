"""Plain words: the tokenizer's own ids, without its slow way through patterns and places."""

import os
import re

import numpy as np
import tokenizers

from staylens.llm import packing, token_files
from staylens.llm.plain_words import LETTERS

ALPHABET = [c for c in map(chr, range(0x500)) if re.match(f"[{LETTERS}]", c)]


def _check(kind, name, monkeypatch):
    """Mixed texts have the ids of the whole tokenizer, and words of letters alone never go through it."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole, encode, draw = tokenizers.Tokenizer.from_file(path), kind(path), np.random.default_rng(8)
    same = lambda text: np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    # Made-up strings of letters, and of what changes next to them.
    parts = [*ALPHABET, *"aeinst" * 40, *" .,-'<19\n" * 12, "'s", "'LL", "\n\n", "́", "İ", "\xaa", "中", "\x1c"]
    assert [t for t in ("".join(draw.choice(parts, 12)) for _ in range(5000)) if not same(t)] == []
    words = ["".join(draw.choice(ALPHABET, 6)) for _ in range(500)]
    want = whole.encode(" ".join(words), add_special_tokens=False).ids
    monkeypatch.setattr(encode, "_encode", None)
    assert np.frombuffer(encode(" ".join(words)), "<u4").tolist() == want


def test_word_tokenizer(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 2000)  # so that words are taken over from an older memory
    _check(packing.WordTokenizer, "word_bpe_49k.json", monkeypatch)


def test_byte_level_tokenizer(monkeypatch):
    _check(token_files.ByteLevelTokenizer, "byte_bpe_50k.json", monkeypatch)


def test_remembered_words_keep_their_bound(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 2000)
    encode = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    held = [encode(" ".join(f"w{k + i}" for i in range(100))) and len(encode.words) + len(encode.older)
            for k in range(0, 9000, 90)]
    assert 1000 < max(held) <= 2000
