"""Language identification by cross-parsing.

A suffix automaton per language knows every substring of a sample of its texts.  A document is
cut into the fewest phrases that occur in that sample: from each place on, the longest match.
The language that needs the fewest bits to name its phrases (their number times the logarithm
of the sample's length) wins.

The automaton is laid out as one table in which a byte without a transition starts the next
phrase at once.  A batch of documents then runs through it side by side, one table lookup per
byte and language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import labelled_sample
from .tables import free_names

_OTHER = re.compile(r"[\W\d_]+")
#: Texts run in lanes of this many bytes, the last one filled up with a byte that UTF-8 never has.
_LANE, _FILL = 256, 255


def _automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of ``text``, state 0 first."""
    moves: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:  # the target also ends longer substrings: split off the shorter ones
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
        last = new
    return moves


def _plain(text: str) -> bytes:
    """Lower-case letters as UTF-8, any run of other characters as one blank."""
    return _OTHER.sub(" ", text.lower()).encode("utf-8", "replace")


class CrossParser:
    """Fitted on texts per language; ``costs`` gives the bits each language needs for each text.

    Texts are parsed byte by byte, so letters of any script and number count.
    """

    def __init__(self, samples: dict[str, str], max_bytes: int = 24_000):
        self.languages = sorted(samples)
        self.symbols, self.tables, self.bits = [], [], []
        for language in self.languages:
            sample = np.frombuffer(_plain(samples[language])[:max_bytes], np.uint8)
            used = np.unique(sample)
            fill = len(used) + 1
            symbols = np.zeros(256, dtype=np.uint8)  # 0 for bytes that the sample doesn't have
            symbols[used], symbols[_FILL] = np.arange(1, fill), fill
            moves = _automaton(symbols[sample].tolist())
            # Twice the next state, plus 1 for a new phrase.  Beside the automaton's states there is one before
            # the first byte and after unknown ones, where any byte begins a phrase.
            fresh = len(moves)
            start = np.full(fill + 1, 2 * fresh + 1, dtype=np.int32)
            for symbol, state in moves[0].items():
                start[symbol] = 2 * state + 1
            table = np.tile(start, (fresh + 1, 1))
            for state, row in enumerate(moves):
                for symbol, target in row.items():
                    table[state, symbol] = 2 * target
            table[:, fill] = 2 * np.arange(fresh + 1)
            self.symbols.append(symbols)
            self.tables.append(table)
            self.bits.append(np.log2(len(sample) + 2))

    def costs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per text and language, and whether each text has a letter."""
        parts = [_plain(t) for t in texts]
        lanes = np.array([-(-len(p) // _LANE) for p in parts], dtype=np.int64)
        grid = np.frombuffer(b"".join(p.ljust(n * _LANE, bytes([_FILL])) for p, n in zip(parts, lanes.tolist())),
                             np.uint8).reshape(-1, _LANE)
        owner = np.repeat(np.arange(len(texts)), lanes)
        first = np.diff(owner, prepend=-1) > 0
        out = np.zeros((len(texts), len(self.languages)))
        for k, (symbols, table) in enumerate(zip(self.symbols, self.tables)):
            columns, flat, width = np.ascontiguousarray(symbols[grid].T), table.ravel(), table.shape[1]
            begin, end, phrases = (np.full(len(grid), len(table) - 1, dtype=np.int32) for _ in range(3))
            todo = np.arange(len(grid))
            while len(todo):  # all lanes at once, then again those that don't begin where the one before ended
                state, new = begin[todo], np.zeros(len(todo), dtype=np.int32)
                for column in columns if len(todo) == len(grid) else columns[:, todo]:
                    step = flat[state * width + column]
                    new += step & 1
                    state = step >> 1
                end[todo], phrases[todo] = state, new
                reached = np.where(first, len(table) - 1, np.roll(end, 1))
                todo = np.flatnonzero(reached != begin)
                begin = reached
            out[:, k] = np.bincount(owner, phrases, len(texts)) * self.bits[k]
        return out, np.array([bool(p.strip()) for p in parts], dtype=bool)


def fit(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        bytes_per_language: int = 24_000, documents_per_language: int = 60) -> CrossParser:
    """A parser from up to ``documents_per_language`` whole texts of each language in ``docs``.

    The first ``bytes_per_language`` bytes of these together make up the language's sample.
    """
    rows = labelled_sample(docs, docs.select(id_col, lang_col), lang_col, documents_per_language,
                           id_col=id_col, text_col=text_col).sample(frac=1, random_state=1)
    samples: dict[str, str] = {}
    for text, lang in rows.itertuples(index=False):
        samples[lang] = (samples.get(lang, "") + " " + text)[:bytes_per_language]
    return CrossParser(samples, bytes_per_language)


def identify(docs: DataFrame, parser: CrossParser, *, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to each row of ``docs``.

    ``score`` is the language's share when each has the weight 2 to the minus its bits; it nears 1
    for long texts.  Null texts and texts without a letter get ``und`` and 0, as does every text
    if the parser knows no language.  Columns of ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            if not model.languages or not len(texts):
                yield pd.DataFrame({"lang": ["und"] * len(texts), "score": [0.0] * len(texts)})
                continue
            bits, known = model.costs(texts.fillna("").tolist())
            weights = np.exp2(-(bits - bits.min(axis=1, keepdims=True)))
            best = bits.argmin(axis=1)
            yield pd.DataFrame({
                "lang": np.where(known, np.array(model.languages, dtype=object)[best], "und"),
                "score": np.where(known, 1 / weights.sum(axis=1), 0.0)})

    own = [c for c in docs.columns if c not in ("lang_pred", "score")]
    found, = free_names(own, "found")
    udf = F.pandas_udf(predict, "lang string, score double")
    return docs.withColumn(found, udf(F.col(text_col).cast("string"))).select(
        *own, F.col(f"{found}.lang").alias("lang_pred"), F.col(f"{found}.score").alias("score"))
