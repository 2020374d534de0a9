"""Best-fit packing of token sequences by bin completion.

How full sequences get depends on the lengths only, and there are at most as many different
lengths as tokens in a sequence.  So the search runs on the count of each length, a table with
a fixed bound: it completes the largest length left with the best undominated filling and uses
that pattern as often as the counts allow.  Spark counts lengths, numbers the pieces of each
length in parallel, and a lookup in the patterns gives each piece its sequence and offset.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .plain_words import LETTERS, REMEMBERED_PARTS, part_encoder
from .tables import free_names, staged

#: Words whose tokens a worker remembers.  When half of them are new, the older half goes, but for those that come again.
REMEMBERED_WORDS = 400_000
#: Documents whose pieces are returned together, so that a worker never holds the ids of a whole batch.
TOGETHER = 500
_WORKER: dict = {}
#: White space for ``str.split`` but not for tokenizers, and words parted by all other white space.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WORD = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Words whose letters and other characters have their tokens apart: no apostrophe, as in "it's", and no special token.
_PLAIN = re.compile(f"[!-&(-;=-~{LETTERS}]+")
_RUNS = re.compile(f"[{LETTERS}]+|[^{LETTERS}]+")


class WordTokenizer:
    """Token ids of texts as little-endian unsigned 32-bit bytes, remembering each word's ids.

    For tokenizers that treat white space only as a break, so that a text's ids are those of its
    words one after the other, and that part letters from digits and punctuation.  The letters of new
    plain words go straight to the model; other new words are encoded in one call, parted by a special token.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder()
        self.break_id, self.break_text = min((i, t.content) for i, t in added.items() if t.special)
        self.by_runs = not any(_PLAIN.fullmatch(t.content) for t in added.values())
        self.letters = part_encoder(self.tokenizer)
        self.run = lru_cache(REMEMBERED_PARTS)(
            lambda run: self.words.get(run)
            or (self.letters(run) if run[0].isalpha() else self._encode([run])[0].tobytes()))
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4")
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        if known := self.older.keys() & words:
            self.words.update((word, self.older[word]) for word in known)
            words = [word for word in words if word not in known]
        if self.by_runs:
            rest = []
            for word in words:
                if word.isascii() and word.isalpha():
                    self.words[word] = self.letters(word)
                elif _PLAIN.fullmatch(word):
                    self.words[word] = b"".join(map(self.run, _RUNS.findall(word)))
                else:
                    rest.append(word)
            words = rest
        if not words:
            return
        plain = [w for w in words if "<" not in w]
        for k in range(0, len(plain), 512):
            part = plain[k:k + 512]
            ids = self._encode([self.break_text.join(part)])[0]
            cuts = np.flatnonzero(ids == self.break_id)
            for word, a, b in zip(part, [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)]):
                self.words[word] = ids[a:b].tobytes()
        special = [w for w in words if "<" in w]
        for word, ids in zip(special, self._encode(special)):
            self.words[word] = ids.tobytes()

    def __call__(self, text: str) -> bytes:
        words = _WORD.findall(text) if any(c in text for c in _SEPARATORS) else text.split()
        found = list(map(self.words.get, words))
        if None in found:
            new = list({w for w, ids in zip(words, found) if ids is None})
            if len(self.words) + len(new) > REMEMBERED_WORDS // 2:
                self.older, self.words = self.words, {}
                new = list(set(words))
            self._learn(new)
            found = map(self.words.__getitem__, words)
        return b"".join(found)


def _tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer; it keeps its words from one batch to the next."""
    if path not in _WORKER:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _WORKER.clear()
        _WORKER[path] = WordTokenizer(path)
    return _WORKER[path]


def token_pieces(docs: DataFrame, tokenizer_path: str, *, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: id, piece, start, length, ids_crc32.

    A document's ids end with ``end_id``, so a null or empty text has one token.  ``with_ids``
    adds the ids themselves as an array.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = _tokenizer(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        for part in (frame[k:k + TOGETHER] for frame in frames for k in range(0, len(frame), TOGETHER)):
            out = []
            for doc, text in zip(part["id"], part["text"]):
                ids = encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    held = ids[at:at + 4 * capacity]
                    row = (doc, piece, at // 4, len(held) // 4, zlib.crc32(held))
                    out.append((*row, np.frombuffer(held, "<i4")) if with_ids else row)
            columns = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
            yield pd.DataFrame(out, columns=columns).astype({"id": part["id"].dtype})

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInPandas(cut, schema).withColumnRenamed("id", id_col)


def _largest(free: np.ndarray, limit: int) -> int:
    """The largest length up to ``limit`` of which one is left, or 0."""
    found = np.flatnonzero(free[:limit + 1])
    return int(found[-1]) if len(found) else 0


def _fillings(counts: np.ndarray, room: int, width: int) -> list[list[int]]:
    """Up to ``width`` undominated ways to fill ``room`` from the lengths left, fullest first."""
    found: list[list[int]] = []
    for first in np.flatnonzero(counts[:room + 1])[::-1][:4 * width].tolist():
        free, filling, left = counts.copy(), [first], room - first
        free[first] -= 1
        while left and (size := _largest(free, left)):
            if size < left:  # two lengths that fill the rest exactly are better than the largest one
                rest = np.arange(1, left // 2 + 1)
                exact = (free[rest] > 0) & (free[left - rest] > (rest * 2 == left))
                if exact.any():
                    small = int(rest[exact][0])
                    filling += [left - small, small]
                    left = 0
                    break
            filling.append(size)
            free[size] -= 1
            left -= size
        found.append(filling)
        if not left and width == 1:
            break
    found.sort(key=lambda f: (-sum(f), len(f)))
    undominated = []
    for filling in found:
        slack = room - sum(filling)
        # Dominated if a length left out could stand in for a smaller one used.
        if not slack or not any(counts[s + 1:s + slack + 1].any() for s in set(filling)):
            undominated.append(filling)
    return (undominated or found or [[]])[:width]


def _complete(counts: np.ndarray, capacity: int, choice: int = 0) -> tuple[list, list]:
    """Patterns ``(times, lengths)`` that use up ``counts``, and the counts before each of them.

    The first step takes filling number ``choice``, later ones the best.
    """
    counts, patterns, states = counts.copy(), [], []
    while counts.any():
        states.append(counts.copy())
        largest = _largest(counts, capacity)
        rest = counts.copy()
        rest[largest] -= 1
        ways = _fillings(rest, capacity - largest, 1 if patterns else choice + 1)
        filling = [largest, *ways[0 if patterns else min(choice, len(ways) - 1)]]
        need = np.bincount(filling, minlength=len(counts))
        used = np.flatnonzero(need)
        times = int((counts[used] // need[used]).min())
        counts[used] -= times * need[used]
        patterns.append((times, filling))
    return patterns, states


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """The classic best-fit decreasing packing, as patterns; the first solution to beat."""
    counts, patterns = counts.copy(), []
    while counts.any():
        filling, room, left = [], capacity, counts.copy()
        while room and (size := _largest(left, room)):
            filling.append(size)
            left[size] -= 1
            room -= size
        need = np.bincount(filling, minlength=len(counts))
        used = np.flatnonzero(need)
        times = int((counts[used] // need[used]).min())
        counts[used] -= times * need[used]
        patterns.append((times, filling))
    return patterns


def pack_lengths(counts: np.ndarray, capacity: int, branches: int = 60) -> list[tuple[int, list[int]]]:
    """Patterns ``(times, lengths)`` that hold ``counts[n]`` items of each length n.

    Branch and bound: best-fit decreasing is the first solution to beat, then the completion
    with the best filling at each step.  Waste can only be mended where few lengths are left, so
    the search branches at the last steps first and takes other undominated fillings there.  It
    ends once the number of sequences equals the lower bound, or after ``branches`` branches:
    every solution is complete, so the limit costs at most a few sequences, never an item.
    """
    counts = np.asarray(counts, dtype=np.int64)
    bound = max(-(-int((counts * np.arange(len(counts))).sum()) // capacity),
                int(counts[capacity // 2 + 1:].sum()))
    size = lambda patterns: sum(times for times, _ in patterns)
    best = best_fit(counts, capacity)
    if size(best) == bound:
        return best
    patterns, states = _complete(counts, capacity)
    best = min(best, patterns, key=size)
    for k in range(min(branches, 2 * len(patterns))):
        if size(best) == bound:
            break
        step = len(patterns) - 1 - k // 2
        tail, _ = _complete(states[step], capacity, 1 + k % 2)
        best = min(best, patterns[:step] + tail, key=size)
    return best


def _slots(patterns: list[tuple[int, list[int]]]) -> pd.DataFrame:
    """Where the items of each length go: from item ``first`` on, ``times`` of them to each place."""
    rows, sequence, used = [], 0, {}
    for times, filling in patterns:
        offset = 0
        for length in filling:
            first = used.get(length, 0)
            rows.append((length, first, sequence, offset))
            used[length] = first + times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(
        ["length", "first"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Sequences hold at most ``capacity`` tokens and are filled from offset 0 without gaps.  Other
    columns stay; those named like an added one are replaced.  An empty table stays empty.
    """
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    salt, before, rank, row = free_names(own, "salt", "before", "rank", "row")
    deals = max(1, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Pieces of one length are dealt over many groups, so a frequent length fills no single task.
    pieces = staged(pieces.select(*own).withColumn(row, F.monotonically_increasing_id())
                    .withColumn(salt, F.pmod(F.xxhash64(row), F.lit(deals)).cast("int")), "pieces")
    groups = pieces.groupBy("length", salt).agg(F.count("*").alias("n"))
    totals = groups.groupBy("length").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in totals:
        if not 1 <= length <= capacity:
            raise ValueError(f"a piece has {length} tokens; the capacity is {capacity}")
        counts[length] = n
    slots = _slots(pack_lengths(counts, capacity))
    width = int(counts.max()) + 1
    keys = (slots["length"] * width + slots["first"]).to_numpy()
    sequence, offset, first = (slots[c].to_numpy() for c in ("sequence", "offset", "first"))

    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for lengths, ranks in batches:
            at = np.searchsorted(keys, (lengths * width + ranks).to_numpy(), side="right") - 1
            yield pd.DataFrame({"sequence_id": sequence[at] + ranks.to_numpy() - first[at],
                                "offset": offset[at]})

    starts = groups.selectExpr(
        "length", f"{salt}", f"sum(n) over (partition by length order by {salt}) - n as {before}")
    ranked = pieces.join(starts, ["length", salt]).withColumn(rank, F.expr(
        f"{before} + row_number() over (partition by length, {salt} order by {row}) - 1"))
    placed, = free_names(own, "placed")
    place = F.pandas_udf(place, "sequence_id long, offset long")
    return ranked.withColumn(placed, place(F.col("length"), F.col(rank))).select(
        *own, f"{placed}.sequence_id", f"{placed}.offset")
