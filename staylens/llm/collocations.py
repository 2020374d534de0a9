"""Collocations: phrases whose words stand together far more often than their parts suggest.

Counting runs in three passes over the texts: words, word pairs, then sequences of up to four
words.  Each task counts in a HAT-trie: shallow nodes by word id over hash containers that burst
into a node when they grow too large.  A full trie spills its largest subtrees as sorted runs,
which Spark merges per prefix partition.  Word ids are 64-bit hashes, so no dictionary is sent to
the tasks; only a filter of fixed size is, which tells what can be frequent.  A sequence is cut
where a part of it is too rare, since no frequent phrase can go on there.  The filter may let rare
parts pass, never the reverse, so all counts of frequent phrases are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import staged

#: A-Z in lower case, marks that end a piece as line feeds, tabs as blanks.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + b".,;:!?\x0b\x0c\r" + b"\t",
                         b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
#: Ids of one trie take 20 bits, so the three words after the first fit one integer.
_ID_BITS = 20
_ID = (1 << _ID_BITS) - 1
_FILTER_BITS = 1 << 27


def _tokens(text: bytes) -> list[bytes]:
    """Words, with ``\\n`` between pieces."""
    return list(filter(None, text.translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")))


def _by_language(frames: Iterator[pd.DataFrame], size: int = 4_000_000) -> Iterator[tuple[str, bytes]]:
    """Whole texts of one language at a time, joined as pieces of about ``size`` bytes."""
    for frame in frames:
        for lang, texts in frame.groupby("lang", sort=False)["text"]:
            part, length = [], 0
            for text in texts:
                part.append(text)
                length += len(text)
                if length >= size:
                    yield lang, b"\n".join(part)
                    part, length = [], 0
            if part:
                yield lang, b"\n".join(part)


def _word_hash(lang: str, word: bytes, seed: int) -> int:
    return xxhash.xxh64_intdigest(lang.encode() + b"\n" + word, seed)


def _count_words(docs: DataFrame, seed: int, limit: int = 500_000) -> DataFrame:
    """``(id, lang, word, f)``: how often each word occurs."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = {}

        def flush() -> Iterator[pd.DataFrame]:
            for lang, found in counts.items():
                words = [w for w in found if w != b"\n"]
                ids = np.fromiter((_word_hash(lang, w, seed) for w in words), np.uint64, len(words))
                yield pd.DataFrame({"id": ids.view(np.int64), "lang": lang,
                                    "word": [w.decode("utf-8", "replace") for w in words],
                                    "n": np.fromiter((found[w] for w in words), np.int64, len(words))})
            counts.clear()

        for lang, text in _by_language(frames):
            counts.setdefault(lang, Counter()).update(_tokens(text))
            if sum(map(len, counts.values())) > limit:
                yield from flush()
        yield from flush()

    return docs.mapInPandas(run, "id long, lang string, word string, n long").groupBy(
        "id", "lang", "word").agg(F.sum("n").alias("f"))


def _filter(frequent: DataFrame, key: Column) -> np.ndarray:
    """A bitmap of fixed size with the bit of each ``key`` set: one bit for each hash value."""
    slots = (frequent.select((key.bitwiseAND(_FILTER_BITS - 1)).alias("k"))
             .groupBy(F.shiftright("k", 6).cast("int").alias("slot"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(k & 63 as int)))").alias("bits"))).toPandas()
    out = np.zeros(_FILTER_BITS // 64, dtype=np.int64)
    out[slots["slot"].to_numpy(dtype=np.int64)] = slots["bits"].to_numpy(dtype=np.int64)
    return out


def _passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    keys = keys & (_FILTER_BITS - 1)
    return (bitmap[keys >> 6] >> (keys & 63)) & 1 == 1


def _pair_key(a, b):
    """One hash for two neighbouring word hashes, for numpy arrays and for columns."""
    if isinstance(a, Column):
        return a.bitwiseXOR(F.shiftrightunsigned(b, 29))
    return a ^ (b.view(np.uint64) >> np.uint64(29)).view(np.int64)


class _Words(dict):
    """Ids of one language's words in the trie's vocabulary; 0 for words too rare to matter."""

    def __init__(self, lang: str, hashes: list[int], bitmap: np.ndarray, seed: int):
        super().__init__({b"\n": 0})
        self.lang, self.hashes, self.bitmap, self.seed = lang, hashes, bitmap, seed

    def __missing__(self, word: bytes) -> int:
        value = _word_hash(self.lang, word, self.seed)
        at = value & (_FILTER_BITS - 1)
        found = 0
        if int(self.bitmap[at >> 6]) >> (at & 63) & 1:
            found = len(self.hashes)
            self.hashes.append(value)
        self[word] = found
        return found


def _runs(keys: np.ndarray) -> list[tuple[int, int, int]]:
    """``(key, start, end)`` of each run of equal values in a sorted array."""
    cuts = np.flatnonzero(np.diff(keys)) + 1
    starts = np.concatenate([[0], cuts]).astype(np.int64)
    return list(zip(keys[starts].tolist(), starts.tolist(), [*cuts.tolist(), len(keys)])) if len(keys) else []


class HatTrie:
    """Counts word sequences: a node's children are hash containers, or nodes once these burst.

    A sequence is its first word's id and the ids of up to three more words, packed into one integer.
    """

    def __init__(self, burst: int = 30_000):
        self.root: dict[int, Counter | dict] = {}
        self.burst, self.size = burst, 0

    def _count(self, node: dict, key: int, rest: np.ndarray) -> Counter:
        held = node.get(key)
        if held is None:
            held = node[key] = Counter()
        before = len(held)
        held.update(rest.tolist())
        self.size += len(held) - before
        return held

    def add(self, first: np.ndarray, rest: np.ndarray) -> None:
        order = np.lexsort((rest, first))
        first, rest = first[order], rest[order]
        for word, start, end in _runs(first):
            part, child = rest[start:end], self.root.get(word)
            if type(child) is dict:
                for second, a, b in _runs(part >> (2 * _ID_BITS)):
                    self._count(child, second, part[a:b])
            elif len(held := self._count(self.root, word, part)) > self.burst:
                node: dict[int, Counter] = {}
                for key, n in held.items():
                    node.setdefault(key >> (2 * _ID_BITS), Counter())[key] = n
                self.root[word] = node

    def spill(self, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Takes out the largest subtrees until at most ``most`` sequences stay, each as a sorted run."""
        trees = [(len(c), word, second) for word, child in self.root.items()
                 for second, c in (child.items() if type(child) is dict else [(None, child)])]
        for size, word, second in sorted(trees, key=lambda t: -t[0]):
            if self.size <= most:
                break
            held = self.root.pop(word) if second is None else self.root[word].pop(second)
            self.size -= size
            keys = np.fromiter(held.keys(), np.int64, size)
            order = np.argsort(keys)
            yield word, keys[order], np.fromiter(held.values(), np.int64, size)[order]


def _count_sequences(docs: DataFrame, seed: int, words: np.ndarray, pairs: np.ndarray | None,
                     limit: int = 700_000, step: int = 300_000) -> DataFrame:
    """Sorted runs ``(w1, w2, w3, w4, n)``: pairs, or with a filter of ``pairs`` longer sequences.

    Words missing at the end are 0.  A sequence may appear in several runs.
    """
    shared = docs.sparkSession.sparkContext.broadcast((words, pairs))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word_filter, pair_filter = shared.value
        trie, hashes, known = HatTrie(), [0], {}

        def table(runs: list, names: np.ndarray) -> pd.DataFrame:
            first, keys, n = map(np.concatenate, zip(*runs))
            return pd.DataFrame({"w1": names[first], "w2": names[keys >> 2 * _ID_BITS],
                                 "w3": names[keys >> _ID_BITS & _ID], "w4": names[keys & _ID], "n": n})

        def spill(most: int) -> Iterator[pd.DataFrame]:
            names, runs, rows = np.array(hashes, dtype=np.uint64).view(np.int64), [], 0
            for word, keys, n in trie.spill(most):
                runs.append((np.full(len(keys), word), keys, n))
                rows += len(keys)
                if rows > 200_000:
                    yield table(runs, names)
                    runs, rows = [], 0
            if runs:
                yield table(runs, names)

        def count(ids: np.ndarray) -> None:
            """Adds the sequences that start at each place but the last three."""
            together = (ids[:-1] > 0) & (ids[1:] > 0)
            if pair_filter is None:
                at = np.flatnonzero(together[:-2])
                trie.add(ids[at], ids[at + 1] << 2 * _ID_BITS)
                return
            names = np.array(hashes, dtype=np.uint64).view(np.int64)[ids]
            together &= _passes(pair_filter, _pair_key(names[:-1], names[1:]))
            at = np.flatnonzero(together[:-2] & together[1:-1])
            last = ids[at + 3] * together[at + 2]
            trie.add(ids[at], ids[at + 1] << 2 * _ID_BITS | ids[at + 2] << _ID_BITS | last)

        for lang, text in _by_language(frames):
            tokens = _tokens(text) + [b"\n"] * 3
            for start in range(0, len(tokens) - 3, step):
                part = tokens[start:start + step + 3]
                if lang not in known:
                    known[lang] = _Words(lang, hashes, word_filter, seed)
                count(np.fromiter(map(known[lang].__getitem__, part), np.int64, len(part)))
                if len(hashes) + step > _ID or sum(map(len, known.values())) > limit:
                    yield from spill(0)  # a new vocabulary starts, so nothing may stay that uses the old one
                    trie, hashes, known = HatTrie(), [0], {}
                elif trie.size > limit:
                    yield from spill(limit // 2)
        yield from spill(0)

    return docs.mapInPandas(run, "w1 long, w2 long, w3 long, w4 long, n long")


def _frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Words ``(id, lang, word, f)``, and phrases ``(ids, f)`` of 1 to 4 words that occur ``least`` times."""
    for seed in count(42):
        words = staged(_count_words(docs, seed), "words")
        if not words.groupBy("id").count().where("id = 0 or count > 1").take(1):
            break  # else two words have one id, or one has the id of no word: other hashes are tried
    frequent = words.where(F.col("f") >= least)
    word_filter = _filter(frequent, F.col("id"))
    pairs = staged(_count_sequences(docs, seed, word_filter, None).groupBy("w1", "w2").agg(
        F.sum("n").alias("f")).where(F.col("f") >= least), "word_pairs")
    pair_filter = _filter(pairs, _pair_key(F.col("w1"), F.col("w2")))
    # All runs of one prefix meet in one partition; both sums below use that partitioning.
    runs = _count_sequences(docs, seed, word_filter, pair_filter).repartition("w1", "w2", "w3")
    four = runs.groupBy("w1", "w2", "w3", "w4").agg(F.sum("n").alias("n"))
    long = staged(four.groupBy("w1", "w2", "w3").agg(
        F.sum("n").alias("f"),
        F.expr(f"collect_list(case when w4 <> 0 and n >= {int(least)} then struct(w4, n as f) end)").alias("longer"))
        .where(F.col("f") >= least), "word_sequences")
    phrases = (frequent.select(F.array("id").alias("ids"), "f")
               .unionByName(pairs.select(F.array("w1", "w2").alias("ids"), "f"))
               .unionByName(long.select(F.array("w1", "w2", "w3").alias("ids"), "f"))
               .unionByName(long.select("w1", "w2", "w3", F.explode("longer").alias("x"))
                            .select(F.array("w1", "w2", "w3", "x.w4").alias("ids"), "x.f")))
    return words, phrases


def collocations(docs: DataFrame, *, least: int = 30, covered_percent: int = 80, best: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``best`` phrases of 2 to 4 words of each language, by how much they exceed their parts.

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into words at blanks and tabs; A-Z
    count as a-z.  A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and ``r`` times;
    its score is ``2000000 * a / (l + r)`` rounded down, for the cut with the lowest score.  Phrases need
    ``least`` occurrences.  They are dropped if a longer phrase around them has ``covered_percent`` of these.

    Returns ``(lang, rank, phrase, a, l, r, n, score)``, where ``n`` is the language's number of words.
    Null texts are empty; a null language is ``und``.  Repeated rows count each time.  Other columns
    are ignored, and a table without frequent phrases gives no rows.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    words, phrases = _frequent_phrases(docs, least)
    phrases = staged(phrases, "phrases")
    candidates = phrases.where(F.size("ids") > 1).withColumnRenamed("f", "a")
    part = lambda name: phrases.select(F.col("ids").alias(f"{name}_ids"), F.col("f").alias(name))
    cuts = candidates.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k")).select(
        "*", F.expr("slice(ids, 1, k)").alias("l_ids"), F.expr("slice(ids, k + 1, size(ids) - k)").alias("r_ids"))
    scored = (cuts.join(part("l"), "l_ids").join(part("r"), "r_ids")
              .withColumn("score", F.expr("(2000000 * cast(a as decimal(30, 0))) div (l + r)"))
              .groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("ids", "a", "cut.l", "cut.r", "cut.score"))
    # Every shorter phrase within a longer one, with the count of the most frequent one around it.
    within = (candidates.where(F.size("ids") > 2)
              .select("a", "ids", F.explode(F.expr("sequence(2, size(ids) - 1)")).alias("m"))
              .select("a", "ids", "m", F.explode(F.expr("sequence(1, size(ids) - m + 1)")).alias("s"))
              .groupBy(F.expr("slice(ids, s, m)").alias("ids")).agg(F.max("a").alias("around")))
    left = scored.join(within, "ids", "left").where(
        F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("a"))).drop("around")
    named = (left.select("*", F.posexplode("ids").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
             .groupBy("ids", "a", "l", "r", "score", "lang")
             .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
             .select("lang", F.expr("array_join(transform(words, w -> w.word), ' ')").alias("phrase"),
                     "a", "l", "r", "score", F.expr("pmod(hash(ids), 64)").alias("deal")))
    order = "order by score desc, a desc, phrase"
    # The best of each of many parts of a language first, so that no task sorts a whole language.
    ranked = (named.withColumn("rank", F.expr(f"row_number() over (partition by lang, deal {order})"))
              .where(F.col("rank") <= best)
              .withColumn("rank", F.expr(f"cast(row_number() over (partition by lang {order}) as long)"))
              .where(F.col("rank") <= best))
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
