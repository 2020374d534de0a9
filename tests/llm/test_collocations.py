"""Collocation counts against a plain version."""

import re
from collections import Counter, defaultdict

import numpy as np

from staylens.llm import collocations


def _plain(rows, least, best=2000):
    """The same phrases, counted and scored one by one."""
    grams, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for m in range(1, 5):
                grams[lang or "und"].update(tuple(words[i:i + m]) for i in range(len(words) - m + 1))
    out = []
    for lang, f in grams.items():
        rows = []
        longer = [(p, a) for p, a in f.items() if len(p) > 2 and a >= least]
        for p, a in f.items():
            if len(p) < 2 or a < least or any(
                    100 * b >= 80 * a and len(q) > len(p)
                    and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in longer):
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, k + 1, p.decode(), -a, l, r, totals[lang], -s)
                for k, (s, a, p, l, r) in enumerate(sorted(rows)[:best])]
    return sorted(out)


def _texts():
    draw = np.random.default_rng(7)
    words = ["Of", "the", "new", "york", "times", "É", "a\x00b", "x-y", "rare"]
    odds = np.array([9, 9, 6, 6, 5, 3, 2, 2, 0.2])
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " new york times "]
    make = lambda n: "".join(str(draw.choice(words, p=odds / odds.sum())) + str(draw.choice(marks)) for _ in range(n))
    rows = [(["en", "fr", None, "und"][i % 4], make(40)) for i in range(120)]
    return rows + [("en", None), ("en", ""), ("de", "once only"), ("en", make(3000))] + rows[:5]


def test_phrases_like_a_plain_count(spark):
    rows = _texts()
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, word int").repartition(3)
    for least in (30, 5):
        got = sorted(tuple(r) for r in collocations.collocations(df, least=least).collect())
        assert got == _plain(rows, least) and len(got) > 20
    assert sorted(tuple(r) for r in collocations.collocations(df, least=5, best=3).collect()) == _plain(rows, 5, 3)
    assert collocations.collocations(df.limit(0)).collect() == []


def test_trie_keeps_counts_when_it_bursts_and_spills():
    draw, trie, want, got = np.random.default_rng(1), collocations.HatTrie(burst=20), Counter(), Counter()
    take = lambda most: [got.update({(w, k): n}) for w, keys, ns in trie.spill(most)
                         for k, n in zip(keys.tolist(), ns.tolist()) if (np.diff(keys) > 0).all()]
    for _ in range(30):
        first, rest = draw.integers(1, 4, 200), draw.integers(0, 5, (3, 200))
        keys = rest[0] << 40 | rest[1] << 20 | rest[2]
        want.update(zip(first.tolist(), keys.tolist()))
        trie.add(first, keys)
        take(100)
        assert trie.size <= 100
    take(0)
    assert got == want and trie.size == 0
