"""Divergence of sources against a plain version."""

import re
from collections import Counter, defaultdict

import numpy as np

from staylens.llm import divergence


def _plain(rows, least=10, best=10):
    counts, seen, kept = defaultdict(Counter), defaultdict(Counter), {}
    for lang, source, text in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    kept = {lang: [t for t, n in found.items() if n >= least] for lang, found in seen.items()}
    share = {}
    for key, found in [*counts.items(), *((lang, sum((c for k, c in counts.items() if k[0] == lang), Counter()))
                                          for lang in kept)]:
        terms = kept[key if isinstance(key, str) else key[0]]
        total = sum(found[t] for t in terms) + 2 * len(terms)
        share[key] = {t: 1 + 10 ** 9 * (found[t] + 2) // total for t in terms}
    gap, out = lambda p, q: (p - q) ** 2 // (p + q), []
    for (lang, source), own in [(k, v) for k, v in share.items() if isinstance(k, tuple)]:
        pairs = [(-sum(gap(own[t], share[k][t]) for t in own), k[1].encode()) for k in counts if k[0] == lang and k[1] != source]
        terms = [(-gap(p, share[lang][t]), t.encode()) for t, p in own.items() if counts[lang, source][t] and p > share[lang][t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:best])):
            out += [(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)]
    return sorted(out)


def test_divergence_like_a_plain_version(spark):
    draw = np.random.default_rng(3)
    words = ["The", "été", "of-it", "x1y", "river", "stone", "É", "zeta", "many", "rare"]
    text = lambda k: " ".join(draw.choice(np.roll(words, k), 12, p=[.3, .2, .1, .1, .1, .08, .05, .04, .02, .01]))
    rows = [("en", f"s{i % 4}", text(i % 4)) for i in range(80)] + [(None, ["a", None][i % 2], text(i % 3)) for i in range(40)]
    rows += [("en", "quiet", None), ("en", "quiet", ""), ("xx", "one", "only here"), ("xx", "two", "123"), ("xx", None, None)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, n int")
    want = _plain(rows)
    assert len({r[0] for r in want}) == 3 and len(want) >= 60
    for size in (5_000_000, 8):  # one fit, and the vocabulary in parts
        assert sorted(tuple(r) for r in divergence.source_divergence(df, part_size=size).collect()) == want
    assert divergence.source_divergence(df.limit(0)).collect() == []


def test_model_reads_merged_documents(spark):
    rows = [("en", f"s{i % 2}", f"river stone {'zeta' if i < 7 else ''} river") for i in range(400)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").coalesce(1)
    merged = divergence._merged(docs.withColumn("text", docs["text"].cast("binary")), 10).collect()
    stand_in = Counter(t for r in merged if r["n"] == 0 for t in r["terms"])
    used = Counter()
    for r in merged:
        assert len(set(r["terms"])) == len(r["terms"])
        used.update({(r["source"], t[3:]): r["n"] for t in r["terms"] if r["n"]})
    # A term has one row for each document only while these are few; counts stay whole.
    assert stand_in["en\nzeta"] == 7 and 10 <= stand_in["en\nriver"] <= 20
    assert used == {("s0", "river"): 400, ("s1", "river"): 400, ("s0", "stone"): 200, ("s1", "stone"): 200,
                    ("s0", "zeta"): 4, ("s1", "zeta"): 3}
    assert sum(len(r["terms"]) for r in merged) < 100
