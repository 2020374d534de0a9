"""Short texts, many scripts, circles and endless runs: inputs on which shortcuts fail."""

import time

import numpy as np
import pandas as pd

from staylens.llm import chat, language_id, pii, toxicity

#: Words of ten languages in seven scripts.
WORDS = {
    "en": "the house and water with people from this morning they would have", "fr": "la maison et leau avec les gens ce matin ils auraient une",
    "de": "das haus und wasser mit den leuten heute morgen würden sie haben", "ru": "дом и вода с людьми сегодня утром они хотели бы иметь",
    "bg": "къща и вода със хората тази сутрин те биха искали да имат", "el": "το σπίτι και το νερό με τους ανθρώπους σήμερα το πρωί",
    "hi": "घर और पानी लोगों के साथ आज सुबह वे चाहते थे", "zh": "今天早上 我们 和 他们 一起 去 河边 看见 房子 喝水",
    "ja": "今朝 私たちは 彼らと いっしょに 川へ 行って 家を 見ました", "ar": "البيت والماء مع الناس هذا الصباح كانوا يريدون"}


def _text(draw, lang, n):
    return " ".join(draw.choice(WORDS[lang].split(), n))


def test_ten_languages_in_many_scripts_are_told_apart():
    draw = np.random.default_rng(1)
    parser = language_id.CrossParser({k: _text(draw, k, 900) for k in WORDS})
    texts = [(k, _text(draw, k, 8)) for k in WORDS for _ in range(10)]
    bits, known = parser.costs([t for _, t in texts])
    assert [parser.languages[i] for i in bits.argmin(axis=1)] == [k for k, _ in texts] and known.all()


def test_phrases_are_the_longest_matches_of_the_whole_text():
    """The number of phrases against a plain search in the sample, for texts longer than a lane."""
    draw = np.random.default_rng(2)
    samples = {k: _text(draw, k, 600) for k in ("en", "fr", "zh")}
    parser = language_id.CrossParser(samples, max_bytes=3000)
    texts = [samples["en"][:2500], _text(draw, "fr", 300), "", "12 ?", "q" * 700, "é", _text(draw, "zh", 90) + " the end"]
    bits, known = parser.costs(texts)
    assert known.tolist() == [True, True, False, False, True, True, True]
    for k, lang in enumerate(parser.languages):
        sample = language_id._plain(samples[lang])[:3000]
        for text, cost in zip(texts, bits[:, k]):
            data, at, phrases = language_id._plain(text), 0, 0
            while at < len(data):
                size = 1
                while at + size < len(data) and data[at:at + size] in sample and data[at:at + size + 1] in sample:
                    size += 1
                at, phrases = at + size, phrases + 1
            assert round(cost / parser.bits[k]) == phrases, (lang, text[:20])


def test_short_texts_teach_insults():
    """Made-up texts of ten words, every second one with a made-up insult."""
    draw = np.random.default_rng(3)

    def sample(n):
        rows = []
        for i in range(n):
            words = ["".join(draw.choice(["the", "ing", "er", "on", "a"], 3)) for _ in range(10)]
            if i % 2:
                words[draw.integers(10)] = str(draw.choice(["scumbag", "dimwit"]))
            rows.append((" ".join(words), i % 2))
        return pd.DataFrame(rows, columns=["text", "label"])
    tagger, test = toxicity.fit(sample(600)), sample(100)
    scores = np.array([tagger.score(p) for p in tagger.tag(test.text.tolist())])
    assert ((scores >= 0.5) == (test.label == 1)).mean() > 0.95


def test_circles_of_replies_end_and_are_left_out(spark):
    rows = [("t", 1, None), ("t", 2, 1), ("t", 3, 2), ("t", 4, 5), ("t", 5, 4), ("t", 6, 5), ("t", 7, 6), ("t", 8, 8), ("t", 9, 8),
            ("u", 1, 2), ("u", 2, 1), ("v", 1, None)]
    df = spark.createDataFrame([(*r, "user", str(r[1]), 1.0) for r in rows],
                               "tree string, node int, parent int, role string, text string, score double")
    assert sorted((r.tree, [t.text for t in r.turns]) for r in chat.branches(df).collect()) == [("t", ["1", "2", "3"]), ("v", ["1"])]


def test_endless_runs_take_linear_time(spark):
    text = "a" * 1_000_000 + " call me at x1234567 " + "é" * 500_000 + " mail " + "b" * 300
    started = time.process_time()
    assert pii.standard_spans(text) == []
    found = [m[0] for m in pii._UNKNOWN.finditer(text)]
    assert time.process_time() - started < 5 and found == ["x1234567"]
    assert pii._around("one two three 5", 14, 15) == ("two three", "") and pii._around("x" * 90 + " b 5 c d", 93, 94) == ("x" * 90 + " b", "c")
    long = [pii._around("a " + "y" * 300 + end + " 5 z", 304, 305)[0] for end in "pq"]
    assert long[0] != long[1] and max(map(len, long)) <= 200
