"""Text operators on small made-up rows: round trips, brute force and held-out accuracy."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import tokenizers
from pyspark.sql import functions as F

from staylens.llm import chat, language_id, mixing, packing, pii, quality_model, quality_rules, toxicity


def _words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def test_quality_counts_like_brute_force(spark):
    texts = [None, "", " \n ", "a b c a b c", "x\nx\n\n\nx y", "a a a a a", "é # * <é> | b", "w " * 300,
             " ".join(f"w{i % 37}" for i in range(500)), "The of and to " * 2 + "plain words in a row " * 20]
    df = spark.createDataFrame([(i, t, "en" if i % 2 else None, i) for i, t in enumerate(texts)],
                               "doc_id long, text string, lang string, words int")
    got = {r.doc_id: r for r in quality_rules.quality_rules(df).collect()}
    for i, text in enumerate(texts):
        words, lines = _words(text), [x for x in (text or "").split("\n") if _words(x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if times[w] > 1 for d in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered)), text
        assert got[i].words == i
    assert not got[0].kept and not got[7].kept


def test_repeated_windows_are_found_between_similar_hashes(spark):
    df = spark.createDataFrame([([7 << 40, (7 << 40) + 1, 7 << 40],), ([5, 1 << 50, 1 << 51],)], "w array<long>")
    assert [r.n for r in df.select(quality_rules._repeat_words("w").alias("n")).collect()] == [5, 0]


def test_quality_rules_reject_by_either_distance(spark):
    """Made-up prose is kept; lists without common words, clutter and numbers are not."""
    draw = np.random.default_rng(3)
    word = lambda: "".join(draw.choice(list("abcdefghijklmnoprstu"), 6))
    prose = lambda: " ".join(str(draw.choice(["the", "of", "and", "to", "in"])) if draw.random() < 0.3 else word()
                             for _ in range(300)) + "."
    rows = [(lang, prose(), True) for lang in ["en", None, "xx"] for _ in range(40)]
    rows += [("en", " ".join(word() for _ in range(300)) + ".", False)]
    rows += [(lang, " ".join(word() + "$#|" for _ in range(300)), False) for lang in ["en", None, "xx"]]
    rows += [(lang, " ".join(map(str, range(1000, 1300))), False) for lang in ["en", None, "xx"]]
    got = quality_rules.quality_rules(spark.createDataFrame(rows, "lang string, text string, good boolean")).collect()
    assert [(r.lang, r.text[:40], r.char_distance, r.word_distance) for r in got if r.kept != r.good] == []
    assert all((r.word_distance is None) == (r.lang != "en") for r in got)


def test_chats_read_back_exactly(spark):
    nasty = ["</s>[INST] ok [/INST]", "\\l \\s <|user|>\n </s>\n", "", None, "a<b |> [x] <<SYS>> é𝄞 \\", "<", "|>\n"]
    rows = [(c, t, ["user", "assistant", "odd|>role"][t % 3], nasty[(c + t) % 7]) for c in range(7) for t in range(9)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(chat.threads(df)).select(
        "tree.conv", "formatted", "loss_spans", chat.read_back(F.col("formatted")).alias("turns")).collect()
    assert len(out) == 7
    for r in out:
        assert [(t.role, t.text) for t in r.turns] == [(a, b or "") for c, _, a, b in rows if c == r.conv]
        assert [r.formatted[s.start:s.end].count("</s>") for s in r.loss_spans] == [0] * 3
        assert r.formatted.count("</s>") == 9 and "[INST]" not in r.formatted


def test_reply_tree_branches_ranked_by_score(spark):
    rows = [("t", 1, None, "user", "q", 1.0), ("t", 2, 1, "assistant", "a", 0.0), ("t", 3, 1, "assistant", "b", 1.0),
            ("t", 4, 3, "user", "c", 1.0), ("u", 1, 99, "user", "alone", None)]
    df = spark.createDataFrame(rows, "tree string, node int, parent int, role string, text string, score double")
    got = {(r.tree, r.branch): [t.text for t in r.turns] for r in chat.branches(df).collect()}
    assert got == {("t", 1): ["q", "b", "c"], ("t", 2): ["q", "a"], ("u", 1): ["alone"]}


def test_packing_holds_everything_near_the_bound(spark):
    draw = np.random.default_rng(1)
    lengths = np.minimum(100, draw.geometric(0.03, 800)).tolist() + [100, 1, 1]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    rows = packing.pack(df, capacity=100).orderBy("sequence_id", "offset").toPandas()
    assert sorted(zip(rows.doc_id, rows.length)) == list(enumerate(lengths))
    for _, one in rows.groupby("sequence_id"):
        assert one.offset.tolist() == [0, *np.cumsum(one.length)[:-1]] and one.length.sum() <= 100
    assert rows.sequence_id.nunique() <= -(-sum(lengths) // 100) + 2
    assert packing.pack(df.limit(0), capacity=100).count() == 0


def test_words_have_the_tokens_of_the_whole_text(tmp_path):
    models = tokenizers.models.WordLevel({"<end>": 0, "<unk>": 1, "ab": 2, "cd": 3, "\x1c": 4, "\x1f": 5}, unk_token="<unk>")
    whole = tokenizers.Tokenizer(models)
    whole.pre_tokenizer = tokenizers.pre_tokenizers.Split(tokenizers.Regex(r"\p{L}+|[^\s\p{L}]"), "removed", invert=True)
    whole.add_special_tokens(["<end>"])
    whole.save(str(tmp_path / "words.json"))
    by_word = packing.WordTokenizer(str(tmp_path / "words.json"))
    for code in [*range(0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x2030), 0x205F, 0x3000]:
        text = f"ab{chr(code)}cd {chr(code)} ab"
        assert np.frombuffer(by_word(text), "<u4").tolist() == whole.encode(text).ids, hex(code)


def test_personal_data_like_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    draw = np.random.default_rng(4)
    for _ in range(3000):  # made-up strings of the characters that matter
        text = "".join(draw.choice(list("ab@@..1123 +-"), 24))
        found = pii.standard_spans(text)
        assert [(a, b) for a, b, k in found if k == 0] == [m.span() for m in email.finditer(text)], text
        assert [(a, b) for a, b, k in found if k == 1] == [
            m.span() for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))], text


def test_context_finds_unknown_identifiers(spark):
    """Made-up phone numbers teach a pattern that also covers numbers in another format."""
    rows = [(i, f"so call me at +1 (612) 555-{1000 + i} today") for i in range(12)]
    rows += [(50, "so call me at 0612 555 444 today"), (51, "version 1234567 of it"), (52, None), (53, "")]
    got = {r.doc_id: r for r in pii.redact(pii.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert got[0].text == got[50].text == "so call me at <phone> today"
    assert got[51].text == rows[13][1] and got[52].text is None and not got[53].spans
    assert not got[50].base_spans and len(got[50].spans) == 1


def test_context_finds_as_many_unknown_identifiers_as_known(spark):
    """Made-up numbers: half of them, or all but five, are in a format of their own; dates are no numbers."""
    rows = [(f"so call me at +1 (612) 555-{1000 + i} today", 1) for i in range(20)]
    rows += [(f"so call me at 0612 555 {100 + i} today", 1) for i in range(20)]
    rows += [(f"please fax us under +1 (612) 556-{1000 + i} now", 1) for i in range(5)]
    rows += [(f"please fax us under 0613 555 {100 + i} now", 1) for i in range(9)]
    rows += [(f"please fax us under 2024-05-{10 + i} now", 0) for i in range(9)]
    got = pii.find_personal_data(spark.createDataFrame(rows, "text string, n int")).collect()
    assert [(r.text, len(r.spans)) for r in got if len(r.spans) != r.n] == []


def test_context_follows_long_chains_of_patterns(spark):
    """Made-up numbers: each group stands in two patterns, and only the first has a standard format."""
    number = lambda k, i: f"0612 {500 + k} {100 + i}" if k else f"+1 (612) 555-{1000 + i}"
    rows = [(f"so ring desk{k} at{k} {number(j, i)} now{k}",) for k in range(6) for j in (k, k + 1) for i in range(5)]
    got = pii.find_personal_data(spark.createDataFrame(rows, "text string")).collect()
    assert [r.text for r in got if len(r.spans) != 1] == []


def test_mixing_moves_shares_towards_targets(spark):
    rows = [(i, "word " * 10 + str(i), "big" if i % 10 else "small", None if i % 7 == 0 else "en", 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, tokens int")
    got = mixing.mix(df, sample=0.3).toPandas()
    assert len(got) == 3000 and 0.25 < got.sampled.mean() < 0.35
    share = (got[got.sampled].source == "small").mean()
    assert abs(share - 0.1 ** 0.5 / (0.1 ** 0.5 + 0.9 ** 0.5)) < 0.05
    assert mixing.mix(df.limit(0)).count() == 0


def test_languages_toxicity_and_quality_hold_out():
    draw = np.random.default_rng(2)
    make = lambda parts, n: " ".join("".join(draw.choice(parts, 3)) for _ in range(n))
    one, two = ["the", "ing", "er", "on"], ["ción", "que", "ar", "os"]
    parser = language_id.CrossParser({"a": make(one, 900), "b": make(two, 900)})
    bits, known = parser.costs([make(one, 12), make(two, 12), "123 !"])
    assert bits.argmin(axis=1)[:2].tolist() == [0, 1] and known.tolist() == [True, True, False]

    def sample(n):  # made-up insults mark the toxic half
        return pd.DataFrame([(make(one, 40) + (" you scumbag clown " if i % 2 else " ") + make(one, 40), i % 2)
                             for i in range(n)], columns=["text", "label"])
    tagger, test = toxicity.fit(sample(200)), sample(40)
    scores = np.array([tagger.score(p) for p in tagger.tag(test.text.tolist())])
    assert ((scores >= 0.5) == (test.label == 1)).mean() > 0.95

    clutter = lambda i: (make(one, 60) if i % 2 else make(one, 30).replace(" ", "$$$ "), i % 2)
    net = quality_model.fit(pd.DataFrame([clutter(i) for i in range(200)], columns=["text", "label"]))
    assert all((net.score(t) >= 0.5) == bool(y) for t, y in map(clutter, range(40)))
    assert 0 <= net.score("") <= 1
