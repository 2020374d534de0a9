"""Token files: exact round trips of planes, ids and places."""

import os

import numpy as np
import tokenizers
from pyspark.sql import functions as F

from staylens.llm import token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _ids(texts):
    whole = tokenizers.Tokenizer.from_file(TOKENIZER)
    return [e.ids + [2] for e in whole.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_planes_give_back_every_id():
    draw = np.random.default_rng(5)
    for size in (1, 7, 8, 9, 1000):
        ids = draw.integers(0, 2 ** 32, size, dtype=np.uint32)
        for bits, planes in ((True, 32), (False, 4)):
            found = token_files.to_planes(ids, bits)
            assert len(found) == planes and (token_files.from_planes(found, size) == ids).all()


def test_words_have_the_tokens_of_the_whole_text():
    draw, encode = np.random.default_rng(6), token_files.ByteLevelTokenizer(TOKENIZER)
    parts = [" ", " ", " ", "\n", "\t", "a", "b'", "c", "'s", "1", "é", "<|endoftext|>", "\x1c", "\xa0", ".", "中", "\x85"]
    texts = ["".join(draw.choice(parts, draw.integers(0, 10))) for _ in range(20000)]
    for text, ids in zip(texts, _ids(texts)):
        assert np.frombuffer(encode(text), "<u4").tolist() == ids[:-1], repr(text)


def test_files_give_back_documents_in_order(spark, tmp_out):
    texts = {5: "Some words here", -3: None, 2 ** 60 + 1: "", 9: "long text " * 700, 10: " \n odd\x00  é𝄞 ", None: "no id", 11: "x"}
    rows = [(k, t, "y") for k, t in texts.items()] + [(k, f"number {k} " * (k % 7), None) for k in range(100, 160)] + [(5, "again", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    ids = _ids([r[1] for r in rows])
    starts = np.cumsum([0] + [len(i) for i in ids]).tolist()
    want = [(r[0], s, len(i), i) for r, s, i in zip(rows, starts, ids)]
    for bits in (True, False):
        path = f"{tmp_out}/{bits}"
        token_files.write_tokens(df, TOKENIZER, path, bits=bits, block_ids=64, chunk_ids=200)
        read = lambda *span: [(r.id, r.start, r.n_tokens, np.frombuffer(r.token_ids, "<u4").tolist())
                              for r in token_files.read_tokens(spark, path, *span).orderBy("start").collect()]
        assert read() == want
    for first, end in ((50, 51), (300, 2000), (starts[-1], None), (starts[-1] - 1, None)):
        assert read(first, end) == [w for w in want if w[1] < (2 ** 63 if end is None else end)
                                    and w[1] + w[2] > (first or 0)], (first, end)


def test_empty_table_gives_empty_files(spark, tmp_out):
    df = spark.createDataFrame([], "doc_id string, text string")
    token_files.write_tokens(df, TOKENIZER, f"{tmp_out}/none")
    assert token_files.read_tokens(spark, f"{tmp_out}/none").collect() == []
    assert token_files.read_tokens(spark, f"{tmp_out}/none").select(F.col("id")).dtypes == [("id", "string")]
