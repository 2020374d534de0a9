"""Token ids on disk: bit planes, compressed, with an index to find any part of the corpus.

Documents stand in ascending order of their ids.  Their token ids are cut into blocks of a fixed
size, and each block is transposed: its first plane holds the lowest byte (or bit) of all its ids,
the next plane the second one, and so on.  High planes are nearly constant and compress to almost
nothing.  A row of the file is a chunk of whole documents: their ids and lengths, and the
compressed planes of their blocks.  The index tells where in the corpus each chunk begins.

Both are Parquet datasets, so Spark writes them to any file system, and a task that is repeated
leaves no half-written file behind.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .plain_words import LETTERS, REMEMBERED_PARTS, part_encoder

#: Words whose tokens a worker remembers before it starts anew.
REMEMBERED_WORDS = 1_500_000
_WORKER: dict = {}
#: How byte-level vocabularies write a blank.
_BLANK = "\u0120"
_BETWEEN_WHITE_SPACE = re.compile(r"\s (?:\s|\Z)")
#: Words for which the pattern of byte-level tokenizers can be written with plain ranges, and that pattern.
_PLAIN = re.compile(f"[\t-\r!-~{LETTERS}]*")
_PARTS = re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[0-9]+| ?[^\t-\r 0-9{LETTERS}]+"
                    "|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")


class ByteLevelTokenizer:
    """Token ids of texts as little-endian unsigned 32-bit bytes, remembering those of each word.

    For byte-level tokenizers, which begin a new token at a blank before a word.  So a text can be
    cut before single blanks without a change to its ids.  Where a blank stands between other white
    space or ends it, or where a special token is named, the whole text is encoded at once.  New words are
    encoded many at a time: the tokens that begin with a blank tell where each starts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content for t in added.values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[i for token, i in vocabulary.items() if token.startswith(_BLANK)]] = True
        self.part = part_encoder(self.tokenizer)
        self.known_part = lru_cache(REMEMBERED_PARTS)(self.part)
        self.words: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        found, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, dtype="<u4")

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.known_part, _PARTS.findall(text)))

    def _learn(self, words: list[str]) -> None:
        rest = []
        for word in words:
            if word.isascii() and word.isalpha():
                self.words[word] = self.part(" " + word)
            elif _PLAIN.fullmatch(word):
                self.words[word] = self._plain(" " + word)
            else:
                rest.append(word)
        words = rest
        # White space at the edge of a word could join that of its neighbours.
        plain = [w for w in words if w and not (w[0].isspace() or w[-1].isspace())]
        if len(plain) < len(words):
            self.words.update((w, self._encode(" " + w).tobytes()) for w in set(words).difference(plain))
        for k in range(0, len(plain), 4096):
            part = plain[k:k + 4096]
            ids = self._encode(" " + " ".join(part))
            starts, data = (4 * np.flatnonzero(self.begins[ids])).tolist(), ids.tobytes()
            self.words.update(zip(part, map(data.__getitem__, map(slice, starts, [*starts[1:], len(data)]))))

    def __call__(self, text: str) -> bytes:
        if _BETWEEN_WHITE_SPACE.search(text) or any(s in text for s in self.special):
            return self._encode(text).tobytes()
        first, *words = text.split(" ")
        found = list(map(self.words.get, words))
        if None in found:
            new = list({w for w, ids in zip(words, found) if ids is None})
            if len(self.words) + len(new) > REMEMBERED_WORDS:
                self.words = {}
                new = list(set(words))
            self._learn(new)
            found = map(self.words.__getitem__, words)
        # Words hold no blank, so a key with one can stand for a word at the start of a text.
        start = self.words.get(" " + first)
        if start is None:
            if len(self.words) >= REMEMBERED_WORDS:
                self.words = {}
            start = self._plain(first) if _PLAIN.fullmatch(first) else self._encode(first).tobytes()
            self.words[" " + first] = start
        return start + b"".join(found)


def _tokenizer(path: str) -> ByteLevelTokenizer:
    if path not in _WORKER:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _WORKER.clear()
        _WORKER[path] = ByteLevelTokenizer(path)
    return _WORKER[path]


def to_planes(ids: np.ndarray, bits: bool = False) -> np.ndarray:
    """The planes of unsigned 32-bit ``ids``, one in each row: 4 of bytes, or 32 of ``bits``."""
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if not bits:
        return np.ascontiguousarray(columns.T)
    return np.packbits(np.unpackbits(columns, axis=1, bitorder="little").T, axis=1)


def from_planes(planes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` ids that ``to_planes`` took apart."""
    if len(planes) == 32:
        planes = np.packbits(np.unpackbits(planes, axis=1, count=size).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, *, end_id: int = 2, bits: bool = False,
                 block_ids: int = 1 << 16, chunk_ids: int = 1 << 18, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Writes the token ids of whole texts, each followed by ``end_id``, to the new folder ``path``.

    Documents go by id, null ids first; rows with equal ids go by text and all stay.  Null and empty texts
    have the end id only.  Blocks of ``block_ids`` ids are split into planes of bytes, which pack
    faster, or of ``bits``.  A chunk ends with the document that brings it to ``chunk_ids`` ids.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _tokenizer(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        pack, part = zstandard.ZstdCompressor(), TaskContext.get().partitionId()
        keys, data, size, first, number, key_type = [], [], 0, 0, 0, None

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(data), "<u4")
            planes = [pack.compress(plane.tobytes()) for at in range(0, size, block_ids)
                      for plane in to_planes(ids[at:at + block_ids], bits)]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([first], pa.int64()),
                 pa.array([size], pa.int64()), pa.array([block_ids], pa.int32()), pa.array([keys], pa.list_(key_type)),
                 pa.array([[len(d) // 4 for d in data]], pa.list_(pa.int64())), pa.array([planes], pa.list_(pa.binary()))],
                names=["part", "chunk", "first", "n_ids", "block", "keys", "lengths", "planes"])

        for batch in batches:
            key_type = batch.schema.field("id").type
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                keys.append(key)
                data.append(encode(text.as_py() or "") + end)
                size += len(data[-1]) // 4
                if size >= chunk_ids:
                    yield chunk()
                    keys, data, size, first, number = [], [], 0, first + size, number + 1
        if keys:
            yield chunk()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(
        run, f"part int, chunk int, first long, n_ids long, block int, keys array<{kind}>, lengths array<long>, "
             "planes array<binary>").write.option("compression", "none").parquet(f"{path}/chunks")
    chunks = docs.sparkSession.read.parquet(f"{path}/chunks").select("part", "chunk", "first", "n_ids")
    # Where each part begins: a running sum over one row for each file.
    starts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.expr("sum(n) over (order by part) - n as before"))
    chunks.join(starts, "part").select("part", "chunk", F.expr("before + first as start"), "n_ids").write.parquet(
        f"{path}/index")


def read_tokens(spark: SparkSession, path: str, first: int | None = None, end: int | None = None) -> DataFrame:
    """The documents written to ``path``: ``(id, start, n_tokens, token_ids)``.

    ``start`` counts the ids of all documents before, and ``token_ids`` holds little-endian unsigned 32-bit
    integers.  With ``first`` and ``end``, only documents with an id at the places from ``first`` up to but
    not including ``end`` are returned; the index tells which chunks to read.
    """
    chunks, index = spark.read.parquet(f"{path}/chunks"), spark.read.parquet(f"{path}/index")
    kind = chunks.schema["keys"].dataType.elementType.simpleString()
    low, high = 0 if first is None else first, 2 ** 63 - 1 if end is None else end
    if first is not None or end is not None:
        parts = index.where((F.col("start") < high) & (F.col("start") + F.col("n_ids") > low)).agg(
            F.min("part"), F.max("part")).first()
        chunks = chunks.where(F.col("part").between(*parts) if parts[0] is not None else F.lit(False))
    # One row for each file that was written.
    starts = index.groupBy("part").agg(F.min("start").alias("before"))
    chunks = chunks.join(F.broadcast(starts), "part").withColumn("start", F.expr("before + first")).where(
        (F.col("start") < high) & (F.col("start") + F.col("n_ids") > low))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for k in range(batch.num_rows):
                start, size, block, keys, lengths = (batch.column(c)[k].as_py() for c in range(5))
                planes = [np.frombuffer(unpack.decompress(p.as_py()), np.uint8) for p in batch.column(5)[k].values]
                blocks = -(-size // block)
                each = len(planes) // blocks
                ids = np.concatenate([from_planes(np.stack(planes[b * each:(b + 1) * each]), min(block, size - b * block))
                                      for b in range(blocks)]).tobytes()
                ends = np.cumsum(lengths)
                starts = start + ends - lengths
                some = np.flatnonzero((starts < high) & (start + ends > low)).tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([keys[i] for i in some], batch.schema.field("keys").type.value_type),
                     pa.array(starts[some], pa.int64()), pa.array([lengths[i] for i in some], pa.int64()),
                     pa.array([ids[4 * (ends[i] - lengths[i]):4 * ends[i]] for i in some], pa.binary())],
                    names=["id", "start", "n_tokens", "token_ids"])

    return chunks.select("start", "n_ids", "block", "keys", "lengths", "planes").mapInArrow(
        run, f"id {kind}, start long, n_tokens long, token_ids binary")
