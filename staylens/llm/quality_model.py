"""Quality classifier: a small convolutional network over a text's bytes, in numpy.

Each byte becomes one of about a hundred symbols: its class (letters by case, digits, each
punctuation mark, ...) and whether the bytes from here on repeat what stood shortly before.
Filters as wide as a short word slide over the symbols; the strongest response of each filter
anywhere in the text goes into one logistic unit.  Long texts pass in overlapping chunks, so
every window of the whole text counts and memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import free_names

WIDTH, FILTERS, CHUNK = 8, 16, 1 << 16
_REPEAT, _NEAR = 6, 96


def _byte_classes() -> np.ndarray:
    """Class of each byte: other, lower, upper, digit, later byte of a character, then marks."""
    classes = np.zeros(256, dtype=np.uint8)
    classes[ord("a"):ord("z") + 1] = classes[0xC2:0xF5] = 1
    classes[ord("A"):ord("Z") + 1] = 2
    classes[ord("0"):ord("9") + 1] = 3
    classes[0x80:0xC0] = 4
    for k, mark in enumerate(b"\n\t !\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"):
        classes[mark] = 5 + k
    return classes


_CLASSES = _byte_classes()
SYMBOLS = 2 * (int(_CLASSES.max()) + 1)


def symbols(data: bytes) -> np.ndarray:
    """Symbols of a chunk, at least ``WIDTH`` of them."""
    x = np.frombuffer(data.ljust(WIDTH, b"\0"), dtype=np.uint8)
    repeats = np.zeros(len(x), dtype=np.uint8)
    if len(x) > _REPEAT:
        grams = np.zeros(len(x) - _REPEAT + 1, dtype=np.uint64)
        for k in range(_REPEAT):
            grams |= x[k:len(grams) + k].astype(np.uint64) << np.uint64(8 * k)
        buckets = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.uint16)
        order = np.argsort(buckets, kind="stable")
        same = (grams[order[1:]] == grams[order[:-1]]) & (order[1:] - order[:-1] <= _NEAR)
        repeats[order[1:][same]] = 1
    return _CLASSES[x] * 2 + repeats


class QualityNet:
    """Filters as one table per place in the window: symbol -> response of each filter."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.tables = draw.normal(0, 0.3, (WIDTH, SYMBOLS, FILTERS)).astype(np.float32)
        self.out, self.bias = draw.normal(0, 0.3, FILTERS).astype(np.float32), np.float32(0)

    def responses(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter and where its window starts."""
        n = len(x) - WIDTH + 1
        total = self.tables[0][x[:n]]
        for k in range(1, WIDTH):
            total += self.tables[k][x[k:k + n]]
        at = total.argmax(axis=0)
        return total[at, np.arange(FILTERS)], at

    def score(self, text: str) -> float:
        data = text.encode("utf-8", "surrogatepass")
        best = np.full(FILTERS, -np.inf, dtype=np.float32)
        for k in range(0, max(1, len(data) - WIDTH + 1), CHUNK):
            best = np.maximum(best, self.responses(symbols(data[k:k + CHUNK + WIDTH - 1]))[0])
        value = float(np.tanh(best / 4) @ self.out + self.bias)
        return 1 / (1 + np.exp(-min(30.0, max(-30.0, value))))


def fit(sample: pd.DataFrame, *, epochs: int = 12, max_bytes: int = 8_000, batch: int = 32,
        seed: int = 3) -> QualityNet:
    """Trains the network on texts with a ``label`` (1 good), both labels weighing the same.

    Texts over ``max_bytes`` are left out of the training.  With one label only, or none, the
    network stays as it is drawn and scores say nothing.
    """
    net, draw = QualityNet(seed), np.random.default_rng(seed)
    texts = [(symbols(t.encode("utf-8", "surrogatepass")), int(y)) for t, y in zip(sample["text"], sample["label"])
             if len(t.encode("utf-8", "surrogatepass")) <= max_bytes]
    labels = np.array([y for _, y in texts])
    if len(set(labels.tolist())) < 2:
        return net
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    pace = [np.full(p.shape, 1e-4, dtype=np.float32) for p in (net.tables, net.out)]
    for epoch in range(epochs):
        order = draw.permutation(len(texts))
        for k in range(0, len(order), batch):
            slopes, out, bias = np.zeros_like(net.tables), np.zeros_like(net.out), 0.0
            part = order[k:k + batch]
            for i in part:
                x, y = texts[i]
                best, at = net.responses(x)
                hidden = np.tanh(best / 4)
                error = weight[i] * (y - 1 / (1 + np.exp(-np.clip(hidden @ net.out + net.bias, -30, 30))))
                out += error * hidden
                bias += error
                back = error * net.out * (1 - hidden ** 2) / 4
                for w in range(WIDTH):
                    slopes[w, x[at + w], np.arange(FILTERS)] += back
            for p, slope, seen in zip((net.tables, net.out), (slopes, out), pace):
                slope = slope / len(part) - 1e-5 * p
                seen += slope ** 2
                p += 0.1 * slope / np.sqrt(seen)
            net.bias = np.float32(net.bias + 0.1 * bias / len(part))
    return net


def score_quality(docs: DataFrame, net: QualityNet, *, text_col: str = "text") -> DataFrame:
    """Adds ``quality`` (0 to 1, higher is better) to each row of ``docs``.

    Null texts score like empty ones.  A column of ``docs`` with that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        for texts in batches:
            yield pd.Series([model.score(t or "") for t in texts], dtype="float64")

    own = [c for c in docs.columns if c != "quality"]
    return docs.select(*own, F.pandas_udf(predict, "double")(F.col(text_col).cast("string")).alias("quality"))
