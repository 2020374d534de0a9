"""Toxicity by a linear-chain conditional random field.

Document labels give labelled tokens: words, or beginnings of words, that occur in toxic
documents far more often than in others mark their tokens there.  The field learns from those
sequences which words are toxic and how toxic spans run on.  Forward-backward marginals give each
token of a document its probability; together they give the document's score, and runs of likely
tokens the offending offsets.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import free_names

_TOKEN = re.compile(r"\w+")
_BUCKETS = 1 << 18
_PREFIXES = (3, 4, 5, 6)
_REMEMBERED = 300_000


def _features(word: str) -> list[int]:
    """Hash buckets of the word itself and of its beginnings."""
    word = word.lower()
    data = word.encode("utf-8", "surrogatepass")
    return [zlib.crc32(data, 9) % _BUCKETS] + [
        zlib.crc32(word[:n].encode("utf-8", "surrogatepass"), n) % _BUCKETS if len(word) >= n else _BUCKETS
        for n in _PREFIXES]


def marginals(emissions: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of tag 1 at each place of each row, and expected tag pairs over all rows.

    ``emissions`` (rows, places) holds the log weight of tag 1 against tag 0; ``moves`` the log
    weights of tag pairs.
    """
    rows, places = emissions.shape
    step, odds = np.exp(moves), np.exp(np.clip(emissions, -30, 30)).T
    ahead, behind = np.ones((places, 2, rows)), np.ones((places, 2, rows))
    for t in range(places):
        clean, toxic = (1.0, 1.0) if t == 0 else (
            ahead[t - 1, 0] * step[0, 0] + ahead[t - 1, 1] * step[1, 0],
            ahead[t - 1, 0] * step[0, 1] + ahead[t - 1, 1] * step[1, 1])
        toxic = toxic * odds[t]
        total = clean + toxic
        ahead[t, 0], ahead[t, 1] = clean / total, toxic / total
    for t in range(places - 2, -1, -1):
        clean, toxic = behind[t + 1, 0], behind[t + 1, 1] * odds[t + 1]
        a, b = step[0, 0] * clean + step[0, 1] * toxic, step[1, 0] * clean + step[1, 1] * toxic
        behind[t, 0], behind[t, 1] = a / (a + b), b / (a + b)
    both = ahead * behind
    pairs = np.zeros((2, 2))
    if places > 1:
        part = [[ahead[:-1, i] * step[i, j] * behind[1:, j] * (odds[1:] if j else 1.0) for j in (0, 1)]
                for i in (0, 1)]
        total = part[0][0] + part[0][1] + part[1][0] + part[1][1]
        pairs = np.array([[(part[i][j] / total).sum() for j in (0, 1)] for i in (0, 1)])
    return (both[:, 1] / both.sum(axis=1)).T, pairs


class ToxicTagger:
    """The fitted field: a weight per feature, weights of tag pairs, and the score's calibration."""

    def __init__(self) -> None:
        self.weights = np.zeros(_BUCKETS + 1, dtype=np.float64)
        self.bias, self.moves, self.scale = -6.0, np.zeros((2, 2)), (-2.0, 1.0)
        self.words: dict[str, float] = {}

    def __getstate__(self):
        return self.__dict__ | {"words": {}, "weights": self.weights.astype(np.float32)}

    def emissions(self, words: list[str]) -> list[float]:
        known = self.words
        new = set(words).difference(known)
        if new:
            if len(known) > _REMEMBERED:
                known.clear()
                new = set(words)
            ordered = list(new)
            values = self.weights[np.array([_features(w) for w in ordered])].sum(axis=1) + self.bias
            known.update(zip(ordered, values.tolist()))
        return [known[w] for w in words]

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """The probability of each token (``\\\\w+``) of each text to be toxic."""
        scores = [np.array(self.emissions(_TOKEN.findall(t))) for t in texts]
        out = list(scores)
        order = sorted((i for i, s in enumerate(scores) if len(s)), key=lambda i: len(scores[i]))
        while order:  # texts of similar length run side by side
            longest = len(scores[order[-1]])
            group = [i for i in order if 2 * len(scores[i]) > longest][-max(1, 2_000_000 // longest):]
            order = order[:len(order) - len(group)]
            grid = np.full((len(group), longest), -30.0)
            for row, i in enumerate(group):
                grid[row, :len(scores[i])] = scores[i]
            found, _ = marginals(grid, self.moves)
            for row, i in enumerate(group):
                out[i] = found[row, :len(scores[i])]
        return out

    @staticmethod
    def evidence(tokens: np.ndarray) -> float:
        """Log odds of the likeliest toxic token; unlike a sum it does not grow with the length."""
        top = min(max(float(tokens.max(initial=0.0)), 1e-6), 1 - 1e-6)
        return float(np.log(top / (1 - top)))

    def score(self, tokens: np.ndarray) -> float:
        a, b = self.scale
        return float(1 / (1 + np.exp(-np.clip(a + b * self.evidence(tokens), -30, 30))))


def token_labels(documents: list[np.ndarray], toxic: np.ndarray, features: np.ndarray,
                 ratio: float = 15.0, evidence: float = 45.0) -> np.ndarray:
    """Which words (rows of ``features``) mark toxic spans, by how many documents use them.

    A feature marks its words if toxic documents use it ``ratio`` times as often as others, and if
    the likelihood ratio is too high for chance among so many features.  Of equal word pairs only the
    first counts, so that copies of one toxic text do not make all its words suspicious.
    """
    used = np.zeros((2, _BUCKETS + 1))
    words = np.concatenate(documents)
    pairs = words.copy()
    pairs[1:] += words[:-1] * len(features)
    fresh = np.zeros(len(words), dtype=bool)
    fresh[np.unique(pairs, return_index=True)[1]] = True
    ends = np.cumsum([len(d) for d in documents])
    for one, new, label in zip(documents, np.split(fresh, ends[:-1]), toxic):
        used[int(label), np.unique(features[one[new]])] += 1
    size = np.array([[(toxic == 0).sum()], [(toxic == 1).sum()]])
    share, overall = used / size, used.sum(axis=0) / size.sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = 2 * (np.nansum(used * np.log(share / overall), axis=0)
                        + np.nansum((size - used) * np.log((1 - share) / (1 - overall)), axis=0))
    marks = (share[1] > ratio * share[0]) & (surprise > evidence)
    marks[_BUCKETS] = False
    return marks[features].any(axis=1)


def fit(sample: pd.DataFrame, *, rounds: int = 60, lane: int = 32, max_lanes: int = 20_000) -> ToxicTagger:
    """Fits the field to texts with a document ``label`` (1 toxic), in lanes of ``lane`` tokens.

    Lanes with a marked token come first, then others, up to ``max_lanes`` in all.  Without both
    labels in the sample every score stays low.
    """
    model = ToxicTagger()
    toxic = sample["label"].to_numpy().astype(int)
    if len(set(toxic)) < 2:
        return model
    codes: dict[str, int] = {}
    documents = [np.array([codes.setdefault(w, len(codes)) for w in _TOKEN.findall(t)], dtype=np.int64)
                 for t in sample["text"]]
    features = np.array([_features(w) for w in codes])
    marked = np.append(token_labels(documents, toxic, features), False)
    lanes, tags = [], []
    for words, label in zip(documents, toxic):
        # The last lane is filled up with a word of its own, which is never toxic and teaches nothing.
        lanes.append(np.pad(words, (0, -len(words) % lane), constant_values=len(codes)).reshape(-1, lane))
        tags.append(marked[lanes[-1]] & bool(label))
    lanes, tags = np.concatenate(lanes), np.concatenate(tags)
    keep = np.random.default_rng(5).permutation(len(lanes))
    keep = keep[np.argsort(~tags[keep].any(axis=1), kind="stable")][:max_lanes]
    lanes, tags = lanes[keep], tags[keep].astype(np.float64)
    seen = np.array([[((1 - tags[:, :-1]) * (1 - tags[:, 1:])).sum(), ((1 - tags[:, :-1]) * tags[:, 1:]).sum()],
                     [(tags[:, :-1] * (1 - tags[:, 1:])).sum(), (tags[:, :-1] * tags[:, 1:]).sum()]])
    speed, pace = np.full(_BUCKETS + 1, 1e-3), np.full((2, 2), 1.0)
    for _ in range(rounds):
        values = np.append(model.weights[features].sum(axis=1) + model.bias, -30.0)
        found, pairs = marginals(values[lanes], model.moves)
        error = np.bincount(lanes.ravel(), (tags - found).ravel(), len(features) + 1)[:-1]
        slope = np.bincount(features.ravel(), np.repeat(error, features.shape[1]), _BUCKETS + 1)
        slope -= 0.01 * model.weights
        slope[_BUCKETS] = 0
        speed += slope ** 2
        model.weights += 0.6 * slope / np.sqrt(speed)
        slope = seen - pairs
        pace += slope ** 2
        model.moves += 0.2 * slope / np.sqrt(pace)
    x = np.array([model.evidence(p) for p in model.tag(sample["text"].tolist())])
    a, b = -2.0, 1.0
    for _ in range(500):  # the score's calibration: logistic regression on one number
        error = toxic - 1 / (1 + np.exp(-np.clip(a + b * x, -30, 30)))
        a, b = a + 0.5 * error.mean(), b + 0.05 * ((error * x).mean() - 0.001 * b)
    model.scale = (float(a), float(max(b, 0.05)))
    return model


def tag_documents(docs: DataFrame, model: ToxicTagger, *, text_col: str = "text",
                  likely: float = 0.5) -> DataFrame:
    """Adds ``toxicity`` (0 to 1) and ``toxic_spans`` to each row of ``docs``.

    Spans are ``(start, end)`` in code points, end exclusive, over neighbouring tokens with a
    probability of ``likely`` or more.  Null texts and texts without a token score as texts with
    no toxic token.  Columns of ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def spans(text: str, tokens: np.ndarray) -> list[dict]:
        found: list[dict] = []
        hot = tokens >= likely
        if not hot.any():
            return found
        for k, match in enumerate(_TOKEN.finditer(text)):
            if k < len(hot) and hot[k]:
                if k and hot[k - 1] and found:
                    found[-1]["end"] = match.end()
                else:
                    found.append({"start": match.start(), "end": match.end()})
        return found

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        field = shared.value
        for batch in batches:
            texts = batch.fillna("").tolist()
            tokens = field.tag(texts)
            yield pd.DataFrame({"score": [field.score(p) for p in tokens],
                                "spans": [spans(t, p) for t, p in zip(texts, tokens)]})

    own = [c for c in docs.columns if c not in ("toxicity", "toxic_spans")]
    found, = free_names(own, "found")
    udf = F.pandas_udf(predict, "score double, spans array<struct<start:int,end:int>>")
    return docs.withColumn(found, udf(F.col(text_col).cast("string"))).select(
        *own, F.col(f"{found}.score").alias("toxicity"), F.col(f"{found}.spans").alias("toxic_spans"))
