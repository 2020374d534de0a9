"""Personal data: fixed formats, and identifiers found by their context.

Addresses, IPs, cards and phone numbers in a standard format are found by pattern.  They are the
seeds of a bootstrap: the words around them form lexical patterns ("call me at _"), and Spark
scores the graph of patterns and what stands in their gap.  A pattern whose known identifiers are
nearly all of one kind passes that kind on to the unknown ones in its gap that can be of it, which
then vouch for further patterns.  All counts are over distinct identifiers, so copies of a text
add nothing.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import free_names, staged

KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<start:int,end:int,kind:int>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What may be an identifier in an unknown format: a run with a digit or an at sign.
#: The second form is only tried where a run begins, so that long runs without either take linear time.
_UNKNOWN = re.compile(r"\(?[0-9][0-9() .-]{5,}[0-9]|(?<![^\s\"'=:,;|])[^\s\"'=:,;|]*[0-9@][^\s\"'=:,;|]*")
#: What data of each kind looks like in any format, lower case; dates are no phone numbers.
_LIKELY = [
    r"^[^@]+@[^@]+$",
    r"^[0-9a-f]+([.-][0-9a-f]+){3,7}(/[0-9]+)?$",
    r"^([0-9][ .-]*){12,19}$",
    r"^(?!(19|20)[0-9]{2}([-./])[0-9]{1,2}\2[0-9]{1,2}$|[0-9]{1,2}([-./])[0-9]{1,2}\3(19|20)[0-9]{2}$)"
    r"[+(]*([0-9][ ()./-]*){6,15}$",
]


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each local part reaches back to the previous match at most."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        done = match.end() if match else at + 1
        if match:
            yield start, done
        at = text.find("@", done)


def standard_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of data in standard formats, by start and kind; linear in the text."""
    found = [(a, b, 0) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:] if len(p) > 3 else p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), m.end(), 1))
    for m in _CARD.finditer(text):
        if 14 <= m.end() - m.start() <= 37:
            digits = re.sub(r"[ -]", "", m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), m.end(), 2))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), m.end(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _around(text: str, start: int, end: int) -> tuple[str, str]:
    """The two words before a gap and the one after it, lower case."""
    size = 60
    while len(before := text[max(0, start - size):start].split()) < 3 and size < start:
        size *= 4
    size = 40
    while len(after := (text[end:end + size] + "_").split()) < 2 and end + size < len(text):
        size *= 4
    after = after if end + size < len(text) else text[end:].split()
    return _short(" ".join(before[-2:]).lower()), _short(" ".join(after[:1]).lower())


def _short(text: str) -> str:
    """``text``, or for a long one its beginning and a checksum, which tells it from others."""
    return text if len(text) <= 200 else text[:160] + hashlib.sha1(text.encode("utf-8", "replace")).hexdigest()


def mentions(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every standard span and possible identifier: text_key, start, end, kind (-1 unknown), form,
    before, after.  Equal texts share a key."""
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for key, text in zip(frame["key"], frame["text"]):
                known = standard_spans(text)
                taken = iter([*known, (len(text) + 1, len(text) + 1, -1)])
                a, b, _ = next(taken)
                rows = list(known)
                for m in _UNKNOWN.finditer(text):
                    while b <= m.start():
                        a, b, _ = next(taken)
                    form = m[0].strip(".()")
                    if m.end() <= a and sum(c.isdigit() for c in form) >= 6 or "@" in form[1:-1] and m.end() <= a:
                        start = m.start() + m[0].index(form)
                        rows.append((start, start + len(form), -1))
                for start, end, kind in rows:
                    out.append((key, start, end, kind, _short(text[start:end].lower()), *_around(text, start, end)))
            yield pd.DataFrame(out, columns=["text_key", "start", "end", "kind", "form", "before", "after"])

    text = F.col(text_col).cast("string")
    return docs.where(text.rlike("[0-9@]")).select(F.xxhash64(text).alias("key"), text.alias("text")).mapInPandas(
        scan, "text_key long, start int, end int, kind int, form string, before string, after string")


def discover(found: DataFrame, *, min_seeds: int = 5, confidence: float = 0.9) -> DataFrame:
    """Unknown mentions that patterns identify: ``(text_key, start, end, kind)``, distinct.

    A pattern (the words before, or the word on either side) counts for a kind if at least
    ``min_seeds`` distinct identifiers of that kind stand in it and they are ``confidence`` of those
    of any known kind.  However many unknown ones stand there too, each is taken if it looks like
    that kind, if two or more lead-ins say the same, or if the pattern holds hardly anything else.
    Each round passes kinds on along such patterns, until one finds nothing new.
    """
    pattern = F.explode(F.array(F.concat(F.lit("b "), "before"), F.concat_ws(" _ ", F.lit("a"), F.element_at(
        F.split("before", " "), -1), "after"))).alias("pattern")
    graph = staged(found.where("before <> ''").select("form", "kind", pattern).distinct(), "pii_graph")
    likely = F.lit(False)
    for kind, looks in enumerate(_LIKELY):
        likely = likely | ((F.col("new") == kind) & F.col("form").rlike(looks))
    learned, n_learned = None, 0
    while True:
        kinds = graph if learned is None else graph.join(learned, "form", "left").withColumn(
            "kind", F.when(F.col("kind") < 0, F.coalesce("new", "kind")).otherwise(F.col("kind"))).drop("new")
        counts = kinds.groupBy("pattern", "kind").agg(F.count("*").alias("n"))
        known = F.col("kind") >= 0
        strong = (counts.groupBy("pattern").agg(F.sum("n").alias("all"), F.sum(F.when(known, F.col("n"))).alias("known"),
                                                F.max(F.when(known, F.struct("n", "kind"))).alias("top"))
            .where((F.col("top.n") >= min_seeds) & (F.col("top.n") >= confidence * F.col("known")))
            .select("pattern", F.col("top.kind").alias("new"), (F.col("top.n") / F.col("known")).alias("sure"),
                    (F.col("top.n") >= confidence * F.col("all")).alias("pure")))
        fresh = (kinds.where("kind < 0").join(strong, "pattern").groupBy("form", "new").agg(
                    F.sum("sure").alias("sure"), F.max("pure").alias("pure"),
                    F.count(F.when(F.col("pattern").startswith("b "), 1)).alias("lead_ins"))
                 .where(likely | F.col("pure") | (F.col("lead_ins") >= 2))
                 .groupBy("form").agg(F.max(F.struct("sure", "new")).alias("best")).select("form", "best.new"))
        fresh = staged(fresh if learned is None else fresh.unionByName(learned), "pii_learned")
        before, learned, n_learned = n_learned, fresh, fresh.count()
        if n_learned == before:
            break
    return found.where("kind < 0").join(learned, "form").select(
        "text_key", "start", "end", F.col("new").alias("kind")).distinct()


def find_personal_data(docs: DataFrame, *, text_col: str = "text", bootstrap: bool = True) -> DataFrame:
    """Adds ``base_spans`` and ``spans`` to each row of ``docs``: lists of (start, end, kind).

    ``kind`` indexes ``KINDS``; offsets count code points, end exclusive.  ``base_spans`` has the
    standard formats, each kind searched from left to right on its own; ``spans`` adds what the
    bootstrap discovers.  Both are ordered by start and kind.

    Defined cases: null and empty texts have no spans; equal texts have equal spans.  Columns of
    ``docs`` with these names are replaced.
    """
    own = [c for c in docs.columns if c not in ("base_spans", "spans")]
    key, more = free_names(own, "text_key", "more")

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in standard_spans(t or "")]
                             for t in texts])

    text = F.col(text_col).cast("string")
    rows = docs.select(*own, F.pandas_udf(scan, SPANS)(text).alias("base_spans"))
    if not bootstrap:
        return rows.withColumn("spans", F.col("base_spans"))
    new = discover(staged(mentions(docs, text_col), "pii_mentions"))
    new = staged(new.groupBy(F.col("text_key").alias(key)).agg(
        F.collect_list(F.struct("start", "end", "kind")).alias(more)), "pii_discovered")
    joined = rows.withColumn(key, F.xxhash64(text)).join(new, key, "left")
    ordered = F.array_sort(F.transform(
        F.concat("base_spans", F.coalesce(more, F.array().cast(SPANS))),
        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return joined.select(*own, "base_spans", F.transform(ordered, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))).alias("spans"))


def redact(docs: DataFrame, *, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``docs`` with each span of the text replaced by its kind in angle brackets: ``<email>``.

    Overlapping spans are replaced together, under the kind that starts first.
    """
    def replace(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, lists in batches:
            out = []
            for text, spans in zip(texts, lists):
                if text is None or not len(spans):
                    out.append(text)
                    continue
                parts, done = [], 0
                for s in spans:
                    if s["start"] >= done:
                        parts += [text[done:s["start"]], f"<{KINDS[s['kind']]}>"]
                    done = max(done, s["end"])
                out.append("".join(parts) + text[done:])
            yield pd.Series(out, dtype=object)
    return docs.withColumn(text_col, F.pandas_udf(replace, "string")(F.col(text_col), F.col(spans_col)))
