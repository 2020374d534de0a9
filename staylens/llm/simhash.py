"""SimHash near-duplicates: fingerprints whose bits differ in at most ``distance`` places.

Finding the pairs follows the pigeonring principle.  The 64 bits are a ring of
``distance + 1`` segments.  If two fingerprints differ in at most ``distance`` bits, some
segment starts a chain in which the first l segments together differ in at most
l * distance / segments bits, for every l.  For l = 1 that budget is below one, so the first
segment is equal: fingerprints meet on equal segments only.  Longer chains then prune the
candidates, and only those left get the full Hamming check.

A segment value shared by very many distinct fingerprints (a large group of near copies)
would still give all pairs among them.  Beyond ``CROWD`` of them, listing the strings that lie
within one bit of each is cheaper than pairing: two strings are within two bits exactly if
they have such a string in common.  That way is exact as well and linear in the members.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import free_names, staged

CROWD = 64
_STRIP = 1 << 15


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text, as a signed integer; zero if it has no word.

    Words are separated by ASCII white space, A-Z are lower-cased.  A bit is set if it is set
    in more than half of the XXH64 values (seed 42) of all shingles, repeats included.  A text
    with fewer words than a shingle has one shingle: all its words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return int(np.uint64(digest(joined, 42)).view(np.int64))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = list(zip(starts.tolist(), ends[shingle_words - 1:].tolist()))
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(spans), _STRIP):
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans[k:k + _STRIP]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, name: str, text_col: str = "text",
                     shingle_words: int = 3) -> DataFrame:
    """``docs`` with the fingerprint of each text in the new column ``name``."""
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return docs.withColumn(name, F.pandas_udf(compute, "long")(F.col(text_col).cast("string")))


def _segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, mask) of the ``distance + 1`` segments, as even as possible."""
    cuts = np.linspace(0, 64, distance + 2).astype(int).tolist()
    return [(a, (1 << (b - a)) - 1) for a, b in zip(cuts, cuts[1:])]


def _segment(fp: Column, at: int, mask: int) -> Column:
    return F.shiftrightunsigned(fp, at).bitwiseAND(F.lit(mask).cast("long"))


def _within_chain(start: int, distance: int) -> Column:
    """Whether the chain from segment ``start`` keeps its budget at each length, up to the ring."""
    segments = _segments(distance)
    differs, total, keeps = F.col("a").bitwiseXOR(F.col("b")), F.lit(0), F.lit(True)
    for length in range(1, len(segments) + 1):
        total = total + F.bit_count(_segment(differs, *segments[(start + length - 1) % len(segments)]))
        keeps = keeps & (total * len(segments) <= length * distance)
    return keeps


def linked_fingerprints(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints (column ``fp``, distinct) within ``distance``.

    ``distance`` is 1 or 2.  Every edge of an ordinary segment value is a pair within the
    distance; in crowded ones edges lead to the smallest fingerprint with a common neighbour.
    """
    if distance not in (1, 2):
        raise ValueError("distance must be 1 or 2")
    segments = _segments(distance)
    placed = fingerprints.select("fp", F.posexplode(F.array(*[
        _segment(F.col("fp"), *s) for s in segments])).alias("start", "value"))
    shared = staged(placed.groupBy("start", "value").agg(F.count("*").alias("n")).where("n > 1"),
                    "segment_values")
    sharing = placed.join(shared, ["start", "value"])

    few = sharing.where(f"n <= {CROWD}")
    chain = F.lit(False)
    for start in range(len(segments)):
        chain = chain | ((F.col("start") == start) & _within_chain(start, distance))
    pairs = (few.withColumnRenamed("fp", "a")
             .join(few.select("start", "value", F.col("fp").alias("b")), ["start", "value"])
             .where("a < b").where(chain)
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).select("a", "b"))

    # What two fingerprints have in common exactly if they are within the distance.
    common = {1: "transform(sequence(0, 63), k -> struct(k, fp & ~shiftleft(1L, k)))",
              2: "transform(sequence(0, 64), k -> struct(0, fp ^ if(k = 64, 0L, shiftleft(1L, k))))"}
    around = (sharing.where(f"n > {CROWD}").select("fp").distinct()
              .select("fp", F.explode(F.expr(common[distance])).alias("near"))
              .groupBy("near").agg(F.min("fp").alias("a"), F.collect_set("fp").alias("members")))
    return pairs.unionByName(around.where("size(members) > 1")
                             .select("a", F.explode("members").alias("b")).where("a <> b"))


def simhash_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = 3, distance: int = 2,
                            columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``docs`` (its ``columns``, all by default) with their near-duplicate component.

    Adds ``fingerprint`` (16 hex digits), ``component_id`` (the smallest id reachable over links
    between fingerprints) and ``kept``, true for one row per component: one that has that id.

    Defined cases: null, empty and white-space texts have fingerprint zero, which links like
    any other.  Repeated rows are copies of each other.  Rows with a null id take part; a
    component of such rows alone has a null ``component_id`` and keeps one of them.  Columns of
    ``docs`` that have the name of an added one are replaced.
    """
    own = [c for c in (columns or docs.columns) if c not in ("fingerprint", "component_id", "kept")]
    fp, row, head, first = free_names(docs.columns, "fp", "row", "head", "first")
    marked = staged(with_fingerprint(docs, fp, text_col, shingle_words).select(*own, fp)
                    .withColumn(row, F.monotonically_increasing_id()), "fingerprints")
    order = F.struct(F.col("id").isNull(), "id", "row")
    nodes = marked.select(F.col(fp).alias("fp"), F.col(id_col).alias("id"), F.col(row).alias("row")) \
        .groupBy("fp").agg(F.min(order).alias("first"))
    components = connected_components(linked_fingerprints(nodes.select("fp"), distance))
    member = (nodes.join(components.withColumnRenamed("node", "fp"), "fp", "left")
              .withColumn("component", F.coalesce("component", "fp")))
    heads = member.groupBy("component").agg(F.min("first").alias("first"))
    lookup = member.select("fp", "component").join(heads, "component").select(
        F.col("fp").alias(fp), F.col("first.id").alias(head), F.col("first.row").alias(first))
    return marked.join(lookup, fp).select(
        *own, F.lower(F.lpad(F.hex(fp), 16, "0")).alias("fingerprint"),
        F.col(head).alias("component_id"), (F.col(row) == F.col(first)).alias("kept"))
