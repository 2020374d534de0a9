"""Near-duplicate vectors: random-hyperplane hashing, exact cosine, connected components.

1. Equal vectors of one label collapse into one class with a count, so a group of
   copies, however large, is a single row from here on.
2. Each class gets one sign code per hash table: which side of each of ``bits`` random
   hyperplanes it lies on.  Two vectors at the wanted cosine share a table's code with a
   known probability, from which the number of tables follows (``recall``).
3. Classes of one label that share a code are compared exactly, in double precision, as
   blocks of at most ``BLOCK`` by ``BLOCK`` vectors.  A crowded code is dealt over several
   tasks, one for each pair of its blocks; nothing is capped or dropped.
4. A block returns link counts per class and edges from each class to the smallest class
   it is connected with, never the pairs themselves.  Components join up these edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import free_names, staged

BLOCK = 2048
_SEED = 20240229


def _plan(largest_label: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits per code (a few hundred vectors share one) and tables needed for ``recall``."""
    bits = min(40, max(4, math.ceil(math.log2(max(1, largest_label) / 512))))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(4, math.ceil(math.log(1 - recall) / math.log(1 - same)))


def _unit(vectors: pd.Series) -> np.ndarray:
    """Rows scaled to length one in double precision, also where a square would overflow."""
    x = np.vstack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _coder(bits: int, tables: int):
    weights = 1 << np.arange(bits, dtype=np.int64)

    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby(frame["v"].map(len)):
                planes = np.random.default_rng([_SEED, size]).standard_normal((size, bits * tables))
                signs = (_unit(part["v"]) @ planes > 0).reshape(len(part), tables, bits)
                yield part[["id", "label", "copies", "v"]].assign(codes=list(signs @ weights))
    return code


def _local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` points the smallest point linked with it through links ``a``-``b``."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(cosine: float):
    """Links inside one pair of blocks that share the code of table ``t``."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        t, i, j = (int(rows[c].iat[0]) for c in ("t", "i", "j"))
        x, codes = _unit(rows["v"]), np.vstack(rows["codes"].to_numpy())
        ids, copies, part = (rows[c].to_numpy() for c in ("id", "copies", "part"))
        left, right = np.flatnonzero(part == i), np.flatnonzero(part == j)
        links, found = np.zeros(len(rows), dtype=np.int64), []
        for k in range(0, len(left), 256):
            a, b = np.nonzero(x[left[k:k + 256]] @ x[right].T >= cosine)
            a, b = left[k:k + 256][a], right[b]
            if i == j:
                a, b = a[a < b], b[a < b]
            found.append((a, b))
            first = np.ones(len(a), dtype=bool)  # counted in the first table that brings them together
            for earlier in range(t):
                first &= codes[a, earlier] != codes[b, earlier]
            np.add.at(links, a[first], copies[b[first]])
            np.add.at(links, b[first], copies[a[first]])
        a, b = (np.concatenate(x) for x in zip(*found)) if found else (links[:0], links[:0])
        root = _local_roots(len(rows), a, b)
        keep = (links > 0) | (root != np.arange(len(rows)))
        return pd.DataFrame({"id": ids[keep], "root": ids[root][keep], "links": links[keep]})
    return compare


def near_duplicate_vectors(rows: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", cosine: float = 0.93,
                           recall: float = 0.999) -> DataFrame:
    """Adds ``n_links``, ``component_id`` and ``kept`` to each row of ``rows``.

    Two rows link when their labels are equal and their vectors have a cosine of at least
    ``cosine``; every reported link is exact, and a pair right at the threshold is found with
    probability ``recall`` (closer pairs with a higher one).  ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest id reachable by links, the row's own
    included, and ``kept`` marks the row that stays.

    Defined cases: rows whose label or vector is null, and vectors that are empty, zero or hold
    null or non-finite components, link with nothing.  Vectors of different lengths never link.
    Rows that share an id stay separate rows.  A null id gives a null ``kept`` if it stands alone.
    Columns of ``rows`` that have the name of an added one are replaced.
    """
    added = ["n_links", "component_id", "kept"]
    own = [c for c in rows.columns if c not in added]
    k1, k2 = free_names(own, "key_1", "key_2")
    vector, label = F.col(vector_col).cast("array<double>"), F.col(label_col).cast("string")
    usable = (label.isNotNull() & (F.size(vector) > 0)
              & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0))
    # Two differently ordered hashes name a class; other rows get no key and so join with nothing.
    keyed = rows.select(*own, F.when(usable, F.xxhash64(label, vector)).alias(k1),
                        F.when(usable, F.xxhash64(vector, label)).alias(k2))
    classes = staged(
        keyed.where(F.col(k1).isNotNull()).groupBy(F.col(k1).alias("k1"), F.col(k2).alias("k2"))
        .agg(F.count("*").alias("copies"), F.min(id_col).alias("first_id"),
             F.any_value(label).alias("label"), F.any_value(vector).alias("v"))
        .withColumn("id", F.monotonically_increasing_id()), "vector_classes")

    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = _plan(largest, cosine, recall)
    coded = staged(classes.select("id", "label", "copies", "v").mapInPandas(
        _coder(bits, tables), "id long, label string, copies long, v array<double>, codes array<long>"),
        "vector_codes")

    key = ["label", "t", "code"]
    spots = coded.select("id", "label", "copies", "v", "codes",
                         F.posexplode("codes").alias("t", "code"))
    parts = (coded.select("label", F.posexplode("codes").alias("t", "code")).groupBy(*key).count()
             .where("count > 1").select(*key, F.ceil(F.col("count") / BLOCK).cast("int").alias("parts")))
    # Block p of a code meets every block, itself included: one task for each pair of blocks.
    tasks = (spots.join(parts, key)
             .withColumn("part", F.expr("cast(pmod(xxhash64(id), parts) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
             .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other")))
    found = staged(tasks.groupBy(*key, "i", "j").applyInPandas(
        _compare(cosine), "id long, root long, links long"), "vector_links")

    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    member = (classes.select("id", "k1", "k2", "copies", "first_id").join(links, "id", "left")
              .join(components.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    least = member.groupBy("component").agg(F.min("first_id").alias("least_id"))
    member = member.join(least, "component").select(
        F.col("k1").alias(k1), F.col("k2").alias(k2), "least_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("total"))
    least_id, total = free_names([*own, k1, k2], "least_id", "total")
    member = member.toDF(k1, k2, least_id, total)
    component = F.coalesce(F.col(least_id), F.col(id_col))
    return keyed.join(member, [k1, k2], "left").select(
        *own, F.coalesce(total, F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col(id_col) == component).alias("kept"))
