"""Divergence audit: how far the word use of a language's sources lies apart, and where.

A CountVectorizer selects each language's vocabulary, the terms in enough of its documents however
many these are, and turns the term counts of each source into exact sparse vectors over it.  Tasks
first merge the documents they read, so that the model sees a term once for many documents that
use it.  From the summed vectors come smoothed term shares, and pairs of sources are compared over
the terms they share; what the other terms add follows from each source alone, by how many of its
terms have each count.  All arithmetic is in whole numbers.

The fitted vocabulary passes through Spark's driver, so a large one is fitted in parts of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import staged

#: Every ASCII byte that is no letter becomes a blank, and A-Z become a-z.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def _lists(keys: np.ndarray, longest: int = 1_000) -> np.ndarray:
    """Where lists start that hold equal neighbours of ``keys`` and at most ``longest`` of them."""
    at = np.arange(len(keys))
    first = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
    return np.flatnonzero((at - np.maximum.accumulate(np.where(first, at, 0))) % longest == 0)


def _merged(docs: DataFrame, min_documents: int) -> DataFrame:
    """``(lang, source, n, terms)``: the documents of each batch, merged in two ways.

    With ``n`` above 0, these are terms that the source uses ``n`` times.  With ``n`` 0, they stand for
    documents of any source: a term is in as many such rows as it has documents, but in no more than
    ``min_documents``, which is enough to tell over all batches whether it has that many.  Each term
    begins with its language, so vocabularies stay apart.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, frame in batch.to_pandas().groupby("lang", sort=False):
                texts = [t.translate(_PLAIN).decode("utf-8", "replace") for t in frame["text"]]
                words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
                found = words.flatten().dictionary_encode()
                codes, names = found.indices.to_numpy().astype(np.int64), found.dictionary
                sources, source_names = pd.factorize(frame["source"])
                doc = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
                used = pc.not_equal(names, "").to_numpy(zero_copy_only=False)[codes]
                codes, doc, size = codes[used], doc[used], len(names)
                names = pc.binary_join_element_wise(lang, names.cast(pa.string()), "\n")

                # Sorting, which the counts ask for, is many times faster here than hashing.
                once, _ = np.unique(doc * size + codes, return_counts=True)
                documents = np.bincount(once % max(size, 1), minlength=size)
                layers = [np.flatnonzero(documents > k) for k in range(min(min_documents, documents.max(initial=1)))]
                yield table(lang, names, np.concatenate(layers), np.repeat(np.arange(len(layers)), list(map(len, layers))))

                pairs, n = np.unique(sources[doc] * size + codes, return_counts=True)
                source, term = np.divmod(pairs, max(size, 1))
                order = np.lexsort((n, source))
                yield table(lang, names, term[order], source[order] << 40 | n[order], source_names)

    def table(lang: str, names: pa.Array, terms: np.ndarray, keys: np.ndarray, sources=None) -> pa.RecordBatch:
        starts = _lists(keys)
        source, n = np.divmod(keys[starts], 1 << 40)
        lists = pa.ListArray.from_arrays(pa.array([*starts, len(keys)], pa.int32()), names.take(pa.array(terms)))
        return pa.RecordBatch.from_arrays([
            pa.array([lang] * len(starts), pa.string()),
            pa.array([""] * len(starts) if sources is None else sources[source], pa.string()),
            pa.array(n * (sources is not None), pa.int64()), lists], ["lang", "source", "n", "terms"])

    # Documents of one source come together, even if it is large, since they share the most terms.
    near = docs.withColumn("part", F.spark_partition_id()).repartitionByRange("lang", "source", "part").drop("part")
    return near.mapInArrow(run, "lang string, source string, n long, terms array<string>")


def _group_sums(merged: DataFrame, min_documents: int, part_size: int) -> tuple[DataFrame, DataFrame]:
    """``(lang, source, at, n)``, how often each source uses each term of its language's vocabulary,
    and ``(at, term)``, the vocabulary."""
    spark, sums, vocabulary, start = merged.sparkSession, None, None, 0
    documents, counts = merged.where("n = 0").select("terms"), merged.where("n > 0")
    # The size of the vocabulary, from one in so many terms.
    one_in = max(1, part_size // 50_000)
    size = one_in * (documents.select(F.explode("terms").alias("t")).where(F.expr(f"pmod(xxhash64(t), {one_in}) = 0"))
                     .groupBy("t").count().where(F.col("count") >= min_documents).count())
    parts = 1 + size // part_size
    # A term that no text can have, in as many rows as needed: the model refuses an empty vocabulary.
    filler = spark.range(min_documents).select(F.array(F.lit("")).alias("terms"))
    for part in range(parts):
        some = lambda df: df if parts == 1 else df.withColumn(
            "terms", F.expr(f"filter(terms, t -> pmod(xxhash64(t), {parts}) = {part})"))
        model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(min_documents),
                                vocabSize=2 ** 31 - 1).fit(some(documents).unionByName(filler))
        # Every term stands once in its row, so ``n`` is its count.
        summed = (model.transform(some(counts))
                  .select("lang", "source", "n", F.explode(F.unwrap_udt("vector")["indices"]).alias("at"))
                  .groupBy("lang", "source", "at").agg(F.sum("n").alias("n"))
                  .withColumn("at", F.col("at") + F.lit(start).cast("long")))
        terms = model.vocabulary
        named = spark.createDataFrame(pa.table({"at": np.arange(start, start + len(terms)), "term": terms}))
        start += len(terms)
        sums = summed if sums is None else sums.unionByName(summed)
        vocabulary = named if vocabulary is None else vocabulary.unionByName(named)
    return staged(sums, "term_sums"), staged(vocabulary, "vocabulary")


def _share(n: str, total: str) -> str:
    """A term's share in billionths, its count raised by 2; ``total`` is the sum of all raised counts."""
    exact = f"cast({n} + 2 as decimal(25, 0))"  # counts whose product passes 64 bits
    return f"(1 + if({n} < 9000000000, 1000000000 * ({n} + 2L) div {total}, 1000000000 * {exact} div {total}))"


def _gap(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def source_divergence(docs: DataFrame, *, min_documents: int = 10, best_terms: int = 10, part_size: int = 5_000_000,
                      text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Terms are runs of ASCII letters and characters beyond ASCII; A-Z count as a-z.  A language keeps the terms
    in at least ``min_documents`` of its documents.  A term with the share ``p`` in one place and ``q`` in
    another adds ``(p - q)^2 / (p + q)``, rounded down, to their distance.

    Returns ``(lang, source, part, item, value, rank)``.  Part ``pair`` has the distance to every other source
    of the language, 0 without kept terms; part ``term`` the ``best_terms`` terms that are more common in the
    source than in its language.  Ranks go by value, ties by item.  Null texts, languages and sources are
    empty strings, repeated rows count each time, and other columns are ignored.  ``part_size`` bounds the
    vocabulary that is fitted at once.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    docs = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"),
                       text(text_col).cast("binary").alias("text"))
    sums, vocabulary = _group_sums(staged(_merged(docs, min_documents), "merged_terms"), min_documents, part_size)
    terms = sums.groupBy("lang", "at").agg(F.sum("n").alias("n_all"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("n_all").alias("total"))
    used = sums.groupBy("lang", "source").agg(F.sum("n").alias("n_source"))
    # Sources without a kept term stay; ``none`` is the share of a term that a source doesn't use.
    groups = staged(
        docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", F.expr("coalesce(v, 0) as v"), F.expr("coalesce(n_source, 0) + 2 * coalesce(v, 0) as size"),
                F.expr("total + 2 * v as size_all"), F.monotonically_increasing_id().alias("id"))
        .withColumn("none", F.expr(f"if(v = 0, 1, {_share('0', 'size')})")), "sources")
    shares = sums.join(groups, ["lang", "source"]).select(
        "id", "at", "n", "none", "size_all", F.expr(_share("n", "size")).alias("p"))

    best = F.expr("rank() over (partition by id order by value desc)")
    marking = (shares.join(terms.drop("lang"), "at").withColumn("q", F.expr(_share("n_all", "size_all"))).where("p > q")
               .select("id", "at", F.expr(_gap("p", "q")).alias("value"))
               .withColumn("best", best).where(F.col("best") <= best_terms)
               .join(vocabulary, "at").join(groups.select("id", "lang", "source"), "id")
               .select("lang", "source", F.lit("term").alias("part"),
                       F.expr("substring(term, length(lang) + 2)").alias("item"), "value"))

    side = lambda df, name: df.select(*(F.col(c).alias(c if c == "at" else f"{c}_{name}") for c in df.columns))
    a, b = (side(groups.select("id", "lang", "source", "none", "v"), name) for name in "ab")
    neither = _gap("none_a", "none_b")
    pair = lambda df, value: df.select(F.least("id_a", "id_b").alias("s"), F.greatest("id_a", "id_b").alias("t"),
                                       F.expr(value).alias("value"))
    # As if no term were used in either source; then what the terms of one source change, by their count;
    # then what the terms of both change.
    both_ways = a.join(b, F.expr("lang_a = lang_b and id_a <> id_b"))
    empty = pair(both_ways.where("id_a < id_b"), f"v_a * {neither}")
    counts = shares.groupBy("id", "p").agg(F.count("*").alias("m")).select(F.col("id").alias("id_a"), "p", "m")
    one = pair(both_ways.join(counts, "id_a"), f"m * ({_gap('p', 'none_b')} - {neither})")
    each = shares.select("id", "at", "none", "p")
    both = pair(side(each, "a").join(side(each, "b"), "at").where("id_a < id_b"),
                f"{_gap('p_a', 'p_b')} - {_gap('p_a', 'none_b')} - {_gap('none_a', 'p_b')} + {neither}")
    distances = empty.unionByName(one).unionByName(both).groupBy("s", "t").agg(F.sum("value").alias("value"))
    pairs = (both_ways.join(distances, F.expr("s = least(id_a, id_b) and t = greatest(id_a, id_b)"))
             .select(F.col("lang_a").alias("lang"), F.col("source_a").alias("source"), F.lit("pair").alias("part"),
                     F.col("source_b").alias("item"), "value"))
    rank = F.expr("row_number() over (partition by lang, source order by value desc, item)").alias("rank")
    return pairs.select("*", rank).unionByName(marking.select("*", rank).where(F.col("rank") <= best_terms))
