"""Quality rules by distribution: how far a text's characters and words are from its language.

Each document gets two histograms: shares of character classes, and shares of its language's
common words.  The references are the mean histograms of all documents of a language.  A
document with a large Jensen-Shannon distance to either (symbol clutter, shouting, tables; lists
without sentences) is rejected, if it is long enough to judge.  What is large follows from the
spread of each distance in the language.  Repetition has its own
counts.  Everything is built-in Spark expressions over whole texts; the only shuffle carries one
small histogram row per task and language.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import free_names, staged

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
#: Letters that are not capitals, capitals, digits, symbols, punctuation.
CLASSES = 5

#: Very common words by language, lower case.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "as"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "que", "dans", "pour"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "ein", "nicht"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "las", "por", "un"],
    "it": ["di", "e", "il", "la", "che", "in", "un", "per", "del", "non", "con", "una"],
    "pt": ["de", "a", "o", "que", "e", "do", "da", "em", "um", "para", "com", "os"],
    "nl": ["de", "van", "het", "een", "en", "in", "is", "dat", "op", "te", "met", "voor"],
}

MEASURED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ADDED = [*MEASURED, "base_failed", "kept", "char_distance", "word_distance"]


def _count(text: Column, characters: str) -> Column:
    """Characters of ``text`` in a class, in code points; cheapest for rare ones."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shares(counts: Column) -> Column:
    """Counts divided by their sum; null if they are null or all zero."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
    return _once(counts, lambda x: _once(F.nullif(total(x), F.lit(0.0)), lambda all_: F.when(
        all_.isNotNull(), F.transform(x, lambda n: n / all_))))


def _common_shares(words: str, listed: str, seen: str) -> Column:
    """Shares of the listed words and of all others; null without a list."""
    counts = F.transform(F.col(listed), lambda c: F.size(F.filter(F.col(seen), lambda x: x == c)))
    rest = lambda n: F.size(words) - F.aggregate(n, F.lit(0), lambda a, b: a + b)
    return _shares(_once(counts, lambda n: F.transform(
        F.concat(n, F.array(rest(n))), lambda x: x.cast("double"))))


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two lists of shares; null if one is null."""
    term = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (term(a, b) + term(b, a)) / 2)
    # The greatest of null and 0 would be 0, a perfect match.
    return F.when(p.isNotNull() & q.isNotNull(), F.sqrt(F.greatest(
        F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0))))


def measure(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang",
            columns: Sequence[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` with its counts and histograms, staged so that texts are read once.

    Adds the counts of ``quality_rules``, the language (empty if null) as ``language__``, and the
    shares of character classes and common words as ``chars__`` and ``common__``.
    """
    own = [c for c in (columns or docs.columns) if c not in ADDED]
    text, words, listed, seen, windows, lines = free_names(
        [*docs.columns, *MEASURED], "text_", "words", "listed", "seen", "windows", "lines")
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(""))
    lists = F.create_map(*[x for k, v in COMMON_WORDS.items()
                           for x in (F.lit(k), F.array(*map(F.lit, v)))])
    every = sorted({x for v in COMMON_WORDS.values() for x in v})
    t, w = F.col(text), F.col(words)
    rows = docs.select(*docs.columns, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias(text))
    trimmed = F.btrim(t, F.lit(" \t\n\x0b\x0c\r"))
    rows = rows.withColumn(words, F.when(trimmed != "", F.split(trimmed, f"{SPACE}+")).otherwise(
        F.array().cast("array<string>")))
    rows = (rows.withColumn(listed, lists[lang]).withColumn(seen, F.filter(w, lambda x: x.isin(every)))
            .withColumn(windows, F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                                             lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))))
            .withColumn(lines, F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))))
    word_chars = F.length(F.regexp_replace(t, f"{SPACE}+", ""))
    capitals, digits, symbols, marks = (_count(t, c) for c in (
        r"\p{Lu}", r"0-9", SYMBOLS, r".,;:!?'\"()\-"))
    kinds = F.array(*[x.cast("double") for x in (
        word_chars - capitals - digits - symbols - marks, capitals, digits, symbols, marks)])
    return staged(rows.select(
        *own, F.size(w).cast("long").alias(MEASURED[0]), word_chars.cast("long").alias(MEASURED[1]),
        symbols.cast("long").alias(MEASURED[2]),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias(MEASURED[3]),
        _repeat_words(windows).cast("long").alias(MEASURED[4]), lang.alias("language__"),
        _shares(kinds).alias("chars__"), _common_shares(words, listed, seen).alias("common__")), "quality_counts")


def language_references(measured: DataFrame, min_words: int = 50) -> DataFrame:
    """``(lang, chars, common, char_limit, word_limit)`` of all measured documents of ``min_words`` or more.

    ``chars`` and ``common`` are mean histograms.  The limits are the upper fences of the distances
    to them: the third quartile and 1.5 times the range between the quartiles.  ``word_limit`` is at
    most the distance of a text without any common word.  ``lang`` is empty for documents without
    a language; their row holds the mean character classes of all documents.
    """
    long = measured.where(F.col("n_words") >= min_words)
    shares = F.concat("chars__", F.coalesce("common__", F.array().cast("array<double>")))
    sums = (long.select(F.col("language__").alias("lang"), F.posexplode(shares))
            .groupBy("lang", "pos").agg(F.sum("col").alias("total"), F.count("*").alias("n")))
    sums = sums.where("lang <> ''").unionByName(
        sums.where(F.col("pos") < CLASSES).groupBy(F.lit("").alias("lang"), "pos")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    means = F.transform(F.array_sort(F.collect_list(F.struct("pos", (F.col("total") / F.col("n")).alias("mean")))),
                        lambda x: x["mean"])
    means = staged(sums.groupBy("lang").agg(means.alias("means")).select(
        "lang", F.slice("means", 1, CLASSES).alias("chars"),
        F.when(F.size("means") > CLASSES, F.expr(f"slice(means, {CLASSES + 1}, size(means))")).alias("common"))
        .coalesce(1), "language_means")
    fence = lambda q: F.get(q, F.lit(1)) + 1.5 * (F.get(q, F.lit(1)) - F.get(q, F.lit(0)))
    spread = lambda p, q: fence(F.percentile_approx(_distance(F.col(p), F.col(q)), [0.25, 0.75]))
    # The row without a language is judged by all documents, so each counts there as well.
    limits = (long.select("chars__", "common__", F.explode(F.array_distinct(F.array("language__", F.lit("")))).alias("lang"))
              .join(F.broadcast(means), "lang").groupBy("lang")
              .agg(spread("chars__", "chars").alias("char_limit"), spread("common__", "common").alias("word_limit")))
    none = F.transform("common", lambda x, i: F.when(i == F.size("common") - 1, 1.0).otherwise(0.0))
    return means.join(limits, "lang").withColumn("word_limit", F.when(
        F.col("common").isNotNull(), F.least("word_limit", _distance(none, F.col("common")) - 1e-9)))


def _repeat_words(windows: str) -> Column:
    """Words inside three-word windows that occur twice or more, told apart by 64-bit hashes.

    Each window becomes one number, the top bits of its hash before its place, so that sorting
    plain numbers brings equal windows together.  Where different hashes share their top bits,
    full hashes are sorted instead.  The places of windows whose neighbour has the same full hash
    cover the words up to the next such place, three at most.
    """
    hashes, place = F.col(windows), (1 << 30) - 1
    top = lambda h: h.bitwiseAND(~place)
    packed = F.transform(F.sort_array(F.transform(hashes, lambda h, i: top(h).bitwiseOR(i.cast("long")))),
                         lambda x: x.bitwiseAND(F.lit(place)).cast("int"))
    full = F.transform(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), lambda x: x["i"])
    distinct = F.size(F.array_distinct(hashes))
    order = F.when(F.size(F.array_distinct(F.transform(hashes, top))) < distinct, full).otherwise(packed)
    near = lambda rows, k, i: F.coalesce(F.get(hashes, F.get(rows, k)) == F.get(hashes, i), F.lit(False))
    repeated = lambda rows: F.sort_array(F.filter(rows, lambda i, k: near(rows, k - 1, i) | near(rows, k + 1, i)))
    covered = lambda places: F.aggregate(
        F.transform(places, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - i, F.lit(3)))),
        F.lit(0), lambda a, b: a + b)
    return F.when(distinct < F.size(hashes), _once(order, lambda rows: _once(repeated(rows), covered))).otherwise(0)


def quality_rules(docs: DataFrame, references: DataFrame | None = None, *, text_col: str = "text",
                  lang_col: str = "lang", min_words: int = 50, max_distance: float = 0.2,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """The rows of ``docs`` (its ``columns``, all by default) with counts, distances and a verdict.

    Counts: ``n_words`` (parted by ASCII white space), ``word_chars``, ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words``.  ``base_failed`` marks texts of fewer than ``min_words`` words or with more
    than half of them in repeated windows.  ``char_distance`` and ``word_distance`` are the
    Jensen-Shannon distances to ``references`` (those of ``docs`` if not given); a text is not
    ``kept`` if their mean exceeds ``max_distance``, or if either alone exceeds its limit there.
    These limits count as ``max_distance`` at least; for characters, which vary more in short
    texts, a quarter more.

    Defined cases: null texts count as empty and fail.  A null language is judged by the
    characters of all languages, and one without a word list by characters only; a distance that
    cannot be computed is null and rejects nothing.  Repeated rows are judged alike.  Columns of
    ``docs`` that have the name of an added one are replaced.
    """
    own = [c for c in (columns or docs.columns) if c not in ADDED]
    rows = measure(docs, text_col=text_col, lang_col=lang_col, columns=own)
    if references is None:
        references = language_references(rows, min_words)
    # A table of one row per language, small on disk: Spark sends it to every task by its size.
    references = staged(references.coalesce(1), "language_references").toDF(
        "lang__", "ref_chars__", "ref_common__", "char_limit__", "word_limit__")
    rows = rows.join(references, F.col("language__") == F.col("lang__"), "left").select(
        *own, *MEASURED, _distance(F.col("chars__"), F.col("ref_chars__")).alias("char_distance"),
        _distance(F.col("common__"), F.col("ref_common__")).alias("word_distance"),
        "char_limit__", "word_limit__")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    mean = (F.col("char_distance") + F.coalesce("word_distance", "char_distance")) / 2
    beyond = lambda distance, *limits: F.coalesce(distance > F.greatest(*limits, F.lit(0.0)), F.lit(False))
    far = (beyond(mean, F.lit(max_distance))
           | beyond(F.col("char_distance"), F.col("char_limit__"), F.lit(1.25 * max_distance))
           | beyond(F.col("word_distance"), F.col("word_limit__"), F.lit(max_distance)))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & ~far).select(*own, *ADDED)
