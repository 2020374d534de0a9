"""Mixing sources to target weights: iterative proportional fitting, then calibrated sampling.

Token counts per cell (source, language, topic) are raked: scaled to the wanted share of each
source, then of each language, then of each topic, again and again until all three hold.  The
factor of a cell says how over- or under-represented its documents are, and each document is
drawn with a probability in proportion.  Cells are a small aggregate of the documents; the
rounds run on them only.  Built-in Spark expressions throughout.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import free_names, staged

#: Topics by words that announce them, first match first; texts without any are ``general``.
TOPICS = {
    "legal": r"(?i)\b(licen[cs]e|copyright|all rights reserved|warranty|terms of use)\b",
    "technical": r"(?i)\b(https?://|password|token|function|install|server|error)\b",
    "contact": r"[A-Za-z0-9]@[A-Za-z0-9]|\+[0-9][0-9() -]{7,}",
}


def topic(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    """The first of ``topics`` whose pattern occurs in the text, else ``general``."""
    found = [F.when(text.rlike(pattern), F.lit(name)) for name, pattern in topics.items()]
    return F.coalesce(*found, F.lit("general"))


def tempered_targets(cells: DataFrame, dimension: str, power: float = 0.5) -> DataFrame:
    """Target shares ``(value, share)`` in proportion to each value's tokens to the ``power``.

    1 keeps the present shares, 0 makes them equal; between them small values gain weight.
    """
    weight = cells.groupBy(F.col(dimension).alias("value")).agg(
        F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("weight"))
    total = weight.agg(F.sum("weight")).first()[0] or 1.0
    return weight.select("value", (F.col("weight") / total).alias("share"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], *, tolerance: float = 0.001,
         rounds_per_job: int = 3, max_jobs: int = 10) -> DataFrame:
    """``cells`` (dimensions and ``tokens``) with ``weight``: tokens scaled to the target shares.

    ``targets`` gives ``(value, share)`` per dimension.  Stops once every marginal share is
    within ``tolerance`` of its target, or after ``max_jobs`` jobs, as targets can contradict
    each other when cells are empty.  A value without a target gets no weight.
    """
    total = cells.agg(F.sum("tokens").cast("double")).first()[0] or 0.0
    wanted = []
    for at, (name, target) in enumerate(targets.items()):
        cells = cells.join(target.select(F.col("value").alias(name), F.col("share").alias(f"target_{at}")),
                           name, "left").fillna(0.0, [f"target_{at}"])
        wanted.append((name, f"target_{at}"))
    cells = staged(cells.withColumn("weight", F.col("tokens").cast("double")), "mixing_cells")
    for _ in range(max_jobs):
        for _ in range(rounds_per_job):
            for name, target in wanted:
                cells = cells.withColumn("weight", F.expr(
                    f"weight * coalesce({target} * {total!r} / nullif(sum(weight) over (partition by `{name}`), 0), 0)"))
        cells = staged(cells, "mixing_cells")
        gaps = [F.expr(f"abs(sum(weight) over (partition by `{name}`) / {max(total, 1.0)!r} - {target})")
                for name, target in wanted]
        if (cells.select(F.greatest(*gaps).alias("gap")).agg(F.max("gap")).first()[0] or 0.0) <= tolerance:
            break
    return cells.drop(*[target for _, target in wanted])


def mix(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
        dimensions: Sequence[str] = ("source", "lang"), sample: float = 0.5, power: float = 0.5,
        seed: int = 17) -> DataFrame:
    """Adds ``topic``, ``n_tokens``, ``probability`` and ``sampled`` to each row of ``docs``.

    The sampled rows hold about ``sample`` of all tokens, with each source, language and topic
    near its tempered target share.  A cell whose probability would exceed 1 is taken whole, and
    the others make up for it.  The draw hashes id, text and seed, so a rerun samples the same rows.

    Defined cases: null and empty texts count one token and have topic ``general``; null
    dimensions form a group of their own; repeated rows are sampled together.  An empty table
    stays empty.  Columns of ``docs`` that have the name of an added one are replaced.
    """
    added = ["topic", "n_tokens", "probability", "sampled"]
    own = [c for c in docs.columns if c not in added]
    keys = free_names([*own, *added], *[f"cell_{i}" for i in range(len(dimensions) + 1)])
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(*own, topic(text).alias("topic"),
                       F.greatest(F.size(F.split(F.trim(text), r"\s+")), F.lit(1)).cast("long").alias("n_tokens"))
    # A null value becomes a string no value has, so that it groups and joins like any other.
    rows = rows.withColumns({key: F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))
                             for key, name in zip(keys, [*dimensions, "topic"])})
    cells = staged(rows.groupBy(*keys).agg(F.sum("n_tokens").alias("tokens")), "mixing_counts")
    cells = rake(cells, {key: tempered_targets(cells, key, power) for key in keys})
    cells = _probabilities(cells, sample).select(*keys, F.col("p").alias("probability"))
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), text), F.lit(1 << 53)) / float(1 << 53)
    return (rows.join(staged(cells.coalesce(1), "mixing_probabilities"), keys)
            .withColumn("sampled", chance < F.col("probability")).select(*own, *added))


def _probabilities(cells: DataFrame, sample: float) -> DataFrame:
    """Adds ``p``, at most 1 and in proportion to weight / tokens, for ``sample`` of all tokens."""
    cells = cells.withColumn("factor", F.col("weight") / F.col("tokens"))
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    # Probabilities are min(1, scale * factor); raise the scale until the expected tokens fit.
    scale = sample
    for _ in range(20):
        full = F.col("factor") * scale >= 1
        whole, rest = cells.agg(F.sum(F.when(full, F.col("tokens")).otherwise(0)),
                                F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not rest or (new := (sample * total - whole) / rest) <= scale * 1.0001:
            break
        scale = new
    return cells.withColumn("p", F.least(F.lit(1.0), F.col("factor") * scale))
