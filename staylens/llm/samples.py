"""Labelled rows for fitting a model: a bounded, repeatable sample per label value."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``; 0 for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_value: int, *,
                    id_col: str = "doc_id", text_col: str = "text", max_chars: int = 20_000,
                    windows: bool = True) -> pd.DataFrame:
    """Up to ``per_value`` texts for each value of ``label_col``, as ``(text, label)``.

    Ids are drawn by a hash from the label table first; at most that many then go to the
    documents, so texts are never shuffled.  Null labels and empty texts are left out.  Of a text longer than
    ``max_chars`` a window of that size is taken, at a place that depends on its id; without ``windows`` it is
    left out, for labels that a part of a text need not deserve.
    """
    ids = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
           .select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.xxhash64(id_col).alias("h")))
    for group in ("label, pmod(h, 61)", "label"):  # parts of a label first, so no task ranks all its ids
        ids = ids.withColumn("rank", F.expr(f"row_number() over (partition by {group} order by h, id)")).where(
            F.col("rank") <= per_value).drop("rank")
    window = F.substring("text", F.pmod("h", F.greatest(F.length("text") - max_chars, F.lit(1))).cast("int") + 1, F.lit(max_chars))
    text = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        F.length("text") > 0 if windows else F.length("text").between(1, max_chars))
    return (text.join(F.broadcast(ids), "id").select(window.alias("text"), "label").toPandas()
            .sort_values(["text", "label"], ignore_index=True))
