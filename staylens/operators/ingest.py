"""Validation of delivered tables: what loads, what goes to quarantine and why.

Each function returns ``(loaded, quarantine)`` DataFrames, the quarantine
holding the rejected input rows with a ``reason`` column.  Nothing is
collected: both are plans the caller writes.

Stays: a stay is ``(finess, cle_rsa)``.  Exact copies collapse to one row; a
key whose rows disagree in any column is a ``conflict`` and none of its rows
load; rows with a blank key (``missing_key``) or a case group that is not six
characters (``bad_ghm``) are rejected.  One aggregate on the stay key finds
all of this: an arbitrary row, the minimum and maximum fingerprint of the
rows (they differ exactly when the rows disagree) and the row count.  Copies
collapse in its map-side partial step.

Child tables (unit passages, procedures, drugs): rows whose stay key is not
in the stay table are ``orphan``; procedure codes that are not four
upper-case letters and three digits are ``bad_code``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import trimmed
from ..sources.schemas import STAY_KEY
from .stays import stay_keys

PROCEDURE_CODE = r"^[A-Z]{4}[0-9]{3}\z"


def _blank(c: str):
    return F.col(c).isNull() | (trimmed(c) == "")


def stay_key_summary(rsa: DataFrame) -> DataFrame:
    """Per stay key with a non-blank key: one row, distinct row variants, row count, ghm check.

    Rows are first counted per distinct whole row, a hash aggregate whose
    map-side partial step collapses copies before the shuffle; the variants
    of each key are then gathered, so the per-key step sees distinct rows
    only.  A key conflicts when it has more than one variant.
    """
    cols = rsa.columns
    keyed = rsa.where(~(_blank("finess") | _blank("cle_rsa")))
    variants = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    bad_ghm = F.col("ghm").isNull() | (F.length("ghm") != 6)
    return variants.groupBy(*STAY_KEY).agg(
        F.any_value(F.struct(*[F.col(c) for c in cols])).alias("row"),
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("_copies").alias("n_rows"),
        F.max(bad_ghm).alias("bad_ghm"))


def loaded_stays(summary: DataFrame, columns: list[str]) -> DataFrame:
    ok = (F.col("n_variants") == 1) & ~F.col("bad_ghm")
    return summary.where(ok).select(*[F.col(f"row.{c}").alias(c) for c in columns])


def rejected_stays(rsa: DataFrame, summary: DataFrame) -> DataFrame:
    """Input rows of rejected stays with ``reason``: missing_key, conflict or bad_ghm."""
    missing = (rsa.where(_blank("finess") | _blank("cle_rsa"))
               .withColumn("reason", F.lit("missing_key")))
    bad = (summary.where((F.col("n_variants") > 1) | F.col("bad_ghm"))
           .select(*STAY_KEY, F.when(F.col("n_variants") > 1, F.lit("conflict"))
                   .otherwise(F.lit("bad_ghm")).alias("reason")))
    keyed = rsa.where(~(_blank("finess") | _blank("cle_rsa")))
    return missing.unionByName(keyed.join(bad, STAY_KEY).select(*rsa.columns, "reason"))


def stay_counts(summary: DataFrame) -> DataFrame:
    """One row: stays loaded, copies dropped, stays rejected for conflict or case group."""
    ok = (F.col("n_variants") == 1) & ~F.col("bad_ghm")
    return summary.agg(
        F.count_if(ok).alias("stays_loaded"),
        F.coalesce(F.sum(F.when(ok, F.col("n_rows") - 1)), F.lit(0)).cast("long").alias("copies_dropped"),
        F.count_if(F.col("n_variants") > 1).alias("stays_conflicting"),
        F.count_if((F.col("n_variants") == 1) & F.col("bad_ghm")).alias("stays_bad_ghm"))


def ingest_stays(rsa: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(stays, quarantine)``; for counts, call :func:`stay_counts` on the summary."""
    summary = stay_key_summary(rsa)
    return loaded_stays(summary, rsa.columns), rejected_stays(rsa, summary)


def _with_known_stay(child: DataFrame, rsa: DataFrame) -> DataFrame:
    keys = stay_keys(rsa).withColumn("_known", F.lit(True))
    return child.join(keys, STAY_KEY, "left")


def ingest_children(child: DataFrame, rsa: DataFrame, collapse_copies: bool = False,
                    code_check: tuple[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(loaded, quarantine)`` of a child table of stays.

    ``collapse_copies`` keeps one row of exact copies (the join output is
    already partitioned by the stay key, so this adds no shuffle);
    ``code_check`` is ``(column, regex)`` for a format test.
    """
    cols = child.columns
    j = _with_known_stay(child, rsa)
    reason = F.when(F.col("_known").isNull(), F.lit("orphan"))
    if code_check:
        column, pattern = code_check
        reason = reason.when(~F.coalesce(F.col(column).rlike(pattern), F.lit(False)), F.lit("bad_code"))
    j = j.withColumn("reason", reason)
    loaded = j.where(F.col("reason").isNull()).select(*cols)
    if collapse_copies:
        loaded = loaded.distinct()
    quarantine = j.where(F.col("reason").isNotNull()).select(*cols, "reason")
    return loaded, quarantine


def ingest_unit_passages(rsa_um: DataFrame, rsa: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unit passages of known stays, copies collapsed; orphans quarantined."""
    return ingest_children(rsa_um, rsa, collapse_copies=True)


def ingest_procedures(actes: DataFrame, rsa: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Procedure rows of known stays with a well-formed code; repeats kept."""
    return ingest_children(actes, rsa, code_check=("cdccam", PROCEDURE_CODE))


def ingest_drugs(med: DataFrame, rsa: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drug lines of known stays, repeats, returns and NULL prices kept."""
    return ingest_children(med, rsa)
