"""Grouping-error files: one text line per stay with its error codes.

A line reads ``finess;cle_rsa;n;code1;...;coden``.  Delivered files are
dirty: carriage returns, blanks around separators, a trailing separator,
counts that are not numbers and lines without their codes.  Parsing is a
projection of built-in string and array functions, so it runs inside
whole-stage code generation with no Python.

Rules: strip trailing carriage returns and white space, split on ``;``, trim
every field and drop one empty last field.  A line is valid when it has at
least three fields, the third is a non-negative integer ``n``, exactly ``n``
fields follow and no field is empty.  A valid line gives one row per code
(``rang`` 1..n); the others are rejected with their file, line number and raw
text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _fields(line: Column) -> Column:
    clean = F.regexp_replace(line, r"[\r\s]+$", "")
    parts = F.transform(F.split(clean, ";", -1), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.when((F.size(parts) > 0) & (F.element_at(parts, -1) == ""),
                  F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)).cast("int"))
                  ).otherwise(parts)


def with_parsed_fields(leg_text: DataFrame) -> DataFrame:
    """Adds ``fields``, ``n_codes`` and ``valid`` to the raw lines."""
    fields = F.col("fields")
    count_txt = F.get(fields, F.lit(2))
    n = F.when(count_txt.rlike(r"^[0-9]+$"), count_txt.try_cast("long"))
    valid = ((F.size(fields) >= 3) & n.isNotNull() & (F.size(fields) == n + 3)
             & ~F.exists(fields, lambda x: x == ""))
    return (leg_text.withColumn("fields", _fields(F.col("ligne")))
            .withColumn("n_codes", n)
            .withColumn("valid", F.coalesce(valid, F.lit(False))))


def error_rows(parsed: DataFrame) -> DataFrame:
    """Valid lines as ``(fichier, ligne_no, finess, cle_rsa, rang, eg)``, one row per code."""
    codes = F.slice(F.col("fields"), 4, F.greatest(F.col("n_codes"), F.lit(0)).cast("int"))
    return (parsed.where("valid")
            .select("fichier", "ligne_no",
                    F.get("fields", F.lit(0)).alias("finess"),
                    F.get("fields", F.lit(1)).alias("cle_rsa"),
                    F.posexplode(codes).alias("pos", "eg"))
            .select("fichier", "ligne_no", "finess", "cle_rsa",
                    (F.col("pos") + 1).cast("int").alias("rang"), "eg"))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines as ``(fichier, ligne_no, ligne)``."""
    return parsed.where(~F.col("valid")).select("fichier", "ligne_no", "ligne")


def parse_error_lines(leg_text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(errors, rejects)`` of the raw grouping-error lines."""
    parsed = with_parsed_fields(leg_text)
    return error_rows(parsed), rejected_lines(parsed)
