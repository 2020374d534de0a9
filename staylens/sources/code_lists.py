"""Procedure code lists: the exception list and the yearly specialty annexes.

Lists arrive as ``;``-separated text files or as a table with columns
``(liste, anseqta, code, titre, phase)``.  Files are read with a declared
all-string schema (codes keep leading zeros), in their own encoding, with
``NA`` as the missing value; the list year comes from the file name when the
file has none.  Codes are trimmed; a blank code is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.exprs import trimmed


def clean_code_lists(ipa_lists: DataFrame) -> DataFrame:
    """One row per distinct (liste, anseqta, trimmed code, titre), smallest phase kept."""
    code = trimmed("code")
    return (ipa_lists.where(code != "")
            .groupBy("liste", "anseqta", code.alias("code"), "titre")
            .agg(F.min("phase").alias("phase")))


def read_code_list_csv(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                       encoding: str = "UTF-8", sep: str = ";",
                       year_pattern: str | None = None) -> DataFrame:
    """Read ``;`` code-list files with a declared all-string schema.

    ``year_pattern`` is a regular expression with one group that extracts
    the list year from each file's path (for example ``r"_(\\d{4})\\.csv$"``
    for one file per year, or ``r"_(\\d{4})/"`` for one folder per year);
    the year becomes column ``anseqta``.  Fields are trimmed and ``NA`` is
    read as NULL.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    df = (spark.read.schema(schema)
          .option("header", True).option("sep", sep).option("encoding", encoding)
          .option("nullValue", "NA").option("quote", '"')
          .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
          .csv(list(paths) if not isinstance(paths, str) else paths))
    if year_pattern:
        df = df.withColumn("anseqta", F.regexp_extract(F.col("_metadata.file_path"), year_pattern, 1))
    return df


#: A field of a ';' line: quoted (a doubled quote stands for one) or plain.
_FIELD = r'(\s*"(?:[^"]++|"")*+"\s*|(?!\s*")[^;]*)'
_LINE = rf"(?s)^{_FIELD};{_FIELD}\z"


def _field_value(line: Column, group: int) -> Column:
    trim = lambda x: F.regexp_replace(x, r"^\s+|\s+\z", "")
    raw = trim(F.regexp_extract(line, _LINE, group))
    inside = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return trim(F.when(raw.startswith('"'), inside).otherwise(raw))


def parse_code_lists(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(lists, rejects)`` of delivered code-list files, given as ``(fichier, ligne_no, ligne)``.

    ``a_033.csv`` holds codes and phases, ``annexes_ipa_<year>.csv`` codes and titles; other files are
    ignored.  ``lists`` has the columns the activity classification reads, each row once.  Lines
    without exactly two fields, or without a code, are rejected; headers and blank lines are skipped.
    """
    year = F.regexp_extract("fichier", r"^annexes_ipa_([0-9]{4})\.csv\z", 1)
    line = F.regexp_replace("ligne", r"\r+\z", "")
    rows = (lines.where((F.col("fichier") == "a_033.csv") | (year != ""))
            .where((F.col("ligne_no") > 1) & line.rlike(r"\S"))
            .select("fichier", "ligne_no", "ligne", F.nullif(year, F.lit("")).alias("anseqta"),
                    line.rlike(_LINE).alias("two"), _field_value(line, 1).alias("code"),
                    F.nullif(_field_value(line, 2), F.lit("")).alias("second")))
    good, annex = F.col("two") & (F.col("code") != ""), F.col("anseqta").isNotNull()
    lists = rows.where(good).select(
        F.when(annex, "annexes_ipa").otherwise("a_033").alias("liste"), "anseqta", "code",
        F.when(annex, F.col("second")).alias("titre"), F.when(~annex, F.col("second")).alias("phase"))
    return lists.distinct(), rows.where(~good).select("fichier", "ligne_no", "ligne")
