"""Authorised-activity classification jobs over a store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ipa
from ..session import work_dir
from ..sources.tables import read_table


def _inputs(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def ipa_excluded_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Stays excluded from the classes by their own codes."""
    return ipa.excluded_by_code(read_table(spark, root, "rsa"))


def ipa_excluded_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """Single-unit stays excluded by a '07' unit."""
    return ipa.excluded_by_unit(*_inputs(spark, root, "rsa", "rsa_um"))


def ipa_excluded(spark: SparkSession, root: str) -> DataFrame:
    """All exclusions with their reason."""
    return ipa.excluded(*_inputs(spark, root, "rsa", "rsa_um"))


def ipa_flags_a(spark: SparkSession, root: str) -> DataFrame:
    """Group A flags of the stays having any."""
    return ipa.flags_a(read_table(spark, root, "rsa"))


def ipa_flags_b(spark: SparkSession, root: str) -> DataFrame:
    """Group B code flags of the stays having any."""
    return ipa.flags_b(read_table(spark, root, "rsa"))


def ipa_flags_c(spark: SparkSession, root: str) -> DataFrame:
    """Group C code flags of the stays having any."""
    return ipa.flags_c(read_table(spark, root, "rsa"))


def ipa_cardiac_exception(spark: SparkSession, root: str) -> DataFrame:
    """Group B code flags after the cardiac-surgery exception list."""
    return ipa.cardiac_exception(*_inputs(spark, root, "rsa", "actes", "ipa_lists"))


def ipa_specialty_lists(spark: SparkSession, root: str, pattern: str = "chirurgie") -> DataFrame:
    """One specialty's yearly code list picked by a title pattern."""
    return ipa.specialty_list(read_table(spark, root, "ipa_lists"), pattern)


def ipa_neurosurgery(spark: SparkSession, root: str) -> DataFrame:
    """Stays with a neurosurgery procedure of their year's annex."""
    return ipa.specialty_stays(*_inputs(spark, root, "rsa", "actes", "ipa_lists"), "chirurgie")


def ipa_neuroradiology(spark: SparkSession, root: str) -> DataFrame:
    """Stays with an interventional neuroradiology procedure of their year's annex."""
    return ipa.specialty_stays(*_inputs(spark, root, "rsa", "actes", "ipa_lists"), "radiologie")


def ipa_cardiology(spark: SparkSession, root: str) -> DataFrame:
    """Stays with an interventional cardiology procedure of their year's annex."""
    return ipa.specialty_stays(*_inputs(spark, root, "rsa", "actes", "ipa_lists"), "cardio")


def classified(spark: SparkSession, root: str) -> DataFrame:
    return ipa.classify(*_inputs(spark, root, "rsa", "rsa_um", "actes", "ipa_lists"))


def ipa_stay_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every counted class membership, one row per stay and class."""
    return ipa.memberships(classified(spark, root))


def ipa_counts_a(spark: SparkSession, root: str) -> DataFrame:
    """Stays per group A class, without excluded stays."""
    return ipa.class_counts(ipa_stay_classes(spark, root), "groupe_a_")


def ipa_counts_b(spark: SparkSession, root: str) -> DataFrame:
    """Stays per group B class, without excluded stays and group A stays."""
    return ipa.class_counts(ipa_stay_classes(spark, root), "groupe_b_")


def ipa_counts_c(spark: SparkSession, root: str) -> DataFrame:
    """Stays per group C class, without group A stays only."""
    return ipa.class_counts(ipa_stay_classes(spark, root), "groupe_c_")


def class_labels(spark: SparkSession, root: str) -> DataFrame:
    """All 23 classes with their labels and stay counts."""
    return ipa.all_class_labels(spark, ipa_stay_classes(spark, root))


class ConflictingStaysError(ValueError):
    """Raised when rows of one stay key disagree, so the key does not name one stay."""


# Class name under which stays with differing rows are counted during the
# report's aggregate; such rows stop the job and are never written.
_CONFLICT = "_conflict"


def ipa_report_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The whole classification job: per facility and class, distinct stays counted.

    Reads the code lists with their declared schema, refuses a stay table
    whose key is not unique once copies are removed, and writes the report
    to ``out`` as Parquet.  Returns the written table.

    The key check shares the classification's single pass: stays whose rows
    differ are counted per facility beside the classes, that small result is
    checkpointed, and the report is written only when no stay conflicts.
    """
    rsa, rsa_um, actes, ipa_lists = _inputs(spark, root, "rsa", "rsa_um", "actes", "ipa_lists")
    classified = ipa.classify(rsa, rsa_um, actes, ipa_lists, fingerprint=True)
    marked = classified.withColumn(f"member_{_CONFLICT}", F.col("conflict"))
    counts = ipa.class_counts(ipa.memberships(marked), by=["finess"]).checkpoint(eager=True)
    bad = counts.where(F.col("var") == _CONFLICT).orderBy("finess").collect()
    if bad:
        where = ", ".join(f"{r.finess} ({r.n} stays)" for r in bad)
        raise ConflictingStaysError(f"stay keys with differing rows, by facility: {where}")
    counts.where(F.col("var") != _CONFLICT).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ipa_report(spark: SparkSession, root: str) -> DataFrame:
    """The classification job writing its report under the session's work folder."""
    return ipa_report_job(spark, root, os.path.join(work_dir(spark, "ipa_report"), "report"))
