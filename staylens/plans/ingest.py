"""Ingest jobs: validate delivered tables, quarantine bad rows and write clean tables.

Each ``*_job`` function writes under an output folder it is given:
``<out>/table`` (the clean table), ``<out>/quarantine`` (rejected input rows
with a ``reason``) and, where counts are reported, ``<out>/counts``.  It
returns an :class:`IngestResult` whose DataFrames read the written tables.
The plain functions run the job under a fresh folder of the session's work
directory and return the clean table.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest as I
from ..operators.billing import latest_billing
from ..operators.diagnoses import positioned_diagnoses
from ..operators.linkage import unit_records
from ..operators.stays import unique_stays
from ..session import work_dir
from ..sources.code_lists import parse_code_lists
from ..sources.error_files import parse_error_lines
from ..sources.raw_records import RECORD_COLUMNS, decode_records
from ..sources.tables import read_table
from .output import write_table


@dataclass
class IngestResult:
    table: DataFrame
    quarantine: DataFrame | None = None
    counts: dict | None = None


def _out(spark: SparkSession, name: str) -> str:
    return work_dir(spark, name)


def ingest_stays_job(spark: SparkSession, root: str, out: str) -> IngestResult:
    """Load one clean stay table from every delivered extract.

    The per-key summary is checkpointed once in the session's checkpoint
    directory; the clean table, the quarantine and the counts all read it.
    The table is written partitioned by facility, year and month.
    """
    rsa = read_table(spark, root, "rsa")
    summary = I.stay_key_summary(rsa).checkpoint(eager=True)
    table = write_table(I.loaded_stays(summary, rsa.columns), os.path.join(out, "table"),
                        partition_by=["finess", "annee", "mois"])
    quarantine = write_table(I.rejected_stays(rsa, summary), os.path.join(out, "quarantine"))
    counts_df = write_table(I.stay_counts(summary), os.path.join(out, "counts"))
    return IngestResult(table, quarantine, counts_df.first().asDict())


def ingest_stays(spark: SparkSession, root: str) -> DataFrame:
    """Clean stay table: one row per stay, conflicting or keyless stays quarantined."""
    return ingest_stays_job(spark, root, _out(spark, "ingest_stays")).table


def _children_job(spark: SparkSession, root: str, out: str, table: str, fn) -> IngestResult:
    loaded, quarantine = fn(read_table(spark, root, table), read_table(spark, root, "rsa"))
    return IngestResult(write_table(loaded, os.path.join(out, "table")),
                        write_table(quarantine, os.path.join(out, "quarantine")))


def ingest_unit_passages_job(spark: SparkSession, root: str, out: str) -> IngestResult:
    return _children_job(spark, root, out, "rsa_um", I.ingest_unit_passages)


def ingest_unit_passages(spark: SparkSession, root: str) -> DataFrame:
    """Unit passages of loaded stays; orphans quarantined."""
    return ingest_unit_passages_job(spark, root, _out(spark, "ingest_unit_passages")).table


def ingest_procedures_job(spark: SparkSession, root: str, out: str) -> IngestResult:
    return _children_job(spark, root, out, "actes", I.ingest_procedures)


def ingest_procedures(spark: SparkSession, root: str) -> DataFrame:
    """Procedure rows of loaded stays with a valid code; others quarantined with a reason."""
    return ingest_procedures_job(spark, root, _out(spark, "ingest_procedures")).table


def ingest_drugs_job(spark: SparkSession, root: str, out: str) -> IngestResult:
    return _children_job(spark, root, out, "med", I.ingest_drugs)


def ingest_drugs(spark: SparkSession, root: str) -> DataFrame:
    """Drug lines of loaded stays; orphans quarantined."""
    return ingest_drugs_job(spark, root, _out(spark, "ingest_drugs")).table


def ingest_errors_job(spark: SparkSession, root: str, out: str) -> IngestResult:
    """Parse grouping-error lines; write the error rows and the rejected lines."""
    errors, rejects = parse_error_lines(read_table(spark, root, "leg_text"))
    return IngestResult(write_table(errors, os.path.join(out, "table")),
                        write_table(rejects, os.path.join(out, "quarantine")))


def ingest_errors(spark: SparkSession, root: str) -> DataFrame:
    """One row per reported error code of every valid line."""
    return ingest_errors_job(spark, root, _out(spark, "ingest_errors")).table


def ingest_billing_job(spark: SparkSession, root: str, out: str) -> IngestResult:
    """Reduce billing records to the latest one per stay and write it."""
    return IngestResult(write_table(latest_billing(read_table(spark, root, "ano")),
                                    os.path.join(out, "table")))


def ingest_billing(spark: SparkSession, root: str) -> DataFrame:
    """The latest billing record per stay, with the number of distinct records."""
    return ingest_billing_job(spark, root, _out(spark, "ingest_billing")).table


def ingest_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    """Positioned diagnoses of every stay: principal, related and associated."""
    stays = unique_stays(read_table(spark, root, "rsa"), ["dp", "dr"])
    return positioned_diagnoses(stays, read_table(spark, root, "das"))


def load_code_lists_job(spark: SparkSession, root: str, out: str) -> IngestResult:
    """Load the delivered code-list files as one table; write the rejected lines beside it."""
    lists, rejects = parse_code_lists(read_table(spark, root, "raw_text"))
    return IngestResult(write_table(lists, os.path.join(out, "table")),
                        write_table(rejects, os.path.join(out, "quarantine")))


def load_code_lists(spark: SparkSession, root: str) -> DataFrame:
    """The code lists of the activity classification, from their delivered files."""
    return load_code_lists_job(spark, root, _out(spark, "load_code_lists")).table


def decode_stay_records(spark: SparkSession, root: str) -> DataFrame:
    """Good raw stay records, decoded without writing them."""
    return decode_records(read_table(spark, root, "raw_text")).where("reason is null").select(*RECORD_COLUMNS)


def ingest_linkage(spark: SparkSession, root: str) -> DataFrame:
    """The original unit records of every stay, and how many stays claim each."""
    return unit_records(read_table(spark, root, "tra"))


def load_raw_records_job(spark: SparkSession, root: str, out: str) -> IngestResult:
    """Load delivered raw stay records: each line is decoded once, then feeds four tables.

    ``<out>/records`` holds good records with their zones as arrays, and rejected lines beside them.
    ``<out>/stays``, ``units``, ``diagnoses`` and ``procedures`` have one row per stay or zone; the file and
    line number keep records apart that were sent twice.
    """
    decoded = decode_records(read_table(spark, root, "raw_text"))
    path = os.path.join(out, "records")
    decoded.withColumn("rejected", F.col("reason").isNotNull()).write.partitionBy("rejected").parquet(path)
    written = spark.read.schema(decoded.schema.add("rejected", "boolean")).parquet(path)
    records, key = written.where("not rejected").select(*RECORD_COLUMNS), ["fichier", "ligne_no", "finess", "cle_rsa"]
    write_table(records.drop("um", "das", "actes"), os.path.join(out, "stays"))
    write_table(records.select(*key, F.inline("um")), os.path.join(out, "units"))
    write_table(records.select(*key, F.explode("das").alias("diag")), os.path.join(out, "diagnoses"))
    write_table(records.select(*key, F.inline("actes")), os.path.join(out, "procedures"))
    return IngestResult(records, written.where("rejected").select("fichier", "ligne_no", "ligne", "reason"))


def load_raw_records(spark: SparkSession, root: str) -> DataFrame:
    """Delivered raw stay records with their units, diagnoses and procedures."""
    return load_raw_records_job(spark, root, _out(spark, "load_raw_records")).table
