"""Cohort jobs over a store."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohort_index
from ..operators import cohorts as C
from ..session import work_dir
from ..sources.tables import read_table
from .output import write_table

# An ad hoc example: obesity as an associated diagnosis, day
# sessions, ages 59 to 89, no cancer diagnosis.
ADHOC_EXAMPLE = {"diags": ["E66"], "positions_diags": [5], "dureemax": 0, "ghm": ["28Z"],
                 "agemin": 59, "agemax": 89, "diags_exclus": ["C"]}

# A batch of three cohorts evaluated together.
BATCH_EXAMPLE = {
    "dialyse_agee": {"ghm": ["28Z01", "28Z02", "28Z03", "28Z04"], "agemin": 70},
    "obesite": {"diags": ["E66"], "positions_diags": [1, 2, 5], "diags_exclus": ["C"]},
    "chir_ambu": {"ghm": ["06C", "08C", "12C", "13C"], "dureemax": 0, "actes": ["A", "B"]},
}


def _tables(spark: SparkSession, root: str):
    return [read_table(spark, root, t) for t in ("rsa", "das", "actes")]


def cohort_prepare(spark: SparkSession, root: str) -> DataFrame:
    """Query-ready stays: diagnoses and procedures as arrays."""
    return C.prepare(*_tables(spark, root))


def cohort_adhoc(spark: SparkSession, root: str, spec: Mapping | None = None) -> DataFrame:
    """Stays of one cohort spec with ``duree``, ``ghm`` and ``actes``."""
    return C.select_cohort(*_tables(spark, root), spec or ADHOC_EXAMPLE)


def cohort_batch(spark: SparkSession, root: str, specs: Mapping | None = None) -> DataFrame:
    """A batch of named cohorts in one pass, a stay possibly in several."""
    return C.run_cohorts(*_tables(spark, root), specs or BATCH_EXAMPLE)


def cohort_catalogue(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The catalogue's definitions with the number of stays each selects in this store."""
    entries = C.load_catalogue(path, spark)
    cat = C.catalogue_frame(spark, entries)
    # Cohorts of different themes may share a name.
    key = F.concat_ws(" / ", "theme", "cohort")
    names = {f"{e['theme']} / {e['cohort']}": e["spec"] for e in entries}
    counts = (C.run_cohorts(*_tables(spark, root), names, columns=())
              .groupBy(F.col("cohort").alias("key")).agg(F.count(F.lit(1)).alias("n_stays")))
    return (cat.withColumn("key", key).join(counts, "key", "left")
            .select("theme", "cohort", "criteria",
                    F.coalesce("n_stays", F.lit(0)).cast("long").alias("n_stays")))


def cohort_theme(spark: SparkSession, root: str, theme: str = "Chirurgie bariatrique",
                 path: str | None = None) -> DataFrame:
    """Run every catalogue cohort of one theme."""
    specs = C.theme_specs(C.load_catalogue(path, spark), theme)
    return C.run_cohorts(*_tables(spark, root), specs)


def cohort_catalogue_run_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Run the store's cohort table over all stays.

    Writes the matches to ``<out>/table`` and variables that no stay has to ``<out>/unknown_variables``.
    """
    catalogue, stays = read_table(spark, root, "cohorts"), _tables(spark, root)
    write_table(cohort_index.unknown_variables(catalogue, stays[0]), os.path.join(out, "unknown_variables"))
    return write_table(cohort_index.run_catalogue(catalogue, *stays), os.path.join(out, "table"))


def cohort_catalogue_run(spark: SparkSession, root: str) -> DataFrame:
    """Every definition of the cohort table with its stays and the variables it asks for."""
    return cohort_catalogue_run_job(spark, root, work_dir(spark, "cohort_catalogue_run"))
