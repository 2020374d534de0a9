"""Incremental merge of monthly extracts into a stay store.

Extracts ``(finess, annee, mois)`` are merged in increasing ``(annee, mois)``.
A stay delivered again in a later extract replaces its earlier row; rows
with a NULL key are not stored; exact copies count once.

The store is a log of merged extracts plus a manifest:

* ``extracts/annee=<a>/mois=<m>/finess=<f>/`` the rows of one merged extract;
* ``_merged/version=<v>/`` the extracts recorded by step ``v``.

A step writes the rows of its extracts and nothing else: each extract goes
to its own partition folder with dynamic partition overwrite, so the cost of
a step grows with the extracts it merges, not with the store, and merging an
extract again replaces its folder with the same rows (idempotent).  Then the
step appends its manifest entry.  A run first reads the manifest, so a
stopped run resumes at the first extract not yet recorded; a step stopped
before its manifest entry is redone with the same result.

Reading the store applies the upserts: per stay, the row of the greatest
``(annee, mois)`` among recorded extracts (one aggregate on the stay key,
whose map-side step collapses copies before the shuffle).  This equals
upserting the extracts one after another in increasing order, and an extract
older than a stay's stored row never overwrites it.  ``compact_store`` writes
that result as a snapshot, so frequent readers scan one row per stay; reads
then combine the newest snapshot with the extracts recorded after it.

All extracts of one period are merged in one step: facilities never share a
stay key, so this equals merging them one after another.  The extract list
and the manifest are collected to the driver: one row per facility and
month, not per stay.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.schemas import RSA, STAY_KEY
from ..sources.tables import read_table

EXTRACT = ["finess", "annee", "mois"]
LOG = "extracts"
MANIFEST = "_merged"
SNAPSHOTS = "_snapshots"
MANIFEST_SCHEMA = "finess string, annee int, mois int, version int"


def read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merged_extracts(spark: SparkSession, store: str) -> DataFrame | None:
    """The manifest: ``(finess, annee, mois, version)`` of every merged extract."""
    return read_or_none(spark, os.path.join(store, MANIFEST), MANIFEST_SCHEMA)


def latest_per_stay(rows: DataFrame) -> DataFrame:
    """Per stay, the row of the latest extract; ties between copies are equal rows."""
    cols = rows.columns
    rest = [c for c in cols if c not in ("annee", "mois")]
    best = F.max(F.struct(F.col("annee"), F.col("mois"), *[F.col(c) for c in rest])).alias("r")
    return rows.groupBy(*STAY_KEY).agg(best).select(*[F.col(f"r.{c}").alias(c) for c in cols])


def append_extracts(incoming: DataFrame, store: str) -> None:
    """Write the keyed rows of ``incoming`` into the log, one folder per extract.

    Only the folders of extracts present in ``incoming`` are replaced.  Rows
    are first clustered by extract (a shuffle of the incoming rows only), so
    a task writes whole extract folders instead of every task writing a small
    file into every folder; adaptive execution splits a large extract over
    several tasks.
    """
    rows = incoming.where(F.col("finess").isNotNull() & F.col("cle_rsa").isNotNull())
    (rows.hint("rebalance", *EXTRACT).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("annee", "mois", "finess").parquet(os.path.join(store, LOG)))


def _record(spark: SparkSession, store: str, batch: list[tuple], version: int) -> None:
    (spark.createDataFrame([(*e, version) for e in batch], MANIFEST_SCHEMA)
     .write.mode("overwrite").parquet(os.path.join(store, MANIFEST, f"version={version}")))


def merge_extracts(spark: SparkSession, rsa: DataFrame, store: str,
                   max_steps: int | None = None, force: Sequence[tuple] = ()) -> DataFrame:
    """Merge every extract of ``rsa`` not yet in ``store``; return the store.

    ``max_steps`` stops after that many steps (the next run resumes);
    ``force`` lists extracts to merge again even if recorded.
    """
    manifest = merged_extracts(spark, store)
    done: set[tuple] = set()
    version = -1
    if manifest is not None:
        for r in manifest.collect():
            done.add((r.finess, r.annee, r.mois))
            version = max(version, r.version)
    rsa = rsa.where(" and ".join(f"{c} is not null" for c in dict.fromkeys([*EXTRACT, *STAY_KEY])))
    extracts = [tuple(r) for r in rsa.select(*EXTRACT).distinct().collect()]
    forced = {tuple(f) for f in force}
    pending = sorted((e for e in extracts if e not in done or e in forced),
                     key=lambda e: (e[1], e[2], e[0]))
    periods = sorted({(e[1], e[2]) for e in pending})
    for step, (annee, mois) in enumerate(periods):
        if max_steps is not None and step >= max_steps:
            break
        batch = [e for e in pending if (e[1], e[2]) == (annee, mois)]
        append_extracts(rsa.where((F.col("annee") == annee) & (F.col("mois") == mois)
                                  & F.col("finess").isin([e[0] for e in batch])), store)
        version += 1
        _record(spark, store, batch, version)
    return read_store(spark, store)


def _snapshot(spark: SparkSession, store: str) -> tuple[DataFrame, int] | None:
    """The newest snapshot and the manifest version it covers, if any."""
    marks = read_or_none(spark, os.path.join(store, SNAPSHOTS, "_covers"), "version int")
    if marks is None:
        return None
    covered = marks.agg(F.max("version")).first()[0]
    if covered is None:
        return None
    rows = spark.read.schema(RSA).parquet(os.path.join(store, SNAPSHOTS, f"version={covered}"))
    return rows, covered


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The merged store: one row per stay, from the recorded extracts (empty before any)."""
    manifest = merged_extracts(spark, store)
    if manifest is None:
        return spark.createDataFrame([], RSA)
    snap = _snapshot(spark, store)
    log = spark.read.schema(RSA).parquet(os.path.join(store, LOG))
    recorded = manifest
    if snap is not None:
        # An extract merged again after the snapshot corrects it, and may drop stays: the snapshot
        # says nothing about its facility any more, whose whole log is read instead.
        covered, recorded = manifest.where(F.col("version") <= snap[1]), manifest.where(F.col("version") > snap[1])
        corrected = recorded.join(covered, EXTRACT, "left_semi").select("finess").distinct()
        recorded = recorded.unionByName(covered.join(corrected, "finess", "left_semi"))
    rows = log.join(recorded.select(*EXTRACT).distinct(), EXTRACT, "left_semi")
    if snap is not None:
        rows = snap[0].join(corrected, "finess", "left_anti").select(*log.columns).unionByName(rows)
    return latest_per_stay(rows.select(*RSA.fieldNames()))


def compact_store(spark: SparkSession, store: str) -> DataFrame:
    """Write the merged store as a snapshot covering the manifest's newest version.

    Later reads start from it and add only extracts recorded afterwards.  A
    snapshot is written before its mark, so a stopped compaction leaves the
    previous one in use.
    """
    manifest = merged_extracts(spark, store)
    if manifest is None:
        return read_store(spark, store)
    newest, snap = manifest.agg(F.max("version")).first()[0], _snapshot(spark, store)
    if snap is not None and snap[1] == newest:
        return read_store(spark, store)
    read_store(spark, store).write.mode("overwrite").parquet(
        os.path.join(store, SNAPSHOTS, f"version={newest}"))
    (spark.createDataFrame([(newest,)], "version int").write.mode("append")
     .parquet(os.path.join(store, SNAPSHOTS, "_covers")))
    return read_store(spark, store)


def incremental_extract_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the store's extracts one period at a time into a new stay store."""
    store = os.path.join(work_dir(spark, "incremental_extract_merge"), "store")
    merged = merge_extracts(spark, read_table(spark, root, "rsa"), store)
    return merged.select("finess", "annee", "mois", "cle_rsa", "ghm", "anseqta", "noghs", "duree")
