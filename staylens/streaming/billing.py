"""Latest billing record per stay, maintained while records arrive.

Billing records (``ano``) arrive as Parquet files in a folder, in any order
and any batch split; late records are kept.  The result after all files are
read equals the batch reduction of :mod:`staylens.operators.billing`: per
stay, the record received last (ties broken by ``factam``, ``code_retour``,
``cle_chainage``) and the number of distinct records.

Plan:

* ``dropDuplicates`` over whole records keeps each distinct record once
  across the whole stream (its state is the set of distinct records seen),
  so a copy arriving in a later batch is not counted twice.
* A stateful ``groupBy(stay)`` keeps ``max(struct(recu_le, ...))`` and the
  count of distinct records.  A late record that is older than the stored
  one loses the ``max``, so it never replaces a newer record.
* Update mode emits, per micro-batch, the absolute current row of every stay
  the batch touched.  ``foreachBatch`` writes exactly those rows to the
  change folder ``batch_id=<b>`` of the sink, so a micro-batch costs what it
  touched, not the size of the table.  Micro-batch ids increase and a
  batch's content is fixed by the checkpoint, so a replayed batch rewrites
  the same folder with the same rows: restarts neither lose nor double count
  records.
* The latest-record table is the upsert of the changes in batch order: per
  stay, the row of the greatest ``batch_id`` (one aggregate on the stay key).
  ``compact_latest_billing`` writes that table as a snapshot; later reads
  start from the newest snapshot and add only the changes after it.

State and progress live in the checkpoint folder, which must be on storage
shared by the cluster.  The deduplication state grows with the number of
distinct records, so unless the session already chose a state store the
stream uses the RocksDB one, which keeps state on local disk instead of the
executor heap (the choice is recorded in the checkpoint at the first start).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.billing import OUTPUT, winner_struct
from ..sources.schemas import ANO, STAY_KEY

SNAPSHOT_COLUMN = "batch_id"
CHANGES = "changes"
SNAPSHOTS = "_snapshots"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def billing_updates(records: DataFrame) -> DataFrame:
    """Stateful per-stay reduction of a stream of billing records."""
    distinct = records.dropDuplicates(records.columns)
    agg = distinct.groupBy(*STAY_KEY).agg(F.max(winner_struct()).alias("w"),
                                          F.count(F.lit(1)).alias("n_envois"))
    return agg.select(*STAY_KEY, *[F.col(f"w.{c}").alias(c) for c in
                                   ["cle_chainage", "factam", "code_retour", "dt_entree",
                                    "dt_sortie", "recu_le"]], "n_envois").select(*OUTPUT)


def _change_path(sink: str, batch_id: int) -> str:
    return os.path.join(sink, CHANGES, f"{SNAPSHOT_COLUMN}={batch_id}")


def write_changes(sink: str):
    """A ``foreachBatch`` function writing a micro-batch's updated stays to its change folder."""
    def write(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(_change_path(sink, batch_id))
    return write


def run_latest_billing_stream(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                              file_glob: str | None = None, max_files_per_trigger: int | None = None,
                              available_now: bool = True):
    """Start the stream from ``source_dir`` into ``sink``; returns the started query.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running on a processing-time trigger.
    """
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    reader = spark.readStream.schema(ANO)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    writer = (billing_updates(reader.parquet(source_dir)).writeStream
              .outputMode("update").foreachBatch(write_changes(sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _output_schema(spark: SparkSession):
    return billing_updates(spark.createDataFrame([], ANO)).schema


def _newest_snapshot(spark: SparkSession, sink: str) -> int | None:
    marks = os.path.join(sink, SNAPSHOTS, "_covers")
    try:
        return spark.read.schema("batch_id long").parquet(marks).agg(F.max("batch_id")).first()[0]
    except AnalysisException:
        return None


def _latest(spark: SparkSession, sink: str, upto: int | None = None) -> DataFrame:
    """Per stay, its row from the newest change (or snapshot), reading changes up to ``upto``."""
    schema = _output_schema(spark)
    covered = _newest_snapshot(spark, sink)
    try:
        changes = spark.read.schema(StructType(schema.fields).add(SNAPSHOT_COLUMN, "long")).parquet(
            os.path.join(sink, CHANGES))
    except AnalysisException:
        changes = None
    parts = []
    if covered is not None:
        parts.append(spark.read.schema(schema).parquet(
            os.path.join(sink, SNAPSHOTS, f"{SNAPSHOT_COLUMN}={covered}"))
            .withColumn(SNAPSHOT_COLUMN, F.lit(covered).cast("long")))
    if changes is not None:
        if covered is not None:
            changes = changes.where(F.col(SNAPSHOT_COLUMN) > covered)
        if upto is not None:
            changes = changes.where(F.col(SNAPSHOT_COLUMN) <= upto)
        parts.append(changes)
    if not parts:
        return spark.createDataFrame([], schema).select(*OUTPUT)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    rest = [c for c in OUTPUT if c not in STAY_KEY]
    newest = F.max(F.struct(F.col(SNAPSHOT_COLUMN), *[F.col(c) for c in rest])).alias("r")
    return (rows.groupBy(*STAY_KEY).agg(newest)
            .select(*STAY_KEY, *[F.col(f"r.{c}").alias(c) for c in rest]).select(*OUTPUT))


def read_latest_billing(spark: SparkSession, sink: str) -> DataFrame:
    """The latest-record table: per stay, its row from the newest change (or snapshot)."""
    return _latest(spark, sink)


def compact_latest_billing(spark: SparkSession, sink: str) -> DataFrame:
    """Write the latest-record table as a snapshot covering the changes written so far.

    The snapshot is written before its mark, so a stopped compaction leaves
    the previous snapshot in use; changes written meanwhile have greater
    batch ids and are read after the snapshot.
    """
    try:
        newest = (spark.read.schema("batch_id long").parquet(os.path.join(sink, CHANGES))
                  .agg(F.max(SNAPSHOT_COLUMN)).first()[0])
    except AnalysisException:
        newest = None
    if newest is not None:
        _latest(spark, sink, upto=newest).write.mode("overwrite").parquet(
            os.path.join(sink, SNAPSHOTS, f"{SNAPSHOT_COLUMN}={newest}"))
        (spark.createDataFrame([(int(newest),)], "batch_id long").write.mode("append")
         .parquet(os.path.join(sink, SNAPSHOTS, "_covers")))
    return read_latest_billing(spark, sink)
