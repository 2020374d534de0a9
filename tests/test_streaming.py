import datetime as dt
import os

from pyspark.sql import functions as F

from staylens.operators.billing import latest_billing
from staylens.sources.schemas import ANO
from staylens.streaming.billing import (compact_latest_billing, read_latest_billing,
                                       run_latest_billing_stream)

from .conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _write_parts(spark, df, folder, n):
    # Each part lands in the folder as its own file, in the order given.
    for i in range(n):
        df.where(F.pmod(F.xxhash64("cle_rsa", "recu_le", "factam"), F.lit(n)) == i) \
          .coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def test_stream_equals_batch_for_any_split(spark, tmp_out):
    ano = spark.read.schema(ANO).parquet(os.path.join(data_dir("odd"), "ano.parquet"))
    src = os.path.join(tmp_out, "src")
    _write_parts(spark, ano, src, 4)
    sink, ckpt = os.path.join(tmp_out, "sink"), os.path.join(tmp_out, "ckpt")
    q = run_latest_billing_stream(spark, src + "/*", sink, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    assert _rows(read_latest_billing(spark, sink)) == _rows(latest_billing(ano))


def test_restart_resumes_without_double_counting(spark, tmp_out):
    ano = spark.read.schema(ANO).parquet(os.path.join(data_dir("sf0.001"), "ano.parquet"))
    src = os.path.join(tmp_out, "src")
    parts = 3
    halves = [ano.where(F.pmod(F.xxhash64("cle_rsa"), F.lit(2)) == i) for i in range(2)]
    # The first half arrives, the stream runs and stops; a copy of the first
    # half and the second half arrive, and the stream restarts from its checkpoint.
    _write_parts(spark, halves[0], os.path.join(src, "a"), parts)
    sink, ckpt = os.path.join(tmp_out, "sink"), os.path.join(tmp_out, "ckpt")
    run_latest_billing_stream(spark, src + "/*/*", sink, ckpt, max_files_per_trigger=2).awaitTermination()
    _write_parts(spark, halves[0], os.path.join(src, "b"), 1)
    _write_parts(spark, halves[1], os.path.join(src, "c"), parts)
    run_latest_billing_stream(spark, src + "/*/*", sink, ckpt, max_files_per_trigger=2).awaitTermination()
    assert _rows(read_latest_billing(spark, sink)) == _rows(latest_billing(ano))


def test_late_older_record_never_replaces(spark, tmp_out):
    # Made-up billing records of one stay.
    new = ("F1", "1", "AAA", "1", "0", dt.date(2023, 1, 1), dt.date(2023, 1, 2),
           dt.datetime(2023, 3, 1))
    old = ("F1", "1", "AAA", "0", "0", dt.date(2023, 1, 1), dt.date(2023, 1, 2),
           dt.datetime(2023, 2, 1))
    src = os.path.join(tmp_out, "src")
    spark.createDataFrame([new], ANO).write.parquet(os.path.join(src, "p1"))
    sink, ckpt = os.path.join(tmp_out, "sink"), os.path.join(tmp_out, "ckpt")
    run_latest_billing_stream(spark, src + "/*", sink, ckpt).awaitTermination()
    spark.createDataFrame([old, new], ANO).write.parquet(os.path.join(src, "p2"))
    run_latest_billing_stream(spark, src + "/*", sink, ckpt).awaitTermination()
    (row,) = read_latest_billing(spark, sink).collect()
    assert row.factam == "1" and row.n_envois == 2


def test_compaction_then_more_records(spark, tmp_out):
    ano = spark.read.schema(ANO).parquet(os.path.join(data_dir("odd"), "ano.parquet"))
    src = os.path.join(tmp_out, "src")
    halves = [ano.where(F.pmod(F.xxhash64("cle_rsa", "recu_le"), F.lit(2)) == i) for i in range(2)]
    _write_parts(spark, halves[0], os.path.join(src, "a"), 2)
    sink, ckpt = os.path.join(tmp_out, "sink"), os.path.join(tmp_out, "ckpt")
    run_latest_billing_stream(spark, src + "/*/*", sink, ckpt, max_files_per_trigger=1).awaitTermination()
    assert _rows(compact_latest_billing(spark, sink)) == _rows(latest_billing(halves[0]))
    _write_parts(spark, halves[1], os.path.join(src, "b"), 2)
    run_latest_billing_stream(spark, src + "/*/*", sink, ckpt, max_files_per_trigger=1).awaitTermination()
    assert _rows(read_latest_billing(spark, sink)) == _rows(latest_billing(ano))


def test_a_micro_batch_writes_only_the_stays_it_touched(spark, tmp_out):
    ano = spark.read.schema(ANO).parquet(os.path.join(data_dir("sf0.001"), "ano.parquet"))
    src = os.path.join(tmp_out, "src")
    _write_parts(spark, ano, src, 3)
    sink, ckpt = os.path.join(tmp_out, "sink"), os.path.join(tmp_out, "ckpt")
    run_latest_billing_stream(spark, src + "/*", sink, ckpt, max_files_per_trigger=1).awaitTermination()
    changes = spark.read.parquet(os.path.join(sink, "changes"))
    per_batch = {r.batch_id: r.n for r in changes.groupBy("batch_id").agg(F.count("*").alias("n")).collect()}
    stays = ano.select("finess", "cle_rsa").distinct().count()
    assert len(per_batch) == 3 and all(n < stays for n in per_batch.values())
