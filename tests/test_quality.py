"""The delivery-defect report keeps the work of a task bounded, with the same counts."""

from staylens.operators import quality, stays
from staylens.plans.query_sql import sql_text
from staylens.sources.schemas import RSA
from staylens.sources.tables import read_table

from .conftest import data_dir
from .helpers import assert_same_rows


def test_large_tables_are_counted_in_more_tasks(spark, monkeypatch):
    tables = {n: read_table(spark, data_dir("odd"), n) for n in ("rsa", *quality.CHILD_TABLES)}
    monkeypatch.setattr(stays, "ROWS_PER_TASK", tables["rsa"].count() // 20)
    assert stays.by_stay(tables["rsa"], tables["rsa"].count()).rdd.getNumPartitions() >= 20
    assert_same_rows(quality.extract_quality(tables), data_dir("odd"), sql_text("extract_quality_report"))


def test_whole_stays_are_shuffled_once(spark):
    stay = lambda finess, key, days: tuple(dict(finess=finess, cle_rsa=key, duree=days).get(c) for c in RSA.fieldNames())
    rows = [stay("A", "1", 1), stay("A", "1", 1), stay("A", "1", 2), stay("A", "2", 1), stay("A", "2", 1), stay("A", None, 1),
            stay("A", None, 2), stay(None, "1", 1), stay(None, "1", 2)]  # made-up stays, some without a key
    found = quality.extract_quality({"rsa": spark.createDataFrame(rows, RSA)})
    # Only stays with a key can conflict.
    assert {r.finess: tuple(r)[2:] for r in found.collect()} == {"A": (7, 2, 0, 3, 2), None: (2, 0, 0, 0, 2)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") == 1
