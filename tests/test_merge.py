import os

from pyspark.sql import functions as F

from staylens.plans.merge import compact_store, merge_extracts, read_store
from staylens.plans.query_sql import sql_text
from staylens.sources.schemas import RSA

from .conftest import data_dir
from .helpers import assert_same_rows

COLS = ["finess", "annee", "mois", "cle_rsa", "ghm", "anseqta", "noghs", "duree"]


def _rsa(spark, sf="sf0.001"):
    return spark.read.schema(RSA).parquet(os.path.join(data_dir(sf), "rsa.parquet"))


def test_merge_matches_latest_extract(spark, tmp_out):
    root = data_dir("sf0.001")
    store = merge_extracts(spark, _rsa(spark), os.path.join(tmp_out, "store"))
    assert_same_rows(store.select(*COLS), root, sql_text("incremental_extract_merge"))


def test_resume_and_rerun_give_the_same_store(spark, tmp_out):
    rsa = _rsa(spark)
    full = sorted(tuple(r) for r in merge_extracts(spark, rsa, os.path.join(tmp_out, "a")).collect())
    path = os.path.join(tmp_out, "b")
    merge_extracts(spark, rsa, path, max_steps=4)
    merge_extracts(spark, rsa, path)
    again = merge_extracts(spark, rsa, path,
                           force=[tuple(r) for r in rsa.select("finess", "annee", "mois")
                                  .where("mois = 1").distinct().collect()])
    assert sorted(tuple(r) for r in read_store(spark, path).collect()) == full
    assert sorted(tuple(r) for r in again.collect()) == full


def test_later_extract_replaces_earlier_row(spark, tmp_out):
    values = {f.name: None for f in RSA.fields}
    # Made-up deliveries of one stay in two months.
    first = dict(values, finess="F1", cle_rsa="1", annee=2023, mois=1, ghm="05C021", duree=3)
    second = dict(first, mois=2, duree=4)
    keyless = dict(first, cle_rsa=None)
    rows = [tuple(d[f.name] for f in RSA.fields) for d in (first, second, keyless)]
    out = merge_extracts(spark, spark.createDataFrame(rows, RSA), os.path.join(tmp_out, "s")).collect()
    assert [(r.mois, r.duree) for r in out] == [(2, 4)]


def _files(path):
    found = {}
    for folder, _, names in os.walk(path):
        for name in names:
            if name.endswith(".parquet"):
                full = os.path.join(folder, name)
                found[full] = os.stat(full).st_mtime_ns
    return found


def test_rerun_rewrites_only_its_own_extract(spark, tmp_out):
    rsa = _rsa(spark)
    path = os.path.join(tmp_out, "store")
    merge_extracts(spark, rsa, path)
    before = _files(os.path.join(path, "extracts"))
    one = rsa.select("finess", "annee", "mois").orderBy("annee", "mois", "finess").first()
    merge_extracts(spark, rsa, path, force=[tuple(one)])
    after = _files(os.path.join(path, "extracts"))
    folder = os.path.join(path, "extracts", f"annee={one.annee}", f"mois={one.mois}",
                          f"finess={one.finess}")
    untouched = {f: t for f, t in before.items() if not f.startswith(folder + os.sep)}
    assert untouched and all(after.get(f) == t for f, t in untouched.items())


def test_compacted_store_then_later_extracts(spark, tmp_out):
    rsa = _rsa(spark)
    full = sorted(tuple(r) for r in merge_extracts(spark, rsa, os.path.join(tmp_out, "a")).collect())
    path = os.path.join(tmp_out, "b")
    merge_extracts(spark, rsa, path, max_steps=5)
    compact_store(spark, path)
    merge_extracts(spark, rsa, path)
    assert sorted(tuple(r) for r in read_store(spark, path).collect()) == full


def test_correction_after_compaction_replaces_and_removes_stays(spark, tmp_out):
    def rows(*stays):  # made-up deliveries: (key, month, nights)
        made = [dict(finess="F1", cle_rsa=k, annee=2023, mois=m, duree=d) for k, m, d in stays]
        return spark.createDataFrame([tuple(r.get(c) for c in RSA.fieldNames()) for r in made], RSA)
    first, corrected = rows(("1", 1, 2), ("1", 2, 9), ("2", 2, 4)), rows(("1", 2, 3))
    found = []
    for name in ("plain", "compacted"):
        path = os.path.join(tmp_out, name)
        merge_extracts(spark, first, path)
        if name == "compacted":
            compact_store(spark, path)
            compact_store(spark, path)
        merge_extracts(spark, corrected, path, force=[("F1", 2023, 2)])
        found.append([(r.cle_rsa, r.mois, r.duree) for r in read_store(spark, path).collect()])
    assert found == [[("1", 2, 3)]] * 2


def test_rows_without_a_key_are_not_stored(spark, tmp_out):
    rsa = _rsa(spark).limit(50)
    bad = rsa.withColumn("finess", F.lit(None).cast("string")).unionByName(rsa.withColumn("annee", F.lit(None).cast("int")))
    whole = merge_extracts(spark, rsa.unionByName(bad), os.path.join(tmp_out, "store"))
    assert whole.where("finess is null or annee is null").count() == 0
    assert whole.count() == rsa.select("finess", "cle_rsa").distinct().count()
