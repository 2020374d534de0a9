import pytest

from staylens.plans import classification as C
from staylens.plans.query_sql import sql_text

from .conftest import data_dir
from .helpers import assert_same_rows

QUERIES = ["ipa_specialty_lists"]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_classification_matches_sql(spark, name, sf):
    root = data_dir(sf)
    assert_same_rows(getattr(C, name)(spark, root), root, sql_text(name))


def test_all_classes_non_empty_at_sf001(spark):
    rows = {r.var: r.n for r in C.class_labels(spark, data_dir("sf0.01")).collect()}
    assert len(rows) == 23
    for var, n in rows.items():
        if var.startswith("groupe_d_"):
            assert n is None
        else:
            assert n > 0, var


def test_group_a_never_in_b_or_c(spark):
    members = C.ipa_stay_classes(spark, data_dir("odd"))
    a = members.where("var like 'groupe_a_%'").select("finess", "cle_rsa").distinct()
    bc = members.where("var not like 'groupe_a_%'").select("finess", "cle_rsa").distinct()
    assert a.join(bc, ["finess", "cle_rsa"]).count() == 0


def test_report_sums_to_group_counts(spark):
    root = data_dir("sf0.001")
    per_class = {}
    for r in C.ipa_report(spark, root).collect():
        per_class[r.var] = per_class.get(r.var, 0) + r.n
    counts = {}
    for q in (C.ipa_counts_a, C.ipa_counts_b, C.ipa_counts_c):
        counts.update({r.var: r.n for r in q(spark, root).collect()})
    assert per_class == counts


def _classify(spark, root, rules=None):
    from staylens.operators import ipa
    from staylens.sources.tables import read_table
    tables = [read_table(spark, root, n) for n in ("rsa", "rsa_um", "actes", "ipa_lists")]
    return ipa.memberships(ipa.classify(*tables, rules=rules))


def _counts(members):
    return {r.var: r["count"] for r in members.groupBy("var").count().collect()}


def test_user_rule_restating_a_default_changes_nothing(spark):
    from staylens.operators import ipa
    root = data_dir("odd")
    same = {"groupe_b_1": ipa.b_flags()["groupe_b_1"], "groupe_a_2": ipa.a_flags()["groupe_a_2"]}
    assert _counts(_classify(spark, root, same)) == _counts(_classify(spark, root))


def test_user_rule_adds_a_class_under_its_group_precedence(spark):
    from pyspark.sql import functions as F
    from staylens.sources.tables import read_table
    root = data_dir("sf0.001")
    base = _counts(_classify(spark, root))
    members = _classify(spark, root, {"groupe_c_99": F.col("agean") >= 80})
    got = _counts(members)
    assert got.get("groupe_c_99", 0) > 0
    assert {k: v for k, v in got.items() if k[:9] in ("groupe_a_", "groupe_b_")} == \
        {k: v for k, v in base.items() if k[:9] in ("groupe_a_", "groupe_b_")}
    new = members.where("var = 'groupe_c_99'").select("finess", "cle_rsa")
    in_a = members.where("var like 'groupe_a_%'").select("finess", "cle_rsa").distinct()
    assert new.join(in_a, ["finess", "cle_rsa"]).count() == 0
    ages = read_table(spark, root, "rsa").select("finess", "cle_rsa", "agean").distinct()
    assert new.join(ages, ["finess", "cle_rsa"]).where("NOT agean >= 80 OR agean IS NULL").count() == 0


@pytest.mark.parametrize("name", ["groupe_b_2", "groupe_c_76", "groupe_d_1", "groupe_a_", "other"])
def test_user_rule_names_must_be_stay_rule_classes(spark, name):
    from pyspark.sql import functions as F
    with pytest.raises(ValueError):
        _classify(spark, data_dir("sf0.001"), {name: F.lit(True)})


def test_report_refuses_stay_keys_whose_rows_differ(spark, tmp_out):
    import os
    from pyspark.sql import functions as F
    from staylens.sources.tables import read_table, table_path
    src = data_dir("sf0.001")
    store = os.path.join(tmp_out, "store")
    for name in ("rsa_um", "actes", "ipa_lists"):
        read_table(spark, src, name).write.parquet(table_path(store, name))
    rsa = read_table(spark, src, "rsa")
    one = rsa.orderBy("finess", "cle_rsa").limit(1)
    # A made-up second delivery of one stay that differs from the first in its duration.
    changed = one.withColumn("duree", F.coalesce(F.col("duree"), F.lit(0)) + 1).select(*rsa.columns)
    rsa.unionByName(one).unionByName(changed).write.parquet(table_path(store, "rsa"))
    with pytest.raises(C.ConflictingStaysError):
        C.ipa_report_job(spark, store, os.path.join(tmp_out, "report"))
    assert not os.path.exists(os.path.join(tmp_out, "report"))
    # Exact copies alone are accepted.
    copies = os.path.join(tmp_out, "copies")
    for name in ("rsa_um", "actes", "ipa_lists"):
        read_table(spark, src, name).write.parquet(table_path(copies, name))
    rsa.unionByName(one).write.parquet(table_path(copies, "rsa"))
    assert C.ipa_report_job(spark, copies, os.path.join(tmp_out, "ok")).count() > 0
