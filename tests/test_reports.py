import pytest

from staylens.plans import reports

from .conftest import data_dir

REPORTS = ["activity_summary", "activity_by_month", "activity_by_facility",
           "activity_by_facility_month", "out_of_period", "entry_modes", "exit_modes",
           "entry_mode_shares", "case_mix", "case_mix_by_facility", "unit_supplements",
           "grouping_errors", "drugs_by_indication", "procedure_frequency",
           "case_group_labels", "grouping_errors_by_facility", "drug_cost_by_facility"]


def test_case_mix_is_ordered(spark):
    rows = reports.case_mix(spark, data_dir("sf0.001")).collect()
    keys = [(-r.n, r.anseqta, r.ghm) for r in rows]
    assert keys == sorted(keys)


def test_shares_sum_to_one(spark):
    rows = reports.entry_mode_shares(spark, data_dir("odd")).collect()
    assert abs(sum(r.p for r in rows) - 1.0) < 1e-9


def test_monthly_summary_adds_up(spark):
    root = data_dir("odd")
    total = {r.num: r.valeur for r in reports.activity_summary(spark, root).collect()}
    by_month = {}
    for r in reports.activity_by_month(spark, root).collect():
        by_month[r.num] = by_month.get(r.num, 0) + r.valeur
    assert by_month == total


def test_facility_errors_add_up(spark):
    root = data_dir("odd")
    total = {r.eg: r.nb_erreurs for r in reports.grouping_errors(spark, root).collect()}
    per = {}
    for r in reports.grouping_errors_by_facility(spark, root).collect():
        per[r.eg] = per.get(r.eg, 0) + r.nb_erreurs
    assert per == total
