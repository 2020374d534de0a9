"""Plan properties: results do not depend on how the input files are split, lookups
are joined by broadcast, and the reports run no Python code on executors."""

import os
import re

import pytest
from pyspark.sql import functions as F

from staylens.plans import classification, cohorts, reports, valuation
from staylens.sources.tables import TABLES, read_table, table_path

from .conftest import data_dir
from .helpers import _norm

# Queries of the form f(spark, root) that only read the store.
PURE = [reports.activity_summary, reports.activity_by_month, reports.activity_by_facility,
        reports.out_of_period, reports.entry_modes, reports.exit_modes,
        reports.entry_mode_shares, reports.case_mix, reports.case_mix_by_facility,
        reports.unit_supplements, reports.grouping_errors, reports.drugs_by_indication,
        reports.procedure_frequency, reports.case_group_labels,
        reports.grouping_errors_by_facility, reports.drug_cost_by_facility,
        classification.ipa_excluded, classification.ipa_flags_a, classification.ipa_flags_b,
        classification.ipa_flags_c, classification.ipa_cardiac_exception,
        classification.ipa_counts_a, classification.ipa_counts_b, classification.ipa_counts_c,
        classification.class_labels,
        valuation.stay_pricing, valuation.billing_status, valuation.valuation_by_status,
        valuation.valuation_by_facility, valuation.revenue_by_component,
        valuation.length_of_stay_bounds, valuation.long_stay_extra,
        cohorts.cohort_prepare, cohorts.cohort_batch]

# Queries that join a stay-level table to a lookup (tariffs, code lists, labels).
WITH_LOOKUP = [reports.procedure_frequency, classification.ipa_counts_b,
               valuation.valuation_by_status, valuation.length_of_stay_bounds,
               valuation.long_stay_extra]

PYTHON_NODE = re.compile(r"EvalPython|InPandas|InArrow|PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(df):
    return sorted((_norm(tuple(r)) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def resplit_store(spark, tmp_path_factory):
    """The odd store rewritten with every table spread over seven shuffled files."""
    src = data_dir("odd")
    out = str(tmp_path_factory.mktemp("resplit"))
    for name in TABLES:
        if os.path.exists(table_path(src, name)):
            (read_table(spark, src, name).orderBy(F.rand(7)).repartition(7)
             .write.parquet(table_path(out, name)))
    return out


@pytest.mark.parametrize("query", PURE, ids=lambda f: f.__name__)
def test_results_do_not_depend_on_file_splits(spark, resplit_store, query):
    assert _rows(query(spark, resplit_store)) == _rows(query(spark, data_dir("odd")))


@pytest.mark.parametrize("query", PURE, ids=lambda f: f.__name__)
def test_reports_run_no_python_on_executors(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    assert not PYTHON_NODE.search(plan), plan


@pytest.mark.parametrize("query", WITH_LOOKUP, ids=lambda f: f.__name__)
def test_lookups_are_broadcast(spark, query):
    assert "BroadcastExchange" in _plan(query(spark, data_dir("sf0.001")))


def test_python_nodes_are_recognised(spark):
    from pyspark.sql.functions import udf
    batched = spark.range(3).mapInPandas(lambda it: it, "id long")
    per_row = spark.range(3).select(udf(lambda x: x, "long")("id"))
    assert PYTHON_NODE.search(_plan(batched)) and PYTHON_NODE.search(_plan(per_row))
