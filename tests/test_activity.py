import pytest

from staylens.plans import reports
from staylens.plans.query_sql import sql_text

from .conftest import data_dir
from .helpers import assert_same_rows


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_activity_summary_matches_sql(spark, sf):
    root = data_dir(sf)
    assert_same_rows(reports.activity_summary(spark, root), root, sql_text("activity_summary"))


def test_activity_summary_has_eleven_rows(spark):
    rows = reports.activity_summary(spark, data_dir("sf0.001")).orderBy("num").collect()
    assert [r.num for r in rows] == list(range(1, 12))
    assert rows[7].rubrique.startswith(" ")
