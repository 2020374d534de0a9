"""Activity summary (e-PMSI table 1.D.2.RTP) and its breakdowns.

Eleven counts over the delivered stays: stays, error stays (major category
90), inter-facility stays, stays in tariff group 9999, session stays and
sessions, zero-night stays, stays and days with nights, and stays reassigned
to the short-stay unit.

Plan: one deduplication shuffle on the stay key, then a single aggregate of
conditional counts (``count_if`` style sums, not distinct counts: the rows
are already unique per stay, so no ``Expand`` multiplies them), then the
eleven columns become eleven rows.  With ``by`` columns the second aggregate
is grouped; its partial step runs map-side, so a facility holding a third of
all stays does not slow one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import count_true, in_set, sum_where
from .stays import unique_stays

# Row labels of the activity summary, in report order (num 1 to 11), as the
# e-PMSI table names them.  Label 8 starts with a space.
ACTIVITY_LABELS = (
    "Nb de RSA transmis",
    "Nb de RSA en CMD 90 (*)",
    "Nb de RSA prestation inter-établissement",
    "Nb de RSA en GHS 9999",
    "Nb de RSA séances",
    "Nb de séances",
    "Nb de RSA DS=0",
    " dont Nb de J ou T0",
    "Nb de RSA hors séjour sans nuitée",
    "Nb de journées hors séjour sans nuitée",
    "Nb de RSA en UHCD réaffecté",
)

ACTIVITY_COLUMNS = ["rsacmd", "typesej", "noghs", "nbseance", "duree", "rsacompx", "uhcd"]


def _measures():
    c = F.col
    not_error = c("rsacmd") != "90"
    zero_night = (c("duree") == 0) & (c("rsacmd") != "28") & not_error
    return [
        F.count(F.lit(1)).cast("long"),
        count_true(c("rsacmd") == "90"),
        count_true(c("typesej") == "B"),
        count_true((c("noghs") == "9999") & not_error),
        count_true(c("rsacmd") == "28"),
        sum_where("nbseance", c("rsacmd") == "28"),
        count_true(zero_night),
        # Measure 8 follows the table row's definition exactly (zero-night
        # stays with severity J or T), although that definition is known to
        # be doubtful and no corrected one is published.
        count_true(zero_night & in_set("rsacompx", ["J", "T"])),
        count_true((c("duree") > 0) & not_error),
        sum_where("duree", not_error),
        count_true(c("uhcd") == 1),
    ]


def activity_measures(rsa: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The eleven measures as rows ``(*by, num, rubrique, valeur)``.

    A comparison on a NULL value is false and sums skip NULLs; over no stays
    every measure is 0 (and without ``by`` the eleven rows are still there).
    """
    by = list(by)
    stays = unique_stays(rsa, by + ACTIVITY_COLUMNS)
    aggs = [m.alias(f"m{i}") for i, m in enumerate(_measures(), start=1)]
    wide = stays.groupBy(*by).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(i).alias("num"), F.lit(label).alias("rubrique"),
                 F.col(f"m{i}").alias("valeur"))
        for i, label in enumerate(ACTIVITY_LABELS, start=1)
    ])
    return wide.select(*by, F.inline(rows))


def activity_summary(rsa: DataFrame) -> DataFrame:
    """Table 1.D.2.RTP over all delivered stays: 11 rows ``(num, rubrique, valeur)``."""
    return activity_measures(rsa)


def activity_by_month(rsa: DataFrame) -> DataFrame:
    """The summary per discharge month ``moissor`` (a NULL month is its own group)."""
    return activity_measures(rsa, ["moissor"])


def activity_by_facility(rsa: DataFrame) -> DataFrame:
    """The summary per facility and extract year, for multi-facility stores."""
    return activity_measures(rsa, ["finess", "annee"])


def activity_by_facility_month(rsa: DataFrame) -> DataFrame:
    """The summary per facility and discharge month, for monthly monitoring."""
    return activity_measures(rsa, ["finess", "moissor"])
