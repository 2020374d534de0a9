"""Facilities compared at equal case mix (indirect standardisation).

What a facility shows is set against what its own stays would show at the mean of all facilities'
stays of the same case group and year.  Stays are first counted per facility and case group; the means
come from those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.schemas import STAY_KEY
from .patients import followed_stays, readmissions
from .stays import unique_stays

CASE = ["ghm", "anseqta"]
DIED = "9"  # exit mode


def facility_benchmark(rsa: DataFrame, ano: DataFrame, days: int = 30) -> DataFrame:
    """Observed and expected length of stay, deaths and readmissions per facility.

    Sessions and errors are left out.  ``duree`` covers stays with a positive length, ``deces`` those with a known
    exit mode and ``readmission`` those that can be followed.  ``observe`` and ``attendu`` have the same sum
    over all facilities; ``ratio`` is NULL where nothing is expected.
    """
    stays = unique_stays(rsa, [*CASE, "duree", "schpmsi"], where=~F.col("rsacmd").isin("28", "90"))
    followed = readmissions(followed_stays(rsa, ano), days).select(*STAY_KEY, "readmitted")
    values = {"duree": F.when(F.col("duree") > 0, F.col("duree")),
              "deces": (F.col("schpmsi") == DIED).cast("int"),
              "readmission": F.col("readmitted").cast("int")}
    cells = stays.join(followed, STAY_KEY, "left").groupBy("finess", *CASE).agg(
        *[f(v).alias(f"{name}_{f.__name__}") for name, v in values.items() for f in (F.count, F.sum)])
    measured = F.inline(F.array(*[F.struct(F.lit(name).alias("indicateur"), F.col(f"{name}_count").alias("n"),
                                           F.col(f"{name}_sum").alias("observe")) for name in values]))
    cells = cells.select("finess", *CASE, measured).where("n > 0")
    alike = Window.partitionBy("indicateur", *CASE)
    expected = F.col("n") * F.sum("observe").over(alike) / F.sum("n").over(alike)
    return (cells.withColumn("attendu", expected).groupBy("finess", "indicateur")
            .agg(F.sum("n").alias("n"), F.sum("observe").alias("observe"), F.sum("attendu").alias("attendu"))
            .withColumn("ratio", F.col("observe") / F.nullif("attendu", F.lit(0.0))))
