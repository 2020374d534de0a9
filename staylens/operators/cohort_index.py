"""All cohort definitions of a catalogue at once, through an index of their code prefixes.

Every prefix that a definition names becomes a row of the index: where codes are looked for (case group,
diagnosis position, procedure), the prefix, the definition and the criterion it meets.  Each code of a stay
is looked up by its beginnings, and the criteria found are merged per stay and definition as bits.  So the
plan is the same for ten definitions or ten thousand, and codes that nobody asks for never leave their task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import STAY_KEY
from .lookups import checked_broadcast
from .stays import by_stay, unique_stays

GHM, DIAGS, ACTES, EXCLUDED = 1, 2, 4, 8
#: Where codes stand: the case group, the diagnosis positions, the procedures.
IN_GHM, POSITIONS, IN_ACTES = 0, (1, 2, 5), 9


def definitions(cohorts: DataFrame) -> DataFrame:
    """Catalogue rows with a number, without NULL list elements, and with the criteria a stay must meet as bits.

    A definition without any code criterion looks for case groups with an empty beginning, so for all.
    """
    lists = ("diags", "positions_diags", "diags_exclus", "ghm", "actes", "vars")
    clean = cohorts.distinct().withColumns(
        {c: F.coalesce(F.array_compact(c), F.array().cast(cohorts.schema[c].dataType)) for c in lists})
    some = lambda c, bit: F.when(F.size(c) > 0, bit).otherwise(0)
    needed = some("ghm", GHM) + some("diags", DIAGS) + some("actes", ACTES)
    return clean.withColumn("needed", needed).withColumns({
        "ghm": F.when(F.col("needed") == 0, F.array(F.lit(""))).otherwise(F.col("ghm")),
        "needed": F.when(F.col("needed") == 0, GHM).otherwise(F.col("needed")),
        "number": F.expr("row_number() over (order by theme, cohorte)")})


def prefix_index(defs: DataFrame) -> DataFrame:
    """``(place, prefix, number, bit)``: which criterion of which definition a code at ``place`` meets."""
    everywhere = F.array(*map(F.lit, POSITIONS))
    positions = F.when(F.size("positions_diags") > 0, F.col("positions_diags")).otherwise(everywhere)

    def rows(places: Column, prefixes: str, bit: int) -> DataFrame:
        return (defs.select("number", F.explode(places).alias("place"), prefixes)
                .select("place", F.explode(prefixes).alias("prefix"), "number", F.lit(bit).alias("bit")))

    return (rows(F.array(F.lit(IN_GHM)), "ghm", GHM).unionByName(rows(positions, "diags", DIAGS))
            .unionByName(rows(everywhere, "diags_exclus", EXCLUDED))
            .unionByName(rows(F.array(F.lit(IN_ACTES)), "actes", ACTES)).distinct())


def _codes(rsa: DataFrame, das: DataFrame, actes: DataFrame) -> DataFrame:
    """``(finess, cle_rsa, place, code)`` for every code of the stays; blank diagnoses are none."""
    at = lambda place, c: F.struct(F.lit(place).alias("place"), F.col(c).alias("code"))
    own = rsa.select(*STAY_KEY, F.inline(F.array(at(IN_GHM, "ghm"), at(1, "dp"), at(2, "dr"))))
    return (own.unionByName(das.select(*STAY_KEY, F.lit(5).alias("place"), F.col("diag").alias("code")))
            .where((F.col("code") != "") | (F.col("place") == IN_GHM))
            .unionByName(actes.select(*STAY_KEY, F.lit(IN_ACTES).alias("place"), F.col("cdccam").alias("code")))
            .where(F.col("code").isNotNull()))


def run_catalogue(cohorts: DataFrame, rsa: DataFrame, das: DataFrame, actes: DataFrame) -> DataFrame:
    """One row per definition and matching stay: ``(theme, cohorte, finess, cle_rsa, variables)``.

    ``variables`` has ``(nom, valeur)`` for each name in the definition's ``vars``, in that order: a stay column as
    text, or ``actes``, the stay's procedure codes in order, joined by commas.  Unknown names have a NULL value.
    """
    defs = definitions(cohorts)
    index = prefix_index(defs)
    # At most one row for each possible length of a prefix, and for each stay column.
    lengths = [r[0] for r in index.select(F.length("prefix")).distinct().collect()]
    asked = {r[0] for r in defs.select(F.explode("vars").alias("v")).distinct()
             .where(F.col("v").isin([*rsa.columns, "actes"])).collect()}
    beginnings = F.explode(F.array(*[F.struct(F.lit(n).alias("n"), F.substring("code", 1, n).alias("prefix"))
                                     for n in lengths] or [F.struct(F.lit(0).alias("n"), F.lit("").alias("prefix"))]))
    found = (_codes(rsa, das, actes).select(*STAY_KEY, "place", F.length("code").alias("size"), beginnings.alias("x"))
             .where("x.n <= size").select(*STAY_KEY, "place", "x.prefix")
             .join(checked_broadcast(index), ["place", "prefix"]))
    # All partitioned by stay alike, so that their joins need no second shuffle.
    largest = max(df.count() for df in (rsa, das, actes))
    met = by_stay(found, largest).groupBy(*STAY_KEY, "number").agg(F.expr("bit_or(bit)").alias("met"))
    wanted = defs.select("number", "theme", "cohorte", "needed", "vars", "dureemax", "agemin", "agemax")
    columns = [c for c in rsa.columns if c in asked]
    stays = unique_stays(by_stay(rsa, largest), [*{"duree": 0, "agean": 0, **dict.fromkeys(columns)}])
    within = lambda bound, test: F.col(bound).isNull() | F.coalesce(test, F.lit(False))
    hits = (met.join(checked_broadcast(wanted), "number").where("met = needed").join(stays, STAY_KEY)
            .where(within("dureemax", F.col("duree") <= F.col("dureemax"))
                   & within("agemin", F.col("agean") >= F.col("agemin"))
                   & within("agemax", F.col("agean") <= F.col("agemax"))))
    values = {c: F.col(c).cast("string") for c in columns}
    if "actes" in asked:
        done = (by_stay(actes.where(F.col("cdccam").isNotNull()), largest).groupBy(*STAY_KEY)
                .agg(F.array_join(F.sort_array(F.collect_list("cdccam")), ",").alias("_actes")))
        hits = hits.join(done, STAY_KEY, "left")
        values["actes"] = F.coalesce("_actes", F.lit(""))

    def value(name: Column) -> Column:
        """The variable called ``name``; only those that the definition asks for are turned into text."""
        found = F.when(F.lit(False), F.lit(None).cast("string"))
        for known, text in values.items():
            found = found.when(name == known, text)
        return found

    return hits.select(
        "theme", "cohorte", *STAY_KEY,
        F.transform("vars", lambda v: F.struct(v.alias("nom"), value(v).alias("valeur"))).alias("variables"))


def unknown_variables(cohorts: DataFrame, rsa: DataFrame) -> DataFrame:
    """``(theme, cohorte, nom)``: variables that definitions ask for and no stay has."""
    return (cohorts.select("theme", "cohorte", F.explode("vars").alias("nom")).distinct()
            .where(~F.col("nom").isin([*rsa.columns, "actes"])))
