"""Cohort selection from declarative criteria.

A cohort spec is a small set of criteria.  Criteria combine with AND, the
values of one criterion with OR, and an absent criterion matches every stay.

=============== ====================================================
``diags``       some diagnosis starts with one of the prefixes
``positions_diags`` limits ``diags`` to these positions (1 principal,
                2 related, 5 associated)
``diags_exclus`` no diagnosis, at any position, starts with a prefix
``ghm``         the case group starts with one of the prefixes
``actes``       some procedure code starts with one of the prefixes
``dureemax``    inclusive upper bound on ``duree``
``agemin``, ``agemax`` inclusive bounds on ``agean``
=============== ====================================================

Prefixes are case-sensitive on codes as delivered; a NULL duration or age
fails a bound on it.

Plan: stays are first narrowed by the stay-level criteria of the spec (or of
any spec of a batch), which reach the Parquet scan.  Stay rows, diagnoses and
procedures are stacked and gathered per stay by one aggregate (one shuffle),
then the array criteria are higher-order ``exists`` tests.  A batch evaluates all
its specs in one pass and explodes the names of the cohorts a stay matches.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import STAY_KEY
from .lookups import BROADCAST_MAX_ROWS

PREPARED_COLUMNS = ["finess", "cle_rsa", "ghm", "duree", "agean", "diags", "actes"]


def _strs(v) -> tuple[str, ...] | None:
    if v is None:
        return None
    if isinstance(v, str):
        return (v,)
    return tuple(str(x) for x in v)


def _ints(v) -> tuple[int, ...] | None:
    if v is None:
        return None
    if isinstance(v, (int, float)):
        return (int(v),)
    return tuple(int(x) for x in v)


def _int(v) -> int | None:
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        if len(v) != 1:
            raise ValueError(f"expected one number, got {v!r}")
        v = v[0]
    return int(v)


def _any_prefix(x: Column, prefixes: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [x.startswith(p) for p in prefixes])


@dataclass(frozen=True)
class CohortSpec:
    """One cohort definition; see the module docstring for the criteria."""

    diags: tuple[str, ...] | None = None
    positions_diags: tuple[int, ...] | None = None
    diags_exclus: tuple[str, ...] | None = None
    ghm: tuple[str, ...] | None = None
    actes: tuple[str, ...] | None = None
    dureemax: int | None = None
    agemin: int | None = None
    agemax: int | None = None

    @classmethod
    def from_dict(cls, spec: Mapping) -> "CohortSpec":
        known = {f.name for f in fields(cls)}
        unknown = set(spec) - known
        if unknown:
            raise ValueError(f"unknown cohort criteria {sorted(unknown)}; known: {sorted(known)}")
        return cls(diags=_strs(spec.get("diags")), positions_diags=_ints(spec.get("positions_diags")),
                   diags_exclus=_strs(spec.get("diags_exclus")), ghm=_strs(spec.get("ghm")),
                   actes=_strs(spec.get("actes")), dureemax=_int(spec.get("dureemax")),
                   agemin=_int(spec.get("agemin")), agemax=_int(spec.get("agemax")))

    def to_dict(self) -> dict:
        return {k: (list(v) if isinstance(v, tuple) else v) for k, v in asdict(self).items()
                if v is not None}

    def stay_predicate(self) -> Column | None:
        """The criteria on stay columns only (case group, duration, age), or None."""
        terms = []
        if self.ghm:
            terms.append(_any_prefix(F.col("ghm"), self.ghm))
        if self.dureemax is not None:
            terms.append(F.col("duree") <= F.lit(self.dureemax))
        if self.agemin is not None:
            terms.append(F.col("agean") >= F.lit(self.agemin))
        if self.agemax is not None:
            terms.append(F.col("agean") <= F.lit(self.agemax))
        if not terms:
            return None
        return F.coalesce(reduce(lambda a, b: a & b, terms), F.lit(False))

    def predicate(self) -> Column:
        """The whole spec over a prepared stay (``diags`` and ``actes`` arrays)."""
        terms = []
        stay = self.stay_predicate()
        if stay is not None:
            terms.append(stay)
        if self.diags:
            positions = list(self.positions_diags or [])

            def match(d: Column) -> Column:
                hit = _any_prefix(d["diag"], self.diags)
                return (d["position"].isin(positions) & hit) if positions else hit
            terms.append(F.exists("diags", match))
        if self.diags_exclus:
            terms.append(~F.exists("diags", lambda d: _any_prefix(d["diag"], self.diags_exclus)))
        if self.actes:
            terms.append(F.exists("actes", lambda a: _any_prefix(a, self.actes)))
        if not terms:
            return F.lit(True)
        return F.coalesce(reduce(lambda a, b: a & b, terms), F.lit(False))


def as_spec(spec: CohortSpec | Mapping) -> CohortSpec:
    return spec if isinstance(spec, CohortSpec) else CohortSpec.from_dict(spec)


def prepare(rsa: DataFrame, das: DataFrame, actes: DataFrame,
            stay_filter: Column | None = None) -> DataFrame:
    """One row per stay with ``ghm``, ``duree``, ``agean`` and its child codes as arrays.

    ``diags`` holds the distinct ``(position, diag)`` pairs (principal 1,
    related 2, associated 5) sorted by position then code; ``actes`` holds
    every procedure code of the stay, repeats kept, sorted.  Stays without
    children get empty arrays, never NULL.  ``stay_filter`` (on ``ghm``,
    ``duree``, ``agean``) narrows the stays; it is pushed into the stay scan.

    The stay rows, associated diagnoses and procedures are stacked and
    gathered by one aggregate on the stay key: a single shuffle, with a
    map-side partial step that collapses stay copies and repeated diagnoses.
    Child rows of keys without a (selected) stay are dropped after it.
    """
    stays = rsa if stay_filter is None else rsa.where(stay_filter)
    if stay_filter is not None:
        # A selective spec leaves few candidate stays: when their count is
        # under the broadcast bound, child rows of other stays are dropped
        # map-side, before the shuffle.
        candidates = stays.select(*STAY_KEY)
        if candidates.count() <= BROADCAST_MAX_ROWS:
            das = das.join(F.broadcast(candidates), STAY_KEY, "left_semi")
            actes = actes.join(F.broadcast(candidates), STAY_KEY, "left_semi")
    diag_t = "struct<position:int,diag:string>"
    none_diag, none_str, none_int = F.lit(None).cast(diag_t), F.lit(None).cast("string"), F.lit(None).cast("int")
    stay_rows = stays.select(*STAY_KEY, F.lit(True).alias("_stay"), "ghm", "duree", "agean", "dp", "dr",
                             none_diag.alias("_das"), none_str.alias("_acte"))
    das_rows = das.where(F.col("diag").isNotNull() & (F.col("diag") != "")).select(
        *STAY_KEY, F.lit(None).cast("boolean").alias("_stay"), none_str.alias("ghm"),
        none_int.alias("duree"), none_int.alias("agean"), none_str.alias("dp"), none_str.alias("dr"),
        F.struct(F.lit(5).alias("position"), F.col("diag").alias("diag")).alias("_das"),
        none_str.alias("_acte"))
    acte_rows = actes.select(
        *STAY_KEY, F.lit(None).cast("boolean").alias("_stay"), none_str.alias("ghm"),
        none_int.alias("duree"), none_int.alias("agean"), none_str.alias("dp"), none_str.alias("dr"),
        none_diag.alias("_das"), F.col("cdccam").alias("_acte"))
    grouped = (stay_rows.unionByName(das_rows).unionByName(acte_rows)
               .groupBy(*STAY_KEY)
               .agg(F.max("_stay").alias("_stay"), F.max("ghm").alias("ghm"), F.max("duree").alias("duree"),
                    F.max("agean").alias("agean"), F.max("dp").alias("dp"), F.max("dr").alias("dr"),
                    F.collect_set("_das").alias("_das"), F.collect_list("_acte").alias("_actes"))
               .where(F.col("_stay")))

    def own(pos: int, c: str) -> Column:
        return F.when(F.col(c).isNotNull() & (F.col(c) != ""),
                      F.struct(F.lit(pos).alias("position"), F.col(c).alias("diag")))

    diags = F.sort_array(F.array_distinct(F.concat(
        F.array_compact(F.array(own(1, "dp"), own(2, "dr"))), F.col("_das"))))
    return grouped.select(*STAY_KEY, "ghm", "duree", "agean", diags.alias("diags"),
                          F.sort_array("_actes").alias("actes"))


def select_cohort(rsa: DataFrame, das: DataFrame, actes: DataFrame,
                  spec: CohortSpec | Mapping, columns: Sequence[str] = ("duree", "ghm", "actes")
                  ) -> DataFrame:
    """Stays matching one spec, with the key and ``columns``."""
    s = as_spec(spec)
    prepared = prepare(rsa, das, actes, s.stay_predicate())
    return prepared.where(s.predicate()).select(*STAY_KEY, *columns)


def run_cohorts(rsa: DataFrame, das: DataFrame, actes: DataFrame,
                specs: Mapping[str, CohortSpec | Mapping],
                columns: Sequence[str] = ("duree", "ghm", "actes")) -> DataFrame:
    """All named specs in one pass: one row per (cohort, matching stay)."""
    parsed = {name: as_spec(s) for name, s in specs.items()}
    if not parsed:
        raise ValueError("no cohort specs given")
    stay_preds = [s.stay_predicate() for s in parsed.values()]
    prefilter = None if any(p is None for p in stay_preds) else reduce(lambda a, b: a | b, stay_preds)
    prepared = prepare(rsa, das, actes, prefilter)
    names = F.array_compact(F.array(*[F.when(s.predicate(), F.lit(n)) for n, s in parsed.items()]))
    return (prepared.select(F.explode(names).alias("cohort"), *STAY_KEY, *columns))


# --- catalogue --------------------------------------------------------------

def load_catalogue(path: str | None = None, spark: SparkSession | None = None) -> list[dict]:
    """Cohort definitions ``{theme, cohort, spec}`` from a JSON file, or from all files of a folder.

    Without a path, the example catalogue shipped with the library is used.
    With a session, the file is read through Spark's file systems, so a
    catalogue kept on cluster storage (HDFS, object stores) can be named;
    catalogues are small configuration files, read whole.
    """
    if path is None:
        texts = [resources.files("staylens.operators").joinpath("cohort_catalogue.json").read_text("utf-8")]
    elif spark is not None:
        files = spark.read.option("wholetext", True).option("encoding", "UTF-8").text(path).collect()
        texts = [r.value for r in files]
    else:
        with open(path, encoding="utf-8") as fh:
            texts = [fh.read()]
    entries = [e for text in texts for e in json.loads(text)["cohorts"]]
    for e in entries:
        CohortSpec.from_dict(e["spec"])
    return entries


def theme_specs(entries: Iterable[dict], theme: str) -> dict[str, CohortSpec]:
    specs = {e["cohort"]: CohortSpec.from_dict(e["spec"]) for e in entries if e["theme"] == theme}
    if not specs:
        raise ValueError(f"no cohort of theme {theme!r}")
    return specs


def catalogue_frame(spark, entries: Iterable[dict]) -> DataFrame:
    rows = [(e["theme"], e["cohort"], json.dumps(CohortSpec.from_dict(e["spec"]).to_dict(),
                                                 sort_keys=True)) for e in entries]
    return spark.createDataFrame(rows, "theme string, cohort string, criteria string")
