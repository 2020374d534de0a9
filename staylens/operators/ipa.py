"""Authorised-activity classification of stays (e-PMSI table 1.D.2.IPA).

Stays are sorted into classes of three groups: A (obstetrics and
neonatology), B (highly specialised activities) and C (cancer treatment,
interventional cardiology, dialysis).  Some classes follow from the stay's
own codes, three from a procedure listed in that tariff year's specialty
annex, and one exception list cancels cardiac surgery.  Precedence between
groups: A excludes excluded stays; B excludes excluded stays and stays of
group A; C excludes group A only, so excluded stays and group B stays may
still count in C.

Plan, reading each table once and shuffling once (see :func:`classify`):

1. Each stay row gets every code flag as a nullable boolean.
2. Procedures are joined to all code lists at once (a size-checked
   broadcast of the lists); each matching row becomes one boolean per list
   and year.  Unit passages with a '07' type become a boolean too.
3. The three kinds of rows are stacked and reduced per stay by one
   hash aggregate of ``max`` over booleans, whose map-side partial step
   collapses stay copies and repeated procedures before the shuffle.
4. Exclusions and precedence are one projection; the class memberships
   are an ``explode`` of the true ones.

Flag rules follow the published three-valued logic: a comparison on a NULL
code is unknown, a stay with an unknown flag in a group is absent from that
group's flag table, and set membership (``in``) of a NULL code is false.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes as K
from ..functions.exprs import flag_sum_positive, in_ranges, in_set, is_eq, prefix, root, trimmed
from ..functions.labels import CLASS_LABELS
from ..sources.schemas import STAY_KEY
from .lookups import checked_broadcast
from .stays import row_hash, unique_stays

EXCEPTION_LIST = "a_033"
ANNEX_LIST = "annexes_ipa"
# Years of the specialty annexes that the classification reads.
ANNEX_YEARS = ("2022", "2023")
# Title patterns that pick each specialty annex, and the class it grants.
SPECIALTIES = {"chirurgie": "groupe_b_2", "radiologie": "groupe_b_5", "cardio": "groupe_c_76"}
EXCEPTION_TAG = "a033"

A_CLASSES = ["groupe_a_1", "groupe_a_2", "groupe_a_3", "groupe_a_4"]
B_CODE_CLASSES = ["groupe_b_1", "groupe_b_3", "groupe_b_4"]
C_CODE_CLASSES = ["groupe_c_71", "groupe_c_72", "groupe_c_73", "groupe_c_74", "groupe_c_75",
                  "groupe_c_81", "groupe_c_82"]
PROCEDURE_CLASSES = ["groupe_b_2", "groupe_b_5", "groupe_c_76"]

STAY_COLUMNS = ["rsacmd", "typesej", "ghm", "dp", "dr", "nbrum", "nbsupnn1", "nbsupnn2",
                "nbsupnn3", "rsatype", "noghs", "anseqta"]


# --- code lists -------------------------------------------------------------

def exception_codes(ipa_lists: DataFrame) -> DataFrame:
    """Codes of the cardiac-surgery exception list, trimmed; year and phase ignored."""
    return (ipa_lists.where(F.col("liste") == EXCEPTION_LIST)
            .select(trimmed("code").alias("code")).distinct())


def specialty_list(ipa_lists: DataFrame, pattern: str = "chirurgie") -> DataFrame:
    """One specialty's ``(code, anseqta)`` from the annexes whose title matches ``pattern``.

    Only the annexes of the years the classification reads are used; the
    match is a case-sensitive regular expression on the title, codes are
    trimmed.  A code may belong to several specialties.
    """
    return (ipa_lists.where((F.col("liste") == ANNEX_LIST) & in_set("anseqta", ANNEX_YEARS)
                            & F.col("titre").rlike(pattern))
            .select(trimmed("code").alias("code"), "anseqta").distinct())


def code_list_tags(ipa_lists: DataFrame) -> DataFrame:
    """All lists as ``(code, tag)``: ``a033`` for the exception list, ``<class>:<year>`` otherwise.

    One scan: each list row yields the tags it grants (a code of an annex
    whose title matches two patterns yields two).
    """
    annex = (F.col("liste") == ANNEX_LIST) & in_set("anseqta", ANNEX_YEARS)
    tags = [F.when(F.col("liste") == EXCEPTION_LIST, F.lit(EXCEPTION_TAG))]
    tags += [F.when(annex & F.col("titre").rlike(p), F.concat(F.lit(cls + ":"), F.col("anseqta")))
             for p, cls in SPECIALTIES.items()]
    return (ipa_lists.select(trimmed("code").alias("code"),
                             F.explode(F.array_compact(F.array(*tags))).alias("tag"))
            .distinct())


def procedure_tags(actes: DataFrame, ipa_lists: DataFrame) -> DataFrame:
    """Per stay with a listed procedure, the set of list tags it hits.

    Procedure codes compare as delivered with the trimmed list codes.  The
    array holds at most one entry per list and year, whatever the number of
    procedures.
    """
    tags = checked_broadcast(code_list_tags(ipa_lists), source=ipa_lists,
                             fanout=len(SPECIALTIES) + 1)
    hits = actes.select(*STAY_KEY, "cdccam").join(tags, F.col("cdccam") == tags.code)
    return hits.groupBy(*STAY_KEY).agg(F.collect_set("tag").alias("tags"))


def unit07_stays(rsa_um: DataFrame) -> DataFrame:
    """Stays having a unit passage whose authorisation type starts with '07'."""
    return (rsa_um.where(prefix("typaut1", "07"))
            .select(*STAY_KEY).distinct().withColumn("has_unit07", F.lit(True)))


# --- flags ------------------------------------------------------------------

def exclusion_by_code() -> F.Column:
    """Error category, inter-facility stay, listed case group, or 22Z03Z without a burn diagnosis."""
    return (is_eq("rsacmd", K.CMD_ERROR) | is_eq("typesej", "B")
            | in_set("ghm", K.EXCLUDED_CASE_GROUPS)
            | (is_eq("ghm", "22Z03Z") & ~in_set("dp", K.BURN_DIAGNOSES)))


def a_flags() -> dict[str, F.Column]:
    c = F.col
    return {
        "groupe_a_1": prefix("dp", "Z36"),
        "groupe_a_2": c("rsacmd") == "14",
        "groupe_a_3": (c("rsacmd") == "15") | ((c("nbsupnn1") + c("nbsupnn2") + c("nbsupnn3")) > 0),
        "groupe_a_4": prefix("dp", "Z31") | (c("dp") == "Z52801"),
    }


def b_flags() -> dict[str, F.Column]:
    c = F.col
    return {
        "groupe_b_1": c("rsacmd") == "27",
        "groupe_b_3": in_set(root("ghm"), K.CARDIAC_SURGERY_ROOTS),
        "groupe_b_4": (root("ghm") == "22Z02") | ((c("ghm") == "22Z03Z") & in_set("dp", K.BURN_DIAGNOSES)),
    }


def c_flags() -> dict[str, F.Column]:
    c = F.col
    cancer_dp = in_ranges("dp", K.CANCER_RANGES)
    cancer_dr = in_ranges("dr", K.CANCER_RANGES)
    # Unlike the burn list, a NULL principal diagnosis makes this test unknown.
    radio_dp = c("dp").isin(list(K.RADIOTHERAPY_DIAGNOSES))
    return {
        "groupe_c_71": (c("rsatype") == "C") & cancer_dp,
        "groupe_c_72": in_set(root("ghm"), K.CHEMOTHERAPY_STAY_ROOTS),
        "groupe_c_73": root("ghm") == "28Z07",
        "groupe_c_74": in_set(root("ghm"), K.RADIOTHERAPY_STAY_ROOTS) & radio_dp & cancer_dr,
        "groupe_c_75": in_set(root("ghm"), K.RADIOTHERAPY_SESSION_ROOTS) & radio_dp & cancer_dr,
        "groupe_c_81": (c("ghm") == "28Z04Z") & (c("noghs") == "9605"),
        "groupe_c_82": (((c("ghm") == "28Z04Z") & in_set("noghs", ["9617", K.GHS_NONE]))
                        | in_set(root("ghm"), K.DIALYSIS_OUT_OF_SCOPE_ROOTS)),
    }


def _group_gate(flags: dict[str, F.Column]) -> F.Column:
    return F.coalesce(flag_sum_positive(list(flags.values())), F.lit(False))


def stays_for_classification(rsa: DataFrame) -> DataFrame:
    return unique_stays(rsa, STAY_COLUMNS)


def flags_a(rsa: DataFrame) -> DataFrame:
    """Group A flags of the stays having any (none unknown)."""
    fa = a_flags()
    return (stays_for_classification(rsa).where(flag_sum_positive(list(fa.values())))
            .select(*STAY_KEY, *[v.alias(k) for k, v in fa.items()]))


def flags_b(rsa: DataFrame) -> DataFrame:
    """Group B code flags (transplants, cardiac surgery, burns) of the stays having any."""
    fb = b_flags()
    return (stays_for_classification(rsa).where(flag_sum_positive(list(fb.values())))
            .select(*STAY_KEY, *[v.alias(k) for k, v in fb.items()]))


def flags_c(rsa: DataFrame) -> DataFrame:
    """Group C code flags (cancer treatment, dialysis) of the stays having any."""
    fc = c_flags()
    return (stays_for_classification(rsa).where(flag_sum_positive(list(fc.values())))
            .select(*STAY_KEY, *[v.alias(k) for k, v in fc.items()]))


def _with_tags(stays: DataFrame, actes: DataFrame, ipa_lists: DataFrame) -> DataFrame:
    return stays.join(procedure_tags(actes, ipa_lists), STAY_KEY, "left")


def _has_exception() -> F.Column:
    return F.coalesce(F.array_contains(F.col("tags"), F.lit(EXCEPTION_TAG)), F.lit(False))


def cardiac_exception(rsa: DataFrame, actes: DataFrame, ipa_lists: DataFrame) -> DataFrame:
    """Group B code flags minus cardiac-surgery stays with a procedure of the exception list.

    The exception removes the stay's whole row of code flags (transplants and
    burns included), not its procedure-listed classes.
    """
    fb = b_flags()
    stays = stays_for_classification(rsa).where(flag_sum_positive(list(fb.values())))
    tagged = _with_tags(stays, actes, ipa_lists)
    keep = ~(fb["groupe_b_3"] & _has_exception())
    return tagged.where(keep).select(*STAY_KEY, *[v.alias(k) for k, v in fb.items()])


def specialty_stays(rsa: DataFrame, actes: DataFrame, ipa_lists: DataFrame,
                    pattern: str) -> DataFrame:
    """Stays with a procedure in the ``pattern`` annex of their own tariff year."""
    cls = SPECIALTIES[pattern]
    codes = checked_broadcast(specialty_list(ipa_lists, pattern), source=ipa_lists)
    hits = (actes.select(*STAY_KEY, "cdccam")
            .join(codes, F.col("cdccam") == codes.code)
            .select(*STAY_KEY, "anseqta").distinct())
    stays = unique_stays(rsa, ["anseqta"])
    return (stays.join(hits, STAY_KEY + ["anseqta"], "left_semi")
            .select(*STAY_KEY, F.lit(True).alias(cls)))


def excluded_by_code(rsa: DataFrame) -> DataFrame:
    """Stays excluded by their own codes: error category, inter-facility, listed case groups."""
    return unique_stays(rsa, ["rsacmd", "typesej", "ghm", "dp"],
                        where=exclusion_by_code()).select(*STAY_KEY)


def excluded_by_unit(rsa: DataFrame, rsa_um: DataFrame) -> DataFrame:
    """Single-unit stays whose unit has a '07' authorisation type."""
    stays = unique_stays(rsa, ["nbrum"], where=is_eq("nbrum", 1))
    return stays.join(unit07_stays(rsa_um), STAY_KEY, "left_semi").select(*STAY_KEY)


def excluded(rsa: DataFrame, rsa_um: DataFrame) -> DataFrame:
    """All exclusions, one row per (stay, reason): ``code`` or ``unit``."""
    return (excluded_by_code(rsa).withColumn("motif", F.lit("code"))
            .unionByName(excluded_by_unit(rsa, rsa_um).withColumn("motif", F.lit("unit"))))


# --- fused classification ---------------------------------------------------

def classify(rsa: DataFrame, rsa_um: DataFrame, actes: DataFrame, ipa_lists: DataFrame,
             rules: Mapping[str, F.Column] | None = None, fingerprint: bool = False) -> DataFrame:
    """One row per stay with every flag, the exclusions and the counted memberships.

    Output columns: the stay key, ``excluded``, ``in_group_a``, and one
    boolean ``member_<class>`` per class with a rule, true when the stay
    counts in that class after the group precedence rules.

    ``rules`` extends the classification through data: each entry names a
    class of group A, B or C (``groupe_a_...``, ``groupe_b_...``,
    ``groupe_c_...``) and gives its rule as a boolean column over the stay
    table.  A known class gets the new rule; a new name adds a class to its
    group, under the group's precedence, with no label.  Classes defined by
    procedure lists and group D cannot be given a stay rule.

    With ``fingerprint``, the output also has ``conflict``: the stay key has
    rows that differ in some column of the stay table (exact copies do not
    conflict).  It is a minimum and maximum of a whole-row hash taken in the
    same aggregate, so checking keys costs no extra pass over the stays.

    Every stay-level flag is computed on the stay rows before any shuffle,
    as a nullable boolean (NULL meaning unknown).  Stay rows, listed
    procedures and '07' units are then stacked and reduced by one aggregate
    on the stay key taking the ``max`` of each flag: rows of the other kinds
    carry NULL, which ``max`` ignores, so an unknown stay flag stays unknown.
    All buffers are booleans, so the aggregate is hash-based with a map-side
    partial step, and the whole classification shuffles once.
    """
    fa, fb, fc = a_flags(), b_flags(), c_flags()
    groups = {"groupe_a_": fa, "groupe_b_": fb, "groupe_c_": fc}
    for name, rule in (rules or {}).items():
        group = groups.get(name[:len("groupe_a_")])
        if group is None or name in PROCEDURE_CLASSES or len(name) <= len("groupe_a_"):
            raise ValueError(f"{name!r} is not a stay-rule class of group A, B or C")
        group[name] = rule
    stay_flags = {**fa, **fb, **fc, "_excl_code": exclusion_by_code(), "_one_unit": is_eq("nbrum", 1)}
    stay_flags.update({f"_year_{y}": F.col("anseqta") == F.lit(y) for y in ANNEX_YEARS})
    tag_names = [EXCEPTION_TAG] + [f"{cls}:{y}" for cls in PROCEDURE_CLASSES for y in ANNEX_YEARS]
    tag_cols = {f"_tag_{i}": t for i, t in enumerate(tag_names)}
    bool_null = F.lit(None).cast("boolean")
    every = [*stay_flags, *tag_cols, "_unit07", "_stay"]

    def row(values: dict[str, F.Column]) -> list[F.Column]:
        return [*STAY_KEY, *[values.get(c, bool_null).alias(c) for c in every]]

    fp = [row_hash(rsa).alias("_fp")] if fingerprint else []
    no_fp = [F.lit(None).cast("long").alias("_fp")] if fingerprint else []
    stays = rsa.select(*row({**stay_flags, "_stay": F.lit(True)}), *fp)
    tags = checked_broadcast(code_list_tags(ipa_lists), source=ipa_lists,
                             fanout=len(SPECIALTIES) + 1)
    hits = (actes.select(*STAY_KEY, "cdccam").join(tags, F.col("cdccam") == tags.code)
            .select(*row({c: F.col("tag") == F.lit(t) for c, t in tag_cols.items()}), *no_fp))
    units = rsa_um.where(prefix("typaut1", "07")).select(*row({"_unit07": F.lit(True)}), *no_fp)
    fp_range = [F.min("_fp").alias("_fp_lo"), F.max("_fp").alias("_fp_hi")] if fingerprint else []
    per_stay = (stays.unionByName(hits).unionByName(units)
                .groupBy(*STAY_KEY).agg(*[F.max(c).alias(c) for c in every], *fp_range)
                .where(F.col("_stay")))

    def flag(c: str) -> F.Column:
        return F.col(c)

    def has(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(False))

    def hit(cls: str) -> F.Column:
        out = F.lit(False)
        for y in ANNEX_YEARS:
            i = tag_names.index(f"{cls}:{y}")
            out = out | (has(f"_year_{y}") & has(f"_tag_{i}"))
        return out

    excl = has("_excl_code") | (has("_one_unit") & has("_unit07"))
    in_a = _group_gate({k: flag(k) for k in fa})
    keep_b_codes = (_group_gate({k: flag(k) for k in fb})
                    & ~(has("groupe_b_3") & has(f"_tag_{tag_names.index(EXCEPTION_TAG)}")))
    gate_c = _group_gate({k: flag(k) for k in fc})
    df = per_stay.select(*STAY_KEY, excl.alias("excluded"), in_a.alias("in_group_a"),
                         keep_b_codes.alias("_keep_b"), gate_c.alias("_gate_c"),
                         *[F.col(c) for c in [*fa, *fb, *fc]],
                         *[hit(c).alias(f"_hit_{c}") for c in PROCEDURE_CLASSES],
                         *([(F.col("_fp_lo") != F.col("_fp_hi")).alias("conflict")] if fingerprint else []))
    not_ab = ~F.col("excluded") & ~F.col("in_group_a")
    members = {}
    for k in fa:
        members[k] = F.col("in_group_a") & ~F.col("excluded") & has(k)
    for k in fb:
        members[k] = F.col("_keep_b") & not_ab & has(k)
    members["groupe_b_2"] = F.col("_hit_groupe_b_2") & not_ab
    members["groupe_b_5"] = F.col("_hit_groupe_b_5") & not_ab
    for k in fc:
        members[k] = F.col("_gate_c") & ~F.col("in_group_a") & has(k)
    members["groupe_c_76"] = F.col("_hit_groupe_c_76") & ~F.col("in_group_a")
    labelled = [v for v, _ in CLASS_LABELS]
    ordered = [v for v in labelled if v in members] + [v for v in members if v not in labelled]
    return df.select(*STAY_KEY, "excluded", "in_group_a", *(["conflict"] if fingerprint else []),
                     *[members[v].alias(f"member_{v}") for v in ordered])


def memberships(classified: DataFrame) -> DataFrame:
    """Counted class memberships ``(finess, cle_rsa, var)``, one row per stay and class."""
    names = [c[len("member_"):] for c in classified.columns if c.startswith("member_")]
    arr = F.array_compact(F.array(*[F.when(F.col(f"member_{v}"), F.lit(v)) for v in names]))
    return classified.select(*STAY_KEY, F.explode(arr).alias("var"))


def label_of(var: F.Column) -> F.Column:
    """The class label of ``var``, from the fixed label table."""
    mapping = F.create_map(*[x for v, l in CLASS_LABELS for x in (F.lit(v), F.lit(l))])
    return F.element_at(mapping, var)


def class_counts(members: DataFrame, prefix_: str | None = None,
                 by: list[str] | None = None) -> DataFrame:
    """Distinct stays per class: ``(*by, var, libelle, n)``; empty classes are absent."""
    by = list(by or [])
    if prefix_:
        members = members.where(F.col("var").startswith(prefix_))
    return (members.groupBy(*by, "var").agg(F.count(F.lit(1)).alias("n"))
            .select(*by, "var", label_of(F.col("var")).alias("libelle"), "n"))


def all_class_labels(spark, members: DataFrame) -> DataFrame:
    """All 23 classes with their label and stays counted (0 if none; NULL for group D)."""
    labels = spark.createDataFrame(list(CLASS_LABELS), "var string, libelle string")
    counts = members.groupBy("var").agg(F.count(F.lit(1)).alias("n_counted"))
    no_rule = F.col("var").startswith("groupe_d_")
    return (F.broadcast(labels).join(counts, "var", "left")
            .select("var", "libelle",
                    F.when(no_rule, F.lit(None).cast("long"))
                    .otherwise(F.coalesce("n_counted", F.lit(0)).cast("long")).alias("n")))

