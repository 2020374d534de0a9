"""Activity, case-mix and frequency reports over a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import activity, benchmark, corrections, patients
from ..operators import coding_gaps as gaps
from ..operators import reports as R
from ..sources.tables import read_table
from .valuation import stay_revenue


def activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Eleven stay and session counts over all delivered stays."""
    return activity.activity_summary(read_table(spark, root, "rsa"))


def activity_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The activity summary per discharge month."""
    return activity.activity_by_month(read_table(spark, root, "rsa"))


def activity_by_facility(spark: SparkSession, root: str) -> DataFrame:
    """The activity summary per facility and extract year."""
    return activity.activity_by_facility(read_table(spark, root, "rsa"))


def activity_by_facility_month(spark: SparkSession, root: str) -> DataFrame:
    """The activity summary per facility and discharge month."""
    return activity.activity_by_facility_month(read_table(spark, root, "rsa"))


def out_of_period(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    """Stays discharged outside the reporting year's twelve months."""
    return R.out_of_period(read_table(spark, root, "rsa"), year)


def entry_modes(spark: SparkSession, root: str) -> DataFrame:
    """Stays by entry mode and origin, without major category 90."""
    return R.entry_modes(read_table(spark, root, "rsa"))


def exit_modes(spark: SparkSession, root: str) -> DataFrame:
    """Stays by exit mode and destination, without major category 90."""
    return R.exit_modes(read_table(spark, root, "rsa"))


def entry_mode_shares(spark: SparkSession, root: str) -> DataFrame:
    """Entry mode crossed with the emergency code, with shares of the grand total."""
    return R.entry_mode_shares(read_table(spark, root, "rsa"))


def case_mix(spark: SparkSession, root: str) -> DataFrame:
    """Case-mix table per tariff year and case group."""
    return R.case_mix(read_table(spark, root, "rsa"))


def case_mix_by_facility(spark: SparkSession, root: str) -> DataFrame:
    """Case-mix table per facility."""
    return R.case_mix_by_facility(read_table(spark, root, "rsa"))


def unit_supplements(spark: SparkSession, root: str) -> DataFrame:
    """Supplement days by unit authorisation type and supplement kind."""
    return R.unit_supplements(read_table(spark, root, "rsa_um"))


def grouping_errors(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and distinct stays per grouping error code."""
    return R.grouping_errors(read_table(spark, root, "leg_text"))


def drugs_by_indication(spark: SparkSession, root: str, indication: str = "I000001") -> DataFrame:
    """Drug lines recorded for one indication code."""
    return R.drugs_by_indication(read_table(spark, root, "med"), indication)


def procedure_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Procedure codes by number of rows, with labels where known."""
    return R.procedure_frequency(read_table(spark, root, "actes"),
                                 read_table(spark, root, "ccam_labels"))


def case_group_labels(spark: SparkSession, root: str) -> DataFrame:
    """Stays per case group and tariff year with the case-group hierarchy."""
    return R.case_group_labels(read_table(spark, root, "rsa"),
                               read_table(spark, root, "ghm_groups"))


def grouping_errors_by_facility(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences and distinct stays per facility and grouping error code."""
    return R.grouping_errors_by_facility(read_table(spark, root, "leg_text"))


def drug_cost_by_facility(spark: SparkSession, root: str) -> DataFrame:
    """Drug lines, net quantity and amount per facility and drug code."""
    return R.drug_cost_by_facility(read_table(spark, root, "med"))


def patient_readmissions(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Stays followed by a readmission within ``days`` days, per facility."""
    return patients.patient_readmissions(read_table(spark, root, "rsa"), read_table(spark, root, "ano"), days)


def correction_worklist(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    """The stays to correct, with every reason and their original record numbers."""
    return corrections.correction_worklist(
        *[read_table(spark, root, t) for t in ("rsa", "leg_text", "ano", "tra")], year)


def care_episodes(spark: SparkSession, root: str, days: int = 1) -> DataFrame:
    """Each patient's adjoining stays joined into episodes, with their dates, facilities and revenue."""
    rsa, ano = read_table(spark, root, "rsa"), read_table(spark, root, "ano")
    return patients.care_episodes(patients.followed_stays(rsa, ano), stay_revenue(spark, root), days)


def coding_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Chronic conditions of a patient's earlier stays that a later stay lacks."""
    stays = patients.followed_stays(read_table(spark, root, "rsa"), read_table(spark, root, "ano"), ["dp", "dr"])
    return gaps.coding_gaps(stays, read_table(spark, root, "das"))


def facility_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Length of stay, deaths and readmissions of each facility against those expected from its case mix."""
    return benchmark.facility_benchmark(read_table(spark, root, "rsa"), read_table(spark, root, "ano"))
