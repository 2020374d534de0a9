"""Tariff valuation jobs over a store."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ..operators import valuation as V
from ..session import work_dir
from ..sources.tables import read_table
from .output import write_table


def tariff_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One tariff row per group and year, the first in sequence order."""
    return V.tariff_dedup(read_table(spark, root, "tarifs_ghs"))


def supplement_rates(spark: SparkSession, root: str) -> DataFrame:
    """Supplement rates per tariff year, missing rates 0.00, without ``cgeo``."""
    return V.supplement_rates(read_table(spark, root, "tarifs_supp"))


def stay_pricing(spark: SparkSession, root: str, k: Decimal | float | int = 1) -> DataFrame:
    """Each stay's base tariff and neonatal supplements."""
    return V.stay_pricing(read_table(spark, root, "rsa"), read_table(spark, root, "tarifs_ghs"),
                          read_table(spark, root, "tarifs_supp"), k)


def billing_status(spark: SparkSession, root: str) -> DataFrame:
    """Each stay's valuation status."""
    return V.billing_status(read_table(spark, root, "rsa"), read_table(spark, root, "ano"))


def valuation_frame(spark: SparkSession, root: str, k: Decimal | float | int = 1) -> DataFrame:
    return V.stay_valuation(*[read_table(spark, root, t) for t in
                              ("rsa", "ano", "tarifs_ghs", "tarifs_supp")], k)


def stay_valuation_job(spark: SparkSession, root: str, out: str,
                       k: Decimal | float | int = 1) -> DataFrame:
    """Value every stay and write the table to ``out``, partitioned by facility."""
    return write_table(valuation_frame(spark, root, k), out, partition_by=["finess"])


def stay_valuation(spark: SparkSession, root: str, k: Decimal | float | int = 1) -> DataFrame:
    """The valuation job writing under the session's work folder."""
    out = os.path.join(work_dir(spark, "stay_valuation"), "stay_valuation")
    return stay_valuation_job(spark, root, out, k)


def valuation_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Stays and amount per status."""
    return V.valuation_by_status(valuation_frame(spark, root))


def valuation_by_facility(spark: SparkSession, root: str) -> DataFrame:
    """Stays and amount per facility and status."""
    return V.valuation_by_status(valuation_frame(spark, root), by=["finess"])


def revenue_by_component(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of valued stays per component."""
    return V.revenue_by_component(valuation_frame(spark, root))


def length_of_stay_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Stays per tariff group below, within and above the tariff's length-of-stay bounds."""
    return V.length_of_stay_bounds(read_table(spark, root, "rsa"), read_table(spark, root, "tarifs_ghs"))


def valuation_stay_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Stay inputs of the valuation: tariff group and year, supplements, status codes."""
    return V.stay_inputs(read_table(spark, root, "rsa"))


def valuation_billing_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Billing inputs of the valuation: each stay's latest billing record."""
    return V.billing_inputs(read_table(spark, root, "ano"))


def long_stay_extra(spark: SparkSession, root: str) -> DataFrame:
    """Extra days above the tariff's upper bound and their amount, per tariff year and group."""
    return V.long_stay_extra(read_table(spark, root, "rsa"), read_table(spark, root, "tarifs_ghs"))


def stay_revenue(spark: SparkSession, root: str, k: Decimal | float | int = 1) -> DataFrame:
    """Each stay's revenue with its short-stay deduction and long-stay extra."""
    return V.stay_revenue(*[read_table(spark, root, t) for t in
                            ("rsa", "ano", "tarifs_ghs", "tarifs_supp", "tarifs_exb")], k)
