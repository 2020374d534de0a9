"""Scans of a store: chosen extracts, code lists and named lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators import lookups, quality
from ..sources import code_lists, extract
from ..sources.tables import read_table


def scan_extract(spark: SparkSession, root: str, finess: Sequence[str] = (), annee: int = 2023,
                 mois: Sequence[int] = (12,)) -> DataFrame:
    """Stay rows of the chosen extracts with all their columns, names in lower case."""
    return extract.scan_extract(read_table(spark, root, "rsa"), finess, annee, mois)


def scan_code_lists(spark: SparkSession, root: str) -> DataFrame:
    """The procedure code lists with clean codes, one row per list, year, code and title."""
    return code_lists.clean_code_lists(read_table(spark, root, "ipa_lists"))


def lookup_table(spark: SparkSession, root: str, name: str = "tarifs_ghs") -> DataFrame:
    """A named lookup with its declared schema, one row per key."""
    return lookups.lookup_table(spark, root, name)


def extract_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Delivery defects per facility and table."""
    names = ("rsa",) + quality.CHILD_TABLES
    return quality.extract_quality({n: read_table(spark, root, n) for n in names})
